"""Referral network reports: the laws a spanning tree and a shortest path must satisfy."""

from __future__ import annotations

import os

import pytest

from conftest import duck_over
from quarry.plans import referrals


@pytest.fixture(scope="module")
def network(data_dir):
    # The sf0.1 network is the first with multi-hop structure from the source.
    root = os.path.join(data_dir, "sf0.1")
    con = duck_over(root)
    dist = dict(con.execute(referrals.REACHABLE_DOCTORS_SQL).fetchall())
    edges = set()
    for a, b in con.execute("SELECT src_doctor_id, dst_doctor_id FROM referrals WHERE src_doctor_id <> dst_doctor_id").fetchall():
        edges.add((min(a, b), max(a, b)))
    source, target = con.execute("SELECT min(doctor_id), max(doctor_id) FROM doctors").fetchone()
    return root, dist, edges, source, target


def test_spanning_tree_laws(spark, network):
    root, dist, edges, source, _ = network
    rows = referrals.referral_spanning_tree(spark, root).collect()
    assert {r["doctor_id"] for r in rows} == set(dist)
    for r in rows:
        assert r["depth"] == dist[r["doctor_id"]]
        assert (min(r["doctor_id"], r["parent_id"]), max(r["doctor_id"], r["parent_id"])) in edges
        parent_depth = 0 if r["parent_id"] == source else dist[r["parent_id"]]
        assert parent_depth == r["depth"] - 1


def test_shortest_path_laws(spark, network):
    root, dist, edges, source, target = network
    rows = sorted(referrals.referral_shortest_path(spark, root).collect(), key=lambda r: r["step"])
    if target not in dist:
        assert rows == []
        return
    path = [r["doctor_id"] for r in rows]
    assert path[0] == source and path[-1] == target
    assert all(r["hops"] == dist[target] == len(path) - 1 for r in rows)
    assert all((min(a, b), max(a, b)) in edges for a, b in zip(path, path[1:]))
