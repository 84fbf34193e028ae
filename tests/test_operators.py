"""Operators checked against brute-force Python on small tables the tests build (with odd rows)."""

from __future__ import annotations

from collections import deque
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import association, graph, ordering, timeseries, windows


def _series_frame(spark, values_by_key):
    rows = [(k, t + 1, float(v)) for k, vals in values_by_key.items() for t, v in enumerate(vals)]
    return spark.createDataFrame(rows, "k string, t long, y double")


def test_global_index_is_a_permutation_with_a_hot_key(spark):
    # One key holds most rows; positions must still be 0..n-1 in order.
    rows = [("hot", i) for i in range(300)] + [(f"k{i}", i) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(7)
    out = ordering.global_index(df, ["g", "v"], "pos", partitions=5).orderBy("pos").collect()
    assert [r["pos"] for r in out] == list(range(len(rows)))
    assert [(r["g"], r["v"]) for r in out] == sorted(rows)


def test_rank_within_restarts_per_group(spark):
    rows = [("a", 3), ("a", 1), ("b", 5), ("a", 2), ("b", 4)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {(r["g"], r["v"]): r["r"] for r in ordering.rank_within(df, ["g"], ["v"], "r").collect()}
    assert got == {("a", 1): 0, ("a", 2): 1, ("a", 3): 2, ("b", 4): 0, ("b", 5): 1}


def test_exact_quantiles_interpolate(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 10.0, None]
    df = spark.createDataFrame([("x", v) for v in vals], "g string, v double")
    got = ordering.exact_quantiles(df, ["g"], "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).first()
    clean = np.array([v for v in vals if v is not None])
    for name, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
        assert got[name] == pytest.approx(float(np.quantile(clean, p)))


@pytest.mark.parametrize("bucket_rows", [6, 1_000_000])
def test_moving_average_and_difference_across_buckets(spark, bucket_rows):
    rng = np.random.default_rng(1)
    data = {"a": rng.normal(size=23), "b": rng.normal(size=3)}
    df = _series_frame(spark, data)
    ma = windows.sliding(df, ["k"], {"ma": lambda w: F.avg("y").over(w.rowsBetween(-4, 0))}, 4, 0, bucket_rows=bucket_rows)
    got = {(r["k"], r["t"]): r["ma"] for r in ma.collect()}
    for k, vals in data.items():
        for t in range(len(vals)):
            assert got[(k, t + 1)] == pytest.approx(float(np.mean(vals[max(0, t - 4): t + 1])))


def test_acf_matches_numpy(spark):
    rng = np.random.default_rng(2)
    y = np.cumsum(rng.normal(size=40))
    out = {r["lag"]: r["acf"] for r in timeseries.acf(_series_frame(spark, {"s": y}), ["k"], nlags=5).collect()}
    c = y - y.mean()
    for k in range(6):
        assert out[k] == pytest.approx(float((c[: len(c) - k] * c[k:]).sum() / (c * c).sum()))


def test_acf_goes_over_the_points_once(spark):
    r = timeseries.acf(_series_frame(spark, {"s": [1.0, 4.0, 2.0, 8.0]}), ["k"], nlags=2)
    plan = r._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Window [" in line and "lead(" in line for line in plan.splitlines()) == 1
    assert sum("Join " in line for line in plan.splitlines()) == 1


def test_acf_leaves_out_series_without_a_key_and_lags_without_pairs(spark):
    rows = [("a", "x", 1, 2.0), ("a", "x", 2, 5.0), ("a", None, 1, 1.0), ("a", None, 2, 3.0), (None, "x", 1, 1.0), ("b", "x", 1, 7.0)]
    out = timeseries.acf(spark.createDataFrame(rows, "k string, m string, t long, y double"), ["k", "m"], nlags=3).collect()
    assert {(r["k"], r["m"], r["lag"]): r["acf"] for r in out} == {("a", "x", 0): 1.0, ("a", "x", 1): -0.5, ("b", "x", 0): 1.0}


def test_savgol_matches_local_quadratic_fit(spark):
    rng = np.random.default_rng(3)
    y = rng.normal(size=12)
    got = {r["t"]: r["smooth"] for r in timeseries.savgol_smooth(_series_frame(spark, {"s": y}), ["k"]).collect()}
    for t in range(len(y)):
        lo = min(max(t - 2, 0), len(y) - 5)
        xs = np.arange(lo, lo + 5)
        fit = np.polyval(np.polyfit(xs, y[lo: lo + 5], 2), t)
        assert got[t + 1] == pytest.approx(float(fit), abs=1e-9)


def test_seasonal_parts_add_up(spark):
    t = np.arange(48)
    y = 0.1 * t + np.sin(2 * np.pi * t / 12)
    out = timeseries.seasonal_decompose(_series_frame(spark, {"s": y}), ["k"], period=12).collect()
    for r in out:
        if r["trend"] is not None:
            assert r["trend"] + r["seasonal"] + r["resid"] == pytest.approx(r["y"])
    seasonal = {r["t"]: r["seasonal"] for r in out}
    assert sum(seasonal[p + 1] for p in range(12)) == pytest.approx(0.0, abs=1e-9)


def test_runs_count_skips_ties(spark):
    # Differences: +, +, 0, -, 0, 0, -, +  -> signs + + - - + -> 3 runs.
    y = [1, 2, 3, 3, 2, 2, 2, 1, 5]
    out = timeseries.trend_and_runs(_series_frame(spark, {"s": y}), ["k"]).first()
    assert out["runs"] == 3
    constant = timeseries.trend_and_runs(_series_frame(spark, {"c": [4, 4, 4]}), ["k"]).first()
    assert constant["runs"] == 0


def _brute_itemsets(baskets, min_support):
    n = len(baskets)
    items = sorted({i for b in baskets for i in b})
    out = {}
    for size in range(1, len(items) + 1):
        for combo in combinations(items, size):
            c = sum(1 for b in baskets if set(combo) <= set(b))
            if c >= min_support * n:
                out[combo] = c
    return out


def test_itemsets_and_rules_match_brute_force(spark):
    baskets = [["bread", "milk"], ["bread", "butter", "milk"], ["bread", "butter", "milk"], ["butter"], [],
               ["bread", "butter", "milk", "tea"], ["milk"]]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    sets = association.frequent_itemsets(df, "items", 0.4)
    got = {tuple(r["items"]): r["count"] for r in sets.collect()}
    expected = _brute_itemsets(baskets, 0.4)
    assert got == expected
    rules = association.association_rules(sets, len(baskets), 0.7).collect()
    got_rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"] for r in rules}
    want = {}
    for s, c in expected.items():
        for k in range(1, len(s)):
            for a in combinations(s, k):
                conf = c / expected[a]
                if conf >= 0.7:
                    want[(a, tuple(x for x in s if x not in a))] = conf
    assert got_rules.keys() == want.keys()
    assert any(len(c) > 1 for _, c in want)
    for key, conf in want.items():
        assert got_rules[key] == pytest.approx(conf)


def test_bfs_matches_python_bfs(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 6), (2, 1), (4, 7), (7, 8), (8, 3)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    und = graph.undirected_edges(edges, "src", "dst")
    tree = {r["node"]: r["dist"] for r in graph.bfs(graph.adjacency(und), 1).collect()}
    adj = {}
    for a, b in pairs:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    dist, queue = {1: 0}, deque([1])
    while queue:
        u = queue.popleft()
        for v in sorted(adj.get(u, ())):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    assert tree == dist
    path = graph.path_to(graph.bfs(graph.adjacency(und), 1, target=8), 1, 8)
    assert len(path) - 1 == dist[8] and path[0] == 1 and path[-1] == 8
    assert graph.path_to(graph.bfs(graph.adjacency(und), 1), 1, 6) == []


def test_best_row_breaks_ties_by_key(spark):
    from quarry.operators.relational import best_row

    rows = [("a", 1, 3.0), ("a", 2, 1.0), ("a", 3, 1.0), ("b", 4, None), ("b", 5, 7.0)]
    df = spark.createDataFrame(rows, "g string, id long, score double")
    got = {r["g"]: r["id"] for r in best_row(df, "score", "id", ["g"]).collect()}
    assert got == {"a": 2, "b": 5}


def _brute_concordance(rows):
    conc = comp = 0.0
    for ti, si, ei in rows:
        if not ei:
            continue
        for tj, sj, ej in rows:
            if tj > ti or (tj == ti and not ej):
                comp += 1
                conc += 1.0 if si > sj else (0.5 if si == sj else 0.0)
    return conc / comp
