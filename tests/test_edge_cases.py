"""Inputs at the edge of what operators accept: constant series, null columns, self-loops, broken-off writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import timeseries
from quarry.operators.components import connected_components
from quarry.plans import referrals
from quarry.sources.stored import merge_latest, replace_table, store


def test_constant_series_has_no_autocorrelation(spark):
    rows = [("flat", t, 0.1) for t in range(1, 8)] + [("live", t, float(t % 3)) for t in range(1, 8)]
    out = timeseries.acf(spark.createDataFrame(rows, "name string, t long, y double"), ["name"], 3).collect()
    got = {(r["name"], r["lag"]): r["acf"] for r in out}
    assert got["flat", 0] == 1.0 and all(got["flat", k] is None for k in (1, 2, 3))
    assert all(got["live", k] is not None for k in range(4))


def test_components_match_union_find(spark, small):
    edges = [(1, 2), (2, 3), (9, 8), (5, 5), (4, 3), (None, 7), *[(k, k + 1) for k in range(20, 60)], *[(100, k) for k in range(101, 150)]]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()))
    want = {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 8: 8, 9: 8} | dict.fromkeys(range(20, 61), 20) | dict.fromkeys(range(100, 150), 100)
    assert got == want


def test_referral_components_cover_both_ends_of_every_referral(spark, small):
    found = referrals.referral_components(spark, small)
    of = {r["doctor_id"]: (r["component"], r["size"]) for r in found.collect()}
    pairs = spark.read.parquet(f"{small}/referrals.parquet").select("src_doctor_id", "dst_doctor_id").collect()
    assert all(of[a] == of[b] for a, b in pairs)
    assert sum(1 / size for _, size in of.values()) == pytest.approx(len({c for c, _ in of.values()}))
    assert len(of) == referrals.referral_graph_size(spark, small).first()["vertices"]


def test_doctor_known_only_from_a_self_loop_counts(spark, tmp_path):
    spark.createDataFrame([(1,), (2,)], "doctor_id long").write.parquet(str(tmp_path / "doctors.parquet"))
    spark.createDataFrame([(1, 2), (2, 1), (7, 7)], "src_doctor_id long, dst_doctor_id long").write.parquet(str(tmp_path / "referrals.parquet"))
    assert tuple(referrals.referral_graph_size(spark, str(tmp_path)).first()) == (3, 1)


def test_broken_off_write_leaves_the_earlier_rows(spark):
    first = spark.createDataFrame([(1, 10, "a"), (2, 10, "b")], "k long, at long, part string")
    store(first, "edge_case_rows", ["part"])
    fails = first.withColumn("at", F.when(F.col("k") == 2, F.raise_error(F.lit("stopped midway")).cast("long")).otherwise(F.lit(99)))
    with pytest.raises(Exception, match="stopped midway"):
        replace_table(fails, "edge_case_rows")
    assert sorted(tuple(r) for r in spark.table("edge_case_rows").select("k", "at", "part").collect()) == [(1, 10, "a"), (2, 10, "b")]
    merge_latest(spark, "edge_case_rows", first.where("k = 1").withColumn("at", F.lit(11).cast("long")), "k", "at")
    assert sorted(r["at"] for r in spark.table("edge_case_rows").collect()) == [10, 11]
