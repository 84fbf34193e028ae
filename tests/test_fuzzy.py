"""Fuzzy controllers: closed-form memberships and the stated laws of each rule base."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.fuzzy import trapezoid, triangle
from quarry.plans.lineitem_fuzzy import VALVE_A, VALVE_B, sugeno_surface


def _score(spark, system, points):
    df = spark.createDataFrame(points, "temp double, head double")
    return [r["v"] for r in system.score(df, "temp", "head", "v").orderBy("temp", "head").collect()]


def test_valve_a_laws(spark):
    got = _score(spark, VALVE_A, [(20.0, 0.1), (35.0, 0.5)])
    assert got[0] == pytest.approx(-22.0 / 3.0, abs=1e-9)
    assert got[1] == pytest.approx(0.0, abs=1e-9)


def test_no_rule_fires_gives_null(spark):
    assert _score(spark, VALVE_A, [(10.0, 0.5), (40.0, 0.5), (80.0, 0.5), (35.0, 0.0), (35.0, 1.0)]) == [None] * 5


def test_null_input_gives_null(spark):
    assert _score(spark, VALVE_A, [(None, 0.5)]) == [None]
    assert _score(spark, VALVE_B, [(None, 0.5)]) == [None]


def test_gaussian_system_is_symmetric_where_the_rules_are(spark):
    # Output terms are symmetric about 0; a centred input mix stays inside the range.
    for v in _score(spark, VALVE_B, [(20.0, 0.1), (37.0, 0.5), (60.0, 0.9)]):
        assert -10.0 <= v <= 10.0


@pytest.mark.parametrize("x1,x2,expected", [(-7.0, -4.4, 50.0), (-7.0, -1.35, -50.7), (3.0, 1.7, 10.4)])
def test_sugeno_surface_laws(spark, x1, x2, expected):
    df = spark.createDataFrame([(x1, x2)], "x1 double, x2 double")
    got = df.select(sugeno_surface(F.col("x1"), F.col("x2")).alias("o")).first()["o"]
    assert got == pytest.approx(expected, abs=1e-9)


def test_memberships_stay_in_unit_interval_and_handle_vertical_edges(spark):
    df = spark.range(-20, 21).select((F.col("id") / 10.0).alias("x"))
    out = df.select(triangle(F.col("x"), -1.0, 0.0, 1.0).alias("t"), trapezoid(F.col("x"), 0.0, 0.0, 0.5, 1.0).alias("z"),
                    F.col("x"))
    for r in out.collect():
        assert 0.0 <= r["t"] <= 1.0 and 0.0 <= r["z"] <= 1.0
        if r["x"] == 0.0:
            assert r["t"] == 1.0 and r["z"] == 1.0
