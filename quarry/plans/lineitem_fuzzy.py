"""Fuzzy controllers scored over every lineitem row, with quantity and discount as stand-in inputs.

Each controller output depends only on its two inputs, which take few distinct
values; the controllers are evaluated once per distinct input pair and the
results are joined back (or weighted by their row counts), so the costly
integration never runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import nan_to_null
from quarry.functions.fuzzy import MamdaniSystem, clip, gauss, sugeno_score, trap, tri, triangle
from quarry.operators.metrics import compare_scores
from quarry.operators.relational import nearest_on_axis, scenario_grid
from quarry.session import checkpoint_dir
from quarry.sources.tables import read_table

VALVE_RULES = (
    ("cold", "small", "open_q"), ("cold", "norm", "open_s"), ("cold", "big", "norm"),
    ("mid", "small", "open_s"), ("mid", "norm", "norm"), ("mid", "big", "close_s"),
    ("hot", "small", "norm"), ("hot", "norm", "close_s"), ("hot", "big", "close_q"),
)

# Triangular valve controller: temperature 10..80, head 0..1, valve -10..10.
VALVE_A = MamdaniSystem(
    x_terms={"cold": tri(10, 20, 35), "mid": tri(30, 35, 40), "hot": tri(40, 50, 80)},
    y_terms={"small": tri(0, 0.1, 0.3), "norm": tri(0.25, 0.5, 0.75), "big": tri(0.6, 0.8, 1)},
    out_terms={"open_q": tri(-10, -7, -5), "open_s": tri(-6, -3, -1), "norm": tri(-2, 0, 2),
               "close_s": tri(1, 3, 6), "close_q": tri(5, 7, 10)},
    rules=VALVE_RULES,
    out_range=(-10.0, 10.0),
)

# Gaussian/trapezoid valve controller with the same rules.
VALVE_B = MamdaniSystem(
    x_terms={"cold": gauss(20, 7), "mid": gauss(37, 4), "hot": gauss(60, 10)},
    y_terms={"small": trap(0, 0, 0.15, 0.35), "norm": trap(0.25, 0.4, 0.6, 0.75), "big": trap(0.7, 0.85, 1, 1)},
    out_terms={"open_q": gauss(-8, 1.5), "open_s": gauss(-4, 1.5), "norm": gauss(0, 1.5),
               "close_s": gauss(4, 1.5), "close_q": gauss(8, 1.5)},
    rules=VALVE_RULES,
    out_range=(-10.0, 10.0),
)

# Surface x1^2 sin(x2 - 1): input terms and the consequent of each (x1 term, x2 term) rule.
X1_TERMS = {"lo": (-11, -7, -2), "mid": (-6, -2, 2), "hi": (-2, 3, 8)}
X2_TERMS = {"lo": (-6.8, -4.4, -1.35), "mid": (-3.79, -1.35, 1.09), "hi": (-1.35, 1.7, 4.75)}

# The same surface in words: how high the output is for each pair of input terms.
SURFACE_MAMDANI = MamdaniSystem(
    x_terms={n: tri(*p) for n, p in X1_TERMS.items()},
    y_terms={n: tri(*p) for n, p in X2_TERMS.items()},
    out_terms={"NB": tri(-50, -50, -25), "NS": tri(-50, -25, 0), "ZE": tri(-25, 0, 25), "PS": tri(0, 25, 50), "PB": tri(25, 50, 50)},
    rules=(
        ("lo", "lo", "PB"), ("lo", "mid", "NB"), ("lo", "hi", "PB"),
        ("mid", "lo", "PS"), ("mid", "mid", "ZE"), ("mid", "hi", "PS"),
        ("hi", "lo", "NS"), ("hi", "mid", "NS"), ("hi", "hi", "PS"),
    ),
    out_range=(-50.0, 50.0),
)


def _surface_rules(x1, x2):
    return {
        ("lo", "lo"): F.lit(50.0), ("lo", "mid"): 8 * x1 + 2 * x2 + 8, ("lo", "hi"): F.lit(50.0),
        ("mid", "lo"): F.lit(0.0), ("mid", "mid"): F.lit(0.0), ("mid", "hi"): F.lit(0.0),
        ("hi", "lo"): 4 * x1 - x2, ("hi", "mid"): F.lit(0.0), ("hi", "hi"): 2 * x1 + 2 * x2 + 1,
    }


def sugeno_surface(x1, x2):
    mu1 = {n: triangle(x1, *p) for n, p in X1_TERMS.items()}
    mu2 = {n: triangle(x2, *p) for n, p in X2_TERMS.items()}
    firing = [(F.least(mu1[a], mu2[b]), z) for (a, b), z in _surface_rules(x1, x2).items()]
    return sugeno_score(firing, 0.0)


def valve_inputs(lineitem: DataFrame) -> DataFrame:
    """temp = 10 + (quantity - 1) * 70/49 in 10..80 and head = 10 * discount in 0..1 (NaN as NULL)."""
    q, d = nan_to_null("l_quantity"), nan_to_null("l_discount")
    return lineitem.select("l_orderkey", "l_linenumber",
                           clip(F.lit(10.0) + (q - 1) * F.lit(70.0 / 49.0), 10, 80).alias("temp"),
                           clip(d * 10.0, 0, 1).alias("head"))


def _lineitem(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lineitem", ["l_orderkey", "l_linenumber", "l_quantity", "l_discount"])


def _pinned(pairs: DataFrame) -> DataFrame:
    """Write the distinct input pairs to the checkpoint folder.

    The controllers' expressions are large; scoring them over a short, pinned
    plan keeps query optimisation cheap.
    """
    checkpoint_dir(pairs.sparkSession)
    return pairs.checkpoint(eager=True)


def valve_mamdani_grid(spark: SparkSession, root: str) -> DataFrame:
    """Triangular Mamdani valve output for every lineitem row (exact centroid)."""
    rows = valve_inputs(_lineitem(spark, root))
    # Few distinct (temp, head) pairs exist: score each once and join the scores back.
    pairs = _pinned(rows.select(F.col("temp").alias("_t"), F.col("head").alias("_h")).distinct())
    scored = VALVE_A.score(pairs, "_t", "_h", "valve")
    joined = rows.join(scored, F.col("temp").eqNullSafe(F.col("_t")) & F.col("head").eqNullSafe(F.col("_h")), "left")
    return joined.select("l_orderkey", "l_linenumber", "temp", "head", "valve")


def valve_system_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Rows where both valve controllers fire: count, mean and max |A - B|, % of sign changes."""
    rows = valve_inputs(_lineitem(spark, root))
    pairs = _pinned(rows.groupBy("temp", "head").agg(F.count(F.lit(1)).alias("rows")))
    scored = VALVE_B.score(VALVE_A.score(pairs, "temp", "head", "a"), "temp", "head", "b")
    return compare_scores(scored, "a", "b", "rows")


def surface_inputs(lineitem: DataFrame) -> DataFrame:
    """x1 = -7 + (quantity - 1) * 10/49 in -7..3 and x2 = -4.4 + 61 * discount in -4.4..1.7 (NaN as NULL)."""
    q, d = nan_to_null("l_quantity"), nan_to_null("l_discount")
    return lineitem.select("l_orderkey", "l_linenumber",
                           clip(F.lit(-7.0) + (q - 1) * F.lit(10.0 / 49.0), -7, 3).alias("x1"),
                           clip(F.lit(-4.4) + d * 61.0, -4.4, 1.7).alias("x2"))


SURFACE_TARGET = "x1 * x1 * sin(x2 - 1)"


def surface_sugeno_grid(spark: SparkSession, root: str) -> DataFrame:
    """Sugeno approximation of x1^2 sin(x2 - 1) at stand-in points of every lineitem row."""
    pts = surface_inputs(_lineitem(spark, root))
    out = F.when(F.col("x1").isNull() | F.col("x2").isNull(), F.lit(None).cast("double")).otherwise(sugeno_surface(F.col("x1"), F.col("x2")))
    return pts.select("l_orderkey", "l_linenumber", "x1", "x2", F.expr(SURFACE_TARGET).alias("target"), out.alias("output"))


def scenario_grid_scores(spark: SparkSession, root: str, points: int = 15) -> DataFrame:
    """Both approximations of the surface over an even grid, and how many lineitem rows lie nearest to each point."""
    axes = {"x1": (-7.0, 3.0, points), "x2": (-4.4, 1.7, points)}
    near = [nearest_on_axis(F.col(x), *axis).alias(f"{x}_at") for x, axis in axes.items()]
    inputs = surface_inputs(_lineitem(spark, root)).where("x1 is not null and x2 is not null").groupBy(*near).agg(F.count(F.lit(1)).alias("inputs"))
    grid = scenario_grid(spark, axes).withColumn("sugeno", sugeno_surface(F.col("x1"), F.col("x2")))
    scored = SURFACE_MAMDANI.score(grid, "x1", "x2", "mamdani")
    return scored.join(inputs, ["x1_at", "x2_at"], "left").select(
        F.col("x1_at").alias("i"), F.col("x2_at").alias("j"), "x1", "x2", F.expr(SURFACE_TARGET).alias("target"), "sugeno", "mamdani",
        F.coalesce("inputs", F.lit(0).cast("long")).alias("inputs"),
    )
