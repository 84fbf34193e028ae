"""Sampling rows: tournament selection and weighted draws with replacement.

Draws are numbered rows of ``spark.range(n)``; each draw's random number is a
hash of (seed, draw), so results never depend on partitioning.  Rows are
addressed by a distributed global index or a distributed running sum of
weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import hashed_uniform
from quarry.operators.ordering import global_index, running_sum


def tournament(df: DataFrame, id_col: str, score: str, n: int, size: int = 3, seed: int = 42) -> DataFrame:
    """``n`` draws; each picks ``size`` rows uniformly with replacement and keeps the lowest score
    (ties: smaller id).  Returns (draw, id, score)."""
    indexed = global_index(df.select(id_col, score), [id_col], "_pos")
    total = indexed.count()
    picks = df.sparkSession.range(n * size).select(
        (F.col("id") / size).cast("long").alias("_d"),
        F.floor(hashed_uniform(seed, "tournament", F.col("id")) * F.lit(total)).cast("long").alias("_pos"),
    )
    joined = picks.join(indexed, "_pos")
    best = joined.groupBy("_d").agg(F.min(F.struct(F.col(score), F.col(id_col))).alias("w"))
    return best.select((F.col("_d") + 1).cast("int").alias("draw"), F.col(f"w.{id_col}").alias(id_col), F.col(f"w.{score}").alias(score))


def weighted_draws(df: DataFrame, id_col: str, weight: str, n: int, seed: int = 42, stream: str = "weighted") -> DataFrame:
    """``n`` draws with replacement, row probability proportional to ``weight``.

    Each row owns the interval [cum - w, cum) of the running weight sum.  The sum
    is made in slices; a draw goes to the slice it falls into, and is looked up
    there by binary search.
    """
    rows = df.select(id_col, F.col(weight).cast("double").alias("_w")).where(F.col("_w") > 0)
    cum = running_sum(rows, [id_col], "_w", "_cum", slice_col="_slice")
    ends = sorted(map(tuple, cum.groupBy("_slice").agg(F.max("_cum")).collect()))  # one per partition
    if not ends:
        return df.select(F.lit(0).alias("draw"), id_col).where(F.lit(False))
    slices = F.array(*[F.struct(F.lit(end).alias("end"), F.lit(number).alias("number")) for number, end in ends])
    draws = df.sparkSession.range(n).select(
        (F.col("id") + 1).cast("int").alias("draw"),
        (hashed_uniform(seed, stream, F.col("id")) * F.lit(ends[-1][1])).alias("_x"),
    )
    draws = draws.withColumn("_slice", F.get(F.filter(slices, lambda s: s["end"] > F.col("_x")), F.lit(0))["number"])

    def look_up(drawn: pd.DataFrame, owners: pd.DataFrame) -> pd.DataFrame:
        owners = owners.sort_values("_cum")
        at = np.searchsorted(owners["_cum"].to_numpy(), drawn["_x"].to_numpy(), side="right")
        return pd.DataFrame({"draw": drawn["draw"].to_numpy(), id_col: owners[id_col].to_numpy()[at]})

    schema = f"draw int, `{id_col}` {df.schema[id_col].dataType.simpleString()}"
    return draws.groupBy("_slice").cogroup(cum.select("_slice", "_cum", id_col).groupBy("_slice")).applyInPandas(look_up, schema)


def rank_weighted_draws(df: DataFrame, id_col: str, score: str, n: int, seed: int = 42) -> DataFrame:
    """Draws with weight N - rank, rank 0 being the lowest score (ties by id)."""
    ranked = global_index(df.select(id_col, score).where(F.col(score).isNotNull()), [score, id_col], "_rank")
    total = ranked.count()
    weighted = ranked.withColumn("_weight", (F.lit(total) - F.col("_rank")).cast("double"))
    return weighted_draws(weighted, id_col, "_weight", n, seed, "rank")
