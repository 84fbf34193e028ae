"""Joins, cross-tabs, grouped counts and top-k: the relational reports."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Equi-join a fact table to one dimension.

    No side is marked for broadcast: adaptive execution picks one from its
    measured bytes, and splits hot keys of a shuffled join.
    """
    return fact.join(dim, on, how)


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | list[str]]]) -> DataFrame:
    """Flatten a fact and several dimensions with inner joins."""
    out = fact
    for dim, on in dims:
        out = join_dimension(out, dim, on)
    return out


def distinct_values(df: DataFrame, col: str) -> list:
    """Distinct values of ``col``, sorted with NULL first, for things that need one column or class per value."""
    return sorted((r[0] for r in df.select(col).distinct().collect()), key=lambda v: (v is not None, v))


def cross_tab(
    df: DataFrame,
    index: str,
    columns: str,
    value: Column,
    out_col: str,
    fill=0,
) -> DataFrame:
    """Long form of a pivot: one row per (index value, column value) pair that
    occurs on its own axis, aggregated with ``value``; empty cells get ``fill``.

    NULL is a value of its own on both axes.  The grid is the product of the two
    axes, as large as the result and never on the driver; the facts are
    aggregated before they meet it.
    """
    # The cells are small (one row per occurring pair): pin them, so the facts
    # are read once for both axes and the values.
    checkpoint_dir(df.sparkSession)
    cells = df.groupBy(index, columns).agg(value.alias(out_col)).checkpoint(eager=True)
    rows = cells.select(F.col(index).alias("_gi")).distinct()
    grid = rows.crossJoin(cells.select(F.col(columns).alias("_gc")).distinct())
    joined = grid.join(
        cells,
        (F.col("_gi").eqNullSafe(F.col(index))) & (F.col("_gc").eqNullSafe(F.col(columns))),
        "left",
    )
    out_type = dict(cells.dtypes)[out_col]
    return joined.select(
        F.col("_gi").alias(index),
        F.col("_gc").alias(columns),
        F.coalesce(F.col(out_col), F.lit(fill).cast(out_type)).alias(out_col),
    )


def pivot_sum(df: DataFrame, index: str, columns: str, values: str, fill=0) -> DataFrame:
    """Wide cross-tab of sums: a column per value of ``columns`` (known up front), empty cells ``fill``."""
    col_values = [v for v in distinct_values(df, columns) if v is not None]
    wide = df.groupBy(index).pivot(columns, col_values).agg(F.sum(values))
    return wide.fillna(fill, subset=[str(v) for v in col_values])


def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Rows in ``df``, or those passing ``where``."""
    return (df.where(where) if where is not None else df).agg(F.count(F.lit(1)).alias("rows"))


def count_by(df: DataFrame, keys: list[str], out_col: str = "count") -> DataFrame:
    """Frequency table; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out_col))


def averages(df: DataFrame, cols: dict[str, str], by: list[str]) -> DataFrame:
    """Several means in one pass: ``cols`` maps output name to input column."""
    return df.groupBy(*by).agg(*[F.avg(F.col(c).cast("double")).alias(name) for name, c in cols.items()])


def daily_totals(df: DataFrame, date_col: str, value: str, out_col: str = "total") -> DataFrame:
    """Sum per calendar day; days without rows stay absent."""
    return df.groupBy(F.to_date(date_col).alias("day")).agg(F.sum(value).alias(out_col))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must break every tie), numbered 1..k.

    Spark plans ``orderBy().limit()`` as a distributed top-k: each task keeps
    its own k best rows, and only those meet in the final task.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def scenario_grid(spark: SparkSession, axes: dict[str, tuple[float, float, int]]) -> DataFrame:
    """Every combination of evenly spaced axis values, both ends included.

    ``axes`` maps a name to (start, stop, count).  The value of axis ``x`` has its
    number, from 0, in ``x_at``.  Row ``i`` of one range is decoded into one number
    per axis (mixed radix), so no join is needed.
    """
    out, radix, columns = spark.range(math.prod(count for *_, count in axes.values())), 1, []
    for name, (start, stop, count) in reversed(axes.items()):
        at = (F.floor(F.col("id") / radix) % count).cast("int")
        columns = [at.alias(f"{name}_at"), (start + at * ((stop - start) / max(count - 1, 1))).alias(name), *columns]
        radix *= count
    return out.select(*columns)


def nearest_on_axis(value: Column, start: float, stop: float, count: int) -> Column:
    """Number of the axis value that is nearest to ``value``, ties to the smaller number."""
    place = (value - start) * ((count - 1) / (stop - start))
    return F.least(F.greatest(F.ceil(place - 0.5 - 1e-9), F.lit(0)), F.lit(count - 1)).cast("int")


def best_row(df: DataFrame, score: str, tie_break: str, by: list[str]) -> DataFrame:
    """The row with the lowest ``score`` per ``by`` group (ties to the smallest ``tie_break``).

    Rows without a score are skipped.  ``min_by`` is merged map-side, so a hot
    group never gathers its rows in one task.
    """
    others = [c for c in df.columns if c not in by]
    pick = F.min_by(F.struct(*others), F.struct(score, tie_break))
    scored = df.where(F.col(score).isNotNull())
    return scored.groupBy(*by).agg(pick.alias("_b")).select(*by, "_b.*")
