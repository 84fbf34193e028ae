"""Ordered series and sliding windows that stay distributed when one series is huge.

A series is (keys..., t, y) with t = 1..n.  Numbering uses the distributed
rank of :mod:`quarry.operators.ordering`.  Sliding frames use *halo buckets*:
each series is cut into buckets of ``bucket_rows`` consecutive t, and the few
rows a frame needs from a neighbouring bucket are copied into it.  Windows are
then keyed by (keys, bucket), so no task ever holds more than one bucket of
one series, and rows are kept only in their own bucket afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import rank_within
from quarry.operators.stationarity import difference_blocks

BUCKET_ROWS = 50_000


def series_index(df: DataFrame, keys: list[str], order_cols: list[str], t_col: str = "t") -> DataFrame:
    """Number rows t = 1..n within each key along ``order_cols`` (which must be unique within a key)."""
    ranked = rank_within(df, keys, order_cols, "_r")
    return ranked.withColumn(t_col, (F.col("_r") + 1).cast("long")).drop("_r")


def with_halo(df: DataFrame, t_col: str, before: int, after: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Copy edge rows into neighbouring buckets; adds ``_bucket`` and ``_own`` (row's home bucket)."""
    if before >= bucket_rows or after >= bucket_rows:
        raise ValueError("frame reaches beyond one neighbouring bucket")
    t0 = F.col(t_col) - 1
    home = F.floor(t0 / bucket_rows).cast("long")
    pos = t0 % bucket_rows
    targets = F.array_compact(F.array(
        home,
        F.when((pos < after) & (home > 0), home - 1),
        F.when(pos >= bucket_rows - before, home + 1),
    ))
    return df.withColumn("_home", home).withColumn("_bucket", F.explode(targets)).withColumn(
        "_own", F.col("_bucket") == F.col("_home")
    ).drop("_home")


def halo_window(keys: list[str], t_col: str = "t") -> Window:
    return Window.partitionBy(*keys, "_bucket").orderBy(t_col)


def sliding(df: DataFrame, keys: list[str], exprs: dict, before: int, after: int, t_col: str = "t",
            bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add window columns: ``exprs`` maps a name to a function of the halo Window returning a Column.

    The functions may use frames and lag/lead reaching at most ``before`` rows
    back and ``after`` rows ahead.
    """
    haloed = with_halo(df, t_col, before, after, bucket_rows)
    w = halo_window(keys, t_col)
    out = haloed.withColumns({name: fn(w) for name, fn in exprs.items()})
    return out.where(F.col("_own")).drop("_bucket", "_own")


def moving_average(df: DataFrame, keys: list[str], y: str = "y", window: int = 5, t_col: str = "t") -> DataFrame:
    """Trailing mean over rows t-window+1..t (shorter frames at the start)."""
    return sliding(df, keys, {"ma": lambda w: F.avg(y).over(w.rowsBetween(1 - window, 0))}, window - 1, 0, t_col)


def difference(df: DataFrame, keys: list[str], y: str = "y", t_col: str = "t") -> DataFrame:
    """dy = y(t) - y(t-1); the first row of each series has no difference and is dropped.

    ``df`` may also be given as the blocks of ``series_blocks``, which need no window.  Then the
    result has ``dy`` in place of the values.
    """
    if "start" in df.columns:
        steps = difference_blocks(df)
        kept = [c for c in steps.columns if c not in ("n", "start", "before", "y")]
        found = steps.select(*kept, "start", F.posexplode("y").alias("_i", "dy"))
        return found.select(*kept, (F.col("start") + F.col("_i") + 2).alias(t_col), "dy")
    out = sliding(df, keys, {"dy": lambda w: F.col(y) - F.lag(y, 1).over(w)}, 1, 0, t_col)
    return out.where(F.col(t_col) > 1)


def lag_pairs(df: DataFrame, keys: list[str], y: str = "y", lag: int = 1, t_col: str = "t") -> DataFrame:
    """Pairs each value with the one ``lag`` rows later (``y_next``)."""
    return sliding(df, keys, {"y_next": lambda w: F.lead(y, lag).over(w)}, 0, lag, t_col)


def series_lengths(df: DataFrame, keys: list[str], t_col: str = "t") -> DataFrame:
    return df.groupBy(*keys).agg(F.max(t_col).alias("n"))


def route_length(stops: DataFrame, coords: list[str], order_cols: list[str], by: list[str]) -> DataFrame:
    """Length of each closed route: stops visited in ``order_cols`` order, then back to the first."""
    numbered = series_index(stops, by, order_cols, "_t")
    nxt = sliding(numbered, by, {f"_n_{c}": (lambda w, c=c: F.lead(c, 1).over(w)) for c in coords}, 0, 1, "_t")
    first = numbered.where(F.col("_t") == 1).select(*by, *[F.col(c).alias(f"_f_{c}") for c in coords])
    legs = nxt.join(first, by)
    dist = F.sqrt(sum(((F.coalesce(F.col(f"_n_{c}"), F.col(f"_f_{c}")) - F.col(c)) ** 2 for c in coords), F.lit(0.0)))
    return legs.groupBy(*by).agg(F.count(F.lit(1)).alias("stops"), F.sum(dist).alias("length"))


def weighted_sum(y: str, w: Window, weights: dict[int, float]) -> Column:
    """sum of weight * y(t + offset) over ``weights`` (offset -> weight); NULL if any term is missing."""
    total = F.lit(0.0)
    for off, wt in weights.items():
        term = F.col(y) if off == 0 else (F.lead(y, off).over(w) if off > 0 else F.lag(y, -off).over(w))
        total = total + F.lit(float(wt)) * term
    return total
