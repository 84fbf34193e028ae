"""Distributed global order: row positions, running sums and exact quantiles.

A window without partition keys runs in a single task, and a window keyed by a
hot group does the same for that group.  These helpers instead range-partition
the rows on the full ordering (so ties and hot keys spread over many tasks),
pin the sorted partitions with a reliable checkpoint, total each partition and
add the partition offsets back.  Only one number per partition reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sorted_pinned(df: DataFrame, order_cols: list, partitions: int | None) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    n = _partition_count(df, partitions)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    return df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).checkpoint(eager=True)


def _lookup(values: list, index: Column) -> Column:
    """element_at over a literal array (one entry per partition)."""
    return F.element_at(F.array(*[F.lit(v) for v in values or [0]]), index.cast("int") + 1)


def global_index(df: DataFrame, order_cols: list, index_col: str = "_pos", partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order_cols``.

    ``order_cols`` must be unique per row for a reproducible position.
    """
    pinned = _sorted_pinned(df, order_cols, partitions).withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftrightunsigned(F.col("_mid"), 33)
    counts = dict(pinned.groupBy(part.alias("p")).count().collect())
    n_parts = pinned.rdd.getNumPartitions()
    offsets, total = [], 0
    for p in range(n_parts):
        offsets.append(total)
        total += counts.get(p, 0)
    pos = _lookup(offsets, part) + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    return pinned.withColumn(index_col, pos.cast("long")).drop("_mid")


def running_sum(
    df: DataFrame,
    order_cols: list,
    weight: str,
    out_col: str = "_cum",
    index_col: str | None = None,
    slice_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the inclusive running sum of ``weight`` along the total order ``order_cols``.

    The sum within a partition is a window keyed by the partition, so each
    task holds one range slice; partition totals are added back as offsets.
    ``slice_col`` keeps the number of each row's slice.
    """
    pinned = _sorted_pinned(df, order_cols, partitions).withColumn("_pid", F.spark_partition_id())
    totals = {r["_pid"]: (r["s"], r["c"]) for r in pinned.groupBy("_pid").agg(
        F.sum(weight).alias("s"), F.count(F.lit(1)).alias("c")).collect()}
    n_parts = pinned.rdd.getNumPartitions()
    w_off, c_off, ws, cs = [], [], 0.0, 0
    for p in range(n_parts):
        w_off.append(ws)
        c_off.append(cs)
        s, c = totals.get(p, (0, 0))
        ws += float(s or 0)
        cs += c
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    w = Window.partitionBy("_pid").orderBy(*cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = pinned.withColumn(out_col, _lookup(w_off, F.col("_pid")) + F.sum(weight).over(w))
    if index_col:
        out = out.withColumn(index_col, (_lookup(c_off, F.col("_pid")) + F.row_number().over(w) - 1).cast("long"))
    return out.withColumnRenamed("_pid", slice_col) if slice_col else out.drop("_pid")


def rank_within(df: DataFrame, by: list[str], order_cols: list, out_col: str = "_rank") -> DataFrame:
    """0-based rank of each row within its ``by`` group along ``order_cols``.

    A group may hold a large share of all rows: the rank is computed from the
    global position minus the group's first position, never in one task.
    """
    if not by:
        return global_index(df, list(order_cols), out_col)
    indexed = global_index(df, [*by, *order_cols], "_gpos")
    starts = indexed.groupBy(*by).agg(F.min("_gpos").alias("_gstart"))
    return (
        indexed.join(starts, [indexed[c].eqNullSafe(starts[c]) for c in by], "inner")
        .select(indexed["*"], starts["_gstart"])
        .withColumn(out_col, F.col("_gpos") - F.col("_gstart"))
        .drop("_gpos", "_gstart")
    )


def exact_quantiles(df: DataFrame, by: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Quantiles per group by linear interpolation between order statistics.

    Position p*(n-1) from 0, over non-null values; one output row per group with
    a column per entry of ``probs``.  Rows are counted per distinct value first,
    so a value that fills half the table is one row of the order that follows.
    """
    keys = [f"_k{i}" for i in range(len(by))]
    values = df.where(F.col(value).isNotNull()).select(*[F.col(c).alias(k) for c, k in zip(by, keys)], F.col(value).cast("double").alias("_v"))
    counts = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    upto = running_sum(counts, [*keys, "_v"], "_c", "_cum")
    groups = upto.groupBy(*[F.col(k).alias(f"_g{k}") for k in keys]).agg(F.min(F.col("_cum") - F.col("_c")).alias("_start"), F.sum("_c").alias("_n"))
    same = [F.col(k).eqNullSafe(F.col(f"_g{k}")) for k in keys]
    placed = upto.join(groups, same) if by else upto.crossJoin(groups)  # without keys, ``groups`` is one row
    rank_end = F.col("_cum") - F.col("_start")

    def at(position: Column) -> Column:
        return F.min(F.when(rank_end > position, F.col("_v")))

    around = []
    for i, p in enumerate(probs.values()):
        h = F.lit(float(p)) * (F.col("_n") - 1)
        around += [at(F.floor(h)).alias(f"_lo{i}"), at(F.ceil(h)).alias(f"_hi{i}"), F.first(h - F.floor(h)).alias(f"_f{i}")]
    found = placed.groupBy(*keys).agg(*around)
    quantile = [(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}")).alias(name) for i, name in enumerate(probs)]
    return found.select(*[F.col(k).alias(c) for c, k in zip(by, keys)], *quantile)
