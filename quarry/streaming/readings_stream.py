"""Structured Streaming jobs over monitor readings as they arrive.

Both jobs read the readings table as a file stream, keep their progress and
operator state in a checkpoint folder under the session's shared
``spark.checkpoint.dir``, and write through ``foreachBatch`` in a way that a
replayed micro-batch (after an executor or driver loss) leaves the same rows:

* :func:`hourly_means` keeps a running count and sum per (device, metric,
  hour) in streaming state.  The watermark trails the newest measured_at by the
  allowed lateness, so a reading up to 14 days late still updates its hour and
  older state is evicted.  Each micro-batch's updated hours are written as the
  partition ``batch_id=N`` of a change log (overwriting that partition on a
  replay); the stored hourly table is the newest version of every hour.
* :func:`latest_per_series` merges each micro-batch's newest reading per
  (device, metric) into a stored table with one row per series.  The merge is
  a max over (measured_at, reading_id), so replaying a batch changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from quarry.session import checkpoint_dir
from quarry.sources.stored import replace_table, reset_table, store
from quarry.sources.tables import read_table, stream_table

KEYS = ["device_id", "metric"]
HOURLY_TABLE = "readings_hourly"
HOURLY_LOG = "readings_hourly_log"
LATEST_TABLE = "readings_latest"
LATENESS = "14 days"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's stream checkpoint, under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "streams", job, uuid.uuid4().hex)


def _run(query_builder, checkpoint: str) -> None:
    """Run a stream over all input available now and wait for it to finish."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def hourly_aggregate(readings: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming count and mean per (device, metric, hour) with a lateness bound.

    Copies of a reading (same reading_id) count once; null and NaN values are
    left out.
    """
    usable = readings.where(F.col("value").isNotNull() & ~F.isnan("value"))
    # Watermarks need an instant; the table stores wall-clock times (the session zone is UTC).
    kind = dict(readings.dtypes)["measured_at"]
    timed = usable.withColumn("_at", F.col("measured_at").cast("timestamp"))
    once = timed.withWatermark("_at", lateness).dropDuplicates(["reading_id", "_at"])
    return once.groupBy(*KEYS, F.window("_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")
    ).select(*KEYS, F.col("w.start").cast(kind).alias("hour"), "n", (F.col("total") / F.col("n")).alias("mean"))


def _write_log_batch(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(log_path)
        )

    return write


def newest_versions(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The row of the latest batch for every key of a change log."""
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id"))
    return log.groupBy(*keys).agg(best.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def hourly_means(spark: SparkSession, source_root: str, checkpoint: str, log_path: str,
                 table: str = HOURLY_TABLE, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the hourly stream from ``checkpoint`` and refresh stored table ``table``.

    Rerunning with the same checkpoint processes only files that arrived since
    the last run; the stored table then equals the result over all input.
    """
    stream = stream_table(spark, source_root, "readings", max_files_per_trigger)
    writer = hourly_aggregate(stream).writeStream.outputMode("update").foreachBatch(_write_log_batch(log_path))
    _run(writer, checkpoint)
    try:
        log = spark.read.parquet(log_path)
    except AnalysisException:
        log = None  # no batch has written yet
    if log is None:
        empty = spark.createDataFrame([], "device_id bigint, metric string, hour timestamp_ntz, n bigint, mean double")
        return store(empty, table)
    current = newest_versions(log, [*KEYS, "hour"], ["n", "mean"])
    return store(current, table)


def readings_stream_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Streaming hourly mean and count per device and metric, readings up to 14 days late accepted.

    The stream runs to the end of the input, stops, and is started again from
    its checkpoint: the second start finds nothing new and changes no row.
    """
    folder = run_folder(spark, "readings_hourly")
    checkpoint, log_path = os.path.join(folder, "checkpoint"), os.path.join(folder, "log")
    hourly_means(spark, root, checkpoint, log_path)
    hourly_means(spark, root, checkpoint, log_path)
    return spark.table(HOURLY_TABLE)


def _latest_in(df: DataFrame) -> DataFrame:
    best = F.max(F.struct("measured_at", "reading_id", "value"))
    return df.groupBy(*KEYS).agg(best.alias("_b")).select(
        *KEYS, "_b.reading_id", "_b.measured_at", "_b.value"
    )


def _merge_latest_batch(table: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.catalog.refreshTable(table)
        newest = _latest_in(batch.select(*KEYS, "reading_id", "measured_at", "value"))
        merged = _latest_in(spark.table(table).unionByName(newest))
        # The merge rewrites the table it reads: pin it in the checkpoint folder first.
        replace_table(merged.checkpoint(eager=True), table)

    return merge


def latest_per_series(spark: SparkSession, source_root: str, checkpoint: str, table: str = LATEST_TABLE,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the upsert stream that keeps the newest reading per (device, metric)."""
    checkpoint_dir(spark)
    stream = stream_table(spark, source_root, "readings", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_merge_latest_batch(table))
    _run(writer, checkpoint)
    # Micro-batches write through the stream's own session: drop this session's cached file list.
    spark.catalog.refreshTable(table)
    return spark.table(table)


def reset_latest_table(spark: SparkSession, table: str = LATEST_TABLE) -> None:
    reset_table(spark, table, spark.createDataFrame(
        [], "device_id bigint, metric string, reading_id bigint, measured_at timestamp, value double").schema)


def latest_reading_per_series(spark: SparkSession, root: str) -> DataFrame:
    """Streaming upsert of the most recent measurement per device and metric, stopped and resumed once."""
    reset_latest_table(spark)
    checkpoint = os.path.join(run_folder(spark, "readings_latest"), "checkpoint")
    latest_per_series(spark, root, checkpoint)
    return latest_per_series(spark, root, checkpoint)


def latest_reading_batch(spark: SparkSession, root: str) -> DataFrame:
    """The same answer computed as one batch query (for checking the stream)."""
    return _latest_in(read_table(spark, root, "readings", [*KEYS, "reading_id", "measured_at", "value"]))


__all__ = [
    "hourly_aggregate",
    "hourly_means",
    "latest_per_series",
    "readings_stream_hourly",
    "latest_reading_per_series",
    "latest_reading_batch",
]
