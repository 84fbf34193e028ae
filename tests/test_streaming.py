"""Streaming jobs: stop after part of the input, resume from the checkpoint, and match the batch answer."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import rows_of
from quarry.streaming import readings_stream as rs


def _write_part(df, folder):
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, "readings.parquet"))


def test_hourly_stream_resumes_without_double_counting(spark, small, tmp_path):
    raw = spark.read.parquet(os.path.join(small, "readings.parquet"))
    secs = F.unix_micros(F.col("received_at").cast("timestamp"))
    lo, hi = raw.agg(F.min(secs), F.max(secs)).first()
    cut = lo + (hi - lo) // 2
    src = str(tmp_path / "src")
    _write_part(raw.where(secs <= cut), src)
    folder = str(tmp_path / "job")
    ckpt, log = os.path.join(folder, "ckpt"), os.path.join(folder, "log")
    rs.hourly_means(spark, src, ckpt, log, table="test_hourly")
    _write_part(raw.where(secs > cut), src)
    rs.hourly_means(spark, src, ckpt, log, table="test_hourly")
    rs.hourly_means(spark, src, ckpt, log, table="test_hourly")
    got = spark.table("test_hourly")
    once = raw.dropDuplicates(["reading_id"]).where(F.col("value").isNotNull() & ~F.isnan("value"))
    expected = once.groupBy("device_id", "metric", F.date_trunc("hour", "measured_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)


def test_latest_stream_matches_batch(spark, small, tmp_path):
    raw = spark.read.parquet(os.path.join(small, "readings.parquet"))
    secs = F.unix_micros(F.col("received_at").cast("timestamp"))
    lo, hi = raw.agg(F.min(secs), F.max(secs)).first()
    cut = lo + (hi - lo) // 3
    src = str(tmp_path / "src")
    _write_part(raw.where(secs <= cut), src)
    ckpt = str(tmp_path / "ckpt")
    rs.reset_latest_table(spark, "test_latest")
    rs.latest_per_series(spark, src, ckpt, table="test_latest")
    _write_part(raw.where(secs > cut), src)
    got = rs.latest_per_series(spark, src, ckpt, table="test_latest")
    expected = rs.latest_reading_batch(spark, small)
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)
