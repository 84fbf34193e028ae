"""Scores from the stored survival model, spells of high readings and forecasts held against what came, by plain loops."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators.timeseries import episodes, forecast_errors
from quarry.plans import readings


def test_spells_of_high_points(spark):
    series = {"a": [9, 9, 1, 9, 1, 1, 9, 9, 9], "b": [1, 1], "c": [9], "d": [9, 1], "e": [1, 9, 9, 1]}
    rows = [(k, t, t * 10, float(y) + t / 100) for k, ys in series.items() for t, y in enumerate(ys, 1)]
    table = spark.createDataFrame(rows, "k string, t long, at int, y double").repartition(5)
    got = {tuple(r) for r in episodes(table, ["k"], F.col("y") > 5, time="at").collect()}
    assert got == {("a", 1, 10, 20, 2, 9.02, False), ("a", 2, 40, 40, 1, 9.04, False), ("a", 3, 70, 90, 3, 9.09, True),
                   ("c", 1, 10, 10, 1, 9.01, True), ("d", 1, 10, 10, 1, 9.01, False), ("e", 1, 20, 30, 2, 9.03, False)}
    assert episodes(table, ["k"], F.col("y") > 50, time="at").count() == 0


def test_forecast_errors(spark):
    actual = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 7.0), ("b", 1, 0.0)], "k string, h int, y double")
    forecast = spark.createDataFrame([("a", 1, 4.0, 3.0, 5.0), ("a", 2, 4.0, 3.0, 5.0), ("b", 1, 0.5, 0.0, 1.0), ("b", 2, 9.0, 9.0, 9.0)], "k string, h int, mean double, lower double, upper double")
    got = {tuple(r) for r in forecast_errors(actual, forecast, ["k"], "h", "drift").collect()}
    assert got == {("a", 2.0, 5.0, 0.5), ("b", 0.5, 0.25, 1.0)}


def test_backtest_of_forecasts(spark, small):
    series = defaultdict(list)
    for r in readings.readings_series(spark, small).orderBy("t").collect():
        series[r["device_id"], r["metric"]].append(r["y"])
    rows = {(r["device_id"], r["metric"]): r for r in readings.series_forecast_backtest(spark, small).collect()}
    assert set(rows) == {k for k, y in series.items() if len(y) >= 22 and np.isfinite(y).all()}
    for k, r in rows.items():
        y = np.array(series[k])
        known, later = y[:-10], y[-10:]
        drift, tau = np.diff(known).mean(), np.arange(1, 11)
        off = later - (known[-1] + tau * drift)
        half = 1.96 * np.diff(known).std(ddof=1) * np.sqrt(tau)
        assert r["train_n"] == len(known)
        assert (r["drift_mae"], r["drift_mse"], r["drift_coverage"]) == pytest.approx((np.abs(off).mean(), (off**2).mean(), (np.abs(off) <= half).mean()))
        assert r["arima_mse"] >= r["arima_mae"] ** 2 * (1 - 1e-9) and 0 <= r["arima_coverage"] <= 1
        assert r["best"] == ("arima" if r["arima_mse"] < r["drift_mse"] else "drift")
