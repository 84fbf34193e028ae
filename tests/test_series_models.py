"""Unit-root tests and ARIMA models cut into blocks, against plain computations over whole series."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import arima
from quarry.operators.timeseries import drift_forecast
from quarry.plans import readings

KEYS = ["k"]


def _frame(spark, series):
    rows = [(k, t + 1, float(v)) for k, y in series.items() for t, v in enumerate(y)]
    return spark.createDataFrame(rows, "k string, t long, y double")


def _least_squares_adf(y):
    n, dy = len(y), np.diff(y)
    most = min(int(np.ceil(12 * (n / 100) ** 0.25)), n // 2 - 2)

    def fit(lags, rows):
        x = np.column_stack([np.ones(rows), y[-rows - 1 : -1], *(dy[-rows - k : len(dy) - k] for k in range(1, lags + 1))])
        beta, rest = np.linalg.lstsq(x, dy[-rows:], rcond=None)[:2]
        return beta, float(rest[0]), x

    aic = [(n - 1 - most) * np.log(fit(k, n - 1 - most)[1]) + 2 * k for k in range(most + 1)]
    lags = int(np.argmin(aic))
    beta, rest, x = fit(lags, n - 1 - lags)
    variance = rest / (len(x) - x.shape[1]) * np.linalg.inv(x.T @ x)[1, 1]
    return lags, beta[1] / np.sqrt(variance)


def _covariance(ar, ma, size):
    """Exact covariance of an ARMA(1, 1) process with unit noise."""
    first = (1 + ar * ma) * (ar + ma) / (1 - ar**2)
    lags = np.array([(1 + 2 * ar * ma + ma**2) / (1 - ar**2), *(first * ar**k for k in range(size - 1))])
    i = np.arange(size)
    return lags[np.abs(i[:, None] - i)]


def _log_likelihood(w, ar, ma, constant):
    """Highest log-likelihood of ``w`` over its mean and the noise variance, and that variance."""
    root = np.linalg.cholesky(_covariance(ar, ma, len(w)))
    v, u = np.linalg.solve(root, np.column_stack([w, np.ones(len(w))])).T
    v = v - u * (u @ v) / (u @ u) if constant else v
    sigma2 = v @ v / len(w)
    return -0.5 * len(w) * (np.log(2 * np.pi * sigma2) + 1) - np.log(np.diag(root)).sum(), sigma2


def _arma(rng, ar, ma, size):
    e = rng.normal(size=size + 1)
    w = [0.0]
    for t in range(1, size + 1):
        w.append(ar * w[-1] + e[t] + ma * e[t - 1])
    return np.array(w[1:])


def test_many_series_are_searched_side_by_side(monkeypatch):
    rng = np.random.default_rng(8)
    series = [_arma(rng, ar, ma, size) for ar, ma, size in zip(rng.uniform(-0.9, 0.9, 30), rng.uniform(-0.9, 0.9, 30), rng.integers(60, 400, 30))]
    runs = []
    filtered = arima._Tiles._side_by_side
    monkeypatch.setattr(arima._Tiles, "_side_by_side", lambda self, *tried: runs.append(1) or filtered(self, *tried))
    alone = np.concatenate([arima._search([w], 0) for w in series])
    single = len(runs)
    together = arima._search(series, 0)
    assert np.allclose(together[:, 4], alone[:, 4], atol=1e-4)
    assert len(runs) - single < single / 3


def test_ties_along_a_ridge_lose_no_search():
    reached = np.array([[2.0, 2.0 + 1e-12, 1.0], [1.0, 2.0, 3.0]])
    assert arima._highest(reached).tolist() == [0, 2]
    # Equal likelihood wherever one term undoes the other: each point of the ridge starts a search.
    size = len(arima.GRID)
    i = np.arange(size)
    value = 1e-9 * i - np.abs(i[:, None] + i - size + 1)
    assert len(arima._first_points(value)[0]) == size


def test_stationary_series_of_odd_readings_without_windows_over_rows(spark, tmp_path):
    # Made up for the test: a replayed reading, values that are missing or endless, and readings without a device.
    values = {(1, "a"): [5.0, 7.0, None, 4.0], (1, "b"): [2.0], (2, "a"): [1.0, float("nan"), float("inf"), 3.0], (None, "a"): [1.0, 2.0, 3.0],
              (3, "a"): [float(v) for v in np.random.default_rng(5).normal(size=40)]}
    rows = [(device, metric, k, y) for (device, metric), ys in values.items() for k, y in enumerate(ys)]
    rows = [(f"r{i}", *row) for i, row in enumerate(rows)]
    table = spark.createDataFrame([*rows, rows[0]], "reading_id string, device_id long, metric string, s long, value double")
    table.withColumn("measured_at", F.timestamp_seconds("s")).drop("s").write.parquet(f"{tmp_path}/readings.parquet")
    found = readings.make_stationary(spark, str(tmp_path))
    got = {(r["device_id"], r["metric"], r["t"]): (r["d"], r["z"]) for r in found.collect()}
    stays = {(3, "a", t): (0, y) for t, y in enumerate(values[3, "a"], 1)}
    assert got == {(1, "a", 2): (1, 2.0), (1, "a", 3): (1, -3.0), (2, "a", 2): (1, float("inf")), (2, "a", 3): (1, float("-inf"))} | stays
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
