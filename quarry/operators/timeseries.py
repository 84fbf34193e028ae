"""Time-series analyses over many series at once.

Input is a long table (keys..., t, y) with t = 1..n per series.  Window work
(moving averages, differences, decomposition, smoothing, autocorrelation) runs
as JVM window functions over halo buckets and grouped aggregates.  The unit-root
test is in :mod:`quarry.operators.stationarity`, the ARIMA models are in
:mod:`quarry.operators.arima`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from quarry.operators.ordering import global_index, rank_within
from quarry.operators.stationarity import difference_blocks
from quarry.operators.windows import difference, moving_average, series_index, series_lengths, sliding, weighted_sum


# ---------------------------------------------------------------- window statistics


def trend_and_runs(series: DataFrame, keys: list[str], window: int = 5) -> DataFrame:
    """Trend direction (last vs first moving average) and up/down runs per series.

    Runs count maximal stretches of equal sign among the non-zero first
    differences (1 + sign changes; 0 when all differences are zero).  The
    non-zero differences are renumbered with a distributed rank so that a
    change is found by a one-row lag, however long a stretch of zeros is.
    """
    lengths = series_lengths(series, keys)
    ma = moving_average(series, keys, "y", window).join(lengths, keys)
    ends = ma.where((F.col("t") == 1) | (F.col("t") == F.col("n"))).groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.max(F.when(F.col("t") == 1, F.col("ma"))).alias("ma_first"),
        F.max(F.when(F.col("t") == F.col("n"), F.col("ma"))).alias("ma_last"),
    )
    signs = difference(series, keys).select(*keys, "t", F.signum("dy").alias("s")).where(F.col("s") != 0)
    renumbered = series_index(signs, keys, ["t"], "_k")
    changes = sliding(renumbered, keys, {"prev": lambda w: F.lag("s", 1).over(w)}, 1, 0, "_k")
    runs = changes.groupBy(*keys).agg((1 + F.count_if(F.col("prev").isNotNull() & (F.col("prev") != F.col("s")))).alias("runs"))
    out = ends.join(runs, keys, "left").withColumn("runs", F.coalesce(F.col("runs"), F.lit(0)).cast("long"))
    trend = F.when(F.col("ma_last") > F.col("ma_first"), "rising").when(F.col("ma_last") < F.col("ma_first"), "falling").otherwise("stable")
    return out.select(*keys, F.col("n").cast("long").alias("n"), trend.alias("trend"), "runs",
                      (F.col("runs") < F.col("n") / 2.0).alias("has_trend"))


def seasonal_decompose(series: DataFrame, keys: list[str], period: int = 12) -> DataFrame:
    """Additive decomposition: centred moving-average trend, zero-centred phase means, residual."""
    half = period // 2
    if period % 2 == 0:
        weights = {off: 1.0 / period for off in range(-half + 1, half)}
        weights[-half] = weights[half] = 0.5 / period
    else:
        weights = {off: 1.0 / period for off in range(-half, half + 1)}
    lengths = series_lengths(series, keys)
    trended = sliding(series, keys, {"trend": lambda w: weighted_sum("y", w, weights)}, half, half).join(lengths, keys)
    ok = (F.col("t") > half) & (F.col("t") <= F.col("n") - half) & (F.col("n") >= 2 * period)
    trended = trended.withColumn("trend", F.when(ok, F.col("trend"))).withColumn("phase", ((F.col("t") - 1) % period).cast("int"))
    phase = trended.groupBy(*keys, "phase").agg(F.avg(F.col("y") - F.col("trend")).alias("pm"))
    # At most ``period`` rows per series: the window over them is small.
    phase = phase.withColumn("seasonal", F.col("pm") - F.avg("pm").over(Window.partitionBy(*keys)))
    out = trended.join(phase.select(*keys, "phase", "seasonal"), [*keys, "phase"], "left")
    return out.select(*keys, "t", "y", "trend", "seasonal", (F.col("y") - F.col("trend") - F.col("seasonal")).alias("resid"))


# Savitzky-Golay weights (window 5, quadratic), divided by 35: interior, first row, second row.
SAVGOL_INTERIOR = (-3, 12, 17, 12, -3)
SAVGOL_FIRST = (31, 9, -3, -5, 3)
SAVGOL_SECOND = (9, 13, 12, 6, -5)


def savgol_smooth(series: DataFrame, keys: list[str]) -> DataFrame:
    """Savitzky-Golay smoothing (window 5, order 2); the two rows at each end use the end polynomial."""
    lengths = series_lengths(series, keys)

    def fit(offsets_weights):
        return lambda w: weighted_sum("y", w, {o: c / 35.0 for o, c in offsets_weights})

    exprs = {
        "_mid": fit(zip(range(-2, 3), SAVGOL_INTERIOR)),
        "_r1": fit(zip(range(0, 5), SAVGOL_FIRST)),
        "_r2": fit(zip(range(-1, 4), SAVGOL_SECOND)),
        "_rn": fit(zip(range(-4, 1), reversed(SAVGOL_FIRST))),
        "_rn1": fit(zip(range(-3, 2), reversed(SAVGOL_SECOND))),
    }
    sm = sliding(series, keys, exprs, 4, 4).join(lengths, keys)
    t, n = F.col("t"), F.col("n")
    smooth = (F.when(n < 5, None).when(t == 1, F.col("_r1")).when(t == 2, F.col("_r2"))
              .when(t == n, F.col("_rn")).when(t == n - 1, F.col("_rn1")).otherwise(F.col("_mid")))
    return sm.select(*keys, "t", smooth.alias("smooth"))


def acf(series: DataFrame, keys: list[str], nlags: int = 20, z: float = 1.96) -> DataFrame:
    """r(k) for k = 0..min(nlags, n-1) with Bartlett's band z*sqrt((1 + 2 sum_{0<j<k} r_j^2)/n).

    A constant series has no correlation with itself beyond lag 0: its r is null there.
    """
    for key in keys:
        series = series.where(F.col(key).isNotNull())
    about = series.groupBy(*keys).agg(F.avg("y").alias("ybar"), F.max("t").alias("n"))
    # Null-safe like the join that numbers a series, so that Spark joins its rows where that one left them.
    known = series.join(about, [series[k].eqNullSafe(about[k]) for k in keys]).select(series["*"], "ybar", "n")
    c = F.col("y") - F.col("ybar")
    lagged = {f"_p{k}": (lambda w, k=k: c * (F.lead("y", k).over(w) - F.col("ybar"))) for k in range(1, nlags + 1)}
    varies = F.min("y") < F.max("y")  # the rounded variance of equal values need not be 0
    sums = sliding(known, keys, lagged, 0, nlags).groupBy(*keys).agg(
        F.first("n").alias("n"), varies.alias("varies"), F.sum(c * c).alias("s0"), *[F.sum(p).alias(p) for p in lagged])
    r = sums.select(*keys, "n", "varies", "s0", F.posexplode(F.array("s0", *lagged)).alias("lag", "s")).where(F.col("lag") <= F.col("n") - 1)
    r = r.withColumn("acf", F.when(F.col("lag") == 0, F.lit(1.0)).when(F.col("varies") & (F.col("s0") > 0), F.col("s") / F.col("s0")))
    # At most nlags + 1 rows per series: a small window.
    w = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.sum(F.when(F.col("lag") > 0, F.col("acf") * F.col("acf")).otherwise(F.lit(0.0))).over(w)
    band = F.when(F.col("lag") > 0, F.lit(z) * F.sqrt((1 + 2 * F.coalesce(sq, F.lit(0.0))) / F.col("n")))
    return r.select(*keys, F.col("lag").cast("int").alias("lag"), "acf", band.alias("band"), "n")


def durbin_levinson(r: np.ndarray, nlags: int) -> np.ndarray:
    """Partial autocorrelations 1..nlags from autocorrelations r[0..nlags]."""
    out = np.full(nlags, np.nan)
    if nlags < 1 or len(r) <= nlags or not np.all(np.isfinite(r[: nlags + 1])):
        return out
    phi = np.zeros(nlags + 1)
    prev = np.zeros(nlags + 1)
    for k in range(1, nlags + 1):
        num = r[k] - sum(prev[j] * r[k - j] for j in range(1, k))
        den = 1.0 - sum(prev[j] * r[j] for j in range(1, k))
        if den == 0:
            break
        phi_kk = num / den
        phi[k] = phi_kk
        for j in range(1, k):
            phi[j] = prev[j] - phi_kk * prev[k - j]
        out[k - 1] = phi_kk
        prev = phi.copy()
    return out


@pandas_udf(ArrayType(DoubleType()))
def _pacf_udf(acfs: pd.Series, nlags: pd.Series) -> pd.Series:
    res = []
    for arr, k in zip(acfs, nlags):
        vals = np.array([np.nan if v is None else v for v in arr], dtype=float)
        res.append([None if not np.isfinite(v) else float(v) for v in durbin_levinson(vals, int(k))])
    return pd.Series(res)


def pacf(series: DataFrame, keys: list[str], nlags: int = 20, z: float = 1.96) -> DataFrame:
    """Partial autocorrelation 1..min(nlags, n//2 - 1) by Durbin-Levinson on the ACF (divisor n)."""
    a = acf(series, keys, nlags)
    per = a.groupBy(*keys).agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("lag", "acf"))).alias("r"))
    k = F.least(F.lit(nlags), (F.col("n") / 2).cast("long") - 1)
    per = per.withColumn("k", k).where(F.col("k") >= 1).withColumn("p", _pacf_udf(F.transform("r", lambda s: s["acf"]), F.col("k")))
    out = per.select(*keys, "n", F.posexplode("p").alias("i", "pacf"))
    return out.select(*keys, (F.col("i") + 1).cast("int").alias("lag"), "pacf", (F.lit(z) / F.sqrt(F.col("n"))).alias("band"))


def lag_correlation(series: DataFrame, keys: list[str], lag: int = 1) -> DataFrame:
    """Pearson r of (y(t), y(t+lag)) pairs, each side centred by its own mean; NULL below 3 pairs."""
    pairs = sliding(series, keys, {"y_next": lambda w: F.lead("y", lag).over(w)}, 0, lag).where(F.col("y_next").isNotNull())
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"), F.covar_samp("y", "y_next").alias("c"),
        F.var_samp("y").alias("vx"), F.var_samp("y_next").alias("vy"),
    )
    r = F.when((F.col("pairs") >= 3) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("c") / F.sqrt(F.col("vx") * F.col("vy")))
    return agg.select(*keys, F.col("pairs").cast("long").alias("pairs"), r.alias("r"))


def drift_forecast(series: DataFrame, keys: list[str], steps: int = 30, z: float = 1.96) -> DataFrame:
    """Random walk with drift: y(n) + tau*drift +- z*sigma*sqrt(tau), drift and sigma from the differences.

    ``series`` may also be given as the blocks of ``series_blocks``, which need no window.
    """
    if "start" in series.columns:
        moves = difference_blocks(series).select(*keys, F.explode("y").alias("dy"))
        last = series.groupBy(*keys).agg(F.max_by(F.element_at("y", -1), "start").alias("last"), F.first("n").alias("n"))
    else:
        moves = difference(series, keys)
        last = series.groupBy(*keys).agg(F.max_by("y", "t").alias("last"), F.count(F.lit(1)).alias("n"))
    diffs = moves.groupBy(*keys).agg(F.avg("dy").alias("drift"), F.stddev_samp("dy").alias("sigma"))
    base = last.join(diffs, keys).where(F.col("n") >= 3)
    tau = F.explode(F.sequence(F.lit(1), F.lit(steps)))
    out = base.select(*keys, "last", "drift", "sigma", tau.alias("tau"))
    mean = F.col("last") + F.col("tau") * F.col("drift")
    half = F.lit(z) * F.col("sigma") * F.sqrt(F.col("tau").cast("double"))
    return out.select(*keys, F.col("tau").cast("int").alias("tau"), mean.alias("mean"), (mean - half).alias("lower"), (mean + half).alias("upper"))


def episodes(series: DataFrame, keys: list[str], within: Column, value: str = "y", time: str = "measured_at") -> DataFrame:
    """Unbroken spells of points that meet ``within``: (keys..., episode, started_at, ended_at, points, peak, ongoing).

    ``series`` numbers its points from ``t`` = 1, and only a point that fails the condition ends a spell.
    Spells are numbered in order; the last one is ongoing if it holds the last point.  Points of a spell
    are those whose number grows as fast as their place among all that meet the condition, so no
    series is walked by a single task.
    """
    length = series.groupBy(*keys).agg(F.max("t").alias("n"))
    met = global_index(series.where(within), [*keys, "t"], "_place")
    spells = met.groupBy(*keys, (F.col("t") - F.col("_place")).alias("_spell")).agg(
        F.min(time).alias("started_at"), F.max(time).alias("ended_at"), F.count(F.lit(1)).alias("points"), F.max(value).alias("peak"), F.max("t").alias("_end")
    )
    numbered = rank_within(spells, keys, ["_end"], "_rank").join(length, keys)
    return numbered.select(*keys, (F.col("_rank") + 1).alias("episode"), "started_at", "ended_at", "points", "peak", (F.col("_end") == F.col("n")).alias("ongoing"))


def forecast_errors(actual: DataFrame, forecast: DataFrame, keys: list[str], step: str, prefix: str) -> DataFrame:
    """How far forecasts were off: mean absolute and squared error, and the share of values within their interval.

    ``actual`` has (keys..., ``step``, y) and ``forecast`` (keys..., ``step``, mean, lower, upper).
    """
    off = F.col("mean") - F.col("y")
    inside = F.col("y").between(F.col("lower"), F.col("upper")).cast("double")
    measures = {"mae": F.avg(F.abs(off)), "mse": F.avg(off * off), "coverage": F.avg(inside)}
    return actual.join(forecast, [*keys, step]).groupBy(*keys).agg(*[m.alias(f"{prefix}_{name}") for name, m in measures.items()])


def monthly_counts(events: DataFrame, entities: DataFrame, key: str, date: str) -> DataFrame:
    """Events of each entity in each month, 0 where there were none: (key, month, t, y).

    Every row of ``entities`` gets all months from the first to the last one that has any
    event, numbered from ``t`` = 1.  Without events there are no rows.
    """
    counts = events.groupBy(key, F.trunc(date, "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    months = F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))
    calendar = counts.where("month is not null").agg(months.alias("months")).select(F.posexplode("months").alias("t", "month"))
    grid = entities.select(key).crossJoin(calendar)  # as large as the result
    return grid.join(counts, [key, "month"], "left").select(key, "month", (F.col("t") + 1).cast("long").alias("t"), F.coalesce("n", F.lit(0)).cast("double").alias("y"))
