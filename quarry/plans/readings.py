"""Bedside monitor readings: clean load, per-series analyses and forecasts.

A series is one (device_id, metric).  Replayed copies of a reading (same
reading_id) count once; readings without a usable value are left out.  Rows
arrive out of measurement order, so every series is numbered t = 1..n by
(measured_at, reading_id) with a distributed rank before any window work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import arima
from quarry.operators import timeseries as ts
from quarry.operators.stationarity import adf, difference_blocks, difference_order, hold_out, series_blocks
from quarry.operators.windows import difference, moving_average, series_index
from quarry.session import checkpoint_dir
from quarry.sources.stored import reset_table, replace_table, store
from quarry.sources.tables import read_table

KEYS = ["device_id", "metric"]
CLEAN_TABLE = "readings_clean"
QUARANTINE_TABLE = "readings_quarantine"
# Values above these are high; the same limits add risk points to a screening.
ALERT_LIMITS = {"glucose": 6.5, "systolic": 135.0}


def readings_once(spark: SparkSession, root: str) -> DataFrame:
    """Readings with replayed copies removed (one row per reading_id)."""
    return read_table(spark, root, "readings").dropDuplicates(["reading_id"])


def series_from(readings: DataFrame) -> DataFrame:
    """Ordered series (device_id, metric, t, reading_id, measured_at, y) from deduplicated readings."""
    usable = readings.where(F.col("value").isNotNull() & ~F.isnan("value"))
    numbered = series_index(usable.select(*KEYS, "reading_id", "measured_at", F.col("value").alias("y")), KEYS, ["measured_at", "reading_id"])
    return numbered.select(*KEYS, "t", "reading_id", "measured_at", "y")


def readings_series(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings turned into series numbered t = 1..n per device and metric."""
    return series_from(readings_once(spark, root))


def _series(spark: SparkSession, root: str) -> DataFrame:
    return readings_series(spark, root).select(*KEYS, "t", "y")


def readings_clean_load(spark: SparkSession, root: str) -> DataFrame:
    """Write usable readings once each, partitioned by measurement day; quarantine unusable ones.

    A value that is NULL, NaN or infinite is unusable.  Tables are reset first,
    so a rerun gives the same tables.
    """
    raw = read_table(spark, root, "readings")
    once = raw.dropDuplicates(["reading_id"])
    v = F.col("value")
    reason = F.when(v.isNull(), "null value").when(F.isnan(v), "NaN value").when(F.abs(v) == float("inf"), "infinite value")
    flagged = once.withColumn("reason", reason)
    clean = flagged.where(F.col("reason").isNull()).drop("reason").withColumn("day", F.to_date("measured_at"))
    reset_table(spark, CLEAN_TABLE, clean.schema, ["day"])
    # Range partitions on (day, reading_id): each task writes few days, and a hot day spreads over tasks.
    replace_table(clean.repartitionByRange("day", "reading_id"), CLEAN_TABLE)
    store(flagged.where(F.col("reason").isNotNull()), QUARANTINE_TABLE)
    rows_read = raw.count()
    distinct = once.count()
    quarantined = spark.table(QUARANTINE_TABLE).count()
    written = spark.table(CLEAN_TABLE).count()
    return spark.createDataFrame([(rows_read, rows_read - distinct, quarantined, written)],
                                 "rows_read bigint, copies bigint, quarantined bigint, written bigint")


def readings_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Trailing five-point moving average and residual of every series."""
    ma = moving_average(_series(spark, root), KEYS, "y", 5)
    return ma.select(*KEYS, "t", "y", "ma", (F.col("y") - F.col("ma")).alias("residual"))


def readings_difference(spark: SparkSession, root: str) -> DataFrame:
    """First differences of every series (rows t >= 2)."""
    return difference(_series(spark, root), KEYS).select(*KEYS, "t", "dy")


def trend_and_runs(spark: SparkSession, root: str) -> DataFrame:
    """Trend direction and up/down runs per series."""
    return ts.trend_and_runs(_series(spark, root), KEYS)


def seasonal_decompose(spark: SparkSession, root: str, period: int = 12) -> DataFrame:
    """Additive decomposition of every series with period 12."""
    return ts.seasonal_decompose(_series(spark, root), KEYS, period)


def savgol_smooth(spark: SparkSession, root: str) -> DataFrame:
    """Savitzky-Golay smoothing (window 5, quadratic) of every series."""
    return ts.savgol_smooth(_series(spark, root), KEYS)


def series_acf(spark: SparkSession, root: str) -> DataFrame:
    """Autocorrelation up to lag 20 with Bartlett band, per series."""
    return ts.acf(_series(spark, root), KEYS, 20).drop("n")


def series_pacf(spark: SparkSession, root: str) -> DataFrame:
    """Partial autocorrelation up to lag 20 (Yule-Walker, Durbin-Levinson), per series."""
    return ts.pacf(_series(spark, root), KEYS, 20)


def lag1_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each value with the next, per series."""
    return ts.lag_correlation(_series(spark, root), KEYS, 1)


def drift_forecast(spark: SparkSession, root: str, steps: int = 30) -> DataFrame:
    """Random-walk-with-drift forecast for 30 steps per series."""
    return ts.drift_forecast(_series(spark, root), KEYS, steps)


def approx_reading_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per series (rank error at most n / accuracy).

    Quantile sketches merge map-side, so a hot series costs one sketch, not one task of rows.
    """
    usable = readings_once(spark, root).where(F.col("value").isNotNull() & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return usable.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        *KEYS, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def reading_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken spell of high glucose or high systolic pressure on a monitor."""
    watched = readings_once(spark, root).where(F.col("metric").isin(*ALERT_LIMITS))
    limit = F.coalesce(*[F.when(F.col("metric") == m, F.lit(v)) for m, v in ALERT_LIMITS.items()])
    return ts.episodes(series_from(watched), KEYS, F.col("y") > limit)


# ------------------------------------------------------------ per-series models


def _blocks(series: DataFrame) -> DataFrame:
    """The series as blocks, written once, as every step of a model reads them."""
    checkpoint_dir(series.sparkSession)
    return series_blocks(series, KEYS).checkpoint()


def _modelled_blocks(blocks: DataFrame, order: DataFrame) -> DataFrame:
    """Blocks of what a model is fitted to: the series where d = 0, else its differences."""
    known = blocks.join(order.select(*KEYS, "d"), KEYS)
    return known.where("d = 0").unionByName(difference_blocks(known.where("d = 1"))).checkpoint()


def _fitted(blocks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Blocks of the series, blocks that the models are fitted to, and the models."""
    modelled = _modelled_blocks(blocks, difference_order(blocks, KEYS).checkpoint())
    return blocks, modelled, arima.arima_fit(modelled, KEYS).checkpoint()


def _forecasts(blocks: DataFrame, modelled: DataFrame, models: DataFrame) -> DataFrame:
    last = blocks.groupBy(*KEYS).agg(F.max_by(F.element_at("y", -1), "start").alias("last"))
    return arima.arima_forecast(modelled, models, last, KEYS)


MODEL_COLUMNS = [*KEYS, "d", "const", "ar1", "ma1", "ar1_se", "ma1_se", "sigma2", "aic", "status"]


def adf_test(spark: SparkSession, root: str) -> DataFrame:
    """Augmented Dickey-Fuller test of every series."""
    return adf(_blocks(_series(spark, root)), KEYS).withColumn("stationary", F.col("p") <= 0.05)


def make_stationary(spark: SparkSession, root: str) -> DataFrame:
    """d = 0 when the ADF test says stationary, else 1; rows of the series (d = 0) or its differences."""
    blocks = _blocks(_series(spark, root))
    order = difference_order(blocks, KEYS).select(*KEYS, "d", "retest_p").checkpoint()
    known = blocks.join(order, KEYS)
    levels = known.where("d = 0").select(*KEYS, "start", "d", "retest_p", F.posexplode("y").alias("i", "z"))
    levels = levels.select(*KEYS, (F.col("start") + F.col("i") + 1).alias("t"), "d", "z", "retest_p")
    steps = difference(known.where("d = 1"), KEYS)
    return levels.union(steps.select(*KEYS, "t", "d", F.col("dy").alias("z"), "retest_p"))


def arima_fit(spark: SparkSession, root: str) -> DataFrame:
    """ARIMA(1, d, 1) per series by exact likelihood, with a (0, d, 0) fallback."""
    return _fitted(_blocks(_series(spark, root)))[2].select(*MODEL_COLUMNS)


def arima_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """One-step residual mean square and residual autocorrelation per fitted model."""
    _, modelled, models = _fitted(_blocks(_series(spark, root)))
    return arima.arima_diagnostics(modelled, models, KEYS)


def arima_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Ten-step forecast with a 95% interval per fitted model, on the original scale."""
    return _forecasts(*_fitted(_blocks(_series(spark, root))))


def series_forecast_backtest(spark: SparkSession, root: str, held_out: int = 10) -> DataFrame:
    """How well both kinds of forecast would have met the last points of each series, and which did better.

    Order and model are chosen from the points before them alone.  Series need 12 of those and finite values.
    """
    blocks = _blocks(_series(spark, root)).where(F.col("n") >= 12 + held_out)
    endless = blocks.where(F.exists("y", lambda v: F.abs(v) == float("inf"))).select(*KEYS)
    train, actual = hold_out(blocks.join(endless, KEYS, "left_anti").checkpoint(), KEYS, held_out)
    length = train.where("start = 0").select(*KEYS, F.col("n").alias("train_n"))
    drift = ts.drift_forecast(train, KEYS, held_out).withColumnRenamed("tau", "h")
    fitted = _forecasts(*_fitted(train))
    errors = ts.forecast_errors(actual, drift, KEYS, "h", "drift").join(ts.forecast_errors(actual, fitted, KEYS, "h", "arima"), KEYS, "left")
    best = F.when(F.col("arima_mse") < F.col("drift_mse"), "arima").otherwise("drift").alias("best")
    return length.join(errors, KEYS).select(*KEYS, "train_n", *[f"{way}_{m}" for way in ("drift", "arima") for m in ("mae", "mse", "coverage")], best)


JOB_TABLES = {
    "series": "readings_series_table",
    "tests": "readings_adf",
    "models": "readings_arima_models",
    "diagnostics": "readings_arima_diagnostics",
    "forecasts": "readings_arima_forecasts",
}


def series_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """End to end: clean load, series, ADF and d, ARIMA fit, diagnostics and forecasts, each stored.

    Each step reads what the one before it stored.  Returns one row per written table with its row count.
    """
    readings_clean_load(spark, root)
    series = store(series_from(spark.table(CLEAN_TABLE).drop("day")), JOB_TABLES["series"])
    blocks = _blocks(series)
    tests = store(difference_order(blocks, KEYS), JOB_TABLES["tests"])
    modelled = _modelled_blocks(blocks, tests)
    models = arima.arima_fit(modelled, KEYS).checkpoint()
    store(models.select(*MODEL_COLUMNS), JOB_TABLES["models"])
    store(arima.arima_diagnostics(modelled, models, KEYS), JOB_TABLES["diagnostics"])
    store(_forecasts(blocks, modelled, models), JOB_TABLES["forecasts"])
    rows = [(CLEAN_TABLE, spark.table(CLEAN_TABLE).count())] + [(t, spark.table(t).count()) for t in JOB_TABLES.values()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# The reports as DuckDB SQL (tables as views under their names), used to check them.

READINGS_SERIES_SQL = """
WITH o AS (SELECT DISTINCT ON (reading_id) * FROM readings),
u AS (SELECT * FROM o WHERE value IS NOT NULL AND NOT isnan(value))
SELECT device_id, metric,
       CAST(row_number() OVER (PARTITION BY device_id, metric ORDER BY measured_at, reading_id) AS BIGINT) AS t,
       reading_id, measured_at, value AS y
FROM u
"""

DRIFT_FORECAST_SQL = """
WITH o AS (SELECT DISTINCT ON (reading_id) * FROM readings),
s AS (SELECT device_id, metric, measured_at, reading_id, value AS y FROM o WHERE value IS NOT NULL AND NOT isnan(value)),
d AS (SELECT device_id, metric, y, row_number() OVER w AS t, y - lag(y) OVER w AS dy FROM s
      WINDOW w AS (PARTITION BY device_id, metric ORDER BY measured_at, reading_id)),
g AS (SELECT device_id, metric, count(*) AS n, avg(dy) AS drift, stddev_samp(dy) AS sigma, arg_max(y, t) AS yn
      FROM d GROUP BY device_id, metric HAVING count(*) >= 3)
SELECT device_id, metric, CAST(r.tau AS INTEGER) AS tau, yn + r.tau * drift AS mean,
       yn + r.tau * drift - 1.96 * sigma * sqrt(r.tau) AS lower, yn + r.tau * drift + 1.96 * sigma * sqrt(r.tau) AS upper
FROM g CROSS JOIN range(1, 31) AS r(tau)
"""

_SERIES_CTE = """
WITH o AS (SELECT DISTINCT ON (reading_id) * FROM readings),
s AS (SELECT device_id, metric, value AS y,
             row_number() OVER (PARTITION BY device_id, metric ORDER BY measured_at, reading_id) AS t
      FROM o WHERE value IS NOT NULL AND NOT isnan(value))"""

READINGS_MOVING_AVERAGE_SQL = _SERIES_CTE + """
SELECT device_id, metric, CAST(t AS BIGINT) AS t, y, avg(y) OVER w AS ma, y - avg(y) OVER w AS residual
FROM s WINDOW w AS (PARTITION BY device_id, metric ORDER BY t ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

READINGS_DIFFERENCE_SQL = _SERIES_CTE + """
SELECT device_id, metric, t, dy FROM (
  SELECT device_id, metric, CAST(t AS BIGINT) AS t, y - lag(y) OVER (PARTITION BY device_id, metric ORDER BY t) AS dy FROM s)
WHERE t >= 2
"""

TREND_AND_RUNS_SQL = _SERIES_CTE + """,
m AS (SELECT device_id, metric, t, count(*) OVER (PARTITION BY device_id, metric) AS n,
             avg(y) OVER (PARTITION BY device_id, metric ORDER BY t ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma FROM s),
e AS (SELECT device_id, metric, max(n) AS n, max(ma) FILTER (WHERE t = 1) AS ma_first, max(ma) FILTER (WHERE t = n) AS ma_last
      FROM m GROUP BY device_id, metric),
d AS (SELECT device_id, metric, t, sign(y - lag(y) OVER (PARTITION BY device_id, metric ORDER BY t)) AS sg FROM s),
z AS (SELECT device_id, metric, sg, lag(sg) OVER (PARTITION BY device_id, metric ORDER BY t) AS prev FROM d WHERE sg <> 0),
r AS (SELECT device_id, metric, 1 + count(*) FILTER (WHERE prev IS NOT NULL AND prev <> sg) AS runs FROM z GROUP BY device_id, metric)
SELECT e.device_id, e.metric, CAST(e.n AS BIGINT) AS n,
       CASE WHEN ma_last > ma_first THEN 'rising' WHEN ma_last < ma_first THEN 'falling' ELSE 'stable' END AS trend,
       CAST(coalesce(r.runs, 0) AS BIGINT) AS runs, coalesce(r.runs, 0) < e.n / 2.0 AS has_trend
FROM e LEFT JOIN r ON r.device_id = e.device_id AND r.metric = e.metric
"""

LAG1_CORRELATION_SQL = _SERIES_CTE + """,
p AS (SELECT device_id, metric, y AS a, lead(y) OVER (PARTITION BY device_id, metric ORDER BY t) AS b FROM s)
SELECT device_id, metric, CAST(count(b) AS BIGINT) AS pairs,
       CASE WHEN count(b) >= 3 AND var_pop(a) FILTER (WHERE b IS NOT NULL) > 0 AND var_pop(b) > 0 THEN corr(a, b) END AS r
FROM p GROUP BY device_id, metric
"""

SERIES_ACF_SQL = _SERIES_CTE + """,
st AS (SELECT device_id, metric, avg(y) AS ybar, count(*) AS n FROM s GROUP BY device_id, metric),
c AS (SELECT s.device_id, s.metric, s.t, s.y - st.ybar AS c, st.n FROM s JOIN st ON s.device_id = st.device_id AND s.metric = st.metric),
den AS (SELECT device_id, metric, sum(c * c) AS d, max(n) AS n FROM c GROUP BY device_id, metric),
num AS (SELECT a.device_id, a.metric, l.k, sum(a.c * b.c) AS v
        FROM c a JOIN range(0, 21) AS l(k) ON l.k <= a.n - 1
        JOIN c b ON b.device_id = a.device_id AND b.metric = a.metric AND b.t = a.t + l.k
        GROUP BY a.device_id, a.metric, l.k),
r AS (SELECT num.device_id, num.metric, num.k, den.n,
             CASE WHEN num.k = 0 THEN 1.0 WHEN den.d > 0 THEN num.v / den.d END AS acf
      FROM num JOIN den ON num.device_id = den.device_id AND num.metric = den.metric)
SELECT device_id, metric, CAST(k AS INTEGER) AS lag, acf,
       CASE WHEN k > 0 THEN 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN k > 0 THEN acf * acf ELSE 0 END) OVER (
         PARTITION BY device_id, metric ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM r
"""

SAVGOL_SMOOTH_SQL = _SERIES_CTE + """,
w AS (SELECT device_id, metric, t, y, count(*) OVER (PARTITION BY device_id, metric) AS n,
             lag(y, 4) OVER o AS m4, lag(y, 3) OVER o AS m3, lag(y, 2) OVER o AS m2, lag(y, 1) OVER o AS m1,
             lead(y, 1) OVER o AS p1, lead(y, 2) OVER o AS p2, lead(y, 3) OVER o AS p3, lead(y, 4) OVER o AS p4
      FROM s WINDOW o AS (PARTITION BY device_id, metric ORDER BY t))
SELECT device_id, metric, CAST(t AS BIGINT) AS t, CASE
  WHEN n < 5 THEN NULL
  WHEN t = 1 THEN (31 * y + 9 * p1 - 3 * p2 - 5 * p3 + 3 * p4) / 35
  WHEN t = 2 THEN (9 * m1 + 13 * y + 12 * p1 + 6 * p2 - 5 * p3) / 35
  WHEN t = n THEN (31 * y + 9 * m1 - 3 * m2 - 5 * m3 + 3 * m4) / 35
  WHEN t = n - 1 THEN (9 * p1 + 13 * y + 12 * m1 + 6 * m2 - 5 * m3) / 35
  ELSE (-3 * m2 + 12 * m1 + 17 * y + 12 * p1 - 3 * p2) / 35 END AS smooth
FROM w
"""

SEASONAL_DECOMPOSE_SQL = _SERIES_CTE + """,
w AS (SELECT device_id, metric, t, y, count(*) OVER (PARTITION BY device_id, metric) AS n,
             -- Terms added in the order the report adds them, so the doubles agree.
             CAST(0 AS DOUBLE)
             + (CAST(1 AS DOUBLE) / 12) * lag(y, 5) OVER o
             + (CAST(1 AS DOUBLE) / 12) * lag(y, 4) OVER o
             + (CAST(1 AS DOUBLE) / 12) * lag(y, 3) OVER o
             + (CAST(1 AS DOUBLE) / 12) * lag(y, 2) OVER o
             + (CAST(1 AS DOUBLE) / 12) * lag(y, 1) OVER o
             + (CAST(1 AS DOUBLE) / 12) * y
             + (CAST(1 AS DOUBLE) / 12) * lead(y, 1) OVER o
             + (CAST(1 AS DOUBLE) / 12) * lead(y, 2) OVER o
             + (CAST(1 AS DOUBLE) / 12) * lead(y, 3) OVER o
             + (CAST(1 AS DOUBLE) / 12) * lead(y, 4) OVER o
             + (CAST(1 AS DOUBLE) / 12) * lead(y, 5) OVER o
             + (CAST(0.5 AS DOUBLE) / 12) * lag(y, 6) OVER o
             + (CAST(0.5 AS DOUBLE) / 12) * lead(y, 6) OVER o AS centred
      FROM s WINDOW o AS (PARTITION BY device_id, metric ORDER BY t)),
tr AS (SELECT device_id, metric, t, y, (t - 1) % 12 AS phase,
              CASE WHEN n >= 24 AND t > 6 AND t <= n - 6 THEN centred END AS trend FROM w),
ph AS (SELECT device_id, metric, phase, avg(y - trend) AS pm FROM tr GROUP BY device_id, metric, phase),
se AS (SELECT device_id, metric, phase, pm - avg(pm) OVER (PARTITION BY device_id, metric) AS seasonal FROM ph)
SELECT tr.device_id, tr.metric, CAST(tr.t AS BIGINT) AS t, tr.y, tr.trend, se.seasonal, tr.y - tr.trend - se.seasonal AS resid
FROM tr LEFT JOIN se ON se.device_id = tr.device_id AND se.metric = tr.metric AND se.phase = tr.phase
"""

READING_ALERT_EPISODES_SQL = _SERIES_CTE.replace("value AS y,", "value AS y, measured_at,") + """,
h AS (SELECT *, max(t) OVER (PARTITION BY device_id, metric) AS n, y > CASE metric WHEN 'glucose' THEN 6.5 ELSE 135 END AS high
      FROM s WHERE metric IN ('glucose', 'systolic')),
g AS (SELECT *, count(*) FILTER (WHERE NOT high) OVER (PARTITION BY device_id, metric ORDER BY t) AS spell FROM h)
SELECT device_id, metric, row_number() OVER (PARTITION BY device_id, metric ORDER BY spell) AS episode, min(measured_at) AS started_at,
       max(measured_at) AS ended_at, count(*) AS points, max(y) AS peak, max(t) = max(n) AS ongoing
FROM g WHERE high GROUP BY device_id, metric, spell
"""
