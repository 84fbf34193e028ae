"""Descriptive statistics and tests over the screening cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.fuzzy import trapezoid, triangle
from quarry.operators import stats
from quarry.operators.relational import best_row
from quarry.operators.windows import lag_pairs, series_index
from quarry.plans.cohort import BODY, HEALTHY, LABEL, MEASUREMENTS, risk_points, screenings
from quarry.session import shared_path
from quarry.sources.files import write_csv

SUMMARY_EXPORT_DIR = "exports/screening_summary"


def screening_summary_export(spark: SparkSession, root: str) -> DataFrame:
    """Describe age and the measurements, and write the summary as a ';'-separated file.

    The file goes to ``exports/screening_summary`` under the session's
    warehouse folder, one header line and one line per column.
    """
    summary = stats.describe(screenings(spark, root, BODY), BODY).select(
        "column", F.col("count").cast("long").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )
    pinned = summary.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else summary.cache()
    write_csv(pinned.orderBy("column"), shared_path(spark, SUMMARY_EXPORT_DIR), sep=";", single_file=True)
    return pinned


def moments_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample and population std, min and max per label and measurement."""
    return stats.moments(screenings(spark, root, [LABEL, *MEASUREMENTS]), MEASUREMENTS, [LABEL]).select(
        LABEL, "measurement", F.col("n").cast("long").alias("n"), "mean", "std_sample", "std_pop", "min", "max"
    )


def glucose_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of blood glucose per label."""
    return stats.box_stats(screenings(spark, root, [LABEL, "blood_glucose"]), "blood_glucose", [LABEL])


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every pair of cohort measurements on pairwise-complete rows."""
    return stats.correlation_matrix(screenings(spark, root, BODY), BODY)


def covariance_matrix_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Sample covariance of the measurements per label over complete rows."""
    return stats.covariance_matrix(screenings(spark, root, [LABEL, *MEASUREMENTS]), MEASUREMENTS, [LABEL])


def glucose_bmi_linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of glucose on BMI per label."""
    fit = stats.linear_fit(screenings(spark, root, [LABEL, "bmi", "blood_glucose"]), "bmi", "blood_glucose", [LABEL])
    return fit.select(LABEL, F.col("n").cast("long").alias("n"), "slope", "intercept")


def shapiro_wilk_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Shapiro-Wilk test of each measurement per label."""
    out = stats.shapiro_wilk(screenings(spark, root, [LABEL, *MEASUREMENTS]), MEASUREMENTS, [LABEL])
    return out.select(LABEL, "measurement", F.col("n").cast("long").alias("n"), "w", "p", "normal")


def ks_glucose_normal(spark: SparkSession, root: str, mean: float = 5.5, sd: float = 1.5) -> DataFrame:
    """Kolmogorov-Smirnov test of glucose against N(mean, sd) per label."""
    return stats.ks_normal(screenings(spark, root, [LABEL, "blood_glucose"]), "blood_glucose", mean, sd, [LABEL])


def anova_glucose_by_label(spark: SparkSession, root: str) -> DataFrame:
    """One-way analysis of variance of glucose across labels."""
    return stats.anova(screenings(spark, root, [LABEL, "blood_glucose"]), "blood_glucose", LABEL)


def correlation_study(spark: SparkSession, root: str) -> DataFrame:
    """Per label: Pearson and Spearman correlation of BMI and glucose with tests and verdicts.

    Normality (Shapiro-Wilk at 0.05 on both columns, over the study rows)
    picks the recommended method; verbal labels grade strength and agreement.
    """
    rows = screenings(spark, root, ["screening_id", LABEL, "bmi", "blood_glucose"]).where(
        F.col("bmi").isNotNull() & F.col("blood_glucose").isNotNull()
    )
    p = stats.pearson(rows, "bmi", "blood_glucose", [LABEL]).select(LABEL, "n", F.col("r").alias("pearson"), F.col("p").alias("p_pearson"))
    s = stats.spearman(rows, "bmi", "blood_glucose", [LABEL], "screening_id").select(
        LABEL, F.col("r").alias("spearman"), F.col("p").alias("p_spearman")
    )
    sw = stats.shapiro_wilk(rows, ["bmi", "blood_glucose"], [LABEL])
    normal = sw.groupBy(LABEL).agg(F.bool_and(F.coalesce(F.col("normal"), F.lit(False))).alias("normal_both"))
    out = p.join(s, LABEL, "left").join(normal, LABEL, "left")
    lo, hi = stats.pearson_interval(F.col("pearson"), F.col("n"))
    r = F.col("pearson")
    return out.select(
        LABEL,
        F.col("n").cast("long").alias("n"),
        "pearson", "p_pearson",
        F.when(r.isNotNull(), lo).alias("ci_low"), F.when(r.isNotNull(), hi).alias("ci_high"),
        "spearman", "p_spearman",
        F.coalesce(F.col("normal_both"), F.lit(False)).alias("normal_both"),
        F.when(r.isNotNull(), stats.strength_label(r)).alias("strength"),
        F.when(r.isNotNull(), F.when(r > 0, "positive").otherwise("negative")).alias("direction"),
        F.when(F.col("p_pearson").isNotNull(), F.col("p_pearson") < 0.05).alias("significant"),
        F.when(F.coalesce(F.col("normal_both"), F.lit(False)), "pearson").otherwise("spearman").alias("method"),
        F.when(r.isNotNull() & F.col("spearman").isNotNull(), stats.agreement_label(F.abs(r - F.col("spearman")))).alias("agreement"),
    )


def disease_marker_strength(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each measurement marks each disease: its correlation with having it, over all screenings."""
    marked = stats.group_markers(screenings(spark, root, [LABEL, *BODY]), BODY, LABEL)
    r2 = F.col("r") ** 2
    return marked.where(F.col(LABEL) != HEALTHY).select(
        F.col(LABEL).alias("disease"), "measurement", "n", "r", r2.alias("r_squared"),
        F.when(r2.isNotNull(), stats.practical_value_label(r2)).alias("practical_value"),
    )


def screening_averages_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Mean measurements per sex value (NULL its own group)."""
    return screenings(spark, root, ["sex", *MEASUREMENTS]).groupBy("sex").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("bmi").cast("double")).alias("avg_bmi"),
        F.avg(F.col("blood_glucose").cast("double")).alias("avg_glucose"),
        F.avg(F.col("systolic_bp").cast("double")).alias("avg_systolic"),
        F.avg(F.col("cholesterol").cast("double")).alias("avg_cholesterol"),
    )


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per label and their share of all screenings."""
    counts = screenings(spark, root, [LABEL]).groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    # One row per label: the window over all of them is tiny.
    return counts.select(LABEL, "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))


def risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based cardiovascular risk points (0..11) per screening."""
    return screenings(spark, root).select("screening_id", risk_points().alias("score"))


def latest_screening_per_patient(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's most recent screening (ties to the greater screening_id) with its label and risk points.

    The newest row per patient is kept by a map-side merged minimum, so a
    patient with very many screenings costs no more than any other.
    """
    rows = screenings(spark, root).select(
        "patient_id", "screening_id", "screened_on", LABEL, risk_points().alias("score"),
        (-F.unix_date("screened_on")).alias("_age_days"), (-F.col("screening_id")).alias("_tie"))
    latest = best_row(rows, "_age_days", "_tie", ["patient_id"])
    return latest.select("patient_id", "screening_id", "screened_on", LABEL, "score")


def screening_best_per_patient(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's screening with the fewest risk points (ties to the smallest screening_id)."""
    rows = screenings(spark, root).select("patient_id", "screening_id", risk_points().alias("score"), "screened_on", LABEL)
    return best_row(rows, "score", "screening_id", ["patient_id"]).select(rows.columns)


def cohort_describe_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of each measurement per label."""
    return stats.describe(screenings(spark, root, [LABEL, *BODY]), BODY, [LABEL]).withColumnRenamed("column", "measurement")


def screening_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How patients move between labels from one screening to the next.

    Per pair of labels: steps, their share of all steps from the first label, mean
    days between the two screenings, and the mean distance of their measurements
    over steps where none is missing.
    """
    rows = screenings(spark, root, ["patient_id", "screening_id", "screened_on", LABEL, *MEASUREMENTS])
    stop = F.struct(LABEL, "screened_on", *[F.col(c).cast("double").alias(c) for c in MEASUREMENTS])
    numbered = series_index(rows.withColumn("stop", stop), ["patient_id"], ["screened_on", "screening_id"])
    steps = lag_pairs(numbered, ["patient_id"], "stop").where(F.col("y_next").isNotNull())
    distance = F.sqrt(sum(((F.col(f"y_next.{c}") - F.col(f"stop.{c}")) ** 2 for c in MEASUREMENTS), F.lit(0.0)))
    moves = steps.groupBy(F.col(LABEL).alias("from_label"), F.col(f"y_next.{LABEL}").alias("to_label")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg(F.datediff("y_next.screened_on", "screened_on")).alias("mean_days"),
        F.avg(distance).alias("mean_distance"),
    )
    share = F.col("steps") / F.sum("steps").over(Window.partitionBy("from_label"))  # one row per pair of labels
    return moves.select("from_label", "to_label", "steps", share.alias("share"), "mean_days", "mean_distance")


def mahalanobis_from_healthy(spark: SparkSession, root: str) -> DataFrame:
    """Mahalanobis distance of each complete screening from the healthy group's mean."""
    rows = screenings(spark, root, ["screening_id", LABEL, *MEASUREMENTS])
    return stats.mahalanobis(rows, MEASUREMENTS, F.col(LABEL) == HEALTHY, ["screening_id", LABEL])


# Membership terms of glucose (mmol/l) and BMI: low, normal, high.
GLUCOSE_TERMS = {"low": (0, 0, 3.5, 4.5), "normal": (3.9, 5.5, 7), "high": (6.5, 7.5, 999, 999)}
BMI_TERMS = {"low": (0, 0, 17, 18.5), "normal": (18, 22, 26), "high": (25, 30, 99.99, 99.99)}


def _term(x, params):
    return triangle(x, *params) if len(params) == 3 else trapezoid(x, *params)


def fuzzy_risk_membership(spark: SparkSession, root: str) -> DataFrame:
    """Membership of each screening's glucose and BMI in low, normal and high terms."""
    rows = screenings(spark, root, ["screening_id", "blood_glucose", "bmi"])
    g, b = F.col("blood_glucose").cast("double"), F.col("bmi").cast("double")
    return rows.select(
        "screening_id",
        *[_term(g, p).alias(f"glucose_{n}") for n, p in GLUCOSE_TERMS.items()],
        *[_term(b, p).alias(f"bmi_{n}") for n, p in BMI_TERMS.items()],
    )


SCREENING_AVERAGES_BY_SEX_SQL = """
SELECT sex, CAST(count(*) AS BIGINT) AS rows, avg(CAST(bmi AS DOUBLE)) AS avg_bmi, avg(CAST(blood_glucose AS DOUBLE)) AS avg_glucose,
       avg(CAST(systolic_bp AS DOUBLE)) AS avg_systolic, avg(CAST(cholesterol AS DOUBLE)) AS avg_cholesterol
FROM screenings GROUP BY sex
"""

LABEL_DISTRIBUTION_SQL = """
SELECT target_disease, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share FROM screenings GROUP BY 1
"""

RISK_SCORE_SQL = """
SELECT screening_id, CAST(
  (CASE WHEN blood_glucose > 6.5 THEN 2 ELSE 0 END) + (CASE WHEN bmi > 30 THEN 2 ELSE 0 END) + (CASE WHEN age > 50 THEN 1 ELSE 0 END)
  + (CASE WHEN systolic_bp > 135 THEN 2 ELSE 0 END) + (CASE WHEN cholesterol > 240 THEN 2 ELSE 0 END)
  + (CASE WHEN smoking_status = 'Так' THEN 2 ELSE 0 END) AS INTEGER) AS score
FROM screenings
"""

MOMENTS_BY_LABEL_SQL = """
WITH l AS (
  SELECT target_disease, 'bmi' AS measurement, CAST(bmi AS DOUBLE) AS v FROM screenings
  UNION ALL SELECT target_disease, 'blood_glucose', CAST(blood_glucose AS DOUBLE) FROM screenings
  UNION ALL SELECT target_disease, 'systolic_bp', CAST(systolic_bp AS DOUBLE) FROM screenings
  UNION ALL SELECT target_disease, 'cholesterol', CAST(cholesterol AS DOUBLE) FROM screenings)
SELECT target_disease, measurement, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS std_sample,
       stddev_pop(v) AS std_pop, min(v) AS min, max(v) AS max
FROM l WHERE v IS NOT NULL GROUP BY 1, 2
"""

GLUCOSE_BOX_STATS_SQL = """
WITH v AS (SELECT target_disease, CAST(blood_glucose AS DOUBLE) AS g FROM screenings WHERE blood_glucose IS NOT NULL),
q AS (SELECT target_disease, quantile_cont(g, 0.25) AS q1, quantile_cont(g, 0.5) AS median, quantile_cont(g, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.target_disease, q1, median, q3,
  min(g) FILTER (WHERE g >= q1 - 1.5 * (q3 - q1) AND g <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
  max(g) FILTER (WHERE g >= q1 - 1.5 * (q3 - q1) AND g <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  CAST(count(*) FILTER (WHERE g < q1 - 1.5 * (q3 - q1) OR g > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM v JOIN q USING (target_disease) GROUP BY q.target_disease, q1, median, q3
"""

COVARIANCE_MATRIX_BY_LABEL_SQL = """
WITH c AS (SELECT target_disease, CAST(bmi AS DOUBLE) AS bmi, CAST(blood_glucose AS DOUBLE) AS blood_glucose,
                  CAST(systolic_bp AS DOUBLE) AS systolic_bp, CAST(cholesterol AS DOUBLE) AS cholesterol
           FROM screenings WHERE bmi IS NOT NULL AND blood_glucose IS NOT NULL AND systolic_bp IS NOT NULL AND cholesterol IS NOT NULL),
a AS (SELECT target_disease,
  covar_samp(bmi, bmi) AS bmi_bmi, covar_samp(bmi, blood_glucose) AS bmi_blood_glucose, covar_samp(bmi, systolic_bp) AS bmi_systolic_bp,
  covar_samp(bmi, cholesterol) AS bmi_cholesterol, covar_samp(blood_glucose, blood_glucose) AS blood_glucose_blood_glucose,
  covar_samp(blood_glucose, systolic_bp) AS blood_glucose_systolic_bp, covar_samp(blood_glucose, cholesterol) AS blood_glucose_cholesterol,
  covar_samp(systolic_bp, systolic_bp) AS systolic_bp_systolic_bp, covar_samp(systolic_bp, cholesterol) AS systolic_bp_cholesterol,
  covar_samp(cholesterol, cholesterol) AS cholesterol_cholesterol FROM c GROUP BY 1),
names(i, v) AS (VALUES (1, 'bmi'), (2, 'blood_glucose'), (3, 'systolic_bp'), (4, 'cholesterol'))
SELECT a.target_disease, r.v AS row_var, k.v AS col_var,
  CASE least(r.i, k.i) * 10 + greatest(r.i, k.i)
    WHEN 11 THEN bmi_bmi WHEN 12 THEN bmi_blood_glucose WHEN 13 THEN bmi_systolic_bp WHEN 14 THEN bmi_cholesterol
    WHEN 22 THEN blood_glucose_blood_glucose WHEN 23 THEN blood_glucose_systolic_bp WHEN 24 THEN blood_glucose_cholesterol
    WHEN 33 THEN systolic_bp_systolic_bp WHEN 34 THEN systolic_bp_cholesterol WHEN 44 THEN cholesterol_cholesterol END AS cov
FROM a, names r, names k
"""

GLUCOSE_BMI_LINEAR_FIT_SQL = """
SELECT target_disease, CAST(regr_count(CAST(blood_glucose AS DOUBLE), CAST(bmi AS DOUBLE)) AS BIGINT) AS n,
       regr_slope(CAST(blood_glucose AS DOUBLE), CAST(bmi AS DOUBLE)) AS slope,
       regr_intercept(CAST(blood_glucose AS DOUBLE), CAST(bmi AS DOUBLE)) AS intercept
FROM screenings GROUP BY 1
"""

SCREENING_SUMMARY_SQL = """
WITH l AS (
  SELECT 'age' AS "column", CAST(age AS DOUBLE) AS v FROM screenings
  UNION ALL SELECT 'bmi', CAST(bmi AS DOUBLE) FROM screenings
  UNION ALL SELECT 'blood_glucose', CAST(blood_glucose AS DOUBLE) FROM screenings
  UNION ALL SELECT 'systolic_bp', CAST(systolic_bp AS DOUBLE) FROM screenings
  UNION ALL SELECT 'cholesterol', CAST(cholesterol AS DOUBLE) FROM screenings)
SELECT "column", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l WHERE v IS NOT NULL GROUP BY 1
"""

ANOVA_GLUCOSE_BY_LABEL_STATISTIC_SQL = """
WITH v AS (SELECT target_disease AS g, CAST(blood_glucose AS DOUBLE) AS x FROM screenings WHERE blood_glucose IS NOT NULL),
per AS (SELECT g, count(*) AS ng, avg(x) AS mg, var_pop(x) * count(*) AS ssw FROM v GROUP BY g),
t AS (SELECT count(*) AS k, sum(ng) AS n, sum(ng * mg) / sum(ng) AS grand, sum(ssw) AS ssw FROM per)
SELECT CAST(k AS BIGINT) AS k, CAST(n AS BIGINT) AS n, (SELECT sum(ng * (mg - grand) * (mg - grand)) FROM per) AS ssb, ssw
FROM t
"""

LATEST_SCREENING_PER_PATIENT_SQL = """
SELECT patient_id, screening_id, screened_on, target_disease, score FROM (
  SELECT patient_id, screening_id, screened_on, target_disease, CAST(
    (CASE WHEN blood_glucose > 6.5 THEN 2 ELSE 0 END) + (CASE WHEN bmi > 30 THEN 2 ELSE 0 END) + (CASE WHEN age > 50 THEN 1 ELSE 0 END)
    + (CASE WHEN systolic_bp > 135 THEN 2 ELSE 0 END) + (CASE WHEN cholesterol > 240 THEN 2 ELSE 0 END)
    + (CASE WHEN smoking_status = 'Так' THEN 2 ELSE 0 END) AS INTEGER) AS score,
    row_number() OVER (PARTITION BY patient_id ORDER BY screened_on DESC, screening_id DESC) AS rn
  FROM screenings) WHERE rn = 1
"""


FUZZY_RISK_MEMBERSHIP_SQL = """
SELECT screening_id,
  CASE WHEN g IS NOT NULL THEN greatest(0.0, least(1.0, CASE WHEN g >= 0 THEN 1.0 ELSE 0.0 END, (CAST(4.5 AS DOUBLE) - g) / (CAST(4.5 AS DOUBLE) - CAST(3.5 AS DOUBLE)))) END AS glucose_low,
  CASE WHEN g IS NOT NULL THEN greatest(0.0, least(1.0, (g - CAST(3.9 AS DOUBLE)) / (CAST(5.5 AS DOUBLE) - CAST(3.9 AS DOUBLE)), (CAST(7 AS DOUBLE) - g) / (CAST(7 AS DOUBLE) - CAST(5.5 AS DOUBLE)))) END AS glucose_normal,
  CASE WHEN g IS NOT NULL THEN greatest(0.0, least(1.0, (g - CAST(6.5 AS DOUBLE)) / (CAST(7.5 AS DOUBLE) - CAST(6.5 AS DOUBLE)), CASE WHEN g <= 999 THEN 1.0 ELSE 0.0 END)) END AS glucose_high,
  CASE WHEN b IS NOT NULL THEN greatest(0.0, least(1.0, CASE WHEN b >= 0 THEN 1.0 ELSE 0.0 END, (CAST(18.5 AS DOUBLE) - b) / (CAST(18.5 AS DOUBLE) - CAST(17 AS DOUBLE)))) END AS bmi_low,
  CASE WHEN b IS NOT NULL THEN greatest(0.0, least(1.0, (b - CAST(18 AS DOUBLE)) / (CAST(22 AS DOUBLE) - CAST(18 AS DOUBLE)), (CAST(26 AS DOUBLE) - b) / (CAST(26 AS DOUBLE) - CAST(22 AS DOUBLE)))) END AS bmi_normal,
  CASE WHEN b IS NOT NULL THEN greatest(0.0, least(1.0, (b - CAST(25 AS DOUBLE)) / (CAST(30 AS DOUBLE) - CAST(25 AS DOUBLE)), CASE WHEN b <= 99.99 THEN 1.0 ELSE 0.0 END)) END AS bmi_high
FROM (SELECT screening_id, CAST(blood_glucose AS DOUBLE) AS g, CAST(bmi AS DOUBLE) AS b FROM screenings)
"""

SCREENING_BEST_PER_PATIENT_SQL = LATEST_SCREENING_PER_PATIENT_SQL.replace(
    "SELECT patient_id, screening_id, screened_on, target_disease, score FROM", "SELECT patient_id, screening_id, score, screened_on, target_disease FROM"
).replace("ORDER BY screened_on DESC, screening_id DESC", "ORDER BY score, screening_id")

COHORT_DESCRIBE_BY_LABEL_SQL = """
WITH l AS (
  SELECT * FROM (SELECT target_disease, CAST(age AS DOUBLE) AS age, CAST(bmi AS DOUBLE) AS bmi, CAST(blood_glucose AS DOUBLE) AS blood_glucose,
    CAST(systolic_bp AS DOUBLE) AS systolic_bp, CAST(cholesterol AS DOUBLE) AS cholesterol FROM screenings)
  UNPIVOT INCLUDE NULLS (v FOR measurement IN (age, bmi, blood_glucose, systolic_bp, cholesterol)))
SELECT target_disease, measurement, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY 1, 2
"""

SCREENING_TRANSITIONS_SQL = """
WITH s AS (SELECT patient_id, target_disease AS l, screened_on AS d, screening_id AS i, CAST(bmi AS DOUBLE) AS a, CAST(blood_glucose AS DOUBLE) AS b,
                  CAST(systolic_bp AS DOUBLE) AS c, CAST(cholesterol AS DOUBLE) AS e FROM screenings),
n AS (SELECT *, lead(i) OVER w AS i2, lead(l) OVER w AS l2, lead(d) OVER w AS d2, lead(a) OVER w AS a2, lead(b) OVER w AS b2, lead(c) OVER w AS c2,
             lead(e) OVER w AS e2 FROM s WINDOW w AS (PARTITION BY patient_id ORDER BY d, i)),
g AS (SELECT l, l2, count(*) AS k, avg(date_diff('day', d, d2)) AS days,
             avg(sqrt((a2 - a) ** 2 + (b2 - b) ** 2 + (c2 - c) ** 2 + (e2 - e) ** 2)) AS distance FROM n WHERE i2 IS NOT NULL GROUP BY 1, 2)
SELECT l AS from_label, l2 AS to_label, k AS steps, k / sum(k) OVER (PARTITION BY l) AS share, days AS mean_days, distance AS mean_distance FROM g
"""

DISEASE_MARKER_STRENGTH_SQL = """
WITH l AS (UNPIVOT (SELECT target_disease, CAST(age AS DOUBLE) AS age, CAST(bmi AS DOUBLE) AS bmi, CAST(blood_glucose AS DOUBLE) AS blood_glucose,
                           CAST(systolic_bp AS DOUBLE) AS systolic_bp, CAST(cholesterol AS DOUBLE) AS cholesterol FROM screenings)
           ON age, bmi, blood_glucose, systolic_bp, cholesterol INTO NAME measurement VALUE x),
d AS (SELECT DISTINCT target_disease AS disease FROM screenings WHERE target_disease <> 'Здоровий'),
r AS (SELECT disease, measurement, count(*) AS n, CASE WHEN min(x) < max(x) AND count(DISTINCT target_disease = disease) = 2
                                                  THEN corr(x, (target_disease = disease)::INT) END AS r
      FROM d CROSS JOIN l GROUP BY ALL)
SELECT *, r * r AS r_squared, CASE WHEN r * r >= 0.5 THEN 'high' WHEN r * r >= 0.25 THEN 'moderate' WHEN r * r >= 0.1 THEN 'weak'
                                   WHEN r IS NOT NULL THEN 'negligible' END AS practical_value
FROM r
"""
