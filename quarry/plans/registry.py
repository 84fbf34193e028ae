"""Health case registry: constrained load and reports over diseases, doctors, patients and cases.

cases replays some rows as exact copies, so reports keep one row per case_id.
Joins carry no broadcast hints: adaptive execution broadcasts a side by its
measured bytes, and splits the hot patients, whose share of cases is skewed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.columns import band, fold_text
from quarry.operators.relational import top_k
from quarry.operators.timeseries import drift_forecast, monthly_counts
from quarry.plans.cohort import LABEL, risk_points, screenings
from quarry.session import checkpoint_dir
from quarry.sources.files import read_exchange, write_exchange
from quarry.sources.stored import Constraint, check_constraints, new_location, replace_table, reset_table, store
from quarry.sources.tables import read_table

REGISTRY_TABLES = {
    "diseases": "registry_diseases",
    "doctors": "registry_doctors",
    "patients": "registry_patients",
    "cases": "registry_cases",
}
QUARANTINE_TABLES = {
    "patients": "registry_patients_quarantine",
    "cases": "registry_cases_quarantine",
}

PATIENT_REGISTER_TABLE = "registry_patients_received"

REGISTRY_CONSTRAINTS = [
    Constraint("cases", "pk_case_id", "unique", "case_id"),
    Constraint("cases", "fk_patient", "foreign_key", "patient_id", "patients", "patient_id"),
    Constraint("cases", "fk_disease", "foreign_key", "disease_id", "diseases", "disease_id"),
    Constraint("cases", "fk_doctor", "foreign_key", "doctor_id", "doctors", "doctor_id"),
    Constraint("cases", "nn_registration_date", "not_null", "registration_date"),
    Constraint("patients", "nn_age", "not_null", "age"),
    Constraint("patients", "nn_full_name", "not_null", "full_name"),
    Constraint("doctors", "nn_full_name", "not_null", "full_name"),
    Constraint("diseases", "uq_name", "unique", "name"),
]


def cases_once(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """cases with exact copies removed (one row per case_id)."""
    return read_table(spark, root, "cases", columns).dropDuplicates(["case_id"])


def patients_csv_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Hand the patient register over as CSV files, and load it back from them into a stored table.

    Each run writes a new folder of files and then switches the table to what it read from them.
    """
    patients = read_table(spark, root, "patients")
    folder = new_location(spark, "patients_csv")
    write_exchange(patients, folder)
    return store(read_exchange(spark, folder, patients.schema), PATIENT_REGISTER_TABLE)


def _registry(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in REGISTRY_TABLES}


def registry_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the registry's keys, not-null rules and foreign keys, over raw rows."""
    return check_constraints(_registry(spark, root), REGISTRY_CONSTRAINTS)


def _with_reason(df: DataFrame, reason) -> DataFrame:
    return df.withColumn("reason", reason)


def health_registry_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the registry into stored tables, quarantining rows that break its rules.

    Patients without age or name, and cases whose patient is not loaded, whose
    disease is unknown or whose (non-null) doctor is unknown are quarantined
    with a reason.  Case copies are stored once.  Stored tables are reset
    first, so a rerun gives the same tables.
    """
    raw = _registry(spark, root)
    for name, table in REGISTRY_TABLES.items():
        reset_table(spark, table, raw[name].schema)
    for name, table in QUARANTINE_TABLES.items():
        reset_table(spark, table, StructType([*raw[name].schema.fields, StructField("reason", StringType())]))

    replace_table(raw["diseases"], REGISTRY_TABLES["diseases"])
    replace_table(raw["doctors"], REGISTRY_TABLES["doctors"])

    patients = raw["patients"]
    bad_patient = F.when(F.col("age").isNull() & F.col("full_name").isNull(), "null age and full_name") \
        .when(F.col("age").isNull(), "null age").when(F.col("full_name").isNull(), "null full_name")
    flagged_p = _with_reason(patients, bad_patient)
    replace_table(flagged_p.where(F.col("reason").isNull()).drop("reason"), REGISTRY_TABLES["patients"])
    replace_table(flagged_p.where(F.col("reason").isNotNull()), QUARANTINE_TABLES["patients"])

    loaded_patients = spark.table(REGISTRY_TABLES["patients"]).select("patient_id").withColumn("_p", F.lit(True))
    diseases = raw["diseases"].select("disease_id").withColumn("_d", F.lit(True))
    doctors = raw["doctors"].select("doctor_id").withColumn("_r", F.lit(True))
    cases = raw["cases"].dropDuplicates(["case_id"])
    joined = (
        cases.join(loaded_patients, "patient_id", "left")
        .join(diseases, "disease_id", "left")
        .join(doctors, "doctor_id", "left")
    )
    reasons = F.concat_ws(
        "; ",
        F.when(F.col("_p").isNull(), F.lit("unknown patient")),
        F.when(F.col("_d").isNull(), F.lit("unknown disease")),
        F.when(F.col("doctor_id").isNotNull() & F.col("_r").isNull(), F.lit("unknown doctor")),
    )
    flagged_c = joined.withColumn("reason", F.when(reasons != "", reasons)).select(*cases.columns, "reason")
    replace_table(flagged_c.where(F.col("reason").isNull()).drop("reason"), REGISTRY_TABLES["cases"])
    replace_table(flagged_c.where(F.col("reason").isNotNull()), QUARANTINE_TABLES["cases"])

    rows = []
    for name, table in REGISTRY_TABLES.items():
        quarantined = 0
        if name in QUARANTINE_TABLES:
            key = "patient_id" if name == "patients" else "case_id"
            quarantined = spark.table(QUARANTINE_TABLES[name]).select(key).distinct().count()
        rows.append((name, raw[name].count(), spark.table(table).count(), quarantined))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint")


def top_diseases(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` diseases with the most cases; ties go to the smaller name (binary order)."""
    per_disease = cases_once(spark, root, ["case_id", "disease_id"]).groupBy("disease_id").agg(F.count(F.lit(1)).alias("cases"))
    named = per_disease.join(read_table(spark, root, "diseases", ["disease_id", "name"]), "disease_id")
    best = top_k(named, [F.col("cases").desc(), F.col("name").asc()], k)
    return best.select("rank", F.col("name").alias("disease_name"), "cases")


def cases_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Cases per patient age band ('0-17', '18-59', '60+'); NULL age gives a NULL band."""
    cases = cases_once(spark, root, ["case_id", "patient_id"])
    patients = read_table(spark, root, "patients", ["patient_id", "age"])
    joined = cases.join(patients, "patient_id")
    return joined.groupBy(band("age", [17, 59], ["0-17", "18-59", "60+"]).alias("age_band")).agg(
        F.count(F.lit(1)).alias("cases")
    )


def cases_by_specialization(spark: SparkSession, root: str) -> DataFrame:
    """Cases per doctor specialization (NULL its own group), most first."""
    cases = cases_once(spark, root, ["case_id", "doctor_id"]).where(F.col("doctor_id").isNotNull())
    # Count per doctor first, so the join sees one row per doctor.
    per_doctor = cases.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n"))
    doctors = read_table(spark, root, "doctors", ["doctor_id", "specialization"])
    joined = per_doctor.join(doctors, "doctor_id")
    return joined.groupBy("specialization").agg(F.sum("n").cast("long").alias("cases")).orderBy(
        F.col("cases").desc(), F.col("specialization").asc_nulls_first()
    )


def registry_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts: cases, patients, doctors and diseases involved, first and last day."""
    cases = read_table(spark, root, "cases", ["case_id", "patient_id", "doctor_id", "disease_id", "registration_date"])
    return cases.agg(
        F.count_distinct("case_id").alias("total_cases"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("doctor_id").alias("doctors"),
        F.count_distinct("disease_id").alias("diseases"),
        F.min("registration_date").alias("first_day"),
        F.max("registration_date").alias("last_day"),
    )


def patients_with_disease_since(
    spark: SparkSession, root: str, disease: str = "Діабет 2 типу", since: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    """Distinct patients with a case of ``disease`` registered on or after ``since``."""
    cases = read_table(spark, root, "cases", ["patient_id", "disease_id", "registration_date"]).where(
        F.col("registration_date") >= F.lit(since)
    )
    wanted = read_table(spark, root, "diseases", ["disease_id", "name"]).where(F.col("name") == disease).select("disease_id")
    return cases.join(wanted, "disease_id", "left_semi").agg(
        F.count_distinct("patient_id").alias("patients")
    )


def disease_caseload_forecast(spark: SparkSession, root: str, steps: int = 10) -> DataFrame:
    """Registered cases of each disease by month, without gaps, and a forecast with its 95% interval.

    The forecast is a random walk with drift; series of fewer than three months get none.
    """
    diseases = read_table(spark, root, "diseases", ["disease_id", F.col("name").alias("disease_name")])
    cases = cases_once(spark, root, ["case_id", "disease_id", "registration_date"]).join(diseases.select("disease_id"), "disease_id")
    checkpoint_dir(spark)
    series = monthly_counts(cases, diseases, "disease_id", "registration_date").checkpoint()
    last = series.groupBy("disease_id").agg(F.max("month").alias("last"))
    ahead = drift_forecast(series, ["disease_id"], steps).join(last, "disease_id")
    none = F.lit(None).cast("double")
    past = series.select("disease_id", "month", F.lit(False).alias("is_forecast"), F.col("y").alias("cases"), none.alias("lower"), none.alias("upper"))
    future = ahead.select("disease_id", F.add_months("last", F.col("tau")).alias("month"), F.lit(True).alias("is_forecast"), F.col("mean").alias("cases"), "lower", "upper")
    return past.unionByName(future).join(diseases, "disease_id").select("disease_id", "disease_name", "month", "is_forecast", "cases", "lower", "upper")


def disease_comorbidity(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of diseases that patients have both of: how many, how far above chance, and which came first.

    A patient has a disease from the earliest day it was registered on.  ``lift`` is 1 where two
    diseases meet as often as if they had nothing to do with each other.
    """
    diseases = read_table(spark, root, "diseases", ["disease_id", "name"])
    cases = read_table(spark, root, "cases", ["patient_id", "disease_id", "registration_date"])
    # Copies change neither the diseases of a patient nor their first days, so they need no step of their own.
    since = cases.groupBy("patient_id", "disease_id").agg(F.min("registration_date").alias("since"))
    since = since.join(diseases.select("disease_id"), "disease_id", "left_semi")
    # At most one entry for each disease there is.  The pairs of a disease with itself count who has it.
    held = since.groupBy("patient_id").agg(F.sort_array(F.collect_list(F.struct("disease_id", "since"))).alias("held"))
    pairs = held.select("held", F.posexplode("held").alias("i", "a")).select("i", "a", F.posexplode("held").alias("j", "b")).where("i <= j")
    checkpoint_dir(spark)
    counts = pairs.groupBy(F.col("a.disease_id").alias("disease_a"), F.col("b.disease_id").alias("disease_b")).agg(
        F.count(F.lit(1)).alias("patients_both"), F.count_if(F.col("a.since") < F.col("b.since")).alias("a_first"),
        F.count_if(F.col("b.since") < F.col("a.since")).alias("b_first"), F.count_if(F.col("j") == 0).alias("patients"),
    ).checkpoint()
    patients = F.lit(counts.agg(F.sum("patients")).first()[0]).cast("double")
    each = counts.where("disease_a = disease_b").select(F.col("disease_a").alias("disease_id"), F.col("patients_both").alias("patients")).join(diseases, "disease_id")
    out = counts.drop("patients").where("disease_a < disease_b")
    for side in "ab":
        out = out.join(each.toDF(f"disease_{side}", f"patients_{side}", f"name_{side}"), f"disease_{side}")
    lift = F.col("patients_both") * patients / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return out.select("disease_a", "disease_b", "name_a", "name_b", "patients_a", "patients_b", "patients_both", lift.alias("lift"), "a_first", "b_first")


def patient_registry_profile(spark: SparkSession, root: str) -> DataFrame:
    """One line for each registered patient: their cases, screenings and follow-ups.

    Every table is brought to one row a patient before it is joined, so none multiplies another's counts.
    """
    cases = cases_once(spark, root, ["case_id", "patient_id", "disease_id", "registration_date"])
    cases = cases.groupBy("patient_id", "disease_id").agg(F.count("case_id").alias("n"), F.max("registration_date").alias("last"))
    cases = cases.groupBy("patient_id").agg(F.sum("n").alias("cases"), F.count("disease_id").alias("diseases"), F.max("last").alias("last_case"))
    newest = F.max_by(F.struct(F.col(LABEL).alias("last_label"), risk_points().alias("last_score")), F.struct("screened_on", "screening_id"))
    seen = screenings(spark, root).groupBy("patient_id").agg(F.count(F.lit(1)).alias("screenings"), newest.alias("newest"))
    followed = read_table(spark, root, "followups", ["patient_id", "event"]).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("followups"), F.count_if("event").alias("events")
    )
    out = read_table(spark, root, "patients", ["patient_id"])
    for part in (cases, seen, followed):
        out = out.join(part, "patient_id", "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("cases", "diseases", "screenings", "followups", "events")}
    return out.select("patient_id", counts["cases"], counts["diseases"], "last_case", counts["screenings"], "newest.*", counts["followups"], counts["events"])


def cases_by_facility_month(spark: SparkSession, root: str) -> DataFrame:
    """Cases per facility (case and surrounding spaces folded) and month."""
    cases = cases_once(spark, root, ["case_id", "medical_facility", "registration_date"])
    return cases.groupBy(
        fold_text("medical_facility").alias("facility"),
        F.trunc("registration_date", "month").alias("month"),
    ).agg(F.count(F.lit(1)).alias("cases"))


REGISTRY_CONSTRAINT_REPORT_SQL = """
SELECT 'cases' AS table_name, 'pk_case_id' AS constraint_name, CAST(count(*) - count(DISTINCT case_id) AS BIGINT) AS violations FROM cases
UNION ALL SELECT 'cases', 'fk_patient', count(*) FROM cases WHERE patient_id NOT IN (SELECT patient_id FROM patients)
UNION ALL SELECT 'cases', 'fk_disease', count(*) FROM cases WHERE disease_id NOT IN (SELECT disease_id FROM diseases)
UNION ALL SELECT 'cases', 'fk_doctor', count(*) FROM cases WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors)
UNION ALL SELECT 'cases', 'nn_registration_date', count(*) FROM cases WHERE registration_date IS NULL
UNION ALL SELECT 'patients', 'nn_age', count(*) FROM patients WHERE age IS NULL
UNION ALL SELECT 'patients', 'nn_full_name', count(*) FROM patients WHERE full_name IS NULL
UNION ALL SELECT 'doctors', 'nn_full_name', count(*) FROM doctors WHERE full_name IS NULL
UNION ALL SELECT 'diseases', 'uq_name', count(name) - count(DISTINCT name) FROM diseases
"""

TOP_DISEASES_SQL = """
WITH c AS (SELECT DISTINCT ON (case_id) * FROM cases),
s AS (SELECT d.name AS disease_name, count(*) AS cases FROM c JOIN diseases d USING (disease_id) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY cases DESC, disease_name) AS INTEGER) AS rank, disease_name, CAST(cases AS BIGINT) AS cases
FROM s ORDER BY cases DESC, disease_name LIMIT 3
"""

CASES_BY_AGE_BAND_SQL = """
WITH c AS (SELECT DISTINCT ON (case_id) * FROM cases)
SELECT CASE WHEN p.age IS NULL THEN NULL WHEN p.age <= 17 THEN '0-17' WHEN p.age <= 59 THEN '18-59' ELSE '60+' END AS age_band,
       CAST(count(*) AS BIGINT) AS cases
FROM c JOIN patients p USING (patient_id) GROUP BY 1
"""

CASES_BY_SPECIALIZATION_SQL = """
WITH c AS (SELECT DISTINCT ON (case_id) * FROM cases)
SELECT d.specialization, CAST(count(*) AS BIGINT) AS cases FROM c JOIN doctors d USING (doctor_id) GROUP BY 1
"""

REGISTRY_TOTALS_SQL = """
SELECT CAST(count(DISTINCT case_id) AS BIGINT) AS total_cases, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients,
       CAST(count(DISTINCT doctor_id) AS BIGINT) AS doctors, CAST(count(DISTINCT disease_id) AS BIGINT) AS diseases,
       min(registration_date) AS first_day, max(registration_date) AS last_day
FROM cases
"""

PATIENTS_WITH_DISEASE_SINCE_SQL = """
SELECT CAST(count(DISTINCT c.patient_id) AS BIGINT) AS patients FROM cases c JOIN diseases d USING (disease_id)
WHERE d.name = 'Діабет 2 типу' AND c.registration_date >= DATE '2025-01-01'
"""

CASES_BY_FACILITY_MONTH_SQL = """
WITH c AS (SELECT DISTINCT ON (case_id) * FROM cases)
SELECT lower(regexp_replace(medical_facility, '^\\s+|\\s+$', '', 'g')) AS facility,
       CAST(date_trunc('month', registration_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS cases
FROM c GROUP BY 1, 2
"""

PATIENTS_CSV_EXCHANGE_SQL = "SELECT patient_id, full_name, age, sex, address FROM patients"

DISEASE_CASELOAD_FORECAST_SQL = """
WITH c AS (SELECT DISTINCT ON (case_id) case_id, disease_id, date_trunc('month', registration_date) AS month
           FROM cases WHERE disease_id IN (SELECT disease_id FROM diseases)),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM c),
s AS (SELECT disease_id, name AS disease_name, CAST(m.month AS DATE) AS month,
        (SELECT count(*) FROM c WHERE c.disease_id = d.disease_id AND c.month = m.month) AS cases FROM diseases d CROSS JOIN m),
f AS (SELECT *, cases - lag(cases) OVER (PARTITION BY disease_id ORDER BY month) AS change FROM s),
a AS (SELECT disease_id, disease_name, max(month) AS last, arg_max(cases, month) AS level, avg(change) AS drift, stddev_samp(change) AS sigma
      FROM f GROUP BY ALL HAVING count(*) >= 3)
SELECT disease_id, disease_name, month, false AS is_forecast, CAST(cases AS DOUBLE) AS cases, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper FROM s
UNION ALL
SELECT disease_id, disease_name, CAST(last + to_months(CAST(tau AS INTEGER)) AS DATE), true, level + tau * drift,
       level + tau * drift - 1.96 * sigma * sqrt(tau), level + tau * drift + 1.96 * sigma * sqrt(tau) FROM a CROSS JOIN range(1, 11) r(tau)
"""

DISEASE_COMORBIDITY_SQL = """
WITH h AS (SELECT patient_id, disease_id, name, min(registration_date) AS since FROM cases JOIN diseases USING (disease_id) GROUP BY ALL),
e AS (SELECT disease_id, count(*) AS patients FROM h GROUP BY 1),
n AS (SELECT count(DISTINCT patient_id) AS everyone FROM h)
SELECT a.disease_id AS disease_a, b.disease_id AS disease_b, a.name AS name_a, b.name AS name_b,
       ea.patients AS patients_a, eb.patients AS patients_b, count(*) AS patients_both,
       count(*) * everyone / (ea.patients * eb.patients) AS lift,
       count(*) FILTER (WHERE a.since < b.since) AS a_first, count(*) FILTER (WHERE b.since < a.since) AS b_first
FROM h a JOIN h b ON a.patient_id = b.patient_id AND a.disease_id < b.disease_id
JOIN e ea ON ea.disease_id = a.disease_id JOIN e eb ON eb.disease_id = b.disease_id CROSS JOIN n
GROUP BY a.disease_id, b.disease_id, a.name, b.name, ea.patients, eb.patients, everyone
"""

PATIENT_REGISTRY_PROFILE_SQL = """
SELECT patient_id, (SELECT count(DISTINCT case_id) FROM cases c WHERE c.patient_id = p.patient_id) AS cases,
       (SELECT count(DISTINCT disease_id) FROM cases c WHERE c.patient_id = p.patient_id) AS diseases,
       (SELECT max(registration_date) FROM cases c WHERE c.patient_id = p.patient_id) AS last_case,
       (SELECT count(*) FROM screenings s WHERE s.patient_id = p.patient_id) AS screenings, l.last_label, l.last_score,
       (SELECT count(*) FROM followups f WHERE f.patient_id = p.patient_id) AS followups,
       (SELECT count(*) FROM followups f WHERE f.patient_id = p.patient_id AND event) AS events
FROM patients p LEFT JOIN (
  SELECT DISTINCT ON (patient_id) patient_id, target_disease AS last_label,
         2 * coalesce(blood_glucose > 6.5, false)::INT + 2 * coalesce(bmi > 30, false)::INT + coalesce(age > 50, false)::INT
         + 2 * coalesce(systolic_bp > 135, false)::INT + 2 * coalesce(cholesterol > 240, false)::INT
         + 2 * coalesce(smoking_status = 'Так', false)::INT AS last_score
  FROM screenings ORDER BY patient_id, screened_on DESC, screening_id DESC) l USING (patient_id)
"""
