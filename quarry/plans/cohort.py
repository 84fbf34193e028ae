"""The labelled screening cohort: shared preparation for its reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import points
from quarry.operators.features import label_encode, label_levels, standard_scaler, standardize, train_test_split
from quarry.sources.tables import read_table

MEASUREMENTS = ["bmi", "blood_glucose", "systolic_bp", "cholesterol"]
BODY = ["age", *MEASUREMENTS]
FEATURES = [*BODY, "smoker", "male"]
LABEL = "target_disease"
HEALTHY = "Здоровий"
DIABETES = "Діабет 2 типу"
YES, NO = "Так", "Ні"
MALE, FEMALE = "Чоловік", "Жінка"
SPLIT_SEED = 42
TEST_SHARE = 0.2


def screenings(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "screenings", columns)


def risk_points():
    """Cardiovascular risk points; a NULL measurement adds nothing."""
    return points([
        (F.col("blood_glucose") > 6.5, 2),
        (F.col("bmi") > 30, 2),
        (F.col("age") > 50, 1),
        (F.col("systolic_bp") > 135, 2),
        (F.col("cholesterol") > 240, 2),
        (F.col("smoking_status") == YES, 2),
    ])


def encoded(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Numeric features: smoker and male as 0/1 (other text gives NULL), measurements as double; ``keep`` names further columns."""
    smoker = F.when(F.col("smoking_status") == YES, 1.0).when(F.col("smoking_status") == NO, 0.0)
    male = F.when(F.col("sex") == MALE, 1.0).when(F.col("sex") == FEMALE, 0.0)
    return df.select(
        "screening_id", LABEL, *keep,
        *[F.col(c).cast("double").alias(c) for c in BODY],
        smoker.alias("smoker"), male.alias("male"),
    )


def complete(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))


def split_of(spark: SparkSession, root: str) -> DataFrame:
    """(screening_id, split) over all screenings: ceil(0.2 n) test rows by seeded hash."""
    return train_test_split(screenings(spark, root, ["screening_id"]), "screening_id", TEST_SHARE, SPLIT_SEED)


def feature_rows(spark: SparkSession, root: str, cols: list[str] = FEATURES) -> DataFrame:
    """Complete encoded rows (no NULL feature or label) with their split."""
    rows = complete(encoded(screenings(spark, root)), [*cols, LABEL])
    return rows.join(split_of(spark, root), "screening_id")


def scaled_training(rows: DataFrame, cols: list[str]) -> tuple[DataFrame, dict]:
    """Standardise ``cols`` with the training rows' mean and population std."""
    stats = standard_scaler(rows.where(F.col("split") == "train"), cols)
    return standardize(rows, stats), stats


def scaled_all(rows: DataFrame, cols: list[str]) -> tuple[DataFrame, dict]:
    """Standardise ``cols`` with the mean and population std of all given rows."""
    stats = standard_scaler(rows, cols)
    return standardize(rows, stats), stats


def labels_of(spark: SparkSession, root: str) -> list[str]:
    return label_levels(screenings(spark, root, [LABEL]), LABEL)


def with_label_code(df: DataFrame, levels: list[str], out: str = "label") -> DataFrame:
    return df.withColumn(out, label_encode(LABEL, levels))
