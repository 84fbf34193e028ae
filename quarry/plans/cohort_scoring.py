"""Models of the screening cohort that are stored, and the predictions they make row by row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import classify
from quarry.operators.fuzzy import Anfis
from quarry.plans.cohort import (
    DIABETES,
    FEATURES,
    LABEL,
    MEASUREMENTS,
    complete,
    encoded,
    labels_of,
    scaled_training,
    screenings,
    split_of,
)
from quarry.sources.stored import store

DIABETES_MODEL_TABLE = "diabetes_model"
SHRINKAGE_TABLE = "screening_class_shrinkage"
GLUCOSE_TERMS_TABLE, GLUCOSE_RULES_TABLE, GLUCOSE_LOSS_TABLE = "glucose_terms", "glucose_rules", "glucose_training_loss"
GLUCOSE_TEST_TABLE = "glucose_test_error"


def patient_diabetes_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of diabetes at each patient's latest complete screening.

    The model is fitted on all other screenings, stored with its scaling, and
    read back for scoring, as it would be for screenings that come in later.
    """
    rows = complete(encoded(screenings(spark, root), ("patient_id", "screened_on")), [*FEATURES, LABEL])
    rows = rows.withColumn("actual", (F.col(LABEL) == DIABETES).cast("int"))
    newest = F.max_by(F.struct("screening_id", "actual", *FEATURES), F.struct("screened_on", "screening_id"))
    latest = rows.groupBy("patient_id").agg(newest.alias("latest")).select("patient_id", "latest.*")
    earlier = rows.join(latest.select("screening_id"), "screening_id", "left_anti")
    model = store(classify.logistic_table(earlier, FEATURES, "actual"), DIABETES_MODEL_TABLE)
    return latest.select("patient_id", "screening_id", "actual", classify.logistic_probability(model).alias("probability"))


def auto_shrinkage_lda(spark: SparkSession, root: str) -> DataFrame:
    """Linear discriminant predictions for test screenings, with covariances shrunk by the Ledoit-Wolf estimate.

    The shrinkage of each class is stored beside the result.
    """
    rows = complete(encoded(screenings(spark, root)), [*MEASUREMENTS, LABEL]).join(split_of(spark, root), "screening_id")
    scaled = scaled_training(rows, MEASUREMENTS)[0].cache()
    train = scaled.where("split = 'train'")
    moments = classify.class_moments(train, MEASUREMENTS, LABEL, labels_of(spark, root))
    shrunk, weights = classify.ledoit_wolf(train, MEASUREMENTS, LABEL, moments)
    store(spark.createDataFrame([*zip(moments.levels, map(int, moments.n), weights.tolist())], "label string, n long, shrinkage double"), SHRINKAGE_TABLE)
    scores = classify.linear_scores(moments, np.einsum("k,kij->ij", moments.n / moments.total, shrunk))
    predicted = classify.predict_column(scores, [F.col(c) for c in MEASUREMENTS])
    return scaled.where("split = 'test'").select("screening_id", F.col(LABEL).alias("actual"), predicted.alias("predicted"))


def anfis_glucose_predictions(spark: SparkSession, root: str, epochs: int = 30) -> DataFrame:
    """Glucose of every screening as the neuro-fuzzy model predicts it from BMI and age.

    The model's terms, rules, training loss per epoch and test error are stored beside the result.
    """
    inputs = ["bmi", "age"]
    rows = complete(screenings(spark, root, ["screening_id", *inputs, "blood_glucose"]), [*inputs, "blood_glucose"])
    rows = rows.select("screening_id", *[F.col(c).cast("double").alias(c) for c in [*inputs, "blood_glucose"]]).join(split_of(spark, root), "screening_id")
    scaled, stats = scaled_training(rows, inputs)
    scaled = scaled.withColumn("trains", F.col("split") == "train").cache()
    model = Anfis(n_terms=3)
    history = model.fit(scaled, inputs, "blood_glucose", "trains", epochs)
    terms = [(c, *stats[c], t, float(model.centres[d, t]), float(model.widths[d, t])) for d, c in enumerate(inputs) for t in range(3)]
    rules = [(r // 3, r % 3, *map(float, model.theta.reshape(3, -1)[:, r])) for r in range(9)]
    store(spark.createDataFrame(terms, "input string, mean double, std double, term int, centre double, width double"), GLUCOSE_TERMS_TABLE)
    store(spark.createDataFrame(rules, "bmi_term int, age_term int, bmi double, age double, constant double"), GLUCOSE_RULES_TABLE)
    store(spark.createDataFrame([(e, float(loss)) for e, loss, _ in history], "epoch int, mean_squared_error double"), GLUCOSE_LOSS_TABLE)
    predicted = model.predict(F.col("bmi"), F.col("age"))
    out = scaled.select("screening_id", "split", F.col("blood_glucose").alias("actual"), predicted.alias("predicted"))
    out = out.withColumn("error", F.col("predicted") - F.col("actual"))
    store(out.where("split = 'test'").agg(F.avg(F.col("error") ** 2).alias("mean_squared_error")), GLUCOSE_TEST_TABLE)
    return out if scaled.where("trains").head(1) else out.limit(0)
