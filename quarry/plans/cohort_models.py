"""Models over the screening cohort: split, features, classifiers, clusters, samples and fits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import hashed_uniform
from quarry.operators import classify, cluster, fitting, metrics, sampling
from quarry.operators.forest import fit_forest
from quarry.operators.fuzzy import Anfis
from quarry.operators.features import (
    label_decode,
    label_encode,
    pca,
    standard_scaler,
    standardize,
    stratified_folds,
)
from quarry.operators.windows import route_length as route_length_op
from quarry.sources.stored import store
from quarry.plans.cohort import (
    BODY,
    DIABETES,
    FEATURES,
    HEALTHY,
    LABEL,
    MEASUREMENTS,
    SPLIT_SEED,
    complete,
    encoded,
    feature_rows,
    labels_of,
    risk_points,
    scaled_all,
    scaled_training,
    screenings,
    split_of,
)

Z_NAMES = {"age": "age_z", "bmi": "bmi_z", "blood_glucose": "glucose_z", "systolic_bp": "systolic_z",
           "cholesterol": "cholesterol_z", "smoker": "smoker_z", "male": "male_z"}
KMEANS_SEEDS = [42 + 7 * i for i in range(10)]


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded split of all screenings: exactly ceil(0.2 n) rows are 'test'."""
    return split_of(spark, root)


def screening_features(spark: SparkSession, root: str) -> DataFrame:
    """Encoded features standardised with the training rows' mean and population std, with label codes."""
    rows = feature_rows(spark, root)
    levels = labels_of(spark, root)
    stats = standard_scaler(rows.where(F.col("split") == "train"), FEATURES)
    scaled = standardize(rows, stats, Z_NAMES)
    return scaled.select("screening_id", "split", label_encode(LABEL, levels).alias("label"), *Z_NAMES.values())


class ForestRun:
    """The screening forest and its test predictions, shared by the reports built on it."""

    def __init__(self, spark: SparkSession, root: str):
        self.levels = labels_of(spark, root)
        self.rows = feature_rows(spark, root).withColumn("label", label_encode(LABEL, self.levels)).cache()
        self.model = fit_forest(self.rows.where(F.col("split") == "train"), "screening_id", FEATURES, "label", len(self.levels), trees=100)
        predicted = label_decode(self.model.predict(), self.levels).alias("predicted")
        self.scored = self.rows.select("screening_id", "split", F.col(LABEL).alias("actual"), predicted).cache()
        self.test = self.scored.where(F.col("split") == "test")

    def importances(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(f, float(v)) for f, v in zip(FEATURES, self.model.importances)], "feature string, importance double")


def classify_and_segment(spark: SparkSession, root: str) -> DataFrame:
    """Forest prediction for every complete row plus a three-cluster k-means segment.

    The per-class report, importances and confusion matrix are written as
    stored tables next to the returned rows.
    """
    run = ForestRun(spark, root)
    scaled, _ = scaled_all(run.rows, BODY)
    body_z = scaled.select("screening_id", *BODY).cache()
    centers, _, _ = cluster.kmeans_best(body_z, BODY, 3, [42], max_iter=100, tol=1e-6)
    centers = cluster.lloyd_refine(body_z, BODY, centers)
    segments = body_z.select("screening_id", cluster.nearest(BODY, centers)["cluster"].cast("int").alias("segment"))
    out = run.scored.select("screening_id", "split", "predicted").join(segments, "screening_id")
    store(metrics.classification_report(run.test, "actual", "predicted"), "screening_forest_report")
    store(run.importances(spark), "screening_forest_importances")
    store(metrics.confusion_matrix(run.test, "actual", "predicted", run.levels), "screening_forest_confusion")
    return out


def forest_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Mean decrease in Gini impurity per feature, normalised to sum 1."""
    return ForestRun(spark, root).importances(spark)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the forest on test rows, then summary rows."""
    run = ForestRun(spark, root)
    return metrics.classification_report(run.test, "actual", "predicted")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual x predicted counts of the forest on test rows, every label pair included."""
    run = ForestRun(spark, root)
    return metrics.confusion_matrix(run.test, "actual", "predicted", run.levels)


def diabetes_logistic(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    """L2 logistic regression for diabetes on standardised features; binary metrics on test rows."""
    rows = feature_rows(spark, root).withColumn("y", (F.col(LABEL) == DIABETES).cast("double"))
    scaled, _ = scaled_training(rows, FEATURES)
    scaled = scaled.cache()
    model = classify.logistic_regression(scaled.where(F.col("split") == "train"), FEATURES, "y", c)
    test = model.transform(classify.assemble(scaled.where(F.col("split") == "test"), FEATURES))
    out = metrics.binary_metrics(test, "y", "prediction")
    return out.withColumn("coefficients", F.lit(len(model.coefficients)).cast("int"))


def _discriminant_rows(spark: SparkSession, root: str) -> tuple[DataFrame, list]:
    rows = complete(encoded(screenings(spark, root)), [*MEASUREMENTS, LABEL]).join(split_of(spark, root), "screening_id")
    scaled, _ = scaled_training(rows, MEASUREMENTS)
    return scaled.cache(), labels_of(spark, root)


def _discriminant(spark: SparkSession, root: str, kind: str) -> DataFrame:
    scaled, levels = _discriminant_rows(spark, root)
    moments = classify.class_moments(scaled.where(F.col("split") == "train"), MEASUREMENTS, LABEL, levels)
    scores = classify.qda_scores(moments) if kind == "qda" else classify.lda_scores(moments, 0.5 if kind == "shrinkage" else None)
    pred = classify.predict_column(scores, [F.col(c) for c in MEASUREMENTS])
    return scaled.where(F.col("split") == "test").select("screening_id", F.col(LABEL).alias("actual"), pred.alias("predicted"))


def lda_classify(spark: SparkSession, root: str) -> DataFrame:
    """Linear discriminant (pooled covariance) predictions for test screenings."""
    return _discriminant(spark, root, "lda")


def qda_classify(spark: SparkSession, root: str) -> DataFrame:
    """Quadratic discriminant predictions for test screenings."""
    return _discriminant(spark, root, "qda")


def shrinkage_lda(spark: SparkSession, root: str) -> DataFrame:
    """Linear discriminant with covariance shrunk halfway towards tr(S)/p I."""
    return _discriminant(spark, root, "shrinkage")


def cross_validate_discriminants(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Stratified five-fold accuracy of LDA, shrinkage LDA and QDA, plus mean and 2 x std rows.

    One grouped aggregate gives raw moment sums per (fold, label); every
    fold's scaler and class moments follow by subtraction, so the 15 models
    need no further pass.  The models are a small table by fold, and a second
    pass joins it to the rows and scores each with its own fold's three models.
    """
    rows = complete(encoded(screenings(spark, root)), [*MEASUREMENTS, LABEL])
    levels = labels_of(spark, root)
    dealt = stratified_folds(rows, "screening_id", LABEL, folds, SPLIT_SEED).cache()
    p = len(MEASUREMENTS)
    sums = {(r["fold"], r[LABEL]): classify.unpack_sums(r, p) for r in classify.sums_by(dealt, MEASUREMENTS, ["fold", LABEL])}
    fitted = []
    for f in range(folds):
        train = {lvl: [np.zeros(1), np.zeros(p), np.zeros((p, p))] for lvl in levels}
        for (fold, lvl), (n, s, q) in sums.items():
            if fold != f:
                train[lvl][0] = train[lvl][0] + n
                train[lvl][1] = train[lvl][1] + s
                train[lvl][2] = train[lvl][2] + q
        n_all = sum(float(v[0][0]) for v in train.values())
        s_all = sum(v[1] for v in train.values())
        q_all = sum(v[2] for v in train.values())
        mu = s_all / n_all
        sd = np.sqrt(np.maximum(np.diag(q_all) / n_all - mu * mu, 0.0))
        sd[sd == 0] = 1.0
        ns, means, covs = [], [], []
        for lvl in levels:
            n, s, q = float(train[lvl][0][0]), train[lvl][1], train[lvl][2]
            mean, cov = classify.moments_from_sums(n, s, q)
            ns.append(n)
            means.append((mean - mu) / sd)
            covs.append(cov / np.outer(sd, sd))
        m = classify.ClassMoments(levels, np.array(ns), np.array(means), np.array(covs))
        for name, scores in (("lda", classify.lda_scores(m)), ("shrinkage_lda", classify.lda_scores(m, 0.5)), ("qda", classify.qda_scores(m))):
            fitted.append((f, name, classify.score_rows(scores, mu, sd)))
    models = spark.createDataFrame(fitted, "fold int, model string, classes array<struct<const:double,lin:array<double>,quad:array<double>,at:int,label:string>>")
    right = classify.best_of("classes", [F.col(c) for c in MEASUREMENTS]) == F.col(LABEL)
    per = dealt.join(models, "fold").groupBy("model", "fold").agg(F.avg(right.cast("double")).alias("accuracy"))
    per = per.withColumn("spread", F.lit(None).cast("double")).cache()
    summary = per.groupBy("model").agg(F.avg("accuracy").alias("accuracy"), (2 * F.stddev_pop("accuracy")).alias("spread"))
    return per.unionByName(summary.select("model", F.lit(-1).alias("fold"), "accuracy", "spread"))


def _body_scaled(spark: SparkSession, root: str) -> DataFrame:
    rows = complete(screenings(spark, root, ["screening_id", *BODY]), BODY)
    scaled, _ = scaled_all(rows.select("screening_id", *[F.col(c).cast("double").alias(c) for c in BODY]), BODY)
    return scaled


def pca_measurements(spark: SparkSession, root: str) -> DataFrame:
    """First two principal components of the standardised measurements and their variance ratios."""
    scaled = _body_scaled(spark, root).cache()
    scores, _, ratios = pca(scaled, BODY, 2, ["screening_id"])
    return scores.withColumn("ratio1", F.lit(float(ratios[0]))).withColumn("ratio2", F.lit(float(ratios[1])))


def kmeans_restarts(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Best of ten seeded k-means runs (k = 4); each row's cluster and squared distance to its centre."""
    scaled = _body_scaled(spark, root).cache()
    centers, _, _ = cluster.kmeans_best(scaled, BODY, k, KMEANS_SEEDS, max_iter=100, tol=1e-4)
    nn = cluster.nearest(BODY, centers)
    return scaled.select("screening_id", nn["cluster"].cast("int").alias("cluster"), nn["d2"].alias("d2"))


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    """One assignment step against the standardised rows with the four smallest screening_ids as centres."""
    scaled = _body_scaled(spark, root).cache()
    first = scaled.orderBy("screening_id").limit(4).collect()
    centers = np.array([[r[c] for c in BODY] for r in first])
    members, new, sse = cluster.assign_step(scaled, BODY, centers)
    rows = [(i, int(members[i]), [float(v) for v in new[i]], float(sse[i])) for i in range(len(centers))]
    return spark.createDataFrame(rows, "cluster int, members bigint, centroid array<double>, sse double")


def elbow_curve(spark: SparkSession, root: str, max_k: int = 10, runs: int = 3) -> DataFrame:
    """Best within-cluster sum of squares over seeded runs for k = 1..max_k (k = 1 exact)."""
    scaled = _body_scaled(spark, root).cache()
    row = scaled.agg(F.count(F.lit(1)).alias("n"), *[F.var_pop(c).alias(c) for c in BODY]).first()
    out = [(1, float(row["n"] * sum(row[c] for c in BODY)))]

    def costs(tried: list[tuple[int, int]]) -> list[float]:
        starts = [cluster.kmeans_fit(scaled, BODY, k, seed, max_iter=0)[0] for k, seed in tried]
        return [cost for _, cost in cluster.kmeans_together(scaled, BODY, starts)]

    tried = [(k, seed) for k in range(2, max_k + 1) for seed in KMEANS_SEEDS[:runs]]
    found = list(zip(tried, costs(tried)))
    for k in range(2, max_k + 1):
        cost = min(c for (of, _), c in found if of == k)
        if cost > out[-1][1]:  # worse than with a cluster less: all these runs were poor ones
            cost = min(cost, *costs([(k, seed) for seed in KMEANS_SEEDS[runs:]]))
        out.append((k, cost))
    return spark.createDataFrame(out, "k int, inertia double")


def segment_separation(spark: SparkSession, root: str) -> DataFrame:
    """How well the k-means segments are set apart, over all rows: silhouette by squared distance, and Davies-Bouldin."""
    scaled = _body_scaled(spark, root).cache()
    centers, _, _ = cluster.kmeans_best(scaled, BODY, 4, KMEANS_SEEDS)
    labelled = scaled.select(*BODY, cluster.nearest(BODY, centers)["cluster"].alias("cluster")).cache()
    found = (cluster.silhouette(labelled, BODY, "cluster"), cluster.davies_bouldin(labelled, BODY, "cluster"))
    return spark.createDataFrame([found], "silhouette_squared double, davies_bouldin double")


def som_map(spark: SparkSession, root: str, rows: int = 10, columns: int = 10, epochs: int = 20) -> DataFrame:
    """Batch SOM (10 x 10) on the standardised measurements: each row's cell and that cell's hit count."""
    scaled = _body_scaled(spark, root).cache()
    codebook = cluster.som_fit(scaled, BODY, rows, columns, epochs)
    projected = cluster.som_project(scaled, BODY, codebook, columns, ["screening_id"]).cache()
    hits = cluster.som_hits(projected, rows, columns)
    return projected.join(hits, ["som_row", "som_col"]).select("screening_id", "som_row", "som_col", "hits")


def screening_rule_labels(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Relabel the cohort from measurements with the noisy rule base (hashed draws per screening).

    First matching rule wins its draw or leaves the row healthy; then 5% of
    healthy rows get one of the three diseases and 5% of diseased rows (after
    that pass) become healthy.
    """
    s = screenings(spark, root)

    def u(stream: str):
        return hashed_uniform(seed, stream, F.col("screening_id"))

    g, b, sbp, age = (F.col(c) for c in ("blood_glucose", "bmi", "systolic_bp", "age"))
    diabetes = (g > 7.5) & (b > 28)
    hyper = (sbp > 145) | ((sbp > 135) & (age > 60))
    heart = risk_points() >= 5
    first = (
        F.when(diabetes, F.when(u("rule") < 0.9, F.lit(DIABETES)).otherwise(F.lit(HEALTHY)))
        .when(hyper, F.when(u("rule") < 0.85, F.lit("Гіпертонія")).otherwise(F.lit(HEALTHY)))
        .when(heart, F.when(u("rule") < 0.8, F.lit("Хвороба серця")).otherwise(F.lit(HEALTHY)))
        .otherwise(F.lit(HEALTHY))
    )
    diseases = F.array(F.lit(DIABETES), F.lit("Гіпертонія"), F.lit("Хвороба серця"))
    pick = F.element_at(diseases, (F.floor(u("pick") * 3) + 1).cast("int"))
    second = F.when((F.col("_l1") == HEALTHY) & (u("sick") < 0.05), pick).otherwise(F.col("_l1"))
    third = F.when((F.col("_l2") != HEALTHY) & (u("heal") < 0.05), F.lit(HEALTHY)).otherwise(F.col("_l2"))
    return s.select("screening_id", first.alias("_l1")).withColumn("_l2", second).select("screening_id", third.alias("label"))


def tournament_sample(spark: SparkSession, root: str, n: int = 1000, size: int = 3, seed: int = 42) -> DataFrame:
    """Tournament selection on risk score (lower wins, ties to smaller screening_id)."""
    scored = screenings(spark, root).select("screening_id", risk_points().alias("score"))
    return sampling.tournament(scored, "screening_id", "score", n, size, seed)


def rank_weighted_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Draws with replacement weighted by N - rank of blood glucose."""
    rows = screenings(spark, root, ["screening_id", "blood_glucose"])
    return sampling.rank_weighted_draws(rows, "screening_id", "blood_glucose", n, seed)


def proportional_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Draws with replacement weighted by 1 / (|glucose - 5.5| + 1e-4)."""
    rows = screenings(spark, root, ["screening_id", "blood_glucose"]).where(F.col("blood_glucose").isNotNull())
    weighted = rows.withColumn("_weight", F.lit(1.0) / (F.abs(F.col("blood_glucose").cast("double") - 5.5) + 1e-4))
    return sampling.weighted_draws(weighted, "screening_id", "_weight", n, seed, "proportional")


def _glucose_age_loss(spark: SparkSession, root: str) -> fitting.LeastSquaresLoss:
    rows = screenings(spark, root, ["age", "blood_glucose"]).where(F.col("blood_glucose").isNotNull() & F.col("age").isNotNull())
    u = (F.col("age").cast("double") - 50.0) / 20.0
    return fitting.LeastSquaresLoss(rows, [F.lit(1.0), u], F.col("blood_glucose"))


def glucose_trend_gradient_fit(spark: SparkSession, root: str) -> DataFrame:
    """Line g = a + b (age - 50)/20 by fixed-step gradient descent (step 0.1); one row per step."""
    history = fitting.gradient_descent(_glucose_age_loss(spark, root), [0.0, 0.0], lr=0.1, max_iter=200, tol=1e-6)
    return spark.createDataFrame([(s, float(w[0]), float(w[1]), float(v)) for s, w, v in history], "step int, a double, b double, loss double")


def glucose_trend_conjugate_fit(spark: SparkSession, root: str) -> DataFrame:
    """The same line by Fletcher-Reeves conjugate gradient with Armijo backtracking."""
    it, w, value = fitting.conjugate_gradient(_glucose_age_loss(spark, root), [0.0, 0.0], "fletcher-reeves", max_iter=100)
    return spark.createDataFrame([(int(it), float(w[0]), float(w[1]), float(value))], "iterations int, a double, b double, loss double")


def route_length(spark: SparkSession, root: str) -> DataFrame:
    """Length of each patient's closed route through their screenings in (BMI, glucose) space,
    visiting stops by screening date (ties by id) and returning to the first."""
    rows = complete(screenings(spark, root, ["screening_id", "patient_id", "screened_on", "bmi", "blood_glucose"]), ["bmi", "blood_glucose"])
    stops = rows.select("patient_id", "screening_id", "screened_on", F.col("bmi").cast("double").alias("x"), F.col("blood_glucose").cast("double").alias("y"))
    return route_length_op(stops, ["x", "y"], ["screened_on", "screening_id"], ["patient_id"])



def anfis_glucose(spark: SparkSession, root: str, n_terms: int = 3, epochs: int = 30, lr: float = 0.05) -> DataFrame:
    """Neuro-fuzzy model of blood glucose from BMI and age.

    Inputs are standardised with the training rows' statistics; every pair of
    ``n_terms`` Gaussian terms is a first-order Sugeno rule.  One row per epoch
    gives the training and test mean squared error before that epoch's update.
    """
    rows = complete(screenings(spark, root, ["screening_id", "bmi", "age", "blood_glucose"]), ["bmi", "age", "blood_glucose"])
    rows = rows.select("screening_id", *[F.col(c).cast("double").alias(c) for c in ["bmi", "age", "blood_glucose"]])
    rows = rows.join(split_of(spark, root), "screening_id")
    scaled, _ = scaled_training(rows, ["bmi", "age"])
    data = scaled.withColumn("_train", F.col("split") == "train")
    model = Anfis(n_terms=n_terms, lr=lr)
    history = model.fit(data, ["bmi", "age"], "blood_glucose", "_train", epochs=epochs)
    return spark.createDataFrame(
        [(int(e), float(tr), None if te is None else float(te)) for e, tr, te in history],
        "epoch int, train_mse double, test_mse double",
    )
