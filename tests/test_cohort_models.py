"""Models, clusters and samples over the screening cohort, against NumPy or the laws they must keep."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators import relational, sampling
from quarry.plans import cohort_models as models
from quarry.plans.cohort import BODY, MEASUREMENTS


@pytest.fixture(scope="module")
def cohort(spark, small):
    """All screenings as pandas, indexed by screening_id, measurements as floats."""
    rows = spark.read.parquet(f"{small}/screenings.parquet").toPandas().set_index("screening_id")
    return rows.astype({c: float for c in BODY})


@pytest.fixture(scope="module")
def body(cohort):
    """Standardised measurements of the complete rows."""
    x = cohort[BODY].dropna()
    return (x - x.mean()) / x.std(ddof=0)


def test_split_has_a_fifth_of_all_rows(spark, small, cohort):
    split = models.train_test_split(spark, small).toPandas().set_index("screening_id")["split"]
    assert sorted(split.index) == sorted(cohort.index) and (split == "test").sum() == -(-len(cohort) // 5)


def test_features_are_standardised_on_training_rows(spark, small):
    rows = models.screening_features(spark, small).toPandas()
    train = rows[rows["split"] == "train"][list(models.Z_NAMES.values())]
    assert np.allclose(train.mean(), 0, atol=1e-9) and np.allclose(train.std(ddof=0), 1)


@pytest.mark.parametrize("query,kind", [(models.lda_classify, "lda"), (models.shrinkage_lda, "shrunk"), (models.qda_classify, "qda")])
def test_discriminants_match_numpy(spark, small, cohort, query, kind):
    split = models.train_test_split(spark, small).toPandas().set_index("screening_id")["split"]
    rows = cohort.dropna(subset=MEASUREMENTS)
    of = split.reindex(rows.index)
    x = rows[MEASUREMENTS]
    x = ((x - x[of == "train"].mean()) / x[of == "train"].std(ddof=0)).to_numpy()
    y, train = rows["target_disease"].to_numpy(), (of == "train").to_numpy()
    levels = sorted(set(cohort["target_disease"]))
    groups = [x[train & (y == level)] for level in levels]
    pooled = sum((len(g) - 1) * np.cov(g.T) for g in groups) / (train.sum() - len(levels))
    if kind == "shrunk":
        pooled = 0.5 * pooled + 0.5 * np.trace(pooled) / 4 * np.eye(4)
    scores = []
    for g in groups:
        cov, off = np.cov(g.T) if kind == "qda" else pooled, x - g.mean(axis=0)
        scores.append(-0.5 * np.einsum("ni,ij,nj->n", off, np.linalg.inv(cov), off) - 0.5 * np.linalg.slogdet(cov)[1] + np.log(len(g) / train.sum()))
    want = dict(zip(rows.index[~train], np.array(levels)[np.argmax(scores, axis=0)][~train]))
    assert {r["screening_id"]: r["predicted"] for r in query(spark, small).collect()} == want


def test_forest_reports_agree(spark, small):
    report = models.classification_report(spark, small).toPandas()
    matrix = models.confusion_matrix(spark, small).toPandas()
    importances = models.forest_feature_importances(spark, small).toPandas()["importance"]
    assert importances.sum() == pytest.approx(1) and (importances >= 0).all()
    right = matrix.iloc[:, 2][matrix.iloc[:, 0] == matrix.iloc[:, 1]].sum()
    assert right / matrix.iloc[:, 2].sum() > 0.6 and len(matrix) == 16 and len(report) >= 4


def test_principal_components_match_numpy(spark, small, body):
    got = models.pca_measurements(spark, small).toPandas().set_index("screening_id").loc[body.index]
    values = np.sort(np.linalg.eigvalsh(np.cov(body.T)))[::-1]
    assert np.allclose([got["ratio1"].iloc[0], got["ratio2"].iloc[0]], values[:2] / values.sum())


def test_rows_are_nearest_their_own_segment(spark, small, body):
    got = models.kmeans_restarts(spark, small).toPandas().set_index("screening_id").loc[body.index]
    centres = body.groupby(got["cluster"]).mean().to_numpy()
    d2 = ((body.to_numpy()[:, None] - centres) ** 2).sum(-1)
    assert sorted(set(got["cluster"])) == [0, 1, 2, 3]
    assert np.mean(d2.argmin(1) == got["cluster"]) > 0.98
    assert got["d2"].sum() == pytest.approx(d2.min(1).sum(), rel=0.01)


def test_assignment_step_matches_numpy(spark, small, body):
    first = body.sort_index().to_numpy()[:4]
    d2 = ((body.to_numpy()[:, None] - first) ** 2).sum(-1)
    got = models.assign_clusters(spark, small).toPandas().sort_values("cluster")
    assert got["members"].tolist() == np.bincount(d2.argmin(1), minlength=4).tolist()
    assert got["sse"].sum() == pytest.approx(d2.min(1).sum())


def test_more_clusters_never_cost_more(spark, small, body):
    cost = [r["inertia"] for r in models.elbow_curve(spark, small, max_k=4, runs=2).collect()]
    assert cost[0] == pytest.approx((body.to_numpy() ** 2).sum()) and all(b <= 1.01 * a for a, b in zip(cost, cost[1:]))


def test_segments_are_set_apart(spark, small):
    got = models.segment_separation(spark, small).first()
    assert 0 < got["silhouette_squared"] < 1 and got["davies_bouldin"] > 0


def test_fits_find_the_least_squares_line(spark, small, cohort):
    rows = cohort[["age", "blood_glucose"]].dropna()
    slope, intercept = np.polyfit((rows["age"] - 50) / 20, rows["blood_glucose"], 1)
    conjugate = models.glucose_trend_conjugate_fit(spark, small).first()
    descent = models.glucose_trend_gradient_fit(spark, small).orderBy(F.desc("step")).first()
    for fit in (conjugate, descent):
        assert (fit["a"], fit["b"]) == pytest.approx((intercept, slope), abs=1e-3)


def test_samples_prefer_what_they_should(spark, small, cohort):
    for query in (models.tournament_sample, models.rank_weighted_sample, models.proportional_sample):
        got = query(spark, small).toPandas()
        assert sorted(got["draw"]) == list(range(1, 1001)) and set(got["screening_id"]) <= set(cohort.index)
        if query is not models.tournament_sample:
            drawn = cohort.loc[got["screening_id"], "blood_glucose"]
            assert (drawn - 5.5).abs().mean() < (cohort["blood_glucose"] - 5.5).abs().mean()


def test_draws_follow_the_weights_even_when_one_row_has_most(spark):
    rows = spark.range(1, 101).withColumn("w", F.when(F.col("id") == 7, 900.0).when(F.col("id") == 8, 0.0).otherwise(F.lit(100 / 98)))
    got = sampling.weighted_draws(rows, "id", "w", 5000).toPandas()
    assert len(got) == 5000 and 8 not in set(got["id"]) and (got["id"] == 7).mean() == pytest.approx(0.9, abs=0.02)
    assert sampling.weighted_draws(rows.where("id = 8"), "id", "w", 10).count() == 0


def test_cross_tab_of_very_many_columns(spark):
    rows = spark.range(12_000).select((F.col("id") % 2).alias("r"), F.col("id").alias("c"), F.lit(1).alias("n"))
    got = relational.cross_tab(rows, "r", "c", F.sum("n"), "n")
    assert tuple(got.agg(F.count("*"), F.sum("n")).first()) == (24_000, 12_000)
