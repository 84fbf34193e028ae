"""Stored models and their predictions, against NumPy over the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.plans import cohort_models, cohort_scoring as scoring
from quarry.plans.cohort import DIABETES, FEATURES, MEASUREMENTS


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def cohort(spark, folder):
    rows = spark.read.parquet(f"{folder}/screenings.parquet").toPandas()
    rows["smoker"] = rows["smoking_status"].map({"Так": 1.0, "Ні": 0.0})
    rows["male"] = rows["sex"].map({"Чоловік": 1.0, "Жінка": 0.0})
    rows = rows.astype({c: float for c in FEATURES})
    split = cohort_models.train_test_split(spark, folder).toPandas()
    return rows.merge(split, on="screening_id")


def test_diabetes_scores_of_latest_screenings(spark, folder, cohort):
    rows = cohort.dropna(subset=FEATURES).sort_values(["screened_on", "screening_id"])
    latest = rows.groupby("patient_id").tail(1)
    rest = rows.drop(latest.index)
    mean, std = rest[FEATURES].mean(), rest[FEATURES].std(ddof=0).replace(0, 1)
    x = np.column_stack([(rest[FEATURES] - mean) / std, np.ones(len(rest))])
    y, w, n = (rest["target_disease"] == DIABETES).to_numpy(float), np.zeros(len(FEATURES) + 1), len(rest)
    penalty = np.diag([1.0 / n] * len(FEATURES) + [0.0])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / n + penalty, x.T @ (p - y) / n + penalty @ w)
    wanted = 1 / (1 + np.exp(-np.column_stack([(latest[FEATURES] - mean) / std, np.ones(len(latest))]) @ w))
    got = {r["patient_id"]: r for r in scoring.patient_diabetes_scores(spark, folder).collect()}
    assert sorted(got) == sorted(latest["patient_id"])
    for (_, row), probability in zip(latest.iterrows(), wanted):
        r = got[row["patient_id"]]
        assert r["screening_id"] == row["screening_id"] and r["actual"] == (row["target_disease"] == DIABETES)
        assert r["probability"] == pytest.approx(probability, abs=1e-6)


def test_ledoit_wolf_discriminant(spark, folder, cohort):
    rows = cohort.dropna(subset=MEASUREMENTS)
    train = rows["split"] == "train"
    x = ((rows[MEASUREMENTS] - rows.loc[train, MEASUREMENTS].mean()) / rows.loc[train, MEASUREMENTS].std(ddof=0)).to_numpy()
    levels, y, train = sorted(set(cohort["target_disease"])), rows["target_disease"].to_numpy(), train.to_numpy()
    means, priors, weights, covariance = [], [], [], np.zeros((4, 4))
    for level in levels:
        group = x[train & (y == level)]
        n, std = len(group), group.std(axis=0)
        z = (group - group.mean(axis=0)) / std
        s = z.T @ z / n
        target = np.trace(s) / 4 * np.eye(4)
        distance = ((s - target) ** 2).sum()
        noise = min(distance, np.mean([((np.outer(v, v) - s) ** 2).sum() for v in z]) / n)
        weights.append(noise / distance)
        covariance += n / train.sum() * ((1 - weights[-1]) * s + weights[-1] * target) * np.outer(std, std)
        means.append(group.mean(axis=0))
        priors.append(n / train.sum())
    inverse = np.linalg.inv(covariance)
    scores = [-0.5 * np.einsum("ni,ij,nj->n", x - m, inverse, x - m) + np.log(p) for m, p in zip(means, priors)]
    wanted = dict(zip(rows["screening_id"][~train], np.array(levels)[np.argmax(scores, axis=0)][~train]))
    assert {r["screening_id"]: r["predicted"] for r in scoring.auto_shrinkage_lda(spark, folder).collect()} == wanted
    stored = {r["label"]: r["shrinkage"] for r in spark.table(scoring.SHRINKAGE_TABLE).collect()}
    assert [stored[level] for level in levels] == pytest.approx(weights) and 0 <= min(weights) and max(weights) <= 1


def test_glucose_predictions_follow_from_the_stored_model(spark, folder, cohort):
    got = scoring.anfis_glucose_predictions(spark, folder, epochs=8).toPandas().merge(cohort[["screening_id", "bmi", "age", "blood_glucose"]], on="screening_id")
    assert len(got) == len(cohort.dropna(subset=["bmi", "blood_glucose"])) and np.allclose(got["actual"], got["blood_glucose"])
    terms = spark.table(scoring.GLUCOSE_TERMS_TABLE).toPandas().sort_values("term")
    rules = spark.table(scoring.GLUCOSE_RULES_TABLE).toPandas()
    inputs, shares = [], []
    for name in ("bmi", "age"):
        t = terms[terms["input"] == name]
        inputs.append(((got[name] - t["mean"].iloc[0]) / t["std"].iloc[0]).to_numpy())
        mu = np.exp(-((inputs[-1][:, None] - t["centre"].to_numpy()) ** 2) / (2 * t["width"].to_numpy() ** 2))
        shares.append(mu / mu.sum(axis=1, keepdims=True))
    wanted = sum(shares[0][:, r["bmi_term"]] * shares[1][:, r["age_term"]] * (r["bmi"] * inputs[0] + r["age"] * inputs[1] + r["constant"])
                 for r in rules.astype({"bmi_term": int, "age_term": int}).to_dict("records"))
    assert np.allclose(got["predicted"], wanted) and np.allclose(got["error"], got["predicted"] - got["actual"])
    train = got[got["split"] == "train"]
    plane = np.column_stack([train["bmi"], train["age"], np.ones(len(train))])
    residual = train["actual"] - plane @ np.linalg.lstsq(plane, train["actual"], rcond=None)[0]
    assert (train["error"] ** 2).mean() <= 1.01 * (residual**2).mean()
    test = got[got["split"] == "test"]
    assert spark.table(scoring.GLUCOSE_TEST_TABLE).first()[0] == pytest.approx((test["error"] ** 2).mean())
    loss = [r["mean_squared_error"] for r in spark.table(scoring.GLUCOSE_LOSS_TABLE).orderBy("epoch").collect()]
    assert len(loss) == 9 and min(loss) < loss[0] and min(loss) == pytest.approx((train["error"] ** 2).mean())


def test_far_away_inputs_still_get_a_prediction(spark):
    from quarry.operators.fuzzy import Anfis

    model = Anfis()
    model.theta = np.arange(27.0)
    rows = spark.createDataFrame([(1e3, -1e3), (0.1, 0.2), (None, 0.0)], "a double, b double")
    got = [r[0] for r in rows.select(model.predict(F.col("a"), F.col("b"))).collect()]
    wanted = Anfis._forward(np.array([[1e3, -1e3], [0.1, 0.2]]), model.centres, model.widths, model.theta)[-1]
    assert got[:2] == pytest.approx(wanted.tolist()) and got[2] is None


def test_slopes_of_the_neuro_fuzzy_loss():
    """The gradient of centres and widths equals finite differences of the loss."""
    import pandas as pd

    from quarry.operators.fuzzy import Anfis

    random = np.random.default_rng(1)
    rows = pd.DataFrame({"a": random.normal(size=50), "b": random.normal(size=50), "y": random.normal(size=50), "t": [True] * 50})
    model = Anfis()
    model.theta = random.normal(size=27)
    sums = lambda: next(model.epoch_sums(iter([rows]), ["a", "b"], "y", "t"))["sums"][0]
    slope = sums()[-16:-4].reshape(2, 2, 3)
    for part, values in enumerate((model.centres, model.widths)):
        for at in np.ndindex(2, 3):
            values[at] += 1e-5
            above = sums()[-4]
            values[at] -= 2e-5
            below = sums()[-4]
            values[at] += 1e-5
            assert slope[part][at] == pytest.approx((above - below) / 2e-5 / 2, rel=1e-4, abs=1e-6)
