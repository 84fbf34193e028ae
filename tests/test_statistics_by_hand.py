"""Statistics of screenings and readings against plain recomputations with NumPy and pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from conftest import duck_over
from helpers import assert_same
from quarry.plans import cohort_models, cohort_stats, readings
from quarry.plans.cohort import BODY, HEALTHY, LABEL, MEASUREMENTS, screenings


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def cohort(spark, root) -> pd.DataFrame:
    rows = screenings(spark, root).toPandas()
    return rows.astype({c: float for c in BODY})


def by_label(df, column):
    return {r[LABEL]: r[column] for r in df.collect()}


def test_line_and_variance_analysis_match_sql(spark, root):
    con = duck_over(root)
    assert_same(cohort_stats.glucose_bmi_linear_fit(spark, root), con, cohort_stats.GLUCOSE_BMI_LINEAR_FIT_SQL)
    found = cohort_stats.anova_glucose_by_label(spark, root)
    assert_same(found.drop("f", "p"), con, cohort_stats.ANOVA_GLUCOSE_BY_LABEL_STATISTIC_SQL)
    r = found.first()
    assert r["f"] == pytest.approx(r["ssb"] / (r["k"] - 1) / (r["ssw"] / (r["n"] - r["k"]))) and 0 <= r["p"] <= 1


def test_correlations(spark, root, cohort):
    expected = cohort[BODY].corr()
    for r in cohort_stats.correlation_matrix(spark, root).collect():
        assert r["r"] == pytest.approx(expected.loc[r["row_var"], r["col_var"]])
    both = cohort.dropna(subset=["bmi", "blood_glucose"])
    study = {r[LABEL]: r for r in cohort_stats.correlation_study(spark, root).collect()}
    assert set(study) == set(both[LABEL])
    for label, rows in both.groupby(LABEL):
        if len(rows) > 3:
            r, ranks = study[label], rows[["bmi", "blood_glucose"]].rank()
            assert r["n"] == len(rows)
            assert r["pearson"] == pytest.approx(rows["bmi"].corr(rows["blood_glucose"]))
            assert r["spearman"] == pytest.approx(ranks["bmi"].corr(ranks["blood_glucose"]))
            half = 1.96 / math.sqrt(len(rows) - 3)
            assert (r["ci_low"], r["ci_high"]) == pytest.approx(tuple(np.tanh(np.arctanh(r["pearson"]) + np.array([-half, half]))))


def test_distance_from_the_healthy(spark, root, cohort):
    rows = cohort.dropna(subset=MEASUREMENTS)
    x, base = rows[MEASUREMENTS].to_numpy(), rows.loc[rows[LABEL] == HEALTHY, MEASUREMENTS].to_numpy()
    off = x - base.mean(axis=0)
    expected = np.sqrt(np.einsum("ni,ij,nj->n", off, np.linalg.inv(np.cov(base.T)), off))
    got = {r["screening_id"]: r["distance"] for r in cohort_stats.mahalanobis_from_healthy(spark, root).collect()}
    assert got == pytest.approx(dict(zip(rows["screening_id"], expected)), rel=1e-6)


def test_closed_routes(spark, root, cohort):
    rows = cohort.dropna(subset=["bmi", "blood_glucose"]).sort_values(["screened_on", "screening_id"])
    got = {r["patient_id"]: (r["stops"], r["length"]) for r in cohort_models.route_length(spark, root).collect()}
    assert len(got) == rows["patient_id"].nunique()
    for patient, stops in rows.groupby("patient_id"):
        at = stops[["bmi", "blood_glucose"]].to_numpy()
        assert got[patient] == (len(at), pytest.approx(np.hypot(*(np.roll(at, -1, axis=0) - at).T).sum()))


def test_rule_labels_are_noisy_but_reproducible(spark, small):
    got = {r["screening_id"]: r["label"] for r in cohort_models.screening_rule_labels(spark, small).collect()}
    rows = screenings(spark, small).toPandas()
    sick = (rows["blood_glucose"].astype(float) > 7.5) & (rows["bmi"].astype(float) > 28)
    well = (rows["blood_glucose"].astype(float) < 6) & (rows["bmi"].astype(float) < 28) & (rows["systolic_bp"] < 130) & (rows["cholesterol"] < 230)
    labels = rows["screening_id"].map(got)
    assert len(got) == len(rows)
    if sick.sum() > 10:
        assert (labels[sick] != HEALTHY).mean() > 0.6
    assert (labels[well] == HEALTHY).mean() > 0.85
    assert got == {r["screening_id"]: r["label"] for r in cohort_models.screening_rule_labels(spark, small).collect()}


def series_of(spark, root) -> dict:
    rows = readings.readings_series(spark, root).toPandas().sort_values("t")
    return {k: g["y"].to_numpy() for k, g in rows.groupby(["device_id", "metric"]) if np.isfinite(g["y"]).all()}


def test_partial_autocorrelation_solves_the_yule_walker_equations(spark, small):
    got = {(r["device_id"], r["metric"], r["lag"]): r["pacf"] for r in readings.series_pacf(spark, small).collect()}
    for key, y in series_of(spark, small).items():
        c, lags = y - y.mean(), min(20, len(y) // 2 - 1)
        if c @ c == 0:
            continue
        rho = np.array([c[: len(c) - k] @ c[k:] for k in range(lags + 1)]) / (c @ c)
        for k in range(1, lags + 1):
            i = np.arange(k)
            assert got[*key, k] == pytest.approx(np.linalg.solve(rho[np.abs(i[:, None] - i)], rho[1 : k + 1])[-1], abs=1e-7)


def test_stationary_series_stay_and_others_are_differenced(spark, small):
    tests = {(r["device_id"], r["metric"]): r["stationary"] for r in readings.adf_test(spark, small).collect()}
    rows = readings.make_stationary(spark, small).toPandas().sort_values("t")
    found = {k: g for k, g in rows.groupby(["device_id", "metric"])}
    for key, y in series_of(spark, small).items():
        d = found[key]["d"].iloc[0]
        assert tests[key] is None or d == (0 if tests[key] else 1)
        assert found[key]["z"].to_numpy() == pytest.approx(np.diff(y) if d else y)


def test_clean_load_accounts_for_every_reading(spark, root):
    con = duck_over(root)
    unusable = "value IS NULL OR isnan(value) OR isinf(value)"
    read, once, bad = con.execute(f"SELECT count(*), count(DISTINCT reading_id), count(DISTINCT reading_id) FILTER (WHERE {unusable}) FROM readings").fetchone()
    for _ in range(2):  # running it again leaves the same tables
        assert tuple(readings.readings_clean_load(spark, root).first()) == (read, read - once, bad, once - bad)
    stored = spark.table(readings.CLEAN_TABLE)
    assert stored.where("day <> to_date(measured_at)").count() == 0 and stored.select("reading_id").distinct().count() == once - bad
