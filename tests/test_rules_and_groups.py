"""Rules applied to baskets, survival compared between groups, and surfaces over even grids, against plain loops."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.functions.fuzzy import _membership_np
from quarry.operators.association import recommend
from quarry.operators.relational import nearest_on_axis
from quarry.plans import baskets, lineitem_fuzzy as fuzzy


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_recommendations_follow_the_strongest_rule(spark, request, folder):
    root = request.getfixturevalue(folder)
    rules = [(set(r["antecedent"]), set(r["consequent"]), r["confidence"]) for r in baskets.association_rules(spark, root).collect()]
    wanted = {}
    for r in baskets.baskets_of(spark, root).collect():
        held = set(r["items"])
        fits = [(-c, ", ".join(sorted(a)) + " => " + ", ".join(sorted(b)), sorted(b)) for a, b, c in rules if a <= held and not b & held]
        if fits:
            confidence, text, items = min(fits)
            wanted[r["basket_id"]] = (items, text, pytest.approx(-confidence))
    assert {r[0]: tuple(r)[1:] for r in baskets.basket_recommendations(spark, root).collect()} == wanted
    assert wanted


def test_no_rules_and_ties(spark):
    held = spark.createDataFrame([(1, ["b", "a"]), (2, ["a", "b"]), (3, []), (4, ["a", "b", "c", "d"])], "id int, items array<string>")
    rules = spark.createDataFrame([(["a"], ["d"], 0.5), (["a", "b"], ["c"], 0.5), (["b"], ["a"], 0.9)], "antecedent array<string>, consequent array<string>, confidence double")
    got = {r["id"]: (r["recommended"], r["rule"]) for r in recommend(held, "items", rules).collect()}
    assert got == {1: (["d"], "a => d"), 2: (["d"], "a => d")}
    assert recommend(held, "items", rules.limit(0)).count() == 0


def plain_log_rank(rows):
    groups = sorted({g for g, *_ in rows}, key=lambda g: (g is not None, g))
    expected, v = np.zeros(len(groups)), np.zeros((len(groups),) * 2)
    for t in sorted({t for _, t, hit in rows if hit}):
        risk = np.array([sum(h == g and u >= t for h, u, _ in rows) for g in groups], float)
        r, d = risk.sum(), sum(u == t and hit for _, u, hit in rows)
        expected += d * risk / r
        if r > 1:
            v += d * (r - d) / (r - 1) * (np.diag(risk / r) - np.outer(risk, risk) / r**2)
    observed = np.array([sum(h == g and hit for h, _, hit in rows) for g in groups])
    seen = np.flatnonzero(expected > 0)[:-1]
    off = (observed - expected)[seen]
    return groups, observed.tolist(), expected.tolist(), float(off @ np.linalg.solve(v[np.ix_(seen, seen)], off)), len(seen)


def test_grid_scores(spark, odd):
    got = {(r["i"], r["j"]): r for r in fuzzy.scenario_grid_scores(spark, odd).collect()}
    assert len(got) == 225
    assert got[0, 0]["mamdani"] == pytest.approx(125 / 3) and got[14, 0]["mamdani"] == pytest.approx(-25)
    assert got[0, 0]["sugeno"] == pytest.approx(50) and got[14, 14]["sugeno"] == pytest.approx(10.4)
    counts = dict.fromkeys(got, 0)
    for q, d in fuzzy._lineitem(spark, odd).select("l_quantity", "l_discount").collect():
        if q is None or d is None or math.isnan(q) or math.isnan(d):
            continue
        x1, x2 = min(3, max(-7, -7 + (float(q) - 1) * 10 / 49)), min(1.7, max(-4.4, -4.4 + float(d) * 61))
        nearest = lambda x, axis: min(range(15), key=lambda k: (round(abs(got[(k, 0) if axis == "x1" else (0, k)][axis] - x), 9), k))
        counts[nearest(x1, "x1"), nearest(x2, "x2")] += 1
    assert {k: r["inputs"] for k, r in got.items()} == counts


def test_ties_on_an_axis_go_to_the_smaller_number(spark):
    values = spark.createDataFrame([(-9.0,), (0.0,), (0.5,), (0.51,), (1.5,), (9.0,)], "v double")
    assert [r[0] for r in values.select(nearest_on_axis(F.col("v"), 0.0, 3.0, 4)).collect()] == [0, 0, 0, 1, 1, 3]


def test_controllers_agree_where_their_rules_balance(spark, odd):
    """Where as much speaks for opening as for closing the valve, both outputs are zero and have no sign."""
    even = np.linspace(-10, 10, 20_001)

    def plainly(system, temp, head):
        member = lambda term, v: _membership_np(term, np.atleast_1d(v))
        levels = {o: 0.0 for o in system.out_terms}
        for a, b, o in system.rules:
            levels[o] = max(levels[o], min(member(system.x_terms[a], temp)[0], member(system.y_terms[b], head)[0]))
        mu = np.max([np.minimum(level, member(system.out_terms[o], even)) for o, level in levels.items()], axis=0)
        area = mu.sum()
        return None if area < 1e-9 else float((mu * even).sum() / area)

    pairs = fuzzy.valve_inputs(fuzzy._lineitem(spark, odd)).groupBy("temp", "head").count().collect()
    points = differ = balanced = 0
    for temp, head, n in pairs:
        a, b = (None, None) if temp is None or head is None else (plainly(s, temp, head) for s in (fuzzy.VALVE_A, fuzzy.VALVE_B))
        if a is not None and b is not None:
            sign = [0 if abs(v) < 1e-12 else math.copysign(1, v) for v in (a, b)]
            points, differ, balanced = points + n, differ + n * (sign[0] != sign[1]), balanced + (sign == [0, 0])
    got = fuzzy.valve_system_disagreement(spark, odd).first()
    assert balanced and got["points"] == points
    assert got["pct_sign_change"] == pytest.approx(100 * differ / points, abs=1e-9)


def test_missing_inputs_give_no_output(spark):
    """Made-up rows without a quantity or a discount."""
    rows = spark.createDataFrame([(1, 1, None, 0.05), (2, 1, 10.0, None), (3, 1, float("nan"), 0.05), (4, 1, 10.0, 0.05)], "l_orderkey long, l_linenumber int, l_quantity double, l_discount double")
    for inputs in (fuzzy.surface_inputs(rows), fuzzy.valve_inputs(rows)):
        missing = {r[0]: [v is None for v in r[2:]] for r in inputs.collect()}
        assert missing == {1: [True, False], 2: [False, True], 3: [True, False], 4: [False, False]}
