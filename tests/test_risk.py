"""The risk model against Newton's method in numpy, and what its scores promise."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabwright.plans import risk
from tabwright.plans.loans import read_loans

from .conftest import data_dir

ISSUED = "year(try_to_date(issue_date, 'd MMMM yyyy'))"


def newton(x, y, rounds=50):
    """Intercept and weights that minimise mean log loss + 0.005 * sum of squared weights."""
    x = np.column_stack([np.ones(len(x)), x])
    keep = np.diag([0.0] + [0.01] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + keep, x.T @ (p - y) / len(x) + keep @ w)
    return w


def prepared(spark, n=400, outcome=None):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(n, len(risk.FEATURES))) * 50 + 7
    x[:, 7] = x[:, 3] / 30
    x[:, 5] = 36
    y = (draw.random(n) < 1 / (1 + np.exp(-(x[:, 0] - x[:, 4]) / 60))).astype(int) if outcome is None else np.full(n, outcome)
    x[::9, 1] = np.nan
    rows = [(i, int(u), *[None if j == 1 and i % 18 == 0 else float(v) for j, v in enumerate(r)]) for i, (u, r) in enumerate(zip(y, x))]
    return x, y, spark.createDataFrame(rows, ["loan_id", "unpaid", *risk.FEATURES])


def test_weights_equal_newtons(spark):
    x, y, df = prepared(spark)
    deviation = np.nanstd(x, axis=0)
    z = np.nan_to_num((x - np.nanmean(x, axis=0)) / np.where(deviation == 0, 1, deviation))
    w = newton(z, y)
    expected = 1 / (1 + np.exp(-(w[0] + z @ w[1:])))
    found = {r["loan_id"]: r["unpaid_probability"] for r in risk.score(risk.fit_risk(df), df).collect()}
    assert [found[i] for i in range(len(y))] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("outcome", [0, 1])
def test_one_outcome_only(spark, outcome):
    _, _, df = prepared(spark, 20, outcome)
    assert {r["unpaid_probability"] for r in risk.score(risk.fit_risk(df), df).collect()} == {float(outcome)}


def test_no_history(spark):
    _, _, df = prepared(spark, 20)
    assert {r["unpaid_probability"] for r in risk.score(risk.fit_risk(df.where("false")), df).collect()} == {None}


def test_scores_of_the_loan_book(spark, scratch_dir):
    raw = read_loans(spark, data_dir("odd"))
    whole = {r["loan_id"]: r for r in risk.score_new_loans(spark, raw, f"{scratch_dir}/whole").collect()}
    new = raw.where(f"{ISSUED} >= 2019").select("loan_id", "loan_status").collect()
    assert {r["loan_id"]: int(r["loan_status"].strip() in risk.UNPAID) for r in new} == {k: r["unpaid"] for k, r in whole.items()}
    assert all(0 < r["unpaid_probability"] < 1 for r in whole.values())
    fewer = raw.where(f"{ISSUED} < 2019 OR loan_id % 3 = 0")
    part = risk.score_new_loans(spark, fewer, f"{scratch_dir}/part").collect()
    assert part and all(math.isclose(r["unpaid_probability"], whole[r["loan_id"]]["unpaid_probability"], abs_tol=1e-8) for r in part)
