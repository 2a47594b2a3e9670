"""New loans prepared with figures fitted on older ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabwright.plans import loans, new_loans, warehouse

from .conftest import data_dir


def by_loan(df):
    return {r["loan_id"]: r.asDict() for r in df.collect()}


def same(a, b):
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def raw(spark):
    return loans.read_loans(spark, data_dir("odd")).where("loan_id % 4 = 0").cache()


@pytest.fixture(scope="module")
def figures(spark, raw, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("figures") / "run")
    new_loans.save_figures(new_loans.fit_preparation(raw), folder)
    return new_loans.load_figures(spark, folder)


def test_the_history_itself_comes_out_as_in_the_whole_job(raw, figures):
    whole, again = by_loan(warehouse.prepare_loans(raw).clean), by_loan(new_loans.prepare_with(figures, raw))
    assert whole.keys() == again.keys()
    for loan, row in whole.items():
        assert row.keys() == again[loan].keys()
        assert all(same(v, again[loan][c]) for c, v in row.items()), loan


def test_a_loan_does_not_depend_on_its_delivery(raw, figures):
    whole = by_loan(new_loans.prepare_with(figures, raw))
    part = by_loan(new_loans.prepare_with(figures, raw.where("loan_id % 12 = 0")))
    assert part and all(whole[loan] == row for loan, row in part.items())


def test_values_that_the_history_lacks(raw, figures):
    strange = raw.limit(1).withColumns({"state": F.lit("zz"), "purpose": F.lit("moon trip"), "home_ownership": F.lit("TENT"), "int_rate": F.lit(None).cast("double")})
    row = new_loans.prepare_with(figures, strange).first().asDict()
    assert row["state"] is None and row["purpose_other"] == 1
    assert sum(v for c, v in row.items() if c.startswith("home_ownership_")) == 0
    rates = sorted(r["int_rate"] for r in raw.select("loan_id", "int_rate").distinct().collect() if r["int_rate"] is not None and not math.isnan(r["int_rate"]))
    assert row["int_rate"] == pytest.approx((rates[(len(rates) - 1) // 2] + rates[len(rates) // 2]) / 2)


def test_only_new_loans_come_back(spark, raw, scratch_dir):
    found = new_loans.prepare_new_loans(spark, raw, f"{scratch_dir}/figures")
    year = F.year(F.try_to_date("issue_date", "d MMMM yyyy"))
    assert {r["loan_id"] for r in found.select("loan_id").collect()} == {r["loan_id"] for r in raw.where(year >= 2019).collect()}
    assert found.select("Issue Year").distinct().count() == 1


def test_an_empty_history_and_an_empty_delivery(raw, figures):
    none = raw.where("false")
    assert new_loans.prepare_with(figures, none).count() == 0
    row = new_loans.prepare_with(new_loans.fit_preparation(none), raw.limit(1)).first()
    assert row["state"] is None and row["loan_amount"] is None
