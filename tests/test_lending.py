"""What the lending tables promise, on loans small enough to follow by hand."""

from __future__ import annotations

import datetime

import pytest

from tabwright.plans.lending import borrower_burden, repayments_by_month

LOANS = "loan_id long, loan_amount double, int_rate double, term string, issue_date string, loan_status string, annual_inc double"


def test_principal_adds_up_to_the_amounts_lent(spark):
    rows = [
        (1, 1200.0, 0.0, " 12 months", "31 January 2018", "Current", 10.0),
        (2, 1000.0, 0.12, "36 months", "4 May 2018", "Fully Paid", 10.0),
        (3, 500.0, 0.12, "36 months", "4 May 2018", "Default", 10.0),
        (4, 700.0, 0.1, "none", "4 May 2018", "Current", 10.0),
        (5, 700.0, 0.1, "36 months", "31 February 2018", "Current", 10.0),
        (6, 700.0, float("nan"), "36 months", "4 May 2018", "Current", 10.0),
    ]
    found = {r["month"]: r for r in repayments_by_month(spark.createDataFrame(rows, LOANS)).collect()}
    assert min(found) == datetime.date(2018, 2, 1) and max(found) == datetime.date(2021, 5, 1)
    assert sum(r["principal"] for r in found.values()) == pytest.approx(2700)
    assert sum(r["loans"] for r in found.values()) == 12 + 36 + 36
    june = found[datetime.date(2018, 6, 1)]
    assert june["interest"] == pytest.approx(15) and june["owed"] == pytest.approx(1500 + 1200 - 4 * 100)


def test_burden_counts_all_running_loans(spark):
    rows = [
        (1, 1200.0, 0.0, "12 months", "1 May 2017", "Current", 5000.0),
        (2, 2400.0, 0.0, "12 months", "1 May 2018", None, None),
        (3, 9900.0, 0.0, "12 months", "1 May 2018", "Fully Paid", 6000.0),
        (4, 1200.0, 0.0, "12 months", "unknown", "Current", 0.0),
        (5, 1200.0, 0.0, "12 months", "1 May 2018", "Charged Off", 100.0),
    ]
    owners = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a"), (3, "a"), (4, "b"), (5, "c")], "loan_id long, customer_id string")
    found = borrower_burden(spark.createDataFrame(rows, LOANS), owners)
    assert {tuple(r) for r in found.collect()} == {("a", 2, 300.0, 6000.0, 0.6), ("b", 1, 100.0, 0.0, None)}
