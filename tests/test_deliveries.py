"""Quartiles kept current from stored summaries, against all values sorted."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tabwright.operators.summaries import running_figures, summarise
from tabwright.plans import deliveries
from tabwright.plans.loans import read_loans

from .conftest import data_dir

ISSUED = "year(try_to_date(issue_date, 'd MMMM yyyy'))"


def check(rows, raw):
    """Exact figures are right, and every quartile has a rank close enough to the exact one."""
    loans = {r["loan_id"]: r for r in raw.withColumn("year", F.expr(ISSUED)).collect() if r["year"] is not None}.values()
    years = {r["year"] for r in loans}
    assert {(r["issue_year"], r["column_name"]) for r in rows} == {(y, c) for y in years for c in deliveries.AMOUNTS}
    assert len(rows) == len(years) * len(deliveries.AMOUNTS)
    for r in rows:
        values = sorted(v for x in loans if x["year"] <= r["issue_year"] and (v := x[r["column_name"]]) is not None and not math.isnan(v))
        assert r["count"] == len(values)
        if not values:
            assert [r[c] for c in ("min", "q1", "median", "q3", "max")] == [None] * 5
            continue
        assert (r["min"], r["max"]) == (values[0], values[-1])
        for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            first, last = bisect_left(values, r[name]) + 1, bisect_right(values, r[name])
            assert first <= last, "the quartile is one of the values"
            rank, allowed = share * len(values), max(1, 0.01 * len(values))
            assert first - allowed <= rank <= last + allowed, (r, first, last, rank)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_ranks_of_the_loan_book(spark, scale):
    check(deliveries.loan_quartiles_to_date_at(spark, data_dir(scale)).collect(), read_loans(spark, data_dir(scale)))


def test_year_by_year(spark, scratch_dir):
    raw = read_loans(spark, data_dir("odd")).cache()
    folder = f"{scratch_dir}/summaries"
    years = sorted(r[0] for r in raw.selectExpr(ISSUED).distinct().collect() if r[0] is not None)
    before = {}
    for year in years:
        deliveries.store_summaries(spark, raw.where(f"{ISSUED} = {year}"), folder)
        rows = deliveries.quartiles_to_date(spark, folder).collect()
        exact = {(r["issue_year"], r["column_name"]): (r["count"], r["min"], r["max"]) for r in rows}
        assert before.items() <= exact.items()
        before = exact
    deliveries.store_summaries(spark, raw, folder)  # all delivered again
    check(deliveries.quartiles_to_date(spark, folder).collect(), raw)


def test_missing_values_and_empty_parts(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1, None), (1, nan), (2, 5.0), (2, None), (3, nan)], "part int, v double")
    rows = running_figures(summarise(df, "part", ["v"]), "part", {"mid": 0.5}).orderBy("part").collect()
    assert [tuple(r) for r in rows] == [(1, "v", 0, None, None, None), (2, "v", 1, 5.0, 5.0, 5.0), (3, "v", 1, 5.0, 5.0, 5.0)]
    assert running_figures(summarise(df.where("false"), "part", ["v"]), "part", {"mid": 0.5}).count() == 0
