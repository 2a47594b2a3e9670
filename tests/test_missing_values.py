"""NaN counts as missing in every step, and copies of a loan count once."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabwright.operators import clean, columns, encode, profile
from tabwright.plans import fares, warehouse
from tabwright.plans.loans import read_loans
from tests.compare import same_rows
from tests.conftest import data_dir


def values(df, column):
    return [r[column] for r in df.orderBy("i").collect()]


def test_nan_is_missing(spark):
    df = spark.createDataFrame([(0, 1.0, 9.0), (1, math.nan, 8.0), (2, 3.0, 7.0), (3, None, 6.0)], "i int, x double, y double")
    assert values(clean.fill_median(df, ["x"]), "x") == [1.0, 2.0, 3.0, 2.0]
    assert values(clean.fill_from_column(df, "x", "y"), "x") == [1.0, 8.0, 3.0, 6.0]
    assert values(clean.fill_group_median(df.withColumn("g", F.lit("a")), "x", ["g"]), "x") == [1.0, 2.0, 3.0, 2.0]
    assert values(encode.standard_scale(df, ["x"]), "x") == [-1.0, None, 1.0, None]
    assert values(encode.min_max_scale(df, "x"), "x") == [0.0, None, 5.0, None]
    replaced = values(clean.replace_outliers(df, ["x"])[0], "x")
    assert math.isnan(replaced[1]) and replaced[3] is None


def test_separators_are_plain_text(spark):
    df = spark.createDataFrame([("ab|cd",)], "s string")
    assert [r["s"] for r in columns.split_explode(df, "s", "|").collect()] == ["ab", "cd"]


def test_equal_values_have_no_skewness(spark):
    assert profile.skewness(spark.createDataFrame([(0.1,)] * 3, "x double"), "x").first()["skewness"] is None


def test_fare_outlier_report(spark):
    df = spark.createDataFrame([(float(x),) for x in (-100, 1, 2, 3, 4, 5, 6, 100)], "fare_amount double")
    r = fares.fare_outlier_report(df).first()
    assert (r["lower"], r["upper"], r["median"], r["outliers"]) == (-3.5, 10.5, 3.5, 2)


def test_many_categories(spark):
    df = spark.range(1100).select(F.concat(F.lit("v"), "id").alias("c"))
    assert len(encode.categories(df, "c")) == 1100


def test_copies_of_loans_change_nothing(spark):
    raw = read_loans(spark, data_dir("sf0.001"))
    once, twice = (warehouse.prepare_loans(df) for df in (raw.distinct(), raw.unionByName(raw.limit(300))))
    assert twice.clean.count() == twice.clean.select("loan_id").distinct().count() == once.clean.count()
    for question in (warehouse.largest_loans, warehouse.state_with_most_unpaid, warehouse.top_grade_by_state):
        ok, why = same_rows(question(once).collect(), question(twice).select(*question(once).columns).collect())
        assert ok, why
