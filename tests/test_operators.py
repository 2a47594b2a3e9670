"""Operators on small tables built here, including nulls, NaN, ties and repeated rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.functions.scalars import income_band, monthly_installment, strip_whitespace_expr, tenure_years
from tabwright.operators import profile
from tabwright.operators.clean import fill_group_median, fill_mode, replace_outliers
from tabwright.operators.encode import (
    bin_left_closed,
    bin_right_closed,
    collapse_rare,
    label_encode_frequency,
    label_encode_sorted,
    one_hot,
    standard_scale,
)
from tabwright.operators.indexing import add_row_index
from tabwright.operators.quantiles import approx_quantiles, exact_quantiles


def values_df(spark, values, name="x"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], f"{name} double")


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_exact_quantiles_match_numpy_over_any_ranges(spark, partitions):
    rng = random.Random(3)
    rows = []
    for g in range(3):
        for _ in range(400 + 100 * g):
            v = rng.choice([rng.lognormvariate(3, 1), 7.0, float(rng.randint(0, 20))])
            rows.append((g, v, None if rng.random() < 0.05 else v * 3 - 1))
    rows += [(1, float("nan"), None), (2, None, float("nan"))]
    df = spark.createDataFrame(rows, "g int, a double, b double")
    probs = {"p0": 0.0, "q1": 0.25, "med": 0.5, "q3": 0.75, "p1": 1.0}
    got = exact_quantiles(df, ["a", "b"], probs, by=["g"], partitions=partitions).collect()
    assert len(got) == 6
    for r in got:
        col = 1 if r["column_name"] == "a" else 2
        xs = [row[col] for row in rows if row[0] == r["g"] and row[col] is not None and not math.isnan(row[col])]
        assert r["n"] == len(xs)
        for k, p in probs.items():
            assert r[k] == pytest.approx(float(np.quantile(xs, p)), rel=1e-12, abs=1e-9)


def test_quartiles_of_the_documented_example(spark):
    r = exact_quantiles(values_df(spark, [1, 2, 4, 10]), ["x"], {"a": 0.25, "b": 0.5, "c": 0.75}).first()
    assert (r["a"], r["b"], r["c"]) == (1.75, 3.0, 5.5)


def test_approx_quantiles_stay_within_rank_error(spark):
    xs = [float(i) for i in range(5000)]
    r = approx_quantiles(values_df(spark, xs), ["x"], {"m": 0.5}, accuracy=1000).first()
    assert abs(r["m"] - 2499.5) <= 5000 / 1000 + 1


def test_describe_statistics_and_skewness(spark):
    df = values_df(spark, [1, 2, 4, 10, None, float("nan")])
    d = profile.describe_numeric(df, ["x"]).first()
    assert d["count"] == 4 and d["std"] == pytest.approx(4.031129, abs=1e-6)
    assert (d["p25"], d["p50"], d["p75"]) == (1.75, 3.0, 5.5)
    s = profile.skewness(df, "x").first()
    assert s["n"] == 4 and s["skewness"] == pytest.approx(1.469335, abs=1e-6)
    assert profile.skewness(values_df(spark, [3, 3, 3]), "x").first()["skewness"] is None
    assert profile.skewness(values_df(spark, [1, 2]), "x").first()["skewness"] is None


def test_iqr_fences_and_outlier_replacement(spark):
    df = values_df(spark, [-100, 1, 2, 3, 4, 5, 6, 100])
    b = profile.iqr_bounds(df, ["x"]).first()
    assert (b["lower"], b["upper"], b["below"], b["above"]) == (-3.5, 10.5, 1, 1)
    out, _ = replace_outliers(df, ["x"])
    assert sorted(r["x"] for r in out.collect()) == [1, 2, 3, 3.5, 3.75, 4, 5, 6]
    single, _ = replace_outliers(df, ["x"], sequential=False)
    assert sorted(r["x"] for r in single.collect()) == [1, 2, 3, 3.5, 3.5, 4, 5, 6]


def test_missing_profile_counts_nan_and_handles_empty(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "x double, s string")
    got = {r["column_name"]: (r["missing_count"], r["missing_percent"]) for r in profile.missing_profile(df).collect()}
    assert got == {"x": (2, 66.67), "s": (1, 33.33)}
    empty = profile.missing_profile(df.limit(0)).collect()
    assert {r["missing_percent"] for r in empty} == {0.0}


def test_mode_ignores_missing_and_breaks_ties_low(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,), (None,)], "s string")
    assert profile.column_modes(df, ["s"]).first()["mode"] == "a"
    assert fill_mode(df, ["s"]).where(F.col("s").isNull()).count() == 0
    all_null = spark.createDataFrame([(None,), (None,)], "s string")
    r = profile.column_modes(all_null, ["s"]).first()
    assert r["mode"] is None and r["mode_count"] == 0


def test_numbers_tie_by_numeric_order(spark):
    df = spark.createDataFrame([(10,), (9,), (10,), (9,)], "p long")
    assert profile.column_modes(df, ["p"], numeric_order=["p"]).first()["mode"] == "9"


def test_row_index_is_dense_and_ordered(spark):
    rows = [(i * 7 % 101, f"v{i}") for i in range(101)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(5)
    got = add_row_index(df, ["k"], name="i", start=1, partitions=4).collect()
    assert sorted((r["i"], r["k"]) for r in got) == [(i + 1, i) for i in range(101)]


def test_group_median_fill_leaves_empty_groups_missing(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 3.0), ("a", None), ("b", None), (None, 5.0), (None, None)], "g string, c double"
    )
    got = sorted((r["g"] or "", r["c"]) for r in fill_group_median(df, "c", ["g"]).collect() if r["c"] is not None or True)
    assert ("a", 2.0) in got and ("b", None) in got and got.count(("", 5.0)) == 2


def test_grade_bins_at_the_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 5, 6, 30, 35, 36]], "grade long")
    right = [r[0] for r in df.select(bin_right_closed("grade")).collect()]
    left = [r[0] for r in df.select(bin_left_closed("grade")).collect()]
    assert right == [None, "A", "A", "B", "F", "G", None]
    assert left == ["A", "A", "B", "B", "G", "G", "Unknown"]


def test_code_orders(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), (None,)], "c string")
    sorted_codes = {r["c0"]: r["c"] for r in label_encode_sorted(df.withColumn("c0", F.col("c")), ["c"]).collect()}
    assert sorted_codes == {"a": 0, "b": 1, "z": 2, None: None}
    freq = {r["c"]: r["c_encoded"] for r in label_encode_frequency(df, "c").collect()}
    assert freq == {"z": 0, "a": 1, "b": 2, None: None}


def test_one_hot_sorted_and_null_all_zero(spark):
    df = spark.createDataFrame([("SEA",), ("PDX",), (None,)], "origin string")
    out = one_hot(df, "origin")
    assert out.columns == ["origin_PDX", "origin_SEA"]
    assert sorted(tuple(r) for r in out.collect()) == [(0, 0), (0, 1), (1, 0)]


def test_rare_values_collapse_strictly_under_threshold(spark):
    rows = [("common",)] * 189 + [("edge",)] * 2 + [("rare",)] + [("other",)] * 8
    out = collapse_rare(spark.createDataFrame(rows, "p string"), "p", 1.0)
    counts = {r["p"]: r["count"] for r in out.groupBy("p").count().collect()}
    assert counts == {"common": 189, "edge": 2, "other": 9}


def test_standard_scale_has_zero_mean_unit_population_std(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (6.0, 5.0)], "a double, k double")
    out = standard_scale(df, ["a", "k"])
    stats = out.agg(F.avg("a"), F.stddev_pop("a"), F.max(F.abs("k"))).first()
    assert stats[0] == pytest.approx(0, abs=1e-12) and stats[1] == pytest.approx(1) and stats[2] == 0


def test_scalar_helpers(spark):
    df = spark.createDataFrame(
        [("< 1 year", 50000.0, 10000.0, 0.12), ("10+ years", 50000.5, 10000.0, 0.0), ("Not Specified", None, None, None)],
        "t string, inc double, p double, r double",
    )
    rows = df.select(
        tenure_years("t").alias("y"), income_band("inc").alias("b"), monthly_installment("p", "r", F.lit(36)).alias("m")
    ).collect()
    assert [r["y"] for r in rows] == [0, 10, None]
    assert [r["b"] for r in rows] == ["0-50k", ">150k", ">150k"]
    assert rows[0]["m"] == pytest.approx(332.143098, abs=1e-6) and rows[1]["m"] == pytest.approx(277.777778, abs=1e-6)
    text = spark.createDataFrame([("\t Current \n",)], "s string").select(strip_whitespace_expr("s")).first()[0]
    assert text == "Current"


def test_columns_identical_treats_null_as_equal(spark):
    df = spark.createDataFrame([("CA", "CA", 1.0, 1.0), (None, None, 2.0, 1.5), ("ca", "CA", None, None)], "a string, b string, x double, y double")
    got = {(r["left"], r["right"]): (r["mismatched_rows"], r["identical"]) for r in profile.columns_identical(df, [("a", "b"), ("x", "y")]).collect()}
    assert got == {("a", "b"): (1, False), ("x", "y"): (1, False)}


def test_distinct_counts_keep_large_integers_apart(spark):
    big = 2**60
    df = spark.createDataFrame([(big, 1.5, "a"), (big + 1, 1.5, "a"), (None, float("nan"), None)], "i long, x double, s string")
    got = {r["column_name"]: r["distinct_count"] for r in profile.distinct_count_per_column(df).collect()}
    assert got == {"i": 2, "x": 2, "s": 1}
