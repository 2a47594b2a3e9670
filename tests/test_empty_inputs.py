"""Operators on empty and all-missing inputs return empty or null results instead of failing."""

from __future__ import annotations

from tabwright.operators import profile
from tabwright.operators.distributions import box_stats, compare_distributions, density_curve, histogram
from tabwright.operators.indexing import add_row_index
from tabwright.operators.quantiles import exact_quantiles


def test_empty_and_all_missing_columns(spark):
    empty = spark.createDataFrame([], "k string, x double")
    assert exact_quantiles(empty, ["x"], {"m": 0.5}).count() == 0
    assert histogram(empty, "x").count() == 0
    assert density_curve(empty, "x").count() == 0
    assert box_stats(empty, "x").count() == 0
    assert add_row_index(empty, ["x"]).count() == 0
    d = profile.describe_numeric(empty, ["x"]).first()
    assert d["count"] == 0 and d["mean"] is None and d["p50"] is None
    nulls = spark.createDataFrame([("a", None), ("b", None)], "k string, x double")
    assert profile.describe_numeric(nulls, ["x"]).first()["count"] == 0
    for approximate in (False, True):
        assert tuple(profile.iqr_bounds(nulls, ["x"], approximate=approximate).first()) == ("x", *[None] * 5, 0, 0)
    compared = compare_distributions({"before": nulls, "after": nulls}, ["x"]).collect()
    assert {(r["stage"], r["rows"], r["median"], r["outside"]) for r in compared} == {("before", 0, None, 0), ("after", 0, None, 0)}
    cat = profile.describe_categorical(spark.createDataFrame([(None,)], "s string"), ["s"]).first()
    assert (cat["count"], cat["unique"], cat["top"], cat["freq"]) == (0, 0, None, 0)


def test_single_value_column(spark):
    one = spark.createDataFrame([(5.0,)] * 4, "x double")
    h = histogram(one, "x").collect()
    assert len(h) == 1 and h[0]["count"] == 4
    assert density_curve(one, "x").count() == 0
    assert exact_quantiles(one, ["x"], {"m": 0.5}).first()["m"] == 5.0
