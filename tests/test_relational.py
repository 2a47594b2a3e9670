"""Generic relational helpers on small built tables."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabwright.operators import relational as R
from tabwright.operators.encode import label_encode_frequency_many


@pytest.fixture
def people(spark):
    rows = [(1, "a", 10.0), (2, "b", None), (3, None, 30.0), (4, "a", 40.0), (5, "c", 50.0)]
    return spark.createDataFrame(rows, "id long, g string, v double")


def test_not_equal_keeps_missing(people):
    assert sorted(r["id"] for r in R.filter_compare(people, "g", "!=", "a").collect()) == [2, 3, 5]
    assert sorted(r["id"] for r in R.filter_compare(people, "v", ">=", 30).collect()) == [3, 4, 5]


def test_counts_and_shares(people):
    assert [tuple(r) for r in R.value_counts(people, "g").collect()] == [("a", 2), ("b", 1), ("c", 1)]
    all_rows = {r["g"]: r["percent"] for r in R.value_shares(people, "g").collect()}
    non_null = {r["g"]: r["percent"] for r in R.value_shares(people, "g", base="non_null").collect()}
    assert all_rows["a"] == 40.0 and non_null["a"] == 50.0
    assert R.top_k_share(people, "g", 1) == 50.0


def test_ordered_limits_put_missing_last(people):
    assert [r["id"] for r in R.head_rows(people, 2, ["v"]).collect()] == [1, 3]
    assert [r["id"] for r in R.tail_rows(people, 2, ["v"]).collect()] == [5, 2]
    assert [r["id"] for r in R.top_k(people, ["v"], 2).collect()] == [5, 4]
    assert [r["id"] for r in R.sort_rows(people, ["v"], descending=True).collect()][-1] == 2


def test_decode_and_align(spark, people):
    lookup = spark.createDataFrame([("g_code", "a", "0"), ("g_code", "c", "2"), ("other", "x", "1")], "Column string, Original string, `Imputed/Encoded` string")
    coded = people.withColumn("g_code", F.when(F.col("g") == "a", 0).when(F.col("g") == "b", 1).when(F.col("g") == "c", 2))
    decoded = R.decode_join(coded, lookup, "g_code")
    assert sorted((r["id"], r["decoded"]) for r in decoded.collect()) == [(1, "a"), (4, "a"), (5, "c")]
    left = people.select("id", "g")
    right = spark.createDataFrame([(1, "x"), (9, "y")], "id long, w string")
    assert R.align_on_key(left, right, "id").count() == 6
    assert R.align_on_key(left, right, "id", "left").count() == 5


def test_unions_ranges_dates_and_sql(spark, people):
    swapped = people.select(*reversed(people.columns)).limit(1)
    assert R.union_all(swapped, swapped.toDF(*people.columns)).columns == swapped.columns
    assert R.union_all(people, people).count() == 10 and R.union_distinct(people, people).count() == 5
    bands = people.select(R.label_ranges("v", [(0, 20, "low"), (21, 45, "mid")], "high").alias("b")).collect()
    assert [r["b"] for r in bands] == ["low", "high", "mid", "mid", "high"]
    d = spark.createDataFrame([("x", "2019-05-04", 1)], "k string, d string, z int").withColumn("d", F.to_date("d"))
    parts = R.date_parts(d, "d", prefix="Issue ")
    assert parts.columns == ["k", "Issue Day", "Issue Month", "Issue Year", "z"] and tuple(parts.first())[1:4] == (4, 5, 2019)
    out = R.sql_over_views(spark, "SELECT g, count(*) AS n FROM people_view GROUP BY g", people_view=people)
    assert {r["g"]: r["n"] for r in out.collect()} == {"a": 2, "b": 1, None: 1, "c": 1}


def test_group_profile_matches_definition(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 10.0), ("a", None), ("b", None)], "g string, c double")
    got = {r["g"]: r for r in R.group_profile(df, "c", ["g"]).collect()}
    assert (got["a"]["count"], got["a"]["nulls"], got["a"]["median"]) == (3, 1, 2.0)
    assert got["a"]["mean_minus_median"] == pytest.approx(13 / 3 - 2)
    assert got["b"]["count"] == 0 and got["b"]["median"] is None


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_distinct_rows_moves_only_rows_with_a_repeated_key(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "d"), (None, "e"), (None, "e"), (4, None)]
    df = spark.createDataFrame(rows, "id long, v string")
    found = R.distinct_rows(df, "id")
    assert Counter(map(tuple, found.collect())) == Counter(set(rows))
    assert "BroadcastHashJoin" in plan_of(found) and "SortMergeJoin" not in plan_of(found)


def test_rows_stay_in_place_while_codes_join_them(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", None)], "u string, v string")
    found = label_encode_frequency_many(df, ["u", "v"])
    joins = plan_of(found).split("InMemoryRelation")[0]  # what follows is how the codes themselves were found
    assert joins.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in joins
    assert sorted(map(tuple, found.select("u", "u_encoded", "v_encoded").collect()), key=str) == [("a", 1, 0), ("b", 0, 0), ("b", 0, None)]


def test_distinct_rows_stay_in_place_after_the_cache_is_cleared(spark, scratch_dir):
    rows = spark.range(5000).selectExpr("id", "repeat('x', 50) AS text")
    rows.union(rows.where("id < 3")).write.parquet(f"{scratch_dir}/rows")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        found = R.distinct_rows(spark.read.parquet(f"{scratch_dir}/rows"), "id")
        spark.catalog.clearCache()
        again = found.select("*")
        plan = again._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert again.count() == 5000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
