"""Plan properties of the jobs and behaviour under a hot key."""

from __future__ import annotations

import contextlib
import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.operators.quantiles import exact_quantiles
from tabwright.plans import catalog, loans, permits, trips

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_exact_quantiles_with_a_group_holding_a_third_of_rows(spark):
    rng = random.Random(11)
    rows = [("hot", rng.gauss(50, 20)) for _ in range(3000)]
    rows += [(f"g{i % 40}", rng.gauss(10, 3)) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["v"], {"med": 0.5, "q3": 0.75}, by=["g"], partitions=50).collect()}
    hot = np.array([v for g, v in rows if g == "hot"])
    assert got["hot"]["n"] == 3000
    assert got["hot"]["med"] == pytest.approx(float(np.quantile(hot, 0.5)), abs=1e-12)
    assert got["hot"]["q3"] == pytest.approx(float(np.quantile(hot, 0.75)), abs=1e-12)
    g7 = np.array([v for g, v in rows if g == "g7"])
    assert got["g7"]["med"] == pytest.approx(float(np.quantile(g7, 0.5)), abs=1e-12)


def test_quantiles_never_shuffle_rows_by_column_name(spark):
    df = spark.range(20_000).select(F.col("id").cast("double").alias("a"), (F.col("id") % 7).cast("double").alias("b"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20480")
    try:
        found = exact_quantiles(df, ["a", "b"], {"m": 0.5}, partitions=8)
        assert {r["column_name"]: r["m"] for r in found.collect()} == {"a": 9999.5, "b": 3.0}
        moved = [part for part in _plan(found).split("\n\n") if "Exchange" in part.split("\n")[0] and "value#" in part.split("Arguments")[0]]
        assert moved and all("_range#" in part.split("Arguments")[1] for part in moved)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns_and_push_filters(spark):
    folder = data_dir("sf0.001")
    states = _plan(loans.loans_per_state_at(spark, folder))
    assert "ReadSchema: struct<loan_id:bigint,state:string>" in states
    rated = _plan(catalog.top_countries_rated_at(spark, folder))
    assert "EqualTo(type,Movie)" in rated and "description" not in rated.split("ReadSchema:")[1].split("\n")[0]
    profile_plan = _plan(permits.permit_cost_profile_at(spark, folder))
    assert "IsNotNull(zipcode)" in profile_plan
    first_trip = _plan(trips.first_payment_type_at(spark, folder))
    assert "IsNotNull(payment_type)" in first_trip and "fare_amount" not in first_trip
