"""Generic column, cleaning, encoding and file operators on small built tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabwright.operators import columns as C
from tabwright.operators.clean import fill_constant, fill_from_column, fill_median, normalize_case, replace_values, strip_whitespace
from tabwright.operators.encode import build_lookup, log_changes, min_max_scale
from tabwright.sources import files


@pytest.fixture
def loans_small(spark):
    # Made-up loan rows with the gaps the cleaning steps fill.
    rows = [
        (1, "CA", " Current\t", "Joint App", 100.0, None, 0.10),
        (2, "ca", "Fully Paid", "INDIVIDUAL", 200.0, 300.0, None),
        (3, "TX", "\nDefault ", "joint", None, None, 0.30),
        (4, "TX", "Current", "DIRECT_PAY", 400.0, 500.0, 0.20),
    ]
    return spark.createDataFrame(rows, "loan_id long, state string, loan_status string, type string, inc double, joint double, rate double")


def test_text_clean_up(loans_small):
    df = strip_whitespace(loans_small, ["loan_status"])
    df = normalize_case(df, upper=["state"], lower=["type"])
    df = replace_values(df, "type", {"joint app": "joint"})
    got = sorted((r["state"], r["loan_status"], r["type"]) for r in df.collect())
    assert got == [("CA", "Current", "joint"), ("CA", "Fully Paid", "individual"), ("TX", "Current", "direct_pay"), ("TX", "Default", "joint")]


def test_fills(loans_small):
    df = fill_from_column(loans_small, "joint", "inc")
    assert sorted((r["loan_id"], r["joint"]) for r in df.collect()) == [(1, 100.0), (2, 300.0), (3, None), (4, 500.0)]
    med = fill_median(loans_small, ["rate"])
    assert {r["loan_id"]: r["rate"] for r in med.collect()}[2] == pytest.approx(0.2)
    const = fill_constant(loans_small, {"inc": 0.0, "state": "XX"})
    assert const.where(F.col("inc").isNull()).count() == 0


def test_change_log_and_lookup(loans_small):
    after = fill_median(loans_small, ["rate"])
    log = log_changes(loans_small, after, "loan_id", ["rate", "state"], note="median").collect()
    assert [(r["Column"], r["Original"], r["Imputed/Encoded"]) for r in log] == [("rate", None, "0.2 (median)")]
    coded = loans_small.withColumn("code", F.when(F.col("state") == "TX", 1).otherwise(0))
    lookup = sorted(tuple(r) for r in build_lookup(coded, [("state", "code")]).collect())
    assert lookup == [("state", "CA", "0"), ("state", "TX", "1"), ("state", "ca", "0")]


def test_min_max_scale(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (5.0,)], "x double")
    assert [r["s"] for r in min_max_scale(df, "x", 5, "s").orderBy("x").collect()] == [0.0, 2.5, 5.0]
    flat = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert {r["x"] for r in min_max_scale(flat, "x").collect()} == {None}


def test_column_operators(spark, loans_small):
    assert C.snake_case_columns(spark.createDataFrame([(1, 2)], "`Loan Id` int, `Int Rate` int")).columns == ["loan_id", "int_rate"]
    with pytest.raises(ValueError):
        C.snake_case_columns(spark.createDataFrame([(1, 2)], "`A b` int, `a_B` int"))
    assert C.select_drop(loans_small, drop=["inc", "joint"]).columns == ["loan_id", "state", "loan_status", "type", "rate"]
    assert C.rename_columns(loans_small, {"inc": "income"}).columns[4] == "income"
    assert C.select_by_type(loans_small, "double").columns == ["inc", "joint", "rate"]
    assert C.derive_column(loans_small, "twice", F.col("inc") * 2, after="inc").columns[5] == "twice"
    assert C.set_key(loans_small, "state").columns[0] == "state"
    assert C.drop_missing_rows(loans_small, ["inc"]).count() == 3
    assert "joint" not in C.drop_sparse_columns(loans_small, 40.0).columns
    lists = spark.createDataFrame([(1, "a, b,"), (2, None)], "id int, c string")
    assert C.split_explode(lists, "c", ",", strip=True).count() == 2
    assert C.split_explode(lists, "c", ",", strip=False).count() == 4


def test_files(spark, scratch_dir):
    df = spark.createDataFrame([(1, "NA"), (2, "x"), (3, "n/a")], "id int, v string")
    path = os.path.join(scratch_dir, "t.csv")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, na_values=["NA", "n/a"])
    assert sorted((r["id"], r["v"]) for r in back.collect()) == [(1, None), (2, "x"), (3, None)]
    pq = os.path.join(scratch_dir, "p")
    files.write_parquet(df, pq)
    with pytest.raises(Exception):
        files.write_parquet(df, pq)
    copy = files.stage_copy(spark, pq, os.path.join(scratch_dir, "copy"))
    assert copy.count() == 3
    with pytest.raises(ValueError):
        files.stage_copy(spark, pq, pq)
    assert files.rebalance(df, 3).rdd.getNumPartitions() == 3
    assert files.partition_sizes(files.rebalance(df, 3)).agg(F.sum("rows")).first()[0] == 3
