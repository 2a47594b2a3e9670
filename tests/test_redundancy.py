"""Redundant columns against a comparison of every pair, value by value."""

from __future__ import annotations

import math
from itertools import combinations

import pytest

from tabwright.operators.redundancy import redundant_columns
from tabwright.plans import shapes
from tabwright.sources.files import read_table

from .conftest import data_dir


def plain(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def brute_force(df):
    rows = list({tuple(plain(v) for v in r) for r in df.collect()})
    columns, types = list(zip(*rows)), [f.dataType for f in df.schema.fields]
    counts = [len(set(c)) for c in columns]
    usable = [i for i, n in enumerate(counts) if 1 < n < len(rows)]
    return {
        (df.columns[a], df.columns[b], counts[a], types[a] == types[b] and columns[a] == columns[b])
        for a, b in combinations(usable, 2)
        if counts[a] == counts[b] == len(set(zip(columns[a], columns[b])))
    }


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_all_pairs_of_the_raw_tables(spark, scale):
    expected = {
        (t, *pair) for t in ("loan_applications", "building_permits") for pair in brute_force(read_table(spark, data_dir(scale), t))
    }
    assert found(shapes.redundant_columns_at(spark, data_dir(scale))) == expected


def test_copies_codes_and_near_misses(spark):
    nan = float("nan")
    rows = [
        # id, text, copy, code, almost, number, again, fixed
        (1, "a", "a", 10, "x", 1.0, 1.0, 0),
        (2, "A", "A", 20, "y", nan, nan, 0),
        (3, None, None, None, "z", None, None, 0),
        (4, "a ", "a ", 40, "x", 2.0, 2.0, 0),
        (5, "a", "a", 10, "x", 1.0, 1.0, 0),
        (6, "", "", 50, "w", 3.0, 3.5, 0),
    ]
    df = spark.createDataFrame(rows, "id int, text string, copy string, code int, almost string, number double, again double, fixed int")
    pairs = found(redundant_columns(df))
    assert pairs == brute_force(df)
    assert ("text", "copy", 5, True) in pairs and ("text", "code", 5, False) in pairs and ("number", "again", 5, False) in pairs
    assert found(redundant_columns(df.union(df).orderBy("code"))) == pairs


def test_null_on_different_rows_is_not_the_same(spark):
    df = spark.createDataFrame([("x", None), (None, "x"), ("x", "x"), (None, None)] * 2, "a string, b string")
    assert found(redundant_columns(df)) == set()


def test_tables_without_pairs(spark):
    one = spark.createDataFrame([(1, "a", "a")], "id int, a string, b string")
    assert found(redundant_columns(one)) == found(redundant_columns(one.where("false"))) == set()


def test_columns_named_alike(spark):
    df = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 2, 2), (4, 2, 2)], "id int, a int, b int").toDF("id", "v.1", "v.1")
    assert found(redundant_columns(df)) == {("v.1", "v.1", 2, True)}
