"""Tables published together: readers never see a part of a version."""

from __future__ import annotations

import pytest

from tabwright.sources.files import publish_tables, published_tables


def sums(tables):
    return {name: table.groupBy().sum("id").first()[0] for name, table in tables.items()}


def test_a_broken_run_leaves_readers_on_the_old_version(spark, scratch_dir):
    folder = f"{scratch_dir}/out"
    assert published_tables(spark, folder) is None
    broken = {"a": spark.range(3), "b": spark.range(3).selectExpr("assert_true(id < 2) AS id")}
    with pytest.raises(Exception, match="id < 2"):
        publish_tables(spark, folder, broken)
    assert published_tables(spark, folder) is None

    old = publish_tables(spark, folder, {"a": spark.range(4), "b": spark.range(5)})
    with pytest.raises(Exception, match="id < 2"):
        publish_tables(spark, folder, broken)
    assert sums(published_tables(spark, folder)) == {"a": 6, "b": 10}

    publish_tables(spark, folder, {"a": spark.range(2), "b": spark.range(3), "c": spark.range(1)})
    assert sums(published_tables(spark, folder)) == {"a": 1, "b": 3, "c": 0}
    assert sums(old) == {"a": 6, "b": 10}
