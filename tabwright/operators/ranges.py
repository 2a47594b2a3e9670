"""Ordered passes over a table cut into ranges, for results that depend on what comes before a row.

A window over a whole group sends the group to one task. Here the rows are dealt out by range in the order of the pass, so
a large group spreads over many tasks, and only a summary of each range is handed on: a sum, or a last row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.session import checkpoint_root

RANGE = "_range"


def in_ranges(df: DataFrame, order: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """``df`` with the number of each row's range: all rows of a range come before those of the next in ``order``.

    The ranges hold about equally many rows, as many as a shuffle has partitions unless told otherwise. They are written
    once to the checkpoint folder, so that all later passes see the same ones."""
    checkpoint_root(df.sparkSession)
    count = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(count, *order).withColumn(RANGE, F.spark_partition_id()).checkpoint()


def following_range(ranged: DataFrame) -> DataFrame:
    """(range, next): the next range that has rows, null behind the last. A row for each range at most."""
    ranges = ranged.select(RANGE).distinct()
    return ranges.select(RANGE, F.lead(RANGE).over(Window.orderBy(RANGE)).alias("_next"))
