"""Dense, ordered row numbering without funnelling the table through one task.

A global ``row_number()`` window with no partitioning moves every row to a single task.
Here the table is range-partitioned on the order, sorted inside each partition, tagged with
``monotonically_increasing_id`` (partition number in the high bits, position in the low
bits) and written once to the checkpoint folder so every later pass sees the same
partitions. Per-partition counts (one row per partition) give each partition's offset,
which is broadcast back: the bound on its size is the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.session import checkpoint_root

_LOW_BITS = 33


def _cols(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def add_row_index(
    df: DataFrame, order_by: Sequence, name: str = "index", start: int = 0, partitions: int | None = None
) -> DataFrame:
    """Adds ``name`` = start + 0-based position of each row in ``order_by`` order.

    The order should be total (or ties should be identical rows); it is the caller's key.
    """
    order = _cols(order_by)
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint()
    )
    pid = F.shiftright(F.col("_rid"), _LOW_BITS)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count("*").alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local = F.col("_rid") - F.shiftleft(F.col("_pid"), _LOW_BITS)
    return (
        tagged.withColumn("_pid", pid)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + F.lit(start)).cast("long"))
        .drop("_rid", "_pid", "_off")
    )


def value_codes(df: DataFrame, column: str, order_by: Sequence | None = None, code: str = "code", start: int = 0) -> DataFrame:
    """(value, code) for each distinct non-null value, numbered in value order by default."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return add_row_index(values, order_by or [column], name=code, start=start)


def frequency_codes(df: DataFrame, column: str, code: str = "code") -> DataFrame:
    """(value, count, code): the most frequent value gets 0, ties in ascending value order.

    The same order as Spark ML's ``StringIndexer`` with its default frequencyDesc.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n"))
    return add_row_index(counts, [F.col("_n").desc(), F.col(column).asc()], name=code).drop("_n")


def value_codes_many(df: DataFrame, columns: Sequence[str], code: str = "code") -> DataFrame:
    """(column_name, value, code) for several text columns at once: each column's distinct
    non-null values numbered 0..k-1 in ascending order, from one unpivot and one indexing."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    pairs = df.select(F.inline(F.array(*structs))).where(F.col("value").isNotNull()).distinct()
    indexed = add_row_index(pairs, ["column_name", "value"], name="_i")
    first = indexed.groupBy("column_name").agg(F.min("_i").alias("_first"))
    return indexed.join(first, "column_name").select(
        "column_name", "value", (F.col("_i") - F.col("_first")).cast("int").alias(code)
    )


def frequency_codes_many(df: DataFrame, columns: Sequence[str], code: str = "code") -> DataFrame:
    """(column_name, value, code) for several text columns at once, most frequent value first
    (code 0), ties in ascending value order; counts are combined map-side."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    counts = (
        df.select(F.inline(F.array(*structs)))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("_n"))
    )
    indexed = add_row_index(counts, [F.col("column_name"), F.col("_n").desc(), F.col("value")], name="_i")
    first = indexed.groupBy("column_name").agg(F.min("_i").alias("_first"))
    return indexed.join(first, "column_name").select(
        "column_name", "value", (F.col("_i") - F.col("_first")).cast("int").alias(code)
    )
