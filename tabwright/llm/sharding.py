"""Packing documents into shards of nearly equal bytes, with equal texts kept together.

Documents fall into a fixed number of cells by the hash of their text, so equal texts share a
cell and the cells' sizes are one small table at any corpus size. The cells, in hash order, are
cut into contiguous shards: a binary search finds the smallest capacity that the greedy cut
can keep. The largest shard exceeds the mean by less than one cell, unless one text alone fills
more than that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.tables import read_documents, text_hash
from tabwright.operators.indexing import add_row_index

CELLS_PER_SHARD = 1024
ROW_OVERHEAD_BYTES = 16


def cut(sizes: Sequence[int], capacity: int) -> list[int]:
    """The shard of each group when every shard takes groups, in order, up to ``capacity``."""
    shard, filled, out = 0, 0, []
    for size in sizes:
        if filled and filled + size > capacity:
            shard, filled = shard + 1, 0
        filled += size
        out.append(shard)
    return out


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity at which the greedy cut needs no more than ``shards`` shards."""
    low, high = max([0, *sizes]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if cut(sizes, middle)[-1] < shards:
            high = middle
        else:
            low = middle + 1
    return low


def assign_shards(docs: DataFrame, id_column: str, text_column: str, shards: int) -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus a fixed row overhead; a null text has no bytes
    and a null checksum, and null texts count as equal. ``slot`` numbers the rows of a shard from
    0 without gaps, in id order. Repeated rows each get a slot. An empty table gives no rows.
    """
    cells = shards * CELLS_PER_SHARD
    sized = docs.select(
        F.col(id_column).alias("id"),
        (F.coalesce(F.octet_length(text_column), F.lit(0)) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(F.col(text_column).cast("binary")).alias("text_crc32"),
        F.pmod(text_hash(text_column), F.lit(cells)).cast("int").alias("cell"),
    )
    totals = sized.groupBy("cell").agg(F.sum("size").alias("total")).orderBy("cell").collect()
    weights = [r["total"] for r in totals]
    placed = cut(weights, smallest_capacity(weights, shards))
    plan = docs.sparkSession.createDataFrame(
        [(r["cell"], s) for r, s in zip(totals, placed, strict=True)], "cell int, shard int"
    )
    sharded = sized.join(F.broadcast(plan), "cell").drop("cell")
    numbered = add_row_index(sharded, ["shard", "id"], name="position")
    first = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        "id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 40 shards whose byte sizes are nearly equal."""
    return assign_shards(read_documents(spark, folder), "doc_id", "text", 40).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
