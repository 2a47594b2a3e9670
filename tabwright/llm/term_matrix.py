"""Documents as a sparse matrix: a row for each document, a column for each word of the whole corpus, and counts.

Tasks turn slices of documents into shards in compressed-sparse-row form, over the words that the slice has. The words of
all shards, each sent once per shard however often it occurs, then get their numbers in one corpus-wide dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.llm.hashing import slices, split_words, text_bytes, word_array
from tabwright.operators.indexing import add_row_index
from tabwright.session import scratch_path

SHARD_BYTES = 2_000_000


class TermMatrix(NamedTuple):
    """``dictionary``: (word, term), terms from 0 in word order. ``shards``: (rows, starts, terms, counts).

    ``rows[i]`` names document ``i`` of the shard. Its entries are those from ``starts[i]`` to before ``starts[i + 1]`` in
    ``terms`` and ``counts``.
    """

    dictionary: DataFrame
    shards: DataFrame


def _lists(values: pa.Array, kind: pa.DataType | None = None) -> pa.Array:
    """An array with the one list of all ``values``."""
    values = pa.array(values, kind) if kind else values
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _shard(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(*text_bytes(batch.column("text")))
    encoded = word_array(words).dictionary_encode()
    size = max(1, len(encoded.dictionary))
    rows = np.repeat(np.arange(len(batch)), np.diff(words.first))
    cells, counts = np.unique(rows * size + encoded.indices.to_numpy(), return_counts=True)
    columns = [
        _lists(batch.column("row")),
        _lists(np.searchsorted(cells, np.arange(len(batch) + 1) * size), pa.int32()),
        _lists(cells % size, pa.int32()),
        _lists(counts, pa.int32()),
        _lists(encoded.dictionary.cast(pa.string())),
    ]
    return pa.record_batch(columns, ["rows", "starts", "places", "counts", "words"])


def term_matrix(docs: DataFrame, text_column: str, names: Sequence[str]) -> TermMatrix:
    """The matrix of every row of ``docs``, a struct of the columns ``names`` naming it.

    Words are what ASCII white space separates, unchanged. Null and empty texts have empty rows, and repeated rows one each.
    An empty table gives an empty dictionary and no shards. Shards are written to the shared checkpoint folder.
    """
    spark = docs.sparkSession
    named = docs.select(F.struct(*names).alias("row"), F.col(text_column).alias("text"))
    lists = {"rows": named.schema["row"].dataType} | dict.fromkeys(("starts", "places", "counts"), T.IntegerType()) | {"words": T.StringType()}
    schema = T.StructType([T.StructField(name, T.ArrayType(kind)) for name, kind in lists.items()])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            yield _shard(batch)

    path = scratch_path(spark, "term-shards")
    named.mapInArrow(build, schema).withColumn("shard", F.monotonically_increasing_id()).write.parquet(path)
    local = spark.read.parquet(path)
    entries = local.select("shard", F.posexplode("words").alias("place", "word"))
    dictionary = add_row_index(entries.select("word").distinct(), ["word"], name="term")
    numbers = (
        entries.join(dictionary, "word")
        .groupBy("shard")
        .agg(F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias("numbers"))
    )
    terms = F.transform("places", lambda p: F.get(F.col("numbers"), p)).alias("terms")
    return TermMatrix(dictionary, local.drop("words").join(numbers, "shard", "left").select("rows", "starts", terms, "counts"))


def row_sizes(matrix: TermMatrix) -> DataFrame:
    """(the columns that name a document, n_words, n_distinct): each row's sum and its number of entries."""
    def measured(row, i):
        start = F.get(F.col("starts"), i)
        entries = F.get(F.col("starts"), i + 1) - start
        total = F.aggregate(F.slice("counts", start + 1, entries), F.lit(0).cast("long"), lambda n, c: n + c)
        return F.struct(row.alias("row"), total.alias("n_words"), entries.cast("long").alias("n_distinct"))

    return matrix.shards.select(F.inline(F.transform("rows", measured))).select("row.*", "n_words", "n_distinct")
