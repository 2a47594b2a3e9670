"""What each quality filter removes, alone and behind others, in every order that the filters can run in.

Whether a document fails a filter doesn't depend on the order. So the documents are counted once by the set of filters that
they fail, and all orders are worked out on these few counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.tables import read_documents
from tabwright.llm.term_matrix import row_sizes, term_matrix

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"


def failed_filters(docs: DataFrame, id_column: str, text_column: str, part_column: str) -> DataFrame:
    """(doc, part, A, B, C, D, E) for every row of ``docs``: whether it fails each filter.

    A: few words. B: few distinct words. C: many capital letters. D: any of the symbols. E: the text of a smaller id.
    Null texts are empty, so they fail A, and E behind another empty one. A null part is the empty string. Rows that repeat
    the smallest id of their text, and rows without an id, pass E.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    read = docs.select(
        F.col(id_column).alias("doc"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"),
        (100 * capitals.cast("long") > MOST_CAPITALS_PERCENT * F.char_length(text)).alias("C"),
        text.rlike(SYMBOLS).alias("D"),
        text.alias("text"),
    )
    sizes = row_sizes(term_matrix(read, "text", ["doc", "part", "digest", "C", "D"]))
    first = read.groupBy("digest").agg(F.min("doc").alias("doc")).withColumn("is_first", F.lit(True))
    return sizes.join(first, ["doc", "digest"], "left").select(
        "doc",
        "part",
        (F.col("n_words") < LEAST_WORDS).alias("A"),
        (100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words")).alias("B"),
        "C",
        "D",
        (F.col("is_first").isNull() & F.col("doc").isNotNull()).alias("E"),
    )


def audit_orders(flagged: DataFrame, part: str, filters: Sequence[str], losses: Sequence[str] = ()) -> DataFrame:
    """One row for each part, order of the filters and step, with counts of the part's documents.

    ``filters`` names Boolean columns of one letter, true where a document fails. At each step: ``kept`` so far, ``removed``
    here, ``redundant`` (fail here too, but are gone already), ``unique_fails`` (fail this filter alone), and for each Boolean
    column of ``losses`` the removed documents that have it, null counting as false. ``shapley`` adds up what the step's filter
    removes over all orders; divided by their number, it is the filter's fair share of all removals.
    """
    failed = F.concat_ws("", *[F.when(F.col(f), F.lit(f)) for f in filters])
    patterns = flagged.groupBy(F.col(part).alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("n"), *[F.count_if(loss).alias(loss) for loss in losses]
    )
    orders = F.lit(["".join(order) for order in permutations(filters)])
    steps = patterns.withColumn("filter_order", F.explode(orders)).select(
        "*", F.posexplode(F.split("filter_order", "")).alias("before", "filter")
    )
    earlier = F.substring("filter_order", F.lit(1), F.col("before"))
    left = F.call_function("translate", F.col("failed"), earlier, F.lit(""))
    here, gone = F.contains("failed", "filter"), left != F.col("failed")
    total = lambda column, condition: F.sum(F.when(condition, F.col(column)).otherwise(0))
    counted = steps.groupBy("part", "filter_order", (F.col("before") + 1).alias("step"), "filter").agg(
        total("n", ~here & ~gone).alias("kept"),
        total("n", here & ~gone).alias("removed"),
        total("n", here & gone).alias("redundant"),
        total("n", F.col("failed") == F.col("filter")).alias("unique_fails"),
        *[total(loss, here & ~gone).alias(loss) for loss in losses],
    )
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the five filters for each language, with the good and the toxic documents that each step loses."""
    flagged = failed_filters(read_documents(spark, folder), "doc_id", "text", "lang")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").groupBy(F.col("doc_id").alias("doc")).agg(
        F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost")
    )
    return audit_orders(flagged.join(labels, "doc", "left"), "part", "ABCDE", ["good_lost", "toxic_lost"])
