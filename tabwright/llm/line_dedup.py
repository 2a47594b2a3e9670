"""Removing runs of lines that an earlier document, or an earlier part of the same one, already has.

A run is long enough to go if it has three lines or 100 characters, or if it is a whole document. Each such
stretch of up to three lines is a window, and a window is deleted if an equal one starts earlier. A longer repeat is
the union of its windows, so it goes as a whole, and no pair of documents is ever built.

Winnowing picks the line with the smallest hash in every window. Equal windows always pick the same line, so only
windows whose picked line was picked more than once are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.tables import attach, read_documents, text_hash
from tabwright.session import checkpoint_root

RUN_LINES = 3
RUN_CHARS = 100


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc, text_key, hashes, chars, numbers): the non-blank lines of each document that has any."""
    lines = docs.select(
        F.col(id_column).alias("doc"),
        text_hash(text_column).alias("text_key"),
        F.filter(
            F.transform(F.split(text_column, "\n"), lambda x, i: F.struct(F.trim(x).alias("line"), i.alias("number"))),
            lambda x: x["line"].rlike("\\S"),
        ).alias("lines"),
    ).where(F.size("lines") > 0)
    return lines.select(
        "doc",
        "text_key",
        F.transform("lines", lambda x: F.xxhash64(x["line"])).alias("hashes"),
        F.transform("lines", lambda x: F.char_length(x["line"])).alias("chars"),
        F.transform("lines", lambda x: x["number"]).alias("numbers"),
    )


def _windows(lines: DataFrame, run_lines: int, run_chars: int) -> DataFrame:
    """A row for each window: the picked line, the hashes of all its lines, and their numbers.

    ``whole`` marks short documents, which equal only other whole documents: their text as a line
    among others is no repeat. A window is left out if it stays long enough without its first line and also
    without its last one, since those two smaller windows cover it.
    """
    n_lines = F.size("hashes")
    spans = lines.select("*", F.explode(F.sequence(F.lit(1), n_lines)).alias("start")).select(
        "*", F.explode(F.sequence(F.lit(1), F.least(F.lit(run_lines), n_lines - F.col("start") + 1))).alias("length")
    )
    at = lambda i: F.get(F.col("chars"), F.col("start") + (i - 1))
    chars = sum((F.when(F.col("length") > i, at(i)).otherwise(0) for i in range(run_lines)), F.lit(0))
    long_enough = (F.col("length") == run_lines) | (chars >= run_chars)
    needed = chars - F.greatest(at(0), at(F.col("length") - 1)) < run_chars
    run = F.slice("hashes", F.col("start"), F.col("length"))
    return spans.where((long_enough & needed) | (~long_enough & (F.col("length") == n_lines))).select(
        "doc",
        "text_key",
        "start",
        F.array_min(run).alias("picked"),
        run.alias("run"),
        (~long_enough).alias("whole"),
        F.slice("numbers", F.col("start"), F.col("length")).alias("numbers"),
    )


def repeated_lines(
    docs: DataFrame, id_column: str, text_column: str, run_lines: int = RUN_LINES, run_chars: int = RUN_CHARS
) -> DataFrame:
    """(doc, text_key, gone): the numbers of the lines to delete, for documents that have any."""
    checkpoint_root(docs.sparkSession)
    windows = _windows(_lines(docs, id_column, text_column).checkpoint(), run_lines, run_chars)
    seeds = windows.groupBy("picked").agg(F.count("*").alias("times")).where("times > 1").select("picked")
    place = F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "text_key", "start")
    extended = windows.join(seeds, "picked").select("doc", "text_key", "run", "whole", "numbers", place.alias("place"))
    first = (
        extended.groupBy("run", "whole").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    )
    later = extended.join(first, ["run", "whole"]).where(F.col("place") > F.col("first"))
    return later.groupBy("doc", "text_key").agg(F.array_distinct(F.flatten(F.collect_list("numbers"))).alias("gone"))


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    run_lines: int = RUN_LINES,
    run_chars: int = RUN_CHARS,
) -> DataFrame:
    """``docs`` without the lines of repeated runs; every row and column stays.

    A run is consecutive lines, blank ones skipped and outer spaces ignored, that also start earlier
    (smaller id, null ids last, or further up in the same document). It has at least ``run_lines`` lines or
    ``run_chars`` characters, or is the whole text of both documents; other short lines stay. Rows
    equal in id and text count as one document and get the same result. Null and empty texts stay as they are,
    and so does a text with nothing to delete, to the byte.
    """
    found = attach(docs, id_column, text_column, repeated_lines(docs, id_column, text_column, run_lines, run_chars))
    lines = F.split(F.col(f"row.`{text_column}`"), "\n")
    split = found.select("row", "gone", F.when(F.col("gone").isNotNull(), lines).alias("lines"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col(f"row.`{text_column}`")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(F.col("lines"), i)), "\n")
    )
    return split.select(
        *[(text if c == text_column else F.col(f"row.`{c}`")).alias(c) for c in docs.columns]
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, less the runs of lines that another document or an earlier passage has."""
    return drop_repeated_lines(read_documents(spark, folder))
