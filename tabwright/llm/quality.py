"""Quality rules: per-document measures, and boilerplate lines found across a source's documents.

A line is boilerplate if many different documents of one source carry it: a share of the source, so that the rule
acts alike on small and large ones, but never just a few. Copies of one document
share most of their lines too, and those are no boilerplate. So documents are told apart by what is left of them
without all frequent lines: each line counts the distinct companions it has, a companion being the longest line left.
Companions that begin or end alike count once, since an edited copy changes a line in one place. Documents with next
to nothing left differ as little as copies do, and don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.tables import attach, read_documents, text_hash
from tabwright.session import checkpoint_root

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LINE_LIMIT = 10
LINE_SHARE = 0.01
LEAST_LEFT = 0.5
LEAST_OWN = 0.1


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def measures(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc, text_key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of every row;
    all counts are 0 for a null or empty text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    hashes = F.transform(F.array_remove(F.split(text, "\\s+"), ""), lambda w: F.xxhash64(w))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("\\S"))
    first = docs.select(
        F.col(id_column).alias("doc"),
        text_hash(text_column).alias("text_key"),
        F.char_length(_without(text, SPACES)).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        hashes.alias("words"),
    )
    # Windows sorted by content put equal ones side by side, so no look-up over the text is needed.
    window = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.struct(
            F.xxhash64(w, F.get(F.col("words"), i + 1), F.get(F.col("words"), i + 2)).alias("hash"), i.alias("start")
        ),
    )
    second = first.select(
        "doc",
        "text_key",
        "word_chars",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(window).alias("windows"),
    )
    beside = lambda w, i: F.coalesce(F.get(F.col("windows"), i)["hash"] == w["hash"], F.lit(False))
    third = second.withColumn(
        "starts",
        F.sort_array(
            F.transform(F.filter("windows", lambda w, i: beside(w, i - 1) | beside(w, i + 1)), lambda w: w["start"])
        ),
    )
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).alias("last")),
        lambda a, s: F.struct((a["words"] + F.least(s - a["last"], F.lit(3))).alias("words"), s.alias("last")),
        lambda a: a["words"],
    )
    return third.select(
        "doc", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", covered.alias("n_repeat_words")
    )


def _chars(lines: str) -> Column:
    return F.aggregate(lines, F.lit(0), lambda total, x: total + x["chars"])


def _lines(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """A row for each distinct non-blank line of a document, lower-cased and with single spaces;
    ``all_chars`` has the characters of all these lines together, ``head`` and ``tail`` stand for the line's two ends."""
    clean = lambda x: F.trim(F.regexp_replace(F.lower(x), "\\s+", " "))
    # A power of two of up to half the line: an edit in one place leaves one end as it was, also if it changes the length.
    end = lambda x: F.pow(F.lit(2.0), F.floor(F.log2(F.char_length(x) / 2))).cast("int")
    listed = docs.select(
        F.col(id_column).alias("doc"),
        text_hash(text_column).alias("text_key"),
        F.col(source_column).alias("source"),
        F.array_distinct(
            F.transform(
                F.filter(F.transform(F.split(text_column, "\n"), clean), lambda x: x != ""),
                lambda x: F.struct(
                    F.char_length(x).alias("chars"),
                    F.xxhash64(x).alias("line"),
                    F.xxhash64(F.left(x, end(x))).alias("head"),
                    F.xxhash64(F.right(x, end(x))).alias("tail"),
                ),
            )
        ).alias("lines"),
    )
    return listed.select("doc", "text_key", "source", _chars("lines").alias("all_chars"), F.inline("lines"))


def _named(lines: DataFrame) -> tuple[DataFrame, Column]:
    """(source, line) under other names, and the condition that joins them to the lines of documents."""
    named = lines.select(F.col("source").alias("common_source"), F.col("line").alias("common_line"))
    return named, F.col("source").eqNullSafe(F.col("common_source")) & (F.col("line") == F.col("common_line"))


def boilerplate_lines(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    source_column: str,
    line_limit: int = LINE_LIMIT,
    line_share: float = LINE_SHARE,
) -> DataFrame:
    """(doc, text_key, boilerplate, left): hashes of each document's boilerplate lines, and the share of
    its distinct lines' characters that stays without them. Documents with none are absent."""
    checkpoint_root(docs.sparkSession)
    lines = _lines(docs, id_column, text_column, source_column)
    n_texts = F.countDistinct(text_hash(text_column))
    limits = docs.groupBy(F.col(source_column).alias("limit_source")).agg(
        F.greatest(F.lit(float(line_limit)), line_share * n_texts).alias("limit")
    )
    over_limit = lambda counted: counted.where(F.col("n") > line_limit).join(
        limits, F.col("source").eqNullSafe(F.col("limit_source")) & (F.col("n") > F.col("limit"))
    )
    frequent, same = _named(over_limit(lines.groupBy("source", "line").agg(F.countDistinct("text_key").alias("n"))))
    is_frequent = F.col("common_line").isNotNull()
    carriers = (
        lines.join(frequent, same, "left")
        .groupBy("source", "doc", "text_key", "all_chars")
        .agg(
            F.collect_set(F.when(is_frequent, F.struct("line", "chars"))).alias("frequent"),
            F.max(F.when(~is_frequent, F.struct("chars", "line", "head", "tail"))).alias("longest"),
        )
        .where(F.size("frequent") > 0)
        .checkpoint()
    )
    own = F.col("all_chars") - _chars("frequent")
    documents = (
        carriers.where(own >= LEAST_OWN * F.col("all_chars"))
        .select("source", "longest.head", "longest.tail", F.inline("frequent"))
        .groupBy("source", "line", "head")
        .agg(F.min("tail").alias("tail"))
        .select("source", "line", "tail")
        .distinct()
        .groupBy("source", "line")
        .agg(F.count("*").alias("n"))
    )
    common, same = _named(over_limit(documents))
    return (
        carriers.select("source", "doc", "text_key", "all_chars", F.inline("frequent"))
        .join(common, same)
        .groupBy("doc", "text_key", "all_chars")
        .agg(F.collect_set(F.struct("line", "chars")).alias("gone"))
        .select("doc", "text_key", F.col("gone.line").alias("boilerplate"), (1 - _chars("gone") / F.col("all_chars")).alias("left"))
    )


def judge_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    line_limit: int = LINE_LIMIT,
    line_share: float = LINE_SHARE,
    least_left: float = LEAST_LEFT,
) -> DataFrame:
    """One verdict for each distinct (id, text): its measures, ``base_failed``, ``boilerplate`` (null if none) and ``kept``.

    A document fails the base rules with under 50 words or with over half of its words in repeated
    three-word windows, which null and empty texts do. It is depleted, and not kept either, if less than
    ``least_left`` of its lines' characters is left once lines are removed that more than ``line_share``
    of its source's distinct texts, and more than ``line_limit`` of them, carry. Documents without a source form one source.
    """
    found = boilerplate_lines(docs, id_column, text_column, source_column, line_limit, line_share)
    own = measures(docs, id_column, text_column).dropDuplicates(["doc", "text_key"])
    named = found.select(F.col("doc").alias("d"), F.col("text_key").alias("k"), "boilerplate", "left")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        own.join(named, F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.coalesce("left", F.lit(1.0)) >= least_left))
        .drop("d", "k", "left")
    )


def keep_good_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **limits
) -> DataFrame:
    """The rows of ``docs`` that the rules keep, their text without boilerplate lines."""
    verdicts = judge_documents(docs, id_column, text_column, source_column, **limits)
    good = attach(docs, id_column, text_column, verdicts.select("doc", "text_key", "kept", "boilerplate")).where("kept")
    line = lambda x: F.xxhash64(F.trim(F.regexp_replace(F.lower(x), "\\s+", " ")))
    text = F.col(f"row.`{text_column}`")
    clean = F.when(F.col("boilerplate").isNull(), text).otherwise(
        F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("boilerplate", line(x))), "\n")
    )
    return good.select(*[(clean if c == text_column else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict of every document."""
    return judge_documents(read_documents(spark, folder)).select(
        F.col("doc").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
