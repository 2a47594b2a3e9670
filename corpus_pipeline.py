"""From raw documents to token ids, in stages that each read what the one before has written.

``STAGES`` lists them in order. Every stage takes (spark, docs, folder of tables) and all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm import line_dedup, mixing, pieces, quality, simhash
from tabwright.llm.tables import read_documents
from tabwright.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules, and boilerplate lines from the others."""
    return quality.keep_good_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deletes runs of lines that an earlier document has."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and drops documents until every source has its share of the words."""
    return mixing.repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turns every text into token ids, kept beside the text that they decode to."""
    return pieces.encode_documents(docs, "doc_id", "text", pieces.installed_model()).withColumnRenamed("doc", "doc_id")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each stage's rows are written to the shared checkpoint folder."""
    docs = read_documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
