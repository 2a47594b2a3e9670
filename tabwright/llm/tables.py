"""Reading corpus tables, and joining per-document findings back onto whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def text_hash(text: str | Column) -> Column:
    return F.xxhash64(F.col(text) if isinstance(text, str) else text)


def attach(docs: DataFrame, id_column: str, text_column: str, found: DataFrame) -> DataFrame:
    """(row, the columns of ``found``) for every row of ``docs``; ``row`` is the whole input row.

    ``found`` names its document by ``doc`` (id, may be null) and ``text_key`` (hash of the text),
    so rows that repeat an id with another text stay apart. Keeping the row in one struct lets the
    input carry columns of any name.
    """
    whole = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_column).alias("row_doc"),
        text_hash(text_column).alias("row_key"),
    )
    same = F.col("row_doc").eqNullSafe(F.col("doc")) & (F.col("row_key") == F.col("text_key"))
    return whole.join(found, same, "left").drop("row_doc", "row_key", "doc", "text_key")
