"""Taking in a raw delivery of loans in which some records are damaged.

Nothing stops the delivery: sound records reach the loan table with its types, and each of the others is set aside whole, as it
was delivered, beside the reasons. Both are written, so that a damaged record can be mended and delivered again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.plans.loans import LOAN_SCHEMA
from tabwright.session import keep_stage
from tabwright.sources.files import fits_type, read_csv, write_parquet

REASONS = "failed_columns"


def loan_fields() -> list[T.StructField]:
    return T.StructType.fromDDL(LOAN_SCHEMA).fields


def _requirements() -> dict[str, Column]:
    """What a field must meet beyond the type of its column. A missing value fails too."""
    grade = F.col("grade").try_cast("long")
    return {
        "loan_id": F.col("loan_id").isNotNull(),
        "loan_amount": F.abs(F.col("loan_amount").try_cast("double")) < float("inf"),
        "grade": F.col("grade").rlike(r"^\d+\z") & grade.between(1, 35),
        "issue_date": F.try_to_date("issue_date", "d MMMM yyyy").isNotNull(),
        "term": F.col("term").rlike("[0-9]"),
        "state": F.col("state").rlike(r"^[A-Za-z]{2}\z"),
    }


def examined(delivery: DataFrame) -> DataFrame:
    """Records with all fields as text, and ``failed_columns``: the names of those that fail, none for a sound record."""
    extra = _requirements()
    sound = {f.name: fits_type(f) & F.coalesce(extra.get(f.name, F.lit(True)), F.lit(False)) for f in loan_fields()}
    return delivery.withColumn(REASONS, F.array_compact(F.array(*[F.when(~ok, F.lit(c)) for c, ok in sound.items()])))


def take_in(spark: SparkSession, path: str, table: str, quarantine: str) -> None:
    """Reads the header CSV at ``path`` and adds its sound records to ``table`` and the damaged ones to ``quarantine``.

    Each record is judged by itself, in one pass over the delivery."""
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in loan_fields()])
    records = keep_stage(examined(read_csv(spark, path, schema=as_text, multiline=True)))
    sound = records.where(F.size(REASONS) == 0).select(*[F.col(f.name).cast(f.dataType) for f in loan_fields()])
    write_parquet(sound, table, mode="append")
    write_parquet(records.where(F.size(REASONS) > 0), quarantine, mode="append")
    records.unpersist()


def failures(quarantined: DataFrame) -> DataFrame:
    """(loan_id, column_name, value): one row for each failed field of the quarantined records, with the value as delivered."""
    value = F.create_map(*[x for f in loan_fields() for x in (F.lit(f.name), F.col(f.name))])
    failed = quarantined.select("loan_id", value.alias("record"), F.explode(REASONS).alias("column_name"))
    return failed.select(F.col("loan_id").try_cast("long").alias("loan_id"), "column_name", F.col("record")[F.col("column_name")].alias("value"))
