"""Streaming forms of the loan jobs: the loans-per-state panel, the running missing-value
profile and the incremental, exactly-once loan ingest.

Every job takes a streaming DataFrame of raw loan records plus output and checkpoint
folders, runs whatever has arrived, and can be restarted with the same checkpoint any
number of times: offsets and operator state live in the checkpoint and batch outputs are
idempotent. Re-delivered copies are recognised by loan id in the streaming de-duplication
state, whatever batch they arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.scalars import round_percent
from tabwright.operators.profile import is_missing
from tabwright.session import scratch_path
from tabwright.streaming.sources import latest_batch, run_available, stream_table, write_batch

LOANS = "loan_applications"


def _checkpointed(base: str) -> tuple[str, str]:
    return f"{base}/output", f"{base}/checkpoint"


def update_loans_per_state(loans_stream: DataFrame, output: str, checkpoint: str) -> None:
    """Counts loans per upper-cased state, each loan id once; writes the running counts."""
    counts = loans_stream.dropDuplicates(["loan_id"]).groupBy(F.upper("state").alias("state")).agg(F.count("*").alias("loan_count"))
    builder = counts.writeStream.outputMode("complete").foreachBatch(lambda df, bid: write_batch(df, output, bid))
    run_available(builder, checkpoint)


def loans_per_state_panel(spark: SparkSession, output: str) -> DataFrame:
    """The current panel: loans and share per state from the latest running counts."""
    counts = latest_batch(spark, output)
    total = F.sum("loan_count").over(Window.partitionBy())
    return counts.select("state", F.col("loan_count").cast("long"), round_percent(F.col("loan_count"), total).alias("percent"))


def update_missing_profile(loans_stream: DataFrame, output: str, checkpoint: str) -> None:
    """Running row count and per-column missing counts (one stateful global aggregate)."""
    cols = loans_stream.columns
    agg = loans_stream.agg(
        F.count("*").alias("_rows"), *[F.count_if(is_missing(loans_stream, c)).alias(f"_m{i}") for i, c in enumerate(cols)]
    )
    builder = agg.writeStream.outputMode("complete").foreachBatch(lambda df, bid: write_batch(df, output, bid))
    run_available(builder, checkpoint)


def missing_profile_view(spark: SparkSession, output: str, columns: list[str]) -> DataFrame:
    """(column_name, position, missing_count, missing_percent) from the latest running counts."""
    row = latest_batch(spark, output)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i).alias("position"),
            F.col(f"_m{i}").cast("long").alias("missing_count"),
            F.coalesce(F.bround(F.try_divide(F.col(f"_m{i}") * 100.0, F.col("_rows")), 2), F.lit(0.0)).alias("missing_percent"),
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.inline(F.array(*structs)))


def ingest_loans(loans_stream: DataFrame, table: str, checkpoint: str) -> None:
    """Appends newly arriving loans to a Parquet table, each loan id exactly once: streaming
    de-duplication on loan id, then the exactly-once file sink."""
    deduped = loans_stream.dropDuplicates(["loan_id"])
    builder = deduped.writeStream.format("parquet").option("path", table).outputMode("append")
    run_available(builder, checkpoint)


# ---- (spark, base_dir) entry points -------------------------------------------------------

def stream_loans_per_state_at(spark: SparkSession, base_dir: str) -> DataFrame:
    output, checkpoint = _checkpointed(scratch_path(spark, "stream-loans-per-state"))
    update_loans_per_state(stream_table(spark, base_dir, LOANS), output, checkpoint)
    return loans_per_state_panel(spark, output)


def stream_missing_profile_at(spark: SparkSession, base_dir: str) -> DataFrame:
    output, checkpoint = _checkpointed(scratch_path(spark, "stream-missing-profile"))
    stream = stream_table(spark, base_dir, LOANS)
    update_missing_profile(stream, output, checkpoint)
    return missing_profile_view(spark, output, stream.columns)


def incremental_loan_ingest_at(spark: SparkSession, base_dir: str) -> DataFrame:
    table, checkpoint = _checkpointed(scratch_path(spark, "loan-ingest"))
    ingest_loans(stream_table(spark, base_dir, LOANS), table, checkpoint)
    return spark.read.parquet(table)


# ---- Reference SQL (DuckDB dialect): what each stream holds once every record has arrived ---

INGESTED_LOANS_SQL = "SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY loan_id) = 1"
