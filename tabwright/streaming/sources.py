"""Streaming sources over folders of Parquet files, and a sink for results that each micro-batch replaces as a whole.

Spark's own file sink only appends; this one is for running totals. It never rewrites or deletes anything: each attempt at a
batch writes its rows to a new folder ``data/<attempt>`` and then a one-row commit record (batch id and attempt) to
``commits/<attempt>``. Readers take exactly one committed attempt per batch id, so a batch replayed after a failure or restart
counts once; together with the checkpointed offsets and state this makes the output exactly-once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.session import path_exists


def stream_table(
    spark: SparkSession, folder: str, name: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams the Parquet files of a folder as they arrive. With ``name``, only the table
    ``<name>.parquet`` of a folder of tables is read, be it one file or a folder of files. The schema
    is taken from the files present now and then fixed, as a streaming source needs."""
    # A stream reads a path that is a single file only if a pattern stands for it.
    path = f"{folder.rstrip('/')}/{name}.parque[t]" if name else folder
    only = {} if name else {"pathGlobFilter": "*.parquet"}
    reader = spark.readStream.schema(spark.read.options(**only).parquet(path).schema).options(**only)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Writes one attempt at a micro-batch, then its commit record."""
    base = folder.rstrip("/")
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{base}/data/{attempt}")
    record = df.sparkSession.createDataFrame([(int(batch_id), attempt)], "batch_id long, attempt string")
    record.coalesce(1).write.mode("errorifexists").parquet(f"{base}/commits/{attempt}")


def committed_attempts(spark: SparkSession, folder: str) -> dict[int, str]:
    """One committed attempt per batch id (the highest attempt id when a batch was replayed)."""
    base = folder.rstrip("/")
    if not path_exists(spark, f"{base}/commits"):
        return {}
    rows = spark.read.parquet(f"{base}/commits/*").groupBy("batch_id").agg(F.max("attempt").alias("a")).collect()
    return {int(r["batch_id"]): f"{base}/data/{r['a']}" for r in rows}


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the highest committed batch (the current result of a complete-mode aggregate)."""
    chosen = committed_attempts(spark, folder)
    if not chosen:
        raise ValueError(f"no committed batches under {folder}")
    return spark.read.parquet(chosen[max(chosen)])


def run_available(query_builder, checkpoint: str) -> None:
    """Starts a query that processes everything available now, then stops; a later call with
    the same checkpoint resumes where it stopped."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
