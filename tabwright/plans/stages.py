"""Stage reuse within a session: a pipeline's stages for one table are built once and shared by every
question asked of them, as a warehouse table is loaded once and queried many times. They are built
anew, and the old ones released, as soon as a file of the table has changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_BUILT: dict[tuple[str, str, str], tuple[list, dict[str, DataFrame]]] = {}


def table_version(spark: SparkSession, path: str) -> list:
    """The name, time and length of every file of a table, from the folder listing alone."""
    files = spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")
    return sorted(tuple(r) for r in files.collect())


def session_stage(spark: SparkSession, pipeline: str, path: str, build: Callable[[], dict[str, DataFrame]]) -> dict[str, DataFrame]:
    key, version = (spark.sparkContext.applicationId, pipeline, path), table_version(spark, path)
    before, stages = _BUILT.get(key, (None, {}))
    if before != version:
        for stage in stages.values():
            stage.unpersist()
        _BUILT[key] = version, build()
    return _BUILT[key][1]
