"""Database sources and sinks over JDBC. URLs and credentials are arguments, never built in."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table_if_absent(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Creates and fills a table; an existing table is left untouched."""
    df.write.jdbc(url, table, mode="ignore", properties=dict(properties or {}))


def load_table_replace(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, index_col: str | None = None
) -> None:
    """Drops and recreates a table. With ``index_col`` the caller's row index column (see
    ``add_row_index``) is written first."""
    out = df.select(index_col, *[c for c in df.columns if c != index_col]) if index_col else df
    out.write.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Scans a database table; with a numeric ``partition_column`` the scan is split into
    ``num_partitions`` parallel range reads between its min and max."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(url, table, properties=props).agg(
        F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi")
    ).first()
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions, properties=props,
    )
