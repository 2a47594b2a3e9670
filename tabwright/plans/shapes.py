"""Reviews of whole raw tables: their row and column counts, and columns that repeat each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.profile import table_shape
from tabwright.operators.redundancy import redundant_columns
from tabwright.sources.files import read_table

RAW_TABLES = ["loan_applications", "catalog_titles", "film_ratings", "building_permits", "ride_fares", "departures", "green_trips"]


def table_shape_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_shape({t: read_table(spark, base_dir, t) for t in RAW_TABLES})


def redundant_columns_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The redundant pairs of columns of the loan and permit tables, each by itself: what can go before encoding."""
    loans, permits = [
        redundant_columns(read_table(spark, base_dir, t)).select(F.lit(t).alias("table_name"), "*")
        for t in ("loan_applications", "building_permits")
    ]
    return loans.unionByName(permits)


# ---- Reference SQL (DuckDB dialect, over a view per table) ---------------------------------

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS columns FROM {t}"
    for t in RAW_TABLES
)
