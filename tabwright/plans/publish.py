"""Publishing loan tables: lossless CSV round trips, staged copies, and the warehouse job
run end to end (build once, publish the table and its lookup, load a database, write the
dashboard tables)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.scalars import share_label
from tabwright.plans.loans import loans_per_purpose, loans_per_state, read_loans
from tabwright.plans.warehouse import prepared_stages as warehouse_stages
from tabwright.plans.warehouse import prepare_loans
from tabwright.session import scratch_path
from tabwright.sources.files import publish_tables, published_tables, read_csv, write_csv
from tabwright.sources.jdbc import load_table_replace


def csv_roundtrip(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Writes header CSV and reads it back with the table's own declared schema; ``mode``
    'overwrite' replaces an existing folder at ``path``."""
    write_csv(df, path, mode)
    return read_csv(df.sparkSession, path, schema=df.schema, multiline=True)


def status_share_by_grade(features: DataFrame) -> DataFrame:
    """Percent of each loan status within each letter grade, for all grades at once."""
    return _shares_within(features, "Letter Grade", "loan_status")


def ownership_share_by_grade(features: DataFrame) -> DataFrame:
    """Percent of each home-ownership value within each letter grade, with the chart's label such as 'RENT (12.34%)'."""
    shares = _shares_within(features, "Letter Grade", "home_ownership")
    return shares.withColumn("label", share_label(F.col("value"), F.col("percent")))


def grade_share_by_term(features: DataFrame) -> DataFrame:
    return _shares_within(features, "term", "Letter Grade")


def _shares_within(df: DataFrame, by: str, column: str) -> DataFrame:
    from pyspark.sql import Window

    counts = df.groupBy(by, column).agg(F.count("*").alias("loan_count"))
    total = F.sum("loan_count").over(Window.partitionBy(by))
    return counts.select(
        F.col(by).alias("group_value"), F.col(column).alias("value"), "loan_count",
        total.alias("group_total"), (F.col("loan_count") * 100.0 / total).alias("percent"),
    )


def publish_loans(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    jdbc_url: str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
    prepared=None,
    refresh: bool = False,
) -> dict[str, DataFrame]:
    """The clean table, its lookup, the features and the dashboard tables, published together as one version of ``out_dir``.

    Builds them if nothing is published there yet, or with ``refresh``; otherwise returns what is. Given a JDBC URL, the
    database tables are replaced too. ``prepared`` passes warehouse stages already built from ``raw``."""
    tables = None if refresh else published_tables(spark, out_dir)
    if tables is None:
        prep = prepared if prepared is not None else prepare_loans(raw)
        built = {
            "clean": prep.clean,
            "lookup": prep.lookup,
            "features": prep.features,
            "loans_per_state": loans_per_state(raw),
            "loans_per_purpose": loans_per_purpose(raw),
            "status_share_by_grade": status_share_by_grade(prep.features),
            "ownership_share_by_grade": ownership_share_by_grade(prep.features),
            "grade_share_by_term": grade_share_by_term(prep.features),
        }
        tables = publish_tables(spark, out_dir, built)
    if jdbc_url:
        load_table_replace(tables["clean"], jdbc_url, "loans_clean", jdbc_properties)
        load_table_replace(tables["lookup"], jdbc_url, "loans_lookup", jdbc_properties)
    return tables


# ---- (spark, base_dir) entry points -------------------------------------------------------

def publish_loans_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the publishing job into a new folder and returns the published clean table."""
    raw = read_loans(spark, base_dir)
    out = scratch_path(spark, "published-loans")
    return publish_loans(spark, raw, out, prepared=warehouse_stages(spark, base_dir))["clean"]


def loans_csv_roundtrip_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes to a new folder of this run (so overwriting there removes nothing)."""
    return csv_roundtrip(read_loans(spark, base_dir), scratch_path(spark, "loans-csv"), mode="overwrite")


def status_share_by_grade_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_share_by_grade(warehouse_stages(spark, base_dir).features)


def grade_share_by_term_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return grade_share_by_term(warehouse_stages(spark, base_dir).features)


def ownership_share_by_grade_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return ownership_share_by_grade(warehouse_stages(spark, base_dir).features)


# ---- Reference SQL (DuckDB dialect, over a view per table) ---------------------------------

LOANS_CSV_ROUNDTRIP_SQL = "SELECT * FROM loan_applications"
