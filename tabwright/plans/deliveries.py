"""Figures of the loan book that are kept current from yearly deliveries, without reading earlier ones again.

All loans issued in a year make up one delivery. Its summary, some hundred KB whatever its size, is appended to a table, and the
figures to date come from that table alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.summaries import running_figures, summarise
from tabwright.plans.loans import read_loans, unique_loans
from tabwright.session import path_exists, scratch_path

AMOUNTS = ["annual_inc", "annual_inc_joint", "avg_cur_bal", "tot_cur_bal", "loan_amount", "funded_amount", "int_rate"]
YEAR = "issue_year"


def store_summaries(spark: SparkSession, raw: DataFrame, folder: str) -> None:
    """Appends the summary of each delivery in ``raw``, loan records of one or more years, to the table in ``folder``.

    Copies of a loan count once. Deliveries stored before are left as they are, so a repeated run adds nothing. Loans without a
    readable issue date belong to no delivery."""
    year = F.year(F.try_to_date("issue_date", "d MMMM yyyy"))
    loans = unique_loans(raw, ["issue_date", *AMOUNTS]).withColumn(YEAR, year).where(F.col(YEAR).isNotNull())
    if path_exists(spark, folder):
        stored = [r[0] for r in spark.read.parquet(folder).select(YEAR).distinct().collect()]
        loans = loans.where(~F.col(YEAR).isin(stored))
    # One file, so that readers see all of a run's summaries or none.
    summarise(loans, YEAR, AMOUNTS).coalesce(1).write.mode("append").parquet(folder)


def quartiles_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """(issue_year, column_name, count, min, q1, median, q3, max) of all loans up to each delivery stored in ``folder``."""
    return running_figures(spark.read.parquet(folder), YEAR, {"q1": 0.25, "median": 0.5, "q3": 0.75})


def loan_quartiles_to_date_at(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = scratch_path(spark, "loan-summaries")
    store_summaries(spark, read_loans(spark, base_dir), folder)
    return quartiles_to_date(spark, folder)
