"""Preparing newly issued loans with figures fitted on older ones, so that rows stay comparable between deliveries.

``fit_preparation`` runs the fitted steps of the warehouse job over the history and keeps what they found: fills, outlier
fences and medians, code lists, 0/1 columns, means and deviations. Saved as two tables, the figures prepare any later delivery
without another fit, so a loan's row never depends on the loans that came with it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.scalars import extract_int
from tabwright.operators.clean import fill_constant, medians, replace_outliers
from tabwright.operators.encode import attach_codes, bools_to_int, categories_of, collapse_rare, one_hot
from tabwright.operators.indexing import value_codes_many
from tabwright.operators.profile import is_missing
from tabwright.plans.loans import read_loans
from tabwright.plans.warehouse import (
    ONE_HOT_COLUMNS,
    OUTLIER_COLUMNS,
    SCALED_COLUMNS,
    SORTED_CODES,
    UNPAID_FLAGS,
    add_features,
    normalised,
    text_and_rate_fills,
    with_joint_income,
)
from tabwright.session import keep_stage, scratch_path
from tabwright.sources.files import write_parquet

FIRST_NEW_YEAR = 2019


class Figures(NamedTuple):
    """``numbers``: (column_name, figure, value), one row per fitted number.
    ``codes``: (use, column_name, value, code); use is 'code' for code lists and '0/1' for values with a column of their own."""

    numbers: DataFrame
    codes: DataFrame


def fit_preparation(history: DataFrame) -> Figures:
    """The figures of the warehouse job fitted on ``history``, raw loan records."""
    spark = history.sparkSession
    loans = keep_stage(with_joint_income(normalised(history)))
    rate = medians(loans, ["int_rate"])["int_rate"]
    replaced, outliers = replace_outliers(fill_constant(loans, text_and_rate_fills(rate)), OUTLIER_COLUMNS)
    features = keep_stage(add_features(replaced))
    present = {c: F.when(~is_missing(features, c), F.col(c)) for c in SCALED_COLUMNS}
    scales = features.agg(
        *[F.avg(v).alias(f"{c} mean") for c, v in present.items()], *[F.stddev_pop(v).alias(f"{c} deviation") for c, v in present.items()]
    ).first()
    numbers = [("int_rate", "fill", rate)]
    numbers += [(c, f, outliers[c][f]) for c in outliers for f in ("lower", "upper", "median", "second_median")]
    numbers += [(c, f, scales[f"{c} {f}"]) for c in SCALED_COLUMNS for f in ("mean", "deviation")]
    shown = categories_of(collapse_rare(features, "purpose"), ONE_HOT_COLUMNS)
    columns = [("0/1", c, v, i) for c, values in shown.items() for i, v in enumerate(values)]
    flags = spark.createDataFrame(columns, "use string, column_name string, value string, code int")
    codes = value_codes_many(features, SORTED_CODES).select(F.lit("code").alias("use"), "column_name", "value", "code")
    return Figures(spark.createDataFrame(numbers, "column_name string, figure string, value double"), codes.unionByName(flags))


def save_figures(figures: Figures, folder: str) -> None:
    for name, table in figures._asdict().items():
        write_parquet(table, f"{folder.rstrip('/')}/{name}")


def load_figures(spark: SparkSession, folder: str) -> Figures:
    return Figures(*[spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in Figures._fields])


def prepare_with(figures: Figures, delivery: DataFrame) -> DataFrame:
    """One clean row per loan of ``delivery``, raw loan records, in the form of the warehouse job's clean table.

    A value that has no code gets null, one without a 0/1 column 0 in all of them, and a purpose that was rare or absent counts
    as 'other'. A column without a fitted figure keeps its values (outliers) or becomes null (scaled columns)."""
    number = {(r["column_name"], r["figure"]): r["value"] for r in figures.numbers.collect()}
    shown: dict[str, list[str]] = {c: [] for c in ONE_HOT_COLUMNS}
    for r in figures.codes.where("use = '0/1'").collect():
        shown[r["column_name"]].append(r["value"])

    df = fill_constant(with_joint_income(normalised(delivery)), text_and_rate_fills(number["int_rate", "fill"]))
    inside = {}
    for c in OUTLIER_COLUMNS:
        if (c, "lower") in number:
            raised = F.when(F.col(c) < number[c, "lower"], number[c, "median"]).otherwise(F.col(c))
            inside[c] = F.when((raised > number[c, "upper"]) & ~is_missing(df, c), number[c, "second_median"]).otherwise(raised)
    df = add_features(df.withColumns(inside)).withColumn("term", extract_int("term"))
    codes = figures.codes.where("use = 'code'")
    for c in SORTED_CODES:
        df = attach_codes(df, codes, c, c)
    kept = F.col("purpose").isNull() | F.col("purpose").isin(shown["purpose"])
    df = df.withColumn("purpose", F.when(kept, F.col("purpose")).otherwise("other"))
    for c in ONE_HOT_COLUMNS:
        df = one_hot(df, c, shown[c])
    df = bools_to_int(df.withColumns({c: F.lit(0) for c in UNPAID_FLAGS if c not in df.columns}))
    scaled = {}
    for c in SCALED_COLUMNS:
        x = F.when(~is_missing(df, c), F.col(c))
        scaled[c] = (x - F.lit(number[c, "mean"]).cast("double")) / F.lit(number[c, "deviation"] or 1.0)
    return df.withColumns(scaled).drop("grade", "emp_title")


def prepare_new_loans(spark: SparkSession, raw: DataFrame, folder: str, first_year: int = FIRST_NEW_YEAR) -> DataFrame:
    """Fits on the loans issued before ``first_year``, saves the figures in ``folder``, and prepares those issued since.
    Loans without a readable issue date are in neither part."""
    year = F.year(F.try_to_date("issue_date", "d MMMM yyyy"))
    save_figures(fit_preparation(raw.where(year < first_year)), folder)
    return prepare_with(load_figures(spark, folder), raw.where(year >= first_year))


def prepare_new_loans_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_new_loans(spark, read_loans(spark, base_dir), scratch_path(spark, "loan-figures"))
