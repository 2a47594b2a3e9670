"""Taxi-trip clean-up: zero-filled fees, payment type filled with its mode, distance in
kilometres; and the first payment type in pickup order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.scalars import convert_unit
from tabwright.operators.profile import column_modes
from tabwright.plans.loans import read_loans, unique_loans
from tabwright.operators.profile import columns_of_kind
from tabwright.session import scratch_path
from tabwright.sources.files import read_table, write_parquet

TRIPS = "green_trips"
ZERO_FILLED = ["ehail_fee", "congestion_surcharge"]
MILES_TO_KM = 1.61


def payment_mode(trips: DataFrame):
    """Most frequent non-null payment type, ties to the lowest; None if all are null."""
    row = (
        trips.where(F.col("payment_type").isNotNull())
        .groupBy("payment_type")
        .agg(F.count("*").alias("n"))
        .agg(F.min_by("payment_type", F.struct((-F.col("n")).alias("k"), F.col("payment_type").alias("v"))).alias("m"))
        .first()
    )
    return None if row is None else row["m"]


def fill_payment_type(trips: DataFrame, mode) -> DataFrame:
    return trips if mode is None else trips.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(mode).cast("long")))


def clean_trips_with(trips: DataFrame, mode) -> DataFrame:
    """The clean-up given the payment-type mode; None leaves missing payment types, for a stream that doesn't know it yet."""
    out = fill_payment_type(trips.fillna(0, subset=ZERO_FILLED), mode)
    return out.withColumn("distance_km", convert_unit("trip_distance", MILES_TO_KM))


def clean_trips(trips: DataFrame) -> DataFrame:
    return clean_trips_with(trips, payment_mode(trips))


def first_payment_type(trips: DataFrame) -> DataFrame:
    """The payment type of the first trip (by pickup, dropoff, then payment type) that has one;
    a single partial aggregate, no global sort."""
    order = F.struct("lpep_pickup_datetime", "lpep_dropoff_datetime", "payment_type")
    first = trips.where(F.col("payment_type").isNotNull()).agg(
        F.min_by(F.struct("payment_type", "lpep_pickup_datetime"), order).alias("f")
    )
    return first.select("f.payment_type", "f.lpep_pickup_datetime").where(F.col("payment_type").isNotNull())


def column_modes_report(trips: DataFrame, loans: DataFrame) -> DataFrame:
    """Modes used to fill gaps: trips' payment type and the loan book's text and boolean columns."""
    t = column_modes(trips, ["payment_type"], numeric_order=["payment_type"]).select(F.lit(TRIPS).alias("table_name"), "*")
    cols = columns_of_kind(loans, "text_or_bool")
    l_ = column_modes(unique_loans(loans, cols), cols).select(F.lit("loan_applications").alias("table_name"), "*")
    return t.unionByName(l_)


# ---- (spark, base_dir) entry points -------------------------------------------------------

def read_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TRIPS)


def clean_trips_job(spark: SparkSession, base_dir: str, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Reads the raw trips, cleans them and writes them as Parquet; returns the written table."""
    write_parquet(clean_trips(read_trips(spark, base_dir)), out_path, mode)
    return spark.read.parquet(out_path)


def clean_trips_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_trips_job(spark, base_dir, scratch_path(spark, "clean-trips"))


def first_payment_type_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_payment_type(read_trips(spark, base_dir))


def column_modes_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_modes_report(read_trips(spark, base_dir), read_loans(spark, base_dir))


# ---- Reference SQL (DuckDB dialect, over a view per table) ---------------------------------

FIRST_PAYMENT_TYPE_SQL = """
SELECT payment_type, lpep_pickup_datetime FROM green_trips WHERE payment_type IS NOT NULL
ORDER BY lpep_pickup_datetime, lpep_dropoff_datetime, payment_type LIMIT 1"""

CLEAN_TRIPS_SQL = """
WITH m AS (SELECT payment_type AS v FROM green_trips WHERE payment_type IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT * REPLACE (coalesce(ehail_fee, 0) AS ehail_fee, coalesce(congestion_surcharge, 0) AS congestion_surcharge,
                  coalesce(payment_type, (SELECT v FROM m)) AS payment_type),
       trip_distance * 1.61 AS distance_km
FROM green_trips"""

_LOAN_TEXT_OR_BOOL = [
    "customer_id", "emp_title", "emp_length", "home_ownership", "verification_status", "zip_code", "addr_state",
    "loan_status", "state", "term", "issue_date", "pymnt_plan", "type", "purpose", "description",
]

COLUMN_MODES_SQL = """
WITH u AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY loan_id) = 1),
p AS (SELECT payment_type AS v, count(*) AS n FROM green_trips WHERE payment_type IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)
SELECT 'green_trips' AS table_name, 'payment_type' AS column_name, CAST((SELECT v FROM p) AS VARCHAR) AS mode,
       coalesce((SELECT n FROM p), 0) AS mode_count
""" + "".join(
    f"""UNION ALL
SELECT 'loan_applications', '{c}', CAST(v AS VARCHAR), coalesce(n, 0) FROM (SELECT 1) AS one LEFT JOIN
  (SELECT {c} AS v, count(*) AS n FROM u WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1) ON true
"""
    for c in _LOAN_TEXT_OR_BOOL
)


def trip_missing_diff(trips: DataFrame) -> DataFrame:
    """Missing percentage of every trip column before and after the clean-up (the fill check)."""
    from tabwright.operators.profile import missing_diff

    return missing_diff(trips, clean_trips(trips))


def trip_missing_diff_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_missing_diff(read_trips(spark, base_dir))


# Every trip column in stored order.
TRIP_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID", "PULocationID",
    "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "payment_type", "trip_type", "congestion_surcharge",
]
_TRIP_FILLED = {"ehail_fee", "congestion_surcharge", "payment_type"}

TRIP_MISSING_DIFF_SQL = """
WITH m AS (SELECT count(*) FILTER (WHERE payment_type IS NOT NULL) AS known FROM green_trips)
""" + "\nUNION ALL\n".join(
    f'SELECT \'{c}\' AS column_name, CAST({i} AS INTEGER) AS position, '
    f'round_even(100.0 * count(*) FILTER (WHERE "{c}" IS NULL) / count(*), 2)::DOUBLE AS old_pct, '
    + (
        f"CASE WHEN '{c}' = 'payment_type' AND max(m.known) = 0 THEN round_even(100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*), 2) ELSE 0 END::DOUBLE AS new_pct"
        if c in _TRIP_FILLED
        else f'round_even(100.0 * count(*) FILTER (WHERE "{c}" IS NULL) / count(*), 2)::DOUBLE AS new_pct'
    )
    + " FROM green_trips, m"
    for i, c in enumerate(TRIP_COLUMNS)
)
