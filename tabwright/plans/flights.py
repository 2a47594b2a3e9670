"""Flight encoding: every column numeric for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.encode import label_encode_sorted, one_hot
from tabwright.sources.files import read_table

FLIGHTS = "departures"
LABEL_ENCODED = ["tailnum", "dest", "carrier"]


def encode_flights(flights: DataFrame) -> DataFrame:
    """origin becomes one 0/1 column per airport (sorted); tail number, destination and
    carrier become codes 0..k-1 in ascending text order, null staying null."""
    df = label_encode_sorted(flights, LABEL_ENCODED)
    return one_hot(df, "origin")


def encode_flights_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode_flights(read_table(spark, base_dir, FLIGHTS))


# ---- Reference SQL (DuckDB dialect, over a view per table) ---------------------------------

ENCODE_FLIGHTS_SQL = """
WITH t AS (SELECT tailnum AS v, CAST(row_number() OVER (ORDER BY tailnum) - 1 AS INTEGER) AS c
           FROM (SELECT DISTINCT tailnum FROM departures WHERE tailnum IS NOT NULL)),
d AS (SELECT dest AS v, CAST(row_number() OVER (ORDER BY dest) - 1 AS INTEGER) AS c
      FROM (SELECT DISTINCT dest FROM departures WHERE dest IS NOT NULL)),
k AS (SELECT carrier AS v, CAST(row_number() OVER (ORDER BY carrier) - 1 AS INTEGER) AS c
      FROM (SELECT DISTINCT carrier FROM departures WHERE carrier IS NOT NULL))
SELECT f.year, f.month, f.day, f.dep_time, f.dep_delay, f.arr_time, f.arr_delay, k.c AS carrier, t.c AS tailnum,
       f.flight, d.c AS dest, f.air_time, f.distance, f.hour, f.minute,
       CAST(f.origin = 'PDX' AS INTEGER) AS "origin_PDX", CAST(f.origin = 'SEA' AS INTEGER) AS "origin_SEA"
FROM departures f LEFT JOIN t ON f.tailnum = t.v LEFT JOIN d ON f.dest = d.v LEFT JOIN k ON f.carrier = k.v"""


# The text columns of the flight table.
FLIGHT_TEXT_COLUMNS = ["carrier", "tailnum", "origin", "dest"]


def flight_describe_categorical(flights: DataFrame) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency of each text column, the
    look taken before choosing one-hot or label encoding."""
    from tabwright.operators.profile import describe_categorical

    return describe_categorical(flights, FLIGHT_TEXT_COLUMNS)


def flight_describe_categorical_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return flight_describe_categorical(read_table(spark, base_dir, FLIGHTS))


FLIGHT_DESCRIBE_CATEGORICAL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, count(DISTINCT {c}) AS \"unique\", "
    f"(SELECT {c} FROM departures WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top, "
    f"(SELECT count(*) FROM departures WHERE {c} = (SELECT {c} FROM departures WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS freq "
    f"FROM departures"
    for c in FLIGHT_TEXT_COLUMNS
)


def carrier_delay_by_month(flights: DataFrame) -> DataFrame:
    """Flights, arrivals and mean arrival delay of each carrier in each month, for a delay heat
    map. Cancelled and diverted flights have no arrival delay."""
    return flights.groupBy("month", "carrier").agg(
        F.count("*").alias("flights"), F.count("arr_delay").alias("arrived"), F.avg("arr_delay").alias("mean_arr_delay")
    )


def carrier_delay_by_month_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return carrier_delay_by_month(read_table(spark, base_dir, FLIGHTS))


CARRIER_DELAY_BY_MONTH_SQL = """
SELECT month, carrier, count(*) AS flights, count(arr_delay) AS arrived, avg(arr_delay) AS mean_arr_delay
FROM departures GROUP BY month, carrier"""
