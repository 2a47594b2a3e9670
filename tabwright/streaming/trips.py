"""Taxi trips as they arrive: their clean-up, and the demand in each zone and hour.

In the clean-up, fees are zero-filled and the distance converted as trips come in. A missing payment type must take the mode of
the whole table, which is only known once every trip has arrived. So it stays missing in the stored table and is filled when
that is read: trips cleaned early always agree with the final mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.redundancy import two_hashes
from tabwright.plans.trips import clean_trips_with, fill_payment_type, payment_mode
from tabwright.session import scratch_path
from tabwright.streaming.sources import latest_batch, run_available, stream_table, write_batch

TRIPS = "green_trips"


def update_clean_trips(trips_stream: DataFrame, table: str, checkpoint: str) -> None:
    """Appends the trips that have arrived, cleaned but for their payment type, to a Parquet table, each exactly once."""
    cleaned = clean_trips_with(trips_stream, None)
    run_available(cleaned.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)


def cleaned_trips_view(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned trips so far, missing payment types filled with the mode of all trips seen."""
    trips = spark.read.parquet(table)
    return fill_payment_type(trips, payment_mode(trips))


def stream_clean_trips_at(spark: SparkSession, base_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-clean-trips")
    update_clean_trips(stream_table(spark, base_dir, TRIPS), f"{base}/output", f"{base}/checkpoint")
    return cleaned_trips_view(spark, f"{base}/output")


def update_zone_demand(trips_stream: DataFrame, output: str, checkpoint: str) -> None:
    """Counts trips and adds up their totals for each pickup zone and clock hour, late trips in the hour of their own pickup.

    A trip that is sent again, however much later, counts once: the state keeps 16 bytes for each trip ever seen, two hashes of
    all its columns, and so never expires. Keep it in the RocksDB state store where trips run into billions."""
    start = F.col("lpep_pickup_datetime").cast("timestamp_ntz")
    hour = F.make_timestamp_ntz(F.year(start), F.month(start), F.dayofmonth(start), F.hour(start), F.lit(0), F.lit(0))
    first, second = two_hashes(*[F.col(c) for c in trips_stream.columns])
    trips = trips_stream.select(
        F.col("PULocationID").alias("pickup_zone"), hour.alias("pickup_hour"), "total_amount", first.alias("first"), second.alias("second")
    )
    demand = trips.dropDuplicates(["first", "second"]).groupBy("pickup_zone", "pickup_hour").agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    run_available(demand.writeStream.outputMode("complete").foreachBatch(lambda df, bid: write_batch(df, output, bid)), checkpoint)


def stream_zone_demand_at(spark: SparkSession, base_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-zone-demand")
    update_zone_demand(stream_table(spark, base_dir, TRIPS), f"{base}/output", f"{base}/checkpoint")
    return latest_batch(spark, f"{base}/output")


# ---- Reference SQL (DuckDB dialect): the demand once every trip has arrived -----------------

ZONE_DEMAND_SQL = """
SELECT PULocationID AS pickup_zone, date_trunc('hour', lpep_pickup_datetime) AS pickup_hour, count(*) AS trips, sum(total_amount) AS revenue
FROM (SELECT DISTINCT * FROM green_trips) GROUP BY 1, 2"""
