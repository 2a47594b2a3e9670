"""Streaming jobs: stopped and restarted over growing input, the result equals the batch job
on the whole table, with no row lost or counted twice."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabwright.operators.profile import missing_profile
from tabwright.plans import loans, trips
from tabwright.streaming import loans as stream_loans
from tabwright.streaming import trips as stream_trips
from tabwright.streaming.sources import latest_batch, stream_table

from .compare import same_rows
from .conftest import data_dir


def split_into_arrivals(df, folder: str, parts: int, column: str) -> list[str]:
    """Writes a table as several Parquet folders of rows (by a hash of ``column``), to be moved
    into a stream's input folder one by one; repeated rows may land in different parts."""
    paths = []
    tagged = df.withColumn("_part", F.abs(F.hash(column, F.rand(seed=7))) % parts)
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(part_dir: str, inbox: str, i: int) -> None:
    for name in os.listdir(part_dir):
        if name.endswith(".parquet"):
            os.link(os.path.join(part_dir, name), os.path.join(inbox, f"arrival{i}-{name}"))


def test_loan_streams_survive_restarts(spark, scratch_dir):
    raw = loans.read_loans(spark, data_dir("odd"))
    parts = split_into_arrivals(raw, os.path.join(scratch_dir, "parts"), 3, "state")
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    base = os.path.join(scratch_dir, "run")
    for i, part in enumerate(parts):
        arrive(part, inbox, i)
        for _ in range(2 if i == 1 else 1):
            stream = stream_table(spark, inbox, max_files_per_trigger=1)
            stream_loans.update_loans_per_state(stream, f"{base}/states/out", f"{base}/states/ck")
            stream_loans.update_missing_profile(stream, f"{base}/missing/out", f"{base}/missing/ck")
            stream_loans.ingest_loans(stream, f"{base}/ingest/table", f"{base}/ingest/ck")
    panel = stream_loans.loans_per_state_panel(spark, f"{base}/states/out")
    ok, why = same_rows(panel.collect(), loans.loans_per_state(raw).select(*panel.columns).collect())
    assert ok, why
    prof = stream_loans.missing_profile_view(spark, f"{base}/missing/out", raw.columns)
    ok, why = same_rows(prof.collect(), missing_profile(raw).collect())
    assert ok, why
    table = spark.read.parquet(f"{base}/ingest/table")
    ok, why = same_rows(table.select(*raw.columns).collect(), raw.dropDuplicates(["loan_id"]).collect())
    assert ok, why


@pytest.fixture(scope="module")
def tables_of_many_files(spark):
    """A folder of tables, each itself a folder of several files."""
    folder = tempfile.mkdtemp(prefix="tabwright-tables-")
    for name in ("loan_applications", "green_trips"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_ingest_reads_a_table_of_many_files(spark, tables_of_many_files):
    raw = loans.read_loans(spark, tables_of_many_files)
    got = stream_loans.incremental_loan_ingest_at(spark, tables_of_many_files)
    ok, why = same_rows(got.select(*raw.columns).collect(), raw.dropDuplicates(["loan_id"]).collect())
    assert ok, why


def test_trip_clean_up_reads_a_table_of_many_files(spark, tables_of_many_files):
    want = trips.clean_trips(trips.read_trips(spark, tables_of_many_files))
    got = stream_trips.stream_clean_trips_at(spark, tables_of_many_files)
    ok, why = same_rows(got.select(*want.columns).collect(), want.collect())
    assert ok, why


def test_loans_per_state_reads_a_table_of_many_files(spark, tables_of_many_files):
    got = stream_loans.stream_loans_per_state_at(spark, tables_of_many_files)
    want = loans.loans_per_state(loans.read_loans(spark, tables_of_many_files))
    ok, why = same_rows(got.collect(), want.select(*got.columns).collect())
    assert ok, why


def test_missing_profile_reads_a_table_of_many_files(spark, tables_of_many_files):
    got = stream_loans.stream_missing_profile_at(spark, tables_of_many_files)
    want = missing_profile(loans.read_loans(spark, tables_of_many_files))
    ok, why = same_rows(got.collect(), want.collect())
    assert ok, why


def test_zone_demand_reads_a_table_of_many_files(spark, tables_of_many_files):
    once = trips.read_trips(spark, tables_of_many_files).distinct()
    got = stream_trips.stream_zone_demand_at(spark, tables_of_many_files)
    assert got.agg(F.sum("trips")).first()[0] == once.count()
    assert got.count() == once.select("PULocationID", F.date_format("lpep_pickup_datetime", "yyyy-MM-dd HH")).distinct().count()


def test_trip_stream_matches_batch_clean_up(spark, scratch_dir):
    raw = trips.read_trips(spark, data_dir("odd"))
    parts = split_into_arrivals(raw, os.path.join(scratch_dir, "parts"), 3, "PULocationID")
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for i, part in enumerate(parts):
        arrive(part, inbox, i)
        for _ in range(2):  # the second run finds nothing new
            stream_trips.update_clean_trips(stream_table(spark, inbox, max_files_per_trigger=1), out, ck)
    got = stream_trips.cleaned_trips_view(spark, out)
    want = trips.clean_trips(raw)
    ok, why = same_rows(got.select(*want.columns).collect(), want.collect())
    assert ok, why


def test_replayed_batch_counts_once(spark, scratch_dir):
    from tabwright.streaming.sources import write_batch

    out = os.path.join(scratch_dir, "sink")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    write_batch(first, out, 0)
    write_batch(first, out, 0)
    assert sorted(r["id"] for r in latest_batch(spark, out).collect()) == [1, 2]
    write_batch(spark.createDataFrame([(3, "c")], "id long, v string"), out, 1)
    assert [r["id"] for r in latest_batch(spark, out).collect()] == [3]


def test_existing_outputs_are_never_replaced(spark, scratch_dir):
    from tabwright.sources.files import materialize_if_absent, write_csv

    df = spark.createDataFrame([(1,)], "x int")
    path = os.path.join(scratch_dir, "kept")
    write_csv(df, path)
    with pytest.raises(Exception):
        write_csv(df, path)
    os.makedirs(os.path.join(scratch_dir, "half"))
    with pytest.raises(ValueError):
        materialize_if_absent(spark, {"t": os.path.join(scratch_dir, "half")}, lambda: {"t": df})


def test_zone_demand_counts_trips_sent_again_once(spark, scratch_dir):
    raw = trips.read_trips(spark, data_dir("odd"))
    parts = split_into_arrivals(raw.union(raw), os.path.join(scratch_dir, "parts"), 3, "PULocationID")
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    output, checkpoint = os.path.join(scratch_dir, "demand"), os.path.join(scratch_dir, "checkpoint")
    for i, part in enumerate([*parts, parts[0]]):  # the first files come in once more
        arrive(part, inbox, i)
        stream_trips.update_zone_demand(stream_table(spark, inbox, max_files_per_trigger=1), output, checkpoint)
    hour = F.date_format("lpep_pickup_datetime", "yyyy-MM-dd HH")
    expected = raw.distinct().groupBy("PULocationID", hour.alias("hour")).agg(F.count("*"), F.sum("total_amount"))
    found = latest_batch(spark, output).withColumn("pickup_hour", F.date_format("pickup_hour", "yyyy-MM-dd HH"))
    ok, why = same_rows(found.collect(), expected.collect())
    assert ok, why
