"""Job-level checks: brute-force versions, exact round trips and the laws each job states."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.plans import catalog, fares, loans, permits, publish, trips, warehouse

from .compare import same_rows
from .conftest import data_dir


def fare_values(spark, scale="sf0.01"):
    return [r[0] for r in fares.read_fares(spark, data_dir(scale)).select("fare_amount").collect() if r[0] is not None]


def test_histogram_matches_brute_force(spark):
    xs = np.array(fare_values(spark))
    got = fares.fare_histogram_at(spark, data_dir("sf0.01")).orderBy("bin").collect()
    n, lo, hi = len(xs), xs.min(), xs.max()
    q1, q3 = np.quantile(xs, [0.25, 0.75])
    width = min((hi - lo) / (math.log2(n) + 1), 2 * (q3 - q1) * n ** (-1 / 3))
    bins = max(1, math.ceil((hi - lo) / width))
    assert len(got) == bins and sum(r["count"] for r in got) == n
    edges = [lo + i * (hi - lo) / bins for i in range(bins)] + [hi]
    for r in got:
        a, b = edges[r["bin"]], edges[r["bin"] + 1]
        inside = ((xs >= a) & ((xs < b) if r["bin"] < bins - 1 else (xs <= b))).sum()
        assert r["count"] == inside
        assert r["density"] == pytest.approx(inside / (n * (b - a)))


def test_density_curve_matches_brute_force(spark):
    xs = np.array(fare_values(spark))
    got = fares.fare_density_curve_at(spark, data_dir("sf0.01")).orderBy("point").collect()
    n = len(xs)
    h = xs.std(ddof=1) * n ** (-0.2)
    grid = np.linspace(xs.min(), xs.max(), 200)
    want = np.exp(-0.5 * ((grid[:, None] - xs[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert len(got) == 200
    assert np.allclose([r["density"] for r in got], want, rtol=1e-9)
    assert np.allclose([r["x"] for r in got], grid, rtol=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fare_cleaning_laws(spark, scale):
    raw = fares.read_fares(spark, data_dir(scale))
    cleaned, report = fares.clean_fares(raw)
    assert cleaned.count() == raw.count()
    bounds = cleaned.agg(F.min("fare_amount"), F.max("fare_amount")).first()
    assert report["lower"] <= bounds[0] and bounds[1] <= report["upper"]
    box = {r["stage"]: r for r in fares.fare_box_stats(raw).collect()}
    assert box["after"]["max"] <= box["before"]["upper_whisker"] + 1e-9 or box["after"]["max"] <= report["upper"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_warehouse_pipeline_laws(spark, scale):
    prep = warehouse.prepare_loans(loans.read_loans(spark, data_dir(scale)))
    clean = prep.clean
    assert clean.count() == loans.read_loans(spark, data_dir(scale)).select("loan_id").distinct().count()
    stats = clean.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(warehouse.SCALED_COLUMNS)],
                      *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(warehouse.SCALED_COLUMNS)]).first()
    for i in range(len(warehouse.SCALED_COLUMNS)):
        assert stats[f"m{i}"] == pytest.approx(0, abs=1e-9) and stats[f"s{i}"] == pytest.approx(1, rel=1e-9)
    # Decoding the state code through the lookup gives back the upper-cased state.
    decoded = warehouse.decoded_states(prep).select("loan_id", "Decoded_State")
    truth = loans.read_loans(spark, data_dir(scale)).select("loan_id", F.upper("state").alias("s"))
    assert decoded.join(truth, "loan_id").where(F.col("s") != F.col("Decoded_State")).count() == 0
    comp = {(r["stage"], r["column_name"]): r for r in warehouse.loan_outlier_comparison(prep).collect()}
    for c in warehouse.OUTLIER_COLUMNS:
        before, after = comp[("before", c)], comp[("after", c)]
        iqr = before["q3"] - before["q1"]
        assert before["q1"] - 1.5 * iqr <= after["min"] and after["max"] <= before["q3"] + 1.5 * iqr
        assert before["rows"] == after["rows"]


def test_warehouse_questions_agree_with_brute_force(spark):
    prep = warehouse.prepare_loans(loans.read_loans(spark, data_dir("sf0.01")))
    rows = warehouse.decoded_states(prep).select("state", "Decoded_State", "int_rate", "annual_inc").collect()
    top = max(rows, key=lambda r: (r["int_rate"], -r["state"]))
    got = warehouse.state_with_highest_rate(prep).first()
    assert (got["state"], got["int_rate"]) == (top["state"], top["int_rate"])
    low = min(rows, key=lambda r: (r["int_rate"], r["state"]))
    got = warehouse.state_with_lowest_rate(prep).first()
    assert (got["state"], got["int_rate"]) == (low["state"], low["int_rate"])
    means = {}
    for r in rows:
        means.setdefault(r["state"], []).append(r["annual_inc"])
    for r in warehouse.avg_income_by_state(prep).collect():
        assert r["Average_Income"] == pytest.approx(sum(means[r["state"]]) / len(means[r["state"]]), abs=1e-9)


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up rows for the test: text with separators, quotes, breaks, tabs, edge spaces and empties.
    rows = [
        (1, "a,b", 'say "hi"', True, 1.0e7, "line one\nline two"),
        (2, "", None, None, -0.0001234, "\ttabbed\t"),
        (3, "  padded  ", "", False, None, None),
        (3, "  padded  ", "", False, None, None),
        (4, "back\\slash", "\r\nwindows", True, 123456789.123456, '""'),
    ]
    df = spark.createDataFrame(rows, "id long, a string, b string, f boolean, x double, d string")
    back = publish.csv_roundtrip(df, os.path.join(scratch_dir, "csv"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_loan_csv_round_trip_is_exact(spark):
    for scale in ("sf0.01", "odd"):
        orig = loans.read_loans(spark, data_dir(scale))
        back = publish.loans_csv_roundtrip_at(spark, data_dir(scale))
        assert orig.exceptAll(back).count() == 0 and back.exceptAll(orig).count() == 0


def test_country_lists_and_added_dates(spark):
    # Made-up catalog rows covering separators, trailing commas, repeats and date forms.
    rows = [
        ("s1", "Movie", "United States, India,", 8.0, " January 5, 2019"),
        ("s2", "Movie", "India ,India", None, "2018-03-01"),
        ("s3", "TV Show", "France", 9.0, "March 12, 2017"),
        ("s4", "Movie", None, 7.0, "not a date"),
        ("s5", "Movie", " , France", 7.0, None),
    ]
    df = spark.createDataFrame(rows, "show_id string, type string, country string, rating double, date_added string")
    got = {r["country"]: r["movie_count"] for r in catalog.top_countries(df).collect()}
    assert got == {"India": 2, "United States": 1, "France": 1}
    rated = {r["country"]: r["movie_count"] for r in catalog.top_countries_rated(df).collect()}
    assert rated == {"India": 1, "United States": 1, "France": 1}
    scores = {r["country"]: (r["Total_rating"], r["Country_Score"]) for r in catalog.country_score(df).collect()}
    assert scores["India"] == (8.0, 5.0) and scores["France"] == (7.0, 0.0)
    years = {r["show_id"]: r["year_added"] for r in catalog.year_added(df).collect()}
    assert years == {"s1": 2019, "s2": 2018, "s3": 2017, "s4": None, "s5": None}


def test_permit_clean_up(spark, scratch_dir):
    raw = permits.read_permits(spark, data_dir("odd"))
    out = permits.clean_permits_job(spark, data_dir("odd"), os.path.join(scratch_dir, "permits"))
    assert out.where(F.col("zipcode").isNull()).count() == 0
    assert "street_number_suffix" not in out.columns and "site_permit" not in out.columns
    idx = [r[0] for r in out.select("index").collect()]
    assert len(set(idx)) == len(idx) and max(idx) < raw.count()
    written = spark.read.option("header", True).csv(os.path.join(scratch_dir, "permits"))
    assert written.count() == out.count() and written.columns[0] == "index"


def test_trips_first_payment_and_modes(spark):
    # Made-up trips: two candidate first rows at the same pickup time.
    rows = [
        ("2015-07-01 00:00:05", "2015-07-01 00:10:00", 2), ("2015-07-01 00:00:05", "2015-07-01 00:09:00", 1),
        ("2015-06-30 23:00:00", "2015-06-30 23:30:00", None), ("2015-07-02 10:00:00", "2015-07-02 10:30:00", 1),
    ]
    df = spark.createDataFrame(rows, "p string, d string, payment_type long").select(
        F.to_timestamp_ntz("p").alias("lpep_pickup_datetime"), F.to_timestamp_ntz("d").alias("lpep_dropoff_datetime"), "payment_type"
    )
    first = trips.first_payment_type(df).first()
    assert first["payment_type"] == 1
    assert trips.payment_mode(df) == 1


def test_publish_builds_once_and_writes_panels(spark, scratch_dir, monkeypatch):
    from tabwright.sources.files import materialize_if_absent

    raw = loans.read_loans(spark, data_dir("sf0.001"))
    out = os.path.join(scratch_dir, "published")
    first = publish.publish_loans(spark, raw, out)
    assert first["clean"].count() == raw.select("loan_id").distinct().count()
    assert first["loans_per_state"].count() == loans.loans_per_state(raw).count()
    panel = {r["group_value"]: r["group_total"] for r in first["status_share_by_grade"].collect()}
    assert sum(panel.values()) == raw.select("loan_id").distinct().count() - first["features"].where(F.col("Letter Grade").isNull()).count()

    def must_not_build(*_):
        raise AssertionError("a complete output set must not be rebuilt")

    monkeypatch.setattr(publish, "prepare_loans", must_not_build)
    assert publish.publish_loans(spark, raw, out)["clean"].inputFiles() == first["clean"].inputFiles()
    parts = {name: os.path.join(scratch_dir, "parts", name) for name in ("clean", "lookup")}
    materialize_if_absent(spark, parts, lambda: first)
    again = materialize_if_absent(spark, parts, must_not_build)
    assert again["clean"].count() == raw.select("loan_id").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_director_filter_before_or_after_grouping(spark, scale):
    movies = catalog.read_movies(spark, data_dir(scale))
    busiest = movies.groupBy("director").count().orderBy(F.col("count").desc(), "director").first()["director"]
    before = catalog.director_avg_rating(movies, busiest).collect()
    after = catalog.director_avg_rating(movies).where(F.col("director") == busiest).collect()
    ok, why = same_rows(before, after)
    assert ok and len(before) == 1, why


def test_salary_coverage_shares_cover_every_loan(spark):
    raw = loans.read_loans(spark, data_dir("odd"))
    rows = warehouse.salary_can_cover_share(warehouse.prepare_loans(raw)).collect()
    assert sum(r["loan_count"] for r in rows) == raw.select("loan_id").distinct().count()
    assert sum(r["percent"] for r in rows) == pytest.approx(100, abs=0.02)
    assert {r["salary_can_cover"] for r in rows} <= {True, False}


def test_dashboard_shares_of_each_grade(spark):
    features = spark.createDataFrame(
        [("A", "RENT", "36")] * 3 + [("A", "OWN", "60"), ("B", "OWN", "36"), (None, None, "36")],
        "`Letter Grade` string, home_ownership string, term string",
    )
    owned = {(r["group_value"], r["value"]): (r["loan_count"], r["group_total"], r["percent"]) for r in publish.ownership_share_by_grade(features).collect()}
    assert owned == {("A", "RENT"): (3, 4, 75.0), ("A", "OWN"): (1, 4, 25.0), ("B", "OWN"): (1, 1, 100.0), (None, None): (1, 1, 100.0)}
    labels = {r["label"] for r in publish.ownership_share_by_grade(features).where("group_value = 'A'").collect()}
    assert labels == {"RENT (75.00%)", "OWN (25.00%)"}
    terms = {(r["group_value"], r["value"]): r["percent"] for r in publish.grade_share_by_term(features).collect()}
    assert terms == {("36", "A"): 60.0, ("36", "B"): 20.0, ("36", None): 20.0, ("60", "A"): 100.0}
