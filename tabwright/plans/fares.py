"""Ride-fare clean-up and the distribution tables behind its charts: skewness, box-plot
numbers, histogram and kernel density, before and after outlier replacement."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.clean import medians, replace_outliers
from tabwright.operators.distributions import box_stats, density_curve, histogram
from tabwright.operators.profile import iqr_bounds, skewness
from tabwright.sources.files import read_table

FARES = "ride_fares"
log = logging.getLogger(__name__)


def clean_fares(fares: DataFrame, column: str = "fare_amount", k: float = 1.5) -> tuple[DataFrame, dict]:
    """Reports skewness, fences and outlier count, then replaces values outside the fences
    with the median (low side first, then the recomputed median for the high side)."""
    skew = skewness(fares, column).first()
    out, stats = replace_outliers(fares, [column], k=k, sequential=True)
    s = stats.get(column, {})
    report = {"skewness": skew["skewness"], "n": skew["n"], **s}
    if s:
        outside = fares.agg(F.count_if((F.col(column) < s["lower"]) | (F.col(column) > s["upper"])).alias("o")).first()["o"]
        report["outliers"] = outside
        log.info("fare skewness %s; fences [%s, %s]; %s values outside", report["skewness"], s["lower"], s["upper"], outside)
    return out, report


def fare_outlier_report(fares: DataFrame, column: str = "fare_amount", k: float = 1.5) -> DataFrame:
    """One row with the skewness, quartiles, fences and outlier count that guide the clean-up."""
    bounds = iqr_bounds(fares, [column], k)
    middle = F.lit(medians(fares, [column])[column]).cast("double").alias("median")
    skew = F.lit(skewness(fares, column).first()["skewness"]).cast("double").alias("skewness")
    outliers = (F.col("below") + F.col("above")).alias("outliers")
    return bounds.select(skew, "q1", middle, "q3", "iqr", "lower", "upper", outliers)


def fare_box_stats(fares: DataFrame, column: str = "fare_amount") -> DataFrame:
    cleaned, _ = clean_fares(fares, column)
    before = box_stats(fares, column).select(F.lit("before").alias("stage"), "*")
    after = box_stats(cleaned, column).select(F.lit("after").alias("stage"), "*")
    return before.unionByName(after)


# ---- (spark, base_dir) entry points -------------------------------------------------------

def read_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FARES)


def clean_fares_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_fares(read_fares(spark, base_dir))[0]


def fare_outlier_report_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return fare_outlier_report(read_fares(spark, base_dir))


def fare_skewness_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return skewness(read_fares(spark, base_dir), "fare_amount")


def fare_box_stats_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return fare_box_stats(read_fares(spark, base_dir))


def fare_histogram_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram(read_fares(spark, base_dir), "fare_amount")


def fare_density_curve_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return density_curve(read_fares(spark, base_dir), "fare_amount")


# ---- Reference SQL (DuckDB dialect, over a view per table) ---------------------------------

FARE_SKEWNESS_SQL = """
SELECT count(fare_amount) AS n, skewness(fare_amount) AS skewness FROM ride_fares"""

CLEAN_FARES_SQL = """
WITH q AS (SELECT quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3,
                  quantile_cont(fare_amount, 0.5) AS m1 FROM ride_fares),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi, m1 FROM q),
low AS (SELECT r.* REPLACE (CASE WHEN fare_amount < lo THEN m1 ELSE fare_amount END AS fare_amount) FROM ride_fares r, f),
m2 AS (SELECT quantile_cont(fare_amount, 0.5) AS m2 FROM low)
SELECT low.* REPLACE (CASE WHEN fare_amount > hi THEN m2 ELSE fare_amount END AS fare_amount) FROM low, f, m2"""

FARE_BOX_STATS_SQL = """
WITH clean AS (""" + CLEAN_FARES_SQL.replace("\n", "\n  ") + """),
stages AS (SELECT 'before' AS stage, fare_amount AS v FROM ride_fares UNION ALL SELECT 'after', fare_amount FROM clean),
q AS (SELECT stage, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM stages WHERE v IS NOT NULL GROUP BY stage)
SELECT q.stage, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       min(v) AS min, max(v) AS max
FROM stages JOIN q USING (stage) WHERE v IS NOT NULL GROUP BY q.stage, q1, median, q3"""

FARE_DENSITY_CURVE_SQL = """
WITH v AS (SELECT fare_amount AS x FROM ride_fares WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount)),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT i AS point, lo + (hi - lo) * i / 199 AS gx, n, sd * pow(n, -0.2) AS h FROM s, range(200) t(i)
      WHERE n >= 2 AND sd > 0)
SELECT CAST(point AS INTEGER) AS point, gx AS x,
       sum(exp(-0.5 * pow((gx - x) / h, 2))) / (max(n) * max(h) * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, gx"""

FARE_HISTOGRAM_SQL = """
WITH v AS (SELECT fare_amount AS x FROM ride_fares WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount)),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
w AS (SELECT *, hi - lo AS r, (hi - lo) / (log2(n) + 1) AS sturges, 2 * (q3 - q1) * pow(n, -1.0 / 3) AS fd FROM s),
k AS (SELECT *, CASE WHEN r = 0 THEN 1 ELSE greatest(1, CAST(ceil(r / CASE WHEN q3 = q1 THEN sturges ELSE least(sturges, fd) END) AS BIGINT)) END AS bins FROM w),
e AS (SELECT i AS bin, lo + i * r / bins AS lower, CASE WHEN i = bins - 1 THEN hi ELSE lo + (i + 1) * r / bins END AS upper,
             n, bins FROM k, generate_series(0, k.bins - 1) t(i))
SELECT CAST(bin AS INTEGER) AS bin, lower, upper,
       count(v.x) AS count, count(v.x) / (max(n) * (upper - lower)) AS density
FROM e LEFT JOIN v ON v.x >= e.lower AND (v.x < e.upper OR (e.bin = e.bins - 1 AND v.x <= e.upper))
GROUP BY bin, lower, upper"""
