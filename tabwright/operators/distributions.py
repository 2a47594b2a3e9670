"""Distribution tables behind charts: box-plot numbers, equal-width histograms, Gaussian
kernel densities, and before/after comparisons of cleaned columns. Each scans the data a
fixed number of times and returns a small DataFrame."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.quantiles import attach, exact_quantiles, long_values


def box_stats(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """q1, median, q3 (exact), whiskers (furthest values inside the fences), outliers, min, max."""
    q = exact_quantiles(df, [column], {"q1": 0.25, "median": 0.5, "q3": 0.75}).first()
    if q is None:
        return df.sparkSession.createDataFrame(
            [], "q1 double, median double, q3 double, lower_whisker double, upper_whisker double, outliers long, min double, max double"
        )
    lo = q["q1"] - k * (q["q3"] - q["q1"])
    hi = q["q3"] + k * (q["q3"] - q["q1"])
    v = F.col(column)
    return df.where(v.isNotNull() & ~F.isnan(v)).agg(
        F.lit(q["q1"]).alias("q1"),
        F.lit(q["median"]).alias("median"),
        F.lit(q["q3"]).alias("q3"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).cast("long").alias("outliers"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def bin_count(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """The number of equal-width bins over [lo, hi]: those of the smaller width of Sturges and Freedman-Diaconis (Sturges
    when the quartiles are equal)."""
    sturges = (hi - lo) / (math.log2(n) + 1)
    width = sturges if q1 == q3 else min(sturges, 2 * (q3 - q1) * n ** (-1 / 3))
    return max(1, math.ceil((hi - lo) / width)) if width > 0 else 1


def _edge(i: Column) -> Column:
    return F.col("lo") + i.cast("double") * (F.col("hi") - F.col("lo")) / F.col("bins").cast("double")


def _bin_of(v: Column) -> Column:
    """The bin that holds a value between ``lo`` and ``hi``; an inner edge belongs to the upper bin, ``hi`` to the last."""
    last = F.col("bins") - 1
    step = (F.col("hi") - F.col("lo")) / F.col("bins")
    guess = F.coalesce(F.least(F.greatest(F.floor(F.try_divide(v - F.col("lo"), step)), F.lit(0)), last), F.lit(0)).cast("long")
    # A value exactly on an edge can land one bin off through rounding: compare with the edges.
    return F.when((guess > 0) & (v < _edge(guess)), guess - 1).when((guess < last) & (v >= _edge(guess + 1)), guess + 1).otherwise(guess)


def count_bins(values: DataFrame, plan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Histograms of many columns in one pass: (keys..., bin, lower, upper, count, density), empty bins included.

    ``values`` holds (keys..., value). ``plan`` has a row for each histogram: (keys..., n, lo, hi, bins), and is small, as it
    comes from fitted figures."""
    counts = attach(values, F.broadcast(plan), keys).select(*keys, _bin_of(F.col("value")).alias("bin")).groupBy(*keys, "bin").agg(F.count("*").alias("count"))
    grid = plan.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bins") - 1)).alias("bin"))
    i = F.col("bin")
    out = attach(grid, counts, [*keys, "bin"], "left").select(
        *keys,
        i.cast("int").alias("bin"),
        _edge(i).alias("lower"),
        F.when(i == F.col("bins") - 1, F.col("hi")).otherwise(_edge(i + 1)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "n",
    )
    return out.withColumn("density", F.try_divide(F.col("count").cast("double"), F.col("n") * (F.col("upper") - F.col("lower")))).drop("n")


def histogram(df: DataFrame, column: str) -> DataFrame:
    """(bin, lower, upper, count, density): equal-width bins over [min, max], their number from ``bin_count``."""
    values = long_values(df, [column])
    s = exact_quantiles(df, [column], {"lo": 0.0, "q1": 0.25, "q3": 0.75, "hi": 1.0}).first()
    plan = [(column, s["n"], s["lo"], s["hi"], bin_count(s["n"], s["lo"], s["hi"], s["q1"], s["q3"]))] if s else []
    planned = df.sparkSession.createDataFrame(plan, "column_name string, n long, lo double, hi double, bins long")
    return count_bins(values, planned, ["column_name"]).drop("column_name")


def compare_histograms(stages: Mapping[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """(stage, column_name, bin, lower, upper, count, density): a histogram of every column in every stage, for before/after
    charts of a cleaning step. Each has its own edges, from that stage's non-null values. If these all equal v, there is one bin
    from v - 0.5 to v + 0.5; a column without values gives no row. One pass fits all edges and one counts all values."""
    keys = ["stage", "column_name"]
    values = reduce(DataFrame.unionByName, [long_values(df, columns).withColumn("stage", F.lit(name)) for name, df in stages.items()])
    renamed = values.withColumnRenamed("column_name", "of")
    fitted = exact_quantiles(renamed, ["value"], {"lo": 0.0, "q1": 0.25, "q3": 0.75, "hi": 1.0}, by=["stage", "of"]).collect()
    plan = []
    for s in fitted:
        half = 0.0 if s["lo"] < s["hi"] else 0.5
        plan.append((s["stage"], s["of"], s["n"], s["lo"] - half, s["hi"] + half, 1 if half else bin_count(s["n"], s["lo"], s["hi"], s["q1"], s["q3"])))
    planned = values.sparkSession.createDataFrame(plan, "stage string, column_name string, n long, lo double, hi double, bins long")
    return count_bins(values, planned, keys)


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced values from min to max, bandwidth
    s * n^(-1/5). Equal values are counted first, and each distinct one meets the grid once."""
    v = F.col(column)
    vals = df.where(v.isNotNull() & ~F.isnan(v))
    s = vals.agg(F.count("*").alias("n"), F.stddev_samp(v).alias("s"), F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    spark = df.sparkSession
    schema = "point int, x double, density double"
    n, sd = s["n"], s["s"]
    if not n or n < 2 or not sd:
        return spark.createDataFrame([], schema)
    h = sd * n ** (-0.2)
    lo, hi = s["lo"], s["hi"]
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    grid = F.array(*[F.lit(lo + (hi - lo) * i / (points - 1)) for i in range(points)])
    distinct = vals.groupBy(v.alias("_v")).agg(F.count("*").alias("_n"))
    pairs = distinct.select(F.posexplode(grid).alias("point", "x"), "_v", "_n")
    kernel = F.exp(-0.5 * F.pow((F.col("x") - F.col("_v")) / F.lit(h), 2))
    sums = pairs.groupBy("point", "x").agg(F.sum(kernel * F.col("_n")).alias("_s"))
    return sums.select(F.col("point").cast("int"), "x", (F.col("_s") * F.lit(norm)).alias("density"))


def compare_distributions(stages: Mapping[str, DataFrame], columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per stage and column: non-null rows, exact quartiles, min, max and the count outside that
    stage's own k*IQR fences, for before/after charts of a cleaning step. All stages and
    columns go through one unpivot and one grouped quantile computation."""
    long = None
    for name, df in stages.items():
        part = long_values(df, list(columns)).withColumn("stage", F.lit(name)).withColumnRenamed("column_name", "_col")
        long = part if long is None else long.unionByName(part)
    keys = ["stage", "_col"]
    # Minimum and maximum are the order statistics at 0 and 1, so one quantile pass gives all.
    probs = {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0}
    stats = exact_quantiles(long, {"value": F.col("value")}, probs, by=keys).drop("column_name").withColumns(
        {"_lo": F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")), "_hi": F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))}
    )
    outside = attach(long, stats.select(*keys, "_lo", "_hi"), keys).groupBy(*keys).agg(
        F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).alias("outside")
    )
    every = stats.sparkSession.createDataFrame([(s, c) for s in stages for c in columns], "stage string, _col string")
    out = attach(attach(every, stats, keys, "left"), outside, keys, "left")
    return out.select(
        "stage", F.col("_col").alias("column_name"), F.coalesce("n", F.lit(0)).cast("long").alias("rows"), "q1", "median", "q3", "min", "max",
        F.coalesce("outside", F.lit(0)).cast("long").alias("outside"),
    )
