"""Exact and approximate quantiles that scale to very large groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation buffer, which breaks when one group
holds a large share of a huge table. The exact operator here counts equal values first, before anything is shuffled, and deals
the counts out by value range. The sums of the ranges tell in which one each wanted rank lies, and only these ranges are
searched. So no task holds more than its range, whatever the skew, and the route is the same at every size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.ranges import RANGE, in_ranges

SKETCH_ACCURACY = 10000


def _as_columns(columns) -> dict[str, Column]:
    if isinstance(columns, Mapping):
        return {name: (F.col(c) if isinstance(c, str) else c) for name, c in columns.items()}
    return {name: F.col(name) for name in columns}


def long_values(df: DataFrame, columns, by: Sequence[str] = ()) -> DataFrame:
    """Unpivots numeric columns to (by..., column_name, value) in one scan; nulls and NaN drop out."""
    cols = _as_columns(columns)
    structs = [
        F.struct(F.lit(name).alias("column_name"), expr.cast("double").alias("value")) for name, expr in cols.items()
    ]
    long = df.select(*by, F.inline(F.array(*structs)))
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def attach(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins right's non-key columns onto left by keys, null keys matching null keys.

    The right side's keys are re-aliased first, so joining a table with statistics derived
    from itself is never ambiguous.
    """
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_rk_{k}" for k in keys])


def exact_quantiles(
    df: DataFrame, columns, probs: Mapping[str, float], by: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """Exact, linearly interpolated quantiles of each column, optionally per group.

    ``columns`` is a list of column names or a mapping of output name to Column.
    ``probs`` maps an output column name to a probability in [0, 1].
    Returns one row per (group, column) with at least one value:
    by..., column_name, n (non-null count) and one double column per probability.
    ``partitions`` is the number of value ranges, by default that of a shuffle's partitions.
    """
    keys = [*by, "column_name"]
    counts = long_values(df, columns, by).groupBy(*keys, "value").agg(F.count("*").alias("_c"))
    ranged = in_ranges(counts, [*keys, "value"], partitions)

    # One row for each group and range: how many values lie in earlier ranges, and how many there are in all.
    held = ranged.groupBy(*keys, RANGE).agg(F.sum("_c").alias("_held"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    held = held.select(
        "*", F.sum("_held").over(group).alias("n"), F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before")
    )
    place = {name: (F.col("n") - 1) * F.lit(float(p)) for name, p in probs.items()}
    ranks = F.array(*[f(h).cast("long") for h in place.values() for f in (F.floor, F.ceil)])
    within = lambda start, count: lambda rank: (rank >= start) & (rank < start + count)
    wanted = held.withColumn("_ranks", F.array_distinct(F.filter(ranks, within(F.col("_before"), F.col("_held"))))).where(F.size("_ranks") > 0)

    running = Window.partitionBy(*keys, RANGE).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    searched = attach(ranged, wanted.drop("_held"), [*keys, RANGE]).withColumn("_start", F.col("_before") + F.sum("_c").over(running) - F.col("_c"))
    found = (
        searched.select(*keys, "n", "value", F.explode(F.filter("_ranks", within(F.col("_start"), F.col("_c")))).alias("_rank"))
        .groupBy(*keys, "n")
        .agg(F.map_from_entries(F.collect_list(F.struct("_rank", "value"))).alias("_at"))
    )
    out = {}
    for name, h in place.items():
        low, high = F.col("_at")[F.floor(h).cast("long")], F.col("_at")[F.ceil(h).cast("long")]
        out[name] = F.when(low == high, low).otherwise(low + (high - low) * (h - F.floor(h)))
    return found.select(*keys, "n", *[v.alias(name) for name, v in out.items()])


def approx_quantiles(df: DataFrame, columns, probs: Mapping[str, float], by: Sequence[str] = (), accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Quantiles from a mergeable sketch: each value's rank is within n / accuracy of the exact rank."""
    names = list(probs)
    long = long_values(df, columns, by)
    agg = long.groupBy(*by, "column_name").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", [float(probs[k]) for k in names], accuracy).alias("_q"),
    )
    return agg.select(*by, "column_name", "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
