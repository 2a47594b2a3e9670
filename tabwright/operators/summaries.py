"""Summaries of parts of a table that can be stored, and later put together without reading the parts again.

A summary holds a column's exact count, minimum and maximum, and a quantile sketch of bounded size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.profile import is_missing

#: Values that a sketch keeps on its fullest level. Up to as many, quantiles are exact; beyond, ranks are off by about 0.1% of the count.
SKETCH_SIZE = 4096


def summarise(df: DataFrame, by: str, columns: Sequence[str], size: int = SKETCH_SIZE) -> DataFrame:
    """(by, column_name, count, min, max, sketch) of the non-missing values, for each part ``by`` and column, in one aggregate.

    A part in which a column is missing throughout has a row with count 0."""
    figures = []
    for i, c in enumerate(columns):
        value = F.when(~is_missing(df, c), F.col(c).cast("double"))
        figures += [F.count(value).alias(f"n{i}"), F.min(value).alias(f"lo{i}"), F.max(value).alias(f"hi{i}")]
        figures.append(F.kll_sketch_agg_double(value, size).alias(f"s{i}"))
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
                 F.col(f"s{i}").alias("sketch"))
        for i, c in enumerate(columns)
    ]
    return df.groupBy(by).agg(*figures).select(by, F.inline(F.array(*rows)))


def running_figures(summaries: DataFrame, by: str, quantiles: Mapping[str, float]) -> DataFrame:
    """(by, column_name, count, min, <quantiles>, max) over each part and all parts before it, from their summaries alone.

    With count 0 the other figures are null. Each quantile is a value of the column."""
    so_far = Window.partitionBy("column_name").orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = summaries.select(
        by, "column_name", F.sum("count").over(so_far).alias("count"), F.min("min").over(so_far).alias("min"),
        F.max("max").over(so_far).alias("max"), F.kll_merge_agg_double("sketch").over(so_far).alias("sketch"),
    )
    at = lambda p: F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(float(p))))
    return merged.select(by, "column_name", "count", "min", *[at(p).alias(name) for name, p in quantiles.items()], "max")
