"""Columns that hold the same information, copied or recoded.

Two columns are redundant if each value of one always meets the same value of the other, so both cut the rows into the same
groups. A group is recognised by the smallest and largest hash of its rows, which neither row order nor repeated rows change,
and a column by the hashes of all its groups. So one scan compares all pairs of columns at once. Pairs with equal signatures,
few in practice, are then settled by their actual values.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REDUNDANT_PAIRS = "left_column string, right_column string, value_count long, identical boolean"


def two_hashes(*columns: Column) -> list[Column]:
    """Two independent 64-bit hashes of the values together, in which a null differs from a value left out."""
    marked = [part for c in columns for part in (c.isNull(), c)]
    return [F.xxhash64(F.lit(seed), *marked) for seed in (1, 2)]


def column_signatures(df: DataFrame) -> DataFrame:
    """(position, value_count, all_different, first, second): the number of different values in each column, null included,
    whether no two different rows share a value, and the signature of its groups of rows.

    Only hashes are shuffled, counted up in each task before. Columns must be of types that Spark can hash, so no maps."""
    rows = df.toDF(*[str(i) for i in range(len(df.columns))])
    values = {i: two_hashes(F.col(str(i))) for i in range(len(df.columns))}
    cells = [F.struct(F.lit(i).alias("position"), v.alias("v"), w.alias("w")) for i, (v, w) in values.items()]
    r, s = two_hashes(*[F.col(c) for c in rows.columns])
    groups = (
        rows.select(r.alias("r"), s.alias("s"), F.array(*cells).alias("cells"))
        .select("r", "s", F.inline("cells"))
        .groupBy("position", "v", "w")
        .agg(F.min("r").alias("r0"), F.max("r").alias("r1"), F.min("s").alias("s0"), F.max("s").alias("s1"))
    )
    return groups.groupBy("position").agg(
        F.count("*").alias("value_count"),
        F.bool_and((F.col("r0") == F.col("r1")) & (F.col("s0") == F.col("s1"))).alias("all_different"),
        *[F.bit_xor(F.xxhash64(F.lit(seed), "r0", "r1", "s0", "s1")).alias(name) for seed, name in ((1, "first"), (2, "second"))],
    )


def redundant_columns(df: DataFrame) -> DataFrame:
    """(left_column, right_column, value_count, identical) for each redundant pair of columns, the earlier one on the left.

    Null is a value like any other, NaN equals NaN, and text is compared exactly. Columns with a single value, and those in
    which all different rows differ, are left out: they would pair with every other such column. Repeated rows change nothing,
    and a table without rows has no pairs. ``identical`` says that the types are equal, and the values on every row too."""
    alike: dict[tuple, list[int]] = {}
    for c in column_signatures(df).where("value_count > 1 AND NOT all_different").collect():  # one row for each column
        alike.setdefault((c["value_count"], c["first"], c["second"]), []).append(c["position"])

    rows, fields = df.toDF(*[str(i) for i in range(len(df.columns))]), df.schema.fields
    found = df.sparkSession.createDataFrame([], REDUNDANT_PAIRS)
    for (value_count, *_), positions in alike.items():
        for a, b in combinations(sorted(positions), 2):
            same_type = fields[a].dataType == fields[b].dataType
            equal = F.col(str(a)).eqNullSafe(F.col(str(b))) if same_type else F.lit(False)
            met = rows.select(str(a), str(b)).distinct().agg(F.count("*").alias("pairs"), F.bool_and(equal).alias("identical"))
            found = found.unionByName(
                met.where(F.col("pairs") == value_count).select(
                    F.lit(fields[a].name).alias("left_column"), F.lit(fields[b].name).alias("right_column"),
                    F.lit(value_count).cast("long").alias("value_count"), "identical",
                )
            )
    return found
