"""Encoding, binning, scaling and the lineage (lookup) tables that record encodings.

Code tables are computed distributedly (``value_codes``/``frequency_codes``) and joined
back; Spark's adaptive execution broadcasts them at run time when they are small.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.operators.indexing import frequency_codes_many, value_codes_many
from tabwright.operators.profile import is_missing
from tabwright.session import with_known_size


def attach_codes(df: DataFrame, codes: DataFrame, column: str, output: str) -> DataFrame:
    """Joins ``output`` = the code of ``column`` from a (column_name, value, code) table; values
    without a code (nulls) get null. Code tables hold one row per distinct value."""
    mine = codes.where(F.col("column_name") == column).select(F.col("value").alias("_v"), F.col("code").alias("_code"))
    out = df.join(mine, df[column].cast("string").eqNullSafe(F.col("_v")), "left").drop("_v")
    return out.withColumn(output, F.col("_code")).drop("_code")


def label_encode_sorted(df: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Each column's distinct non-null values get codes 0..k-1 in ascending order (text by code
    point); null stays null. ``suffix`` '' replaces the column, otherwise adds ``col+suffix``.
    All code tables come from one job."""
    codes = with_known_size(value_codes_many(df, columns))
    out = df
    for c in columns:
        out = attach_codes(out, codes, c, c + suffix)
    return out.select(*df.columns, *[c + suffix for c in columns if suffix])


def label_encode_frequency(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Adds ``<column>_encoded``: the most frequent value is 0, ties in ascending value order."""
    return label_encode_frequency_many(df, [column], {column: output or f"{column}_encoded"})


def label_encode_frequency_many(df: DataFrame, columns: Sequence[str], outputs: dict[str, str] | None = None) -> DataFrame:
    """``label_encode_frequency`` for several text columns, all code tables from one job."""
    outputs = outputs or {c: f"{c}_encoded" for c in columns}
    codes = with_known_size(frequency_codes_many(df, columns))
    out = df
    for c in columns:
        out = attach_codes(out, codes, c, outputs[c])
    return out


def categories(df: DataFrame, column: str) -> list:
    """Sorted distinct non-null values. They become columns, so the plan has to list them all anyway."""
    return categories_of(df, [column])[column]


def categories_of(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Sorted distinct non-null values of several columns of one type, found in one job."""
    structs = [F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in columns]
    pairs = df.select(F.inline(F.array(*structs))).where(F.col("v").isNotNull()).distinct()
    out: dict[str, list] = {c: [] for c in columns}
    for r in pairs.collect():
        out[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in out.items()}


def one_hot_many(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``one_hot`` for several text columns, with all their categories found in one pass."""
    cats = categories_of(df, columns)
    for c in columns:
        df = one_hot(df, c, cats[c])
    return df


def one_hot(
    df: DataFrame, column: str, cats: Sequence | None = None, keep: bool = False
) -> DataFrame:
    """One 0/1 int column ``<column>_<value>`` per category, in sorted order, none omitted; a
    null row is all zeros. The source column is dropped unless ``keep``. Column names ignore case, so of
    names that differ in nothing else the first stays and the others end in _2, _3 and so on."""
    cats = sorted(cats) if cats is not None else categories(df, column)
    taken, names = {c.lower() for c in df.columns}, []
    for v in cats:
        name = next(n for n in chain([f"{column}_{v}"], (f"{column}_{v}_{k}" for k in count(2))) if n.lower() not in taken)
        taken.add(name.lower())
        names.append(name)
    new = [F.when(F.col(column) == F.lit(v), 1).otherwise(0).alias(n) for v, n in zip(cats, names)]
    base = [F.col(c) for c in df.columns if keep or c != column]
    return df.select(*base, *new)


def collapse_rare(df: DataFrame, column: str, min_pct: float = 1.0, other: str = "other") -> DataFrame:
    """Values held by strictly under ``min_pct`` percent of all rows become ``other``. At most
    100 / min_pct values can be frequent, so that list is broadcast."""
    counts = df.groupBy(column).agg(F.count("*").alias("_n"))
    n = df.count()
    frequent = counts.where(F.col("_n") * 100.0 >= F.lit(min_pct) * F.lit(n)).select(F.col(column).alias("_keep"))
    out = df.join(F.broadcast(frequent), df[column].eqNullSafe(F.col("_keep")), "left")
    return out.withColumn(
        column, F.when(F.col("_keep").isNotNull() | F.col(column).isNull(), F.col(column)).otherwise(F.lit(other))
    ).drop("_keep")


def bools_to_int(df: DataFrame) -> DataFrame:
    return df.withColumns({f.name: F.col(f.name).cast("int") for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)})


def standard_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x - mean) / population std, from one aggregate; a constant column scales to 0."""
    present = [F.when(~is_missing(df, c), F.col(c)) for c in columns]
    agg = df.agg(*[F.avg(c).alias(f"_a{i}") for i, c in enumerate(present)], *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(present)]).first()
    out = {}
    for i, c in enumerate(columns):
        mean, std = agg[f"_a{i}"], agg[f"_s{i}"]
        if mean is None:
            continue
        out[c] = F.lit(0.0) if not std else (F.col(c) - F.lit(mean)) / F.lit(std)
        out[c] = F.when(is_missing(df, c), F.lit(None).cast("double")).otherwise(out[c])
    return df.withColumns(out)


def min_max_scale(df: DataFrame, column: str, hi: float = 5.0, output: str | None = None) -> DataFrame:
    """hi * (x - min) / (max - min); null for a constant column."""
    present = F.when(~is_missing(df, column), F.col(column))
    r = df.agg(F.min(present).alias("lo"), F.max(present).alias("hi")).first()
    span = None if r["lo"] is None else r["hi"] - r["lo"]
    expr = F.lit(None).cast("double") if not span else F.lit(hi) * (present - F.lit(r["lo"])) / F.lit(span)
    return df.withColumn(output or column, expr)


# Letter grades of the 1-35 grade scale: five grades per letter.
GRADE_EDGES = [0, 5, 10, 15, 20, 25, 30, 35]
GRADE_LETTERS = ["A", "B", "C", "D", "E", "F", "G"]


def bin_right_closed(c: Column | str, edges: Sequence[float] = GRADE_EDGES, labels: Sequence[str] = GRADE_LETTERS) -> Column:
    """(e0, e1] -> labels[0], ..., (e_{k-1}, e_k] -> labels[k-1]; outside (or null) is null."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr


def bin_left_closed(
    c: Column | str, edges: Sequence[float] = GRADE_EDGES, labels: Sequence[str] = GRADE_LETTERS, default: str = "Unknown"
) -> Column:
    """[e0, e1) -> labels[0], ..., [e_{k-1}, e_k] (last bin closed) -> labels[k-1]; anything
    else, null included, is ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    n = len(labels)
    for i, (lo, hi, lab) in enumerate(zip(edges[:-1], edges[1:], labels)):
        upper = (col <= F.lit(hi)) if i == n - 1 else (col < F.lit(hi))
        cond = (col >= F.lit(lo)) & upper
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr.otherwise(F.lit(default))


def build_lookup(df: DataFrame, pairs: Sequence[tuple[str, str]], names=("Column", "Original", "Imputed")) -> DataFrame:
    """Every distinct (column, original, encoded) of source/encoded column pairs, changed or
    not, as text, from one scan (``inline`` of one struct per pair, then ``distinct``)."""
    col_n, orig_n, enc_n = names
    structs = [
        F.struct(F.lit(src).alias(col_n), F.col(src).cast("string").alias(orig_n), F.col(enc).cast("string").alias(enc_n))
        for src, enc in pairs
    ]
    return df.select(F.inline(F.array(*structs))).distinct()


def log_changes(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str], note: str | None = None,
    names=("Column", "Original", "Imputed/Encoded"),
) -> DataFrame:
    """Distinct (column, old, new) of cells that changed between two versions of a table joined
    on ``key`` (null-safe comparison). With ``note``, a new value of a non-text column gets
    ' (note)' appended, e.g. '0.12 (median)'."""
    col_n, orig_n, new_n = names
    b = before.select(key, *[F.col(c).alias(f"_b{i}") for i, c in enumerate(columns)])
    a = after.select(key, *[F.col(c).alias(f"_a{i}") for i, c in enumerate(columns)])
    j = b.join(a, key)
    structs = []
    for i, c in enumerate(columns):
        new = F.col(f"_a{i}").cast("string")
        if note is not None and not isinstance(after.schema[c].dataType, T.StringType):
            new = F.concat(plain_number_text(F.col(f"_a{i}"), after.schema[c].dataType), F.lit(f" ({note})"))
        structs.append(
            F.when(
                ~F.col(f"_b{i}").eqNullSafe(F.col(f"_a{i}")),
                F.struct(F.lit(c).alias(col_n), F.col(f"_b{i}").cast("string").alias(orig_n), new.alias(new_n)),
            )
        )
    return j.select(F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("_s")).select("_s.*").distinct()


def plain_number_text(c: Column, dtype) -> Column:
    """Text of a number without exponent notation (10000000.0 rather than 1.0E7)."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = c.cast("decimal(38,10)").cast("string")
        return F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", ".0")
    return c.cast("string")
