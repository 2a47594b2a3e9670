"""Table profiles: shape, types, missing values, distinct values, summary statistics.

Each profile is one pass (one aggregate over all columns, or one unpivot and one grouped
aggregate), never an action per column, and returns a DataFrame rather than printing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.operators.quantiles import approx_quantiles, attach, exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def columns_of_kind(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> list[str]:
    """Column names by kind: 'numeric', 'double', 'string', 'boolean', 'text_or_bool', or
    'not_text_or_bool' (everything that is neither string nor boolean)."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        t = f.dataType
        if kind == "numeric" and isinstance(t, NUMERIC_TYPES):
            out.append(f.name)
        elif kind == "double" and isinstance(t, T.DoubleType):
            out.append(f.name)
        elif kind == "string" and isinstance(t, T.StringType):
            out.append(f.name)
        elif kind == "boolean" and isinstance(t, T.BooleanType):
            out.append(f.name)
        elif kind == "text_or_bool" and isinstance(t, (T.StringType, T.BooleanType)):
            out.append(f.name)
        elif kind == "not_text_or_bool" and not isinstance(t, (T.StringType, T.BooleanType)):
            out.append(f.name)
    return out


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for a floating column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, FLOATING_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _rows(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows, columns) for each named table; one count job per table."""
    parts = None
    for name, df in tables.items():
        one = df.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long"), F.lit(len(df.columns)).alias("columns")
        )
        parts = one if parts is None else parts.unionByName(one)
    return parts


def column_info(df: DataFrame) -> DataFrame:
    """(column_name, position, data_type, non_null) from one aggregate."""
    agg = df.agg(*[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(df.columns)])
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").cast("long").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return agg.select(_rows(structs))


def missing_profile(df: DataFrame, only_missing: bool = False, places: int = 2) -> DataFrame:
    """(column_name, position, missing_count, missing_percent); NaN counts as missing and the
    percent is rounded half to even, 0 on an empty table."""
    agg = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i).alias("position"),
            F.col(f"_m{i}").cast("long").alias("missing_count"),
            F.coalesce(F.bround(F.try_divide(F.col(f"_m{i}") * 100.0, F.col("_rows")), places), F.lit(0.0)).alias(
                "missing_percent"
            ),
        )
        for i, c in enumerate(df.columns)
    ]
    out = agg.select(_rows(structs))
    return out.where(F.col("missing_count") > 0) if only_missing else out


def missing_when(df: DataFrame, by: str, columns: Sequence[str] | None = None, places: int = 2) -> DataFrame:
    """Missing profile within each value of ``by``: (by, column_name, rows, missing_count, missing_percent)."""
    cols = list(columns or df.columns)
    agg = df.groupBy(by).agg(
        F.count("*").alias("_rows"),
        *[F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").cast("long").alias("rows"),
            F.col(f"_m{i}").cast("long").alias("missing_count"),
            F.coalesce(F.bround(F.try_divide(F.col(f"_m{i}") * 100.0, F.col("_rows")), places), F.lit(0.0)).alias(
                "missing_percent"
            ),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select(by, _rows(structs))


def missing_diff(before: DataFrame, after: DataFrame, places: int = 2) -> DataFrame:
    """(column_name, position, old_pct, new_pct) in the old column order; new_pct is null for a
    column the cleaning dropped."""
    old = missing_profile(before, places=places).select("column_name", "position", F.col("missing_percent").alias("old_pct"))
    new = missing_profile(after, places=places).select("column_name", F.col("missing_percent").alias("new_pct"))
    return old.join(new, "column_name", "left").select("column_name", "position", "old_pct", "new_pct")


def as_text(df: DataFrame, name: str) -> Column:
    """A column as text: booleans as 'true'/'false', numbers in Spark's own string form."""
    return F.col(name).cast("string")


def long_text(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivots columns to (by..., column_name, value) as text, nulls kept, in one scan."""
    structs = [F.struct(F.lit(c).alias("column_name"), as_text(df, c).alias("value")) for c in columns]
    return df.select(*by, _rows(structs))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every distinct value, null included, as stored."""
    return long_text(df, columns).distinct()


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(Column, NumDistinct): exact distinct non-null values per column, from one unpivot."""
    counts = long_text(df, columns).where(F.col("value").isNotNull()).distinct().groupBy("column_name").agg(
        F.count("*").alias("NumDistinct")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(counts, "column_name", "left")
        .select(F.col("column_name").alias("Column"), F.coalesce("NumDistinct", F.lit(0)).cast("long").alias("NumDistinct"))
    )


def value_frequencies(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., column_name, value, n): counts of each non-null text value, map-side combined."""
    return (
        long_text(df, columns, by)
        .where(F.col("value").isNotNull())
        .groupBy(*by, "column_name", "value")
        .agg(F.count("*").alias("n"))
    )


def column_modes(df: DataFrame, columns: Sequence[str], numeric_order: Sequence[str] = ()) -> DataFrame:
    """(column_name, mode, mode_count): the most frequent non-null value as text, ties to the
    lowest value (numeric order for ``numeric_order`` columns, text order otherwise); null and 0
    for an all-null column."""
    freq = value_frequencies(df, columns)
    numeric = F.col("column_name").isin(list(numeric_order)) if numeric_order else F.lit(False)
    tie_num = F.when(numeric, F.col("value").try_cast("double"))
    best = freq.groupBy("column_name").agg(
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), tie_num.alias("t"), F.col("value"))).alias("_b")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(best, "column_name", "left").select(
        "column_name", F.col("_b.value").alias("mode"), F.coalesce(F.col("_b.n"), F.lit(0)).cast("long").alias("mode_count")
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, count, unique, top, freq) for text columns; ties of top to the lowest text."""
    freq = value_frequencies(df, columns)
    agg = freq.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count("*").alias("unique"),
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), F.col("value"))).alias("_b"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    return (
        names.join(agg, "column_name", "left")
        .orderBy("_pos")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
            F.col("_b.value").alias("top"),
            F.coalesce(F.col("_b.n"), F.lit(0)).cast("long").alias("freq"),
        )
    )


def _moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, count, mean, std, min, max) for numeric columns from one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(~is_missing(df, c), F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"_n{i}"),
            F.avg(v).alias(f"_a{i}"),
            F.stddev_samp(v).alias(f"_s{i}"),
            F.min(v).alias(f"_lo{i}"),
            F.max(v).alias(f"_hi{i}"),
        ]
    agg = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i).alias("_pos"),
            F.col(f"_n{i}").cast("long").alias("count"),
            F.col(f"_a{i}").alias("mean"),
            F.col(f"_s{i}").alias("std"),
            F.col(f"_lo{i}").alias("min"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return agg.select(_rows(structs))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, count, mean, std, min, p25, p50, p75, max) with exact interpolated
    quartiles and the sample standard deviation (null under two values)."""
    moments = _moments(df, columns)
    quart = exact_quantiles(df, list(columns), {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    return (
        attach(moments, quart, ["column_name"], "left")
        .orderBy("_pos")
        .select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")
    )


def summary_all(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Every column: count; mean and sample stddev for numbers; min and max as text (text by
    code point, booleans left out); approximate quartiles for numbers."""
    numeric = columns_of_kind(df, "numeric")
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"_n{i}"))
        if f.name in numeric:
            aggs += [F.avg(c.cast("double")).alias(f"_a{i}"), F.stddev_samp(c.cast("double")).alias(f"_s{i}")]
        if not isinstance(f.dataType, T.BooleanType):
            aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    agg = df.agg(*aggs)
    structs = []
    for i, f in enumerate(df.schema.fields):
        num = f.name in numeric
        has_range = not isinstance(f.dataType, T.BooleanType)
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i).alias("_pos"),
                F.col(f"_n{i}").cast("long").alias("count"),
                (F.col(f"_a{i}") if num else F.lit(None).cast("double")).alias("mean"),
                (F.col(f"_s{i}") if num else F.lit(None).cast("double")).alias("stddev"),
                (F.col(f"_lo{i}").cast("string") if has_range else F.lit(None).cast("string")).alias("min"),
                (F.col(f"_hi{i}").cast("string") if has_range else F.lit(None).cast("string")).alias("max"),
            )
        )
    base = agg.select(_rows(structs))
    if numeric:
        q = approx_quantiles(df, numeric, {"p25": 0.25, "p50": 0.5, "p75": 0.75}, accuracy=accuracy).drop("n")
        base = attach(base, q, ["column_name"], "left")
    else:
        base = base.withColumns({k: F.lit(None).cast("double") for k in ("p25", "p50", "p75")})
    return base.orderBy("_pos").select("column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def iqr_bounds(df: DataFrame, columns: Sequence[str], k: float = 1.5, approximate: bool = False) -> DataFrame:
    """(column_name, q1, q3, iqr, lower, upper, below, above): quartiles (exact and interpolated
    unless ``approximate``), Tukey fences q1 - k*iqr and q3 + k*iqr, and the counts strictly
    outside them."""
    probs = {"q1": 0.25, "q3": 0.75}
    q = approx_quantiles(df, list(columns), probs) if approximate else exact_quantiles(df, list(columns), probs)
    fences = q.select(
        "column_name",
        "q1",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("upper"),
    )
    from tabwright.operators.quantiles import long_values

    long = long_values(df, list(columns))
    counted = attach(long, fences.select("column_name", "lower", "upper"), ["column_name"]).groupBy("column_name").agg(
        F.count_if(F.col("value") < F.col("lower")).alias("below"),
        F.count_if(F.col("value") > F.col("upper")).alias("above"),
    )
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return attach(attach(every, fences, ["column_name"], "left"), counted, ["column_name"], "left").select(
        "column_name", "q1", "q3", "iqr", "lower", "upper",
        F.coalesce("below", F.lit(0)).cast("long").alias("below"), F.coalesce("above", F.lit(0)).cast("long").alias("above"),
    )


def skewness(df: DataFrame, column: str) -> DataFrame:
    """(n, skewness): bias-corrected sample skewness sqrt(n(n-1))/(n-2) * m3 / m2^1.5; null
    when n < 3 or the values are constant."""
    v = F.when(~is_missing(df, column), F.col(column).cast("double"))
    agg = df.agg(F.count(v).alias("n"), F.avg(v).alias("_mean"), F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    m = agg.first()
    n, mean = m["n"], m["_mean"]
    if n < 3 or m["_lo"] == m["_hi"]:  # equal values can differ from their rounded mean
        return df.sparkSession.createDataFrame([(int(n or 0), None)], "n long, skewness double")
    d = v - F.lit(mean)
    mom = df.agg((F.sum(d * d) / n).alias("m2"), (F.sum(d * d * d) / n).alias("m3"))
    corr = math.sqrt(n * (n - 1)) / (n - 2)
    return mom.select(
        F.lit(n).cast("long").alias("n"),
        F.when(F.col("m2") == 0, F.lit(None).cast("double")).otherwise(F.lit(corr) * F.col("m3") / F.pow(F.col("m2"), 1.5)).alias("skewness"),
    )


def columns_identical(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(left, right, same_type, mismatched_rows, identical) for column pairs; null equals null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    agg = df.agg(*[F.count_if(~F.col(a).eqNullSafe(F.col(b))).alias(f"_m{i}") for i, (a, b) in enumerate(pairs)])
    structs = [
        F.struct(
            F.lit(a).alias("left"),
            F.lit(b).alias("right"),
            F.lit(types[a] == types[b]).alias("same_type"),
            F.col(f"_m{i}").cast("long").alias("mismatched_rows"),
            (F.lit(types[a] == types[b]) & (F.col(f"_m{i}") == 0)).alias("identical"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return agg.select(_rows(structs))


def repeat_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose 64-bit hash over ``columns`` is shared with another row: a superset of the
    rows that repeat each other in those columns. Only the hash (partially aggregated) is
    shuffled to find them, so exact comparisons afterwards touch only the candidates."""
    tagged = df.withColumn("_h", F.xxhash64(*[F.col(c) for c in columns]))
    shared = tagged.groupBy("_h").agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select("_h")
    return tagged.join(shared, "_h", "left_semi").drop("_h")


def repeated_rows(df: DataFrame) -> int:
    """Stored rows minus distinct rows, exactly."""
    cand = repeat_candidates(df, df.columns).persist()
    try:
        return cand.count() - cand.distinct().count()
    finally:
        cand.unpersist()


def distinct_count_per_column(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, distinct_count) of non-null values for every column. Integer columns are
    de-duplicated as longs, floating ones as doubles and the rest as text, so no number is
    turned into text and no large integer is rounded."""
    cols = list(columns or df.columns)
    integral = [c for c in cols if isinstance(df.schema[c].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))]
    floating = [c for c in cols if isinstance(df.schema[c].dataType, FLOATING_TYPES)]
    other = [c for c in cols if c not in integral and c not in floating]
    parts = []
    for group, kind in ((integral, "long"), (floating, "double")):
        if group:
            structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("v")) for c in group]
            parts.append(df.select(_rows(structs)).where(F.col("v").isNotNull()).distinct().groupBy("column_name").count())
    if other:
        parts.append(long_text(df, other).where(F.col("value").isNotNull()).distinct().groupBy("column_name").count())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("count", "distinct_count")
