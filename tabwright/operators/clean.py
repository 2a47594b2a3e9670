"""Cleaning, imputation and outlier treatment.

Fitted statistics (medians, modes, fences) are computed in one pass per step and applied
as literals, so a chain of dependent fits never turns into a chain of self-joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.scalars import strip_whitespace_expr
from tabwright.operators.profile import column_modes, columns_of_kind, is_missing
from tabwright.operators.quantiles import attach, exact_quantiles


def filled(df: DataFrame, column: str, value) -> Column:
    """The column with ``value`` where it is missing; NaN counts as missing."""
    return F.when(is_missing(df, column), value).otherwise(F.col(column))


def strip_whitespace(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Removes surrounding white space (tabs and line breaks included) from text columns."""
    return df.withColumns({c: strip_whitespace_expr(c) for c in columns})


def normalize_case(df: DataFrame, upper: Sequence[str] = (), lower: Sequence[str] = ()) -> DataFrame:
    return df.withColumns({**{c: F.upper(c) for c in upper}, **{c: F.lower(c) for c in lower}})


def replace_values(df: DataFrame, column: str, mapping: Mapping) -> DataFrame:
    """Whole-value replacement, e.g. {'joint app': 'joint'}."""
    expr = F.col(column)
    for old, new in mapping.items():
        expr = F.when(F.col(column) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(column, expr)


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Missing values (NaN too, for floating columns) become the given constants."""
    out = {}
    for c, v in values.items():
        col = F.col(c)
        missing = col.isNull()
        if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(col)
        out[c] = F.when(missing, F.lit(v).cast(df.schema[c].dataType)).otherwise(col)
    return df.withColumns(out)


def fill_from_column(df: DataFrame, column: str, source: str) -> DataFrame:
    return df.withColumn(column, filled(df, column, F.col(source)))


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact interpolated medians of columns, as Python values (one small row per column)."""
    rows = exact_quantiles(df, list(columns), {"m": 0.5}).collect()
    got = {r["column_name"]: r["m"] for r in rows}
    return {c: got.get(c) for c in columns}


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing values take the column's exact median."""
    meds = medians(df, columns)
    return df.withColumns({c: filled(df, c, F.lit(meds[c]).cast(df.schema[c].dataType)) for c in columns if meds[c] is not None})


def mode_values(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column (ties to the lowest), as text."""
    numeric = columns_of_kind(df.select(*columns), "numeric")
    rows = column_modes(df, columns, numeric_order=numeric).collect()
    return {r["column_name"]: r["mode"] for r in rows}


def fill_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing values take the column's most frequent value; an all-null column stays null."""
    modes = mode_values(df, columns)
    out = {}
    for c in columns:
        if modes.get(c) is None:
            continue
        out[c] = F.coalesce(F.col(c), F.lit(modes[c]).cast(df.schema[c].dataType))
    return df.withColumns(out)


def fill_by_type(df: DataFrame) -> DataFrame:
    """Numbers (every column that is neither text nor boolean) get 0; text and booleans get
    their mode."""
    numeric = columns_of_kind(df, "not_text_or_bool")
    cat = columns_of_kind(df, "text_or_bool")
    filled = df.fillna(0, subset=numeric) if numeric else df
    modes = mode_values(df, cat) if cat else {}
    out = {}
    for c in cat:
        if modes.get(c) is not None:
            out[c] = F.coalesce(F.col(c), F.lit(modes[c]).cast(df.schema[c].dataType))
    return filled.withColumns(out)


def with_group_median(df: DataFrame, column: str, by: Sequence[str], name: str) -> DataFrame:
    """Every row beside the exact median of its group, null when the group has no value. Group
    medians are joined back (one row per group), not windowed."""
    meds = exact_quantiles(df, [column], {name: 0.5}, by=list(by)).select(*by, name)
    return attach(df, meds, list(by), "left")


def fill_group_median(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Missing values take the exact median of their group; they stay missing when the group
    has no value."""
    joined = with_group_median(df, column, by, "_gm")
    return joined.withColumn(column, filled(joined, column, F.col("_gm"))).drop("_gm").select(*df.columns)


def outlier_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> dict[str, dict[str, float]]:
    """Per column: q1, q3, median, lower and upper fence (exact quantiles)."""
    rows = exact_quantiles(df, list(columns), {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()
    out = {}
    for r in rows:
        iqr = r["q3"] - r["q1"]
        out[r["column_name"]] = {
            "q1": r["q1"], "q3": r["q3"], "median": r["med"], "lower": r["q1"] - k * iqr, "upper": r["q3"] + k * iqr,
        }
    return out


def replace_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5, sequential: bool = True):
    """Values strictly outside the Tukey fences become the median; no row is dropped.

    The fences are fixed once. Low outliers take the median first; with ``sequential`` the
    median is then recomputed on the partly replaced column before high outliers take it.
    Returns (DataFrame, {column: statistics}).
    """
    stats = outlier_fences(df, columns, k)
    cols = [c for c in columns if c in stats]
    lowered = {}
    for c in cols:
        s = stats[c]
        lowered[c] = F.when(F.col(c) < F.lit(s["lower"]), F.lit(s["median"])).otherwise(F.col(c))
    if sequential and cols:
        second = exact_quantiles(df.select(*[lowered[c].alias(c) for c in cols]), cols, {"m": 0.5}).collect()
        for r in second:
            stats[r["column_name"]]["second_median"] = r["m"]
    out = {}
    for c in cols:
        s = stats[c]
        m2 = s.get("second_median", s["median"]) if sequential else s["median"]
        out[c] = F.when((lowered[c] > F.lit(s["upper"])) & ~is_missing(df, c), F.lit(m2)).otherwise(lowered[c]).cast(df.schema[c].dataType)
    return df.withColumns(out), stats
