"""Column-level table operators: names, selection by type, positions, list columns."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.scalars import strip_whitespace_expr
from tabwright.operators.profile import columns_of_kind, missing_profile


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Spaces become '_' and names are lower-cased; two names mapping to one is an error."""
    names = [c.replace(" ", "_").lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError("snake-cased column names collide")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def select_drop(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop)


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> DataFrame:
    return df.select(*columns_of_kind(df, kind, exclude))


def derive_column(df: DataFrame, name: str, expr: Column, after: str | None = None) -> DataFrame:
    """Adds (or replaces) a column, placed right after ``after`` when given."""
    cols = [c for c in df.columns if c != name]
    if after is None:
        return df.select(*cols, expr.alias(name))
    pos = cols.index(after) + 1
    return df.select(*cols[:pos], expr.alias(name), *cols[pos:])


def set_key(df: DataFrame, key: str) -> DataFrame:
    """Puts the key column first."""
    return df.select(key, *[c for c in df.columns if c != key])


def drop_missing_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(subset))


def drop_sparse_columns(df: DataFrame, max_missing_pct: float) -> DataFrame:
    """Drops columns whose missing share is strictly above the threshold (one profile pass)."""
    sparse = [r["column_name"] for r in missing_profile(df).where(F.col("missing_percent") > max_missing_pct).collect()]
    return df.drop(*sparse)


def split_explode(df: DataFrame, column: str, sep: str = ",", strip: bool = True, output: str | None = None, distinct: bool = False) -> DataFrame:
    """One row per element of a separated list. With ``strip`` elements are trimmed and empty
    elements and null lists dropped; without it elements are kept as split and nulls kept.
    With ``distinct`` an element that a list repeats gives one row."""
    output = output or column
    parts = F.split(F.col(column), re.escape(sep))
    if strip:
        parts = F.filter(F.transform(parts, lambda x: strip_whitespace_expr(x)), lambda x: x != "")
    if distinct:
        parts = F.array_distinct(parts)
    if strip:
        return df.withColumn(output, F.explode(parts))
    return df.withColumn(output, F.explode_outer(parts))
