"""Generic relational helpers: filters with missing-value semantics, value counts and shares,
decoding joins, key alignment, unions, ordered limits, range labels and SQL over views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.scalars import round_percent
from tabwright.session import with_known_size

_OPS = {
    "=": lambda c, v: c == v,
    "==": lambda c, v: c == v,
    "<": lambda c, v: c < v,
    ">": lambda c, v: c > v,
    "<=": lambda c, v: c <= v,
    ">=": lambda c, v: c >= v,
}


def filter_compare(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """Rows where ``column op value``. '!=' keeps rows whose value is missing, as a not-equal
    test on a missing value should; the other comparisons drop them."""
    c = F.col(column)
    if op in ("!=", "<>"):
        return df.where(~c.eqNullSafe(F.lit(value)))
    return df.where(_OPS[op](c, F.lit(value)))


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """``df.distinct()`` for a table in which few rows repeat a ``key``: only these are compared whole. The others differ from all
    rest by their key, and stay where they are unless the repeated keys are too many to be sent to them."""
    counts = df.groupBy(F.col(key).alias("_repeated")).agg(F.count("*").alias("_n"))
    repeated = with_known_size(counts.where("_n > 1").select("_repeated"))
    same = df[key].eqNullSafe(repeated["_repeated"])
    return df.join(repeated, same, "left_anti").unionByName(df.join(repeated, same, "left_semi").distinct())


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """(value, count) of non-missing values, most frequent first (ties by value)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias(name))
        .orderBy(F.col(name).desc(), F.col(column).asc())
    )


def value_shares(df: DataFrame, column: str, base: str = "all", places: int | None = 2) -> DataFrame:
    """(value, count, percent) where percent is of all rows (``base='all'``) or of rows with a
    value (``base='non_null'``), rounded half to even unless ``places`` is None. The total is an
    aggregate of its own, so the values stay spread over all tasks."""
    counts = df.groupBy(column).agg(F.count("*").alias("count"))
    if base == "non_null":
        counts = counts.where(F.col(column).isNotNull())
    total = counts.agg(F.sum("count")).scalar()
    pct = round_percent(F.col("count"), total, places) if places is not None else F.col("count") * 100.0 / total
    shares = counts.select(column, "count", pct.alias("percent"))
    return shares.where(F.col(column).isNotNull())


def top_k_share(df: DataFrame, column: str, k: int) -> float | None:
    """Percent of rows (with a value) held by the k most frequent values."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    top = counts.orderBy(F.col("n").desc()).limit(k).agg(F.sum("n")).first()[0]
    return None if top is None else 100.0 * top / counts.agg(F.sum("n")).first()[0]


def decode_join(df: DataFrame, lookup: DataFrame, column: str, lookup_column: str | None = None,
                names=("Column", "Original", "Imputed/Encoded"), decoded: str = "decoded") -> DataFrame:
    """Joins each code of ``column`` (compared as text) to the lookup rows of that column and
    adds the original value; codes without a lookup row drop out (inner join)."""
    col_n, orig_n, enc_n = names
    mine = lookup.where(F.col(col_n) == (lookup_column or column)).select(
        F.col(orig_n).alias(decoded), F.col(enc_n).alias("_code")
    )
    return df.join(mine, F.col(column).cast("string") == F.col("_code")).drop("_code")


def align_on_key(left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "full") -> DataFrame:
    """Puts two results side by side by key (a full join by default, 'left' to keep left's keys)."""
    keys = [key] if isinstance(key, str) else list(key)
    return left.join(right, keys, how)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Appends tables by column position, keeping duplicates and the first table's names. All must have as many columns."""
    return reduce(DataFrame.union, dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    return union_all(*dfs).distinct()


def _order(order_by: Sequence[Column | str], descending: bool = False) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return [c.desc_nulls_last() if descending else c.asc_nulls_last() for c in cols]


def sort_rows(df: DataFrame, order_by: Sequence[Column | str], descending: bool = False) -> DataFrame:
    """Sorts with missing values last in either direction."""
    return df.orderBy(*_order(order_by, descending))


def head_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The first n rows in an order (a top-k: each task keeps only its n best)."""
    return df.orderBy(*_order(order_by)).limit(n)


def tail_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The last n rows in an order (missing values last), returned in that order."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return df.orderBy(*[c.desc_nulls_first() for c in cols]).limit(n).orderBy(*_order(order_by))


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int, descending: bool = True) -> DataFrame:
    return df.orderBy(*_order(order_by, descending)).limit(k)


def label_ranges(c: Column | str, ranges: Sequence[tuple[float, float, str]], default: str | None = None) -> Column:
    """The label of the first inclusive range [lo, hi] containing the value, else ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, hi, label in ranges:
        cond = col.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def date_parts(df: DataFrame, column: str, prefix: str | None = None, keep: bool = False) -> DataFrame:
    """Day, month and year columns placed where the date column was (which is dropped unless
    ``keep``)."""
    p = prefix if prefix is not None else f"{column} "
    parts = [F.dayofmonth(column).alias(f"{p}Day"), F.month(column).alias(f"{p}Month"), F.year(column).alias(f"{p}Year")]
    cols = [F.col(c) for c in df.columns]
    pos = df.columns.index(column)
    kept = cols[: pos + 1] if keep else cols[:pos]
    return df.select(*kept, *parts, *cols[pos + 1 :])


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Runs SQL with each keyword argument registered as a temporary view of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def load_with_schema(spark: SparkSession, path: str, schema, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """A file scan with a declared schema instead of the files' own or an inferred one."""
    return spark.read.format(fmt).schema(schema).options(**dict(options or {})).load(path)


def group_profile(df: DataFrame, column: str, by: Sequence[str], with_nulls: bool = True) -> DataFrame:
    """Per group: non-null count, (null count), mean, exact median, mean minus median."""
    from tabwright.operators.quantiles import attach, exact_quantiles

    agg = df.groupBy(*by).agg(
        F.count(column).alias("count"), F.count_if(F.col(column).isNull()).alias("nulls"), F.avg(column).alias("mean")
    )
    med = exact_quantiles(df, [column], {"median": 0.5}, by=list(by)).select(*by, "median")
    out = attach(agg, med, list(by), "left").withColumn("mean_minus_median", F.col("mean") - F.col("median"))
    return out if with_nulls else out.drop("nulls")
