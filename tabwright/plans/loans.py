"""Exploration and data-quality jobs over the raw loan book.

Each job has a pure form over DataFrames and an ``*_at(spark, base_dir)`` form that reads
the ``loan_applications`` table from a folder of Parquet tables.

Re-delivered records repeat a loan_id with identical values, so "one row per loan" is the
distinct set of (loan_id, the columns a job reads): a hash aggregate on exactly those columns,
combined map-side, with every other column pruned from the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.scalars import round_percent, share_label, strip_whitespace_expr
from tabwright.operators import profile
from tabwright.operators.redundancy import two_hashes
from tabwright.operators.relational import distinct_rows
from tabwright.operators.windows import ranked_top
from tabwright.sources.files import read_csv, read_table

LOANS = "loan_applications"
KEY = "loan_id"

# The loan book's low-cardinality columns, inspected for values that need normalising.
LOW_CARDINALITY = ["emp_length", "home_ownership", "verification_status", "loan_status", "state", "term", "type", "purpose", "pymnt_plan"]

LOAN_SCHEMA = """customer_id string, emp_title string, emp_length string, home_ownership string, annual_inc double,
annual_inc_joint double, verification_status string, zip_code string, addr_state string, avg_cur_bal double, tot_cur_bal double,
loan_id bigint, loan_status string, loan_amount double, state string, funded_amount double, term string, int_rate double,
grade bigint, issue_date string, pymnt_plan boolean, type string, purpose string, description string"""

# How exports of the loan book write a missing value, in columns of any type.
NULL_WORDS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan"]


def read_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LOANS)


def import_loans(spark: SparkSession, path: str) -> DataFrame:
    """The loan book from a header CSV export, with its declared types. A field that is one of the null words is missing; any
    other that doesn't fit its column's type fails the read."""
    return read_csv(spark, path, schema=LOAN_SCHEMA, na_values=NULL_WORDS, multiline=True)


def unique_loans(raw: DataFrame, columns=None) -> DataFrame:
    """One row per loan_id, keeping ``columns`` (all by default). Re-delivered copies of a
    loan are identical rows, so the distinct (loan_id, columns) rows are one per loan."""
    if columns is None:
        return distinct_rows(raw, KEY)
    return raw.select(KEY, *[c for c in columns if c != KEY]).distinct()


def normalized_type(c: Column | str = "type") -> Column:
    """Loan type lower-cased, with the 'joint app' synonym merged into 'joint'."""
    low = F.lower(F.col(c) if isinstance(c, str) else c)
    return F.when(low == "joint app", F.lit("joint")).otherwise(low)


def value_shares(df: DataFrame, column: str, value: Column, count_name: str = "loan_count") -> DataFrame:
    """(column, count, percent of all rows rounded half to even). The grouped table holds one
    row per category; its total is an aggregate of its own, so the categories stay spread over all tasks."""
    counts = df.groupBy(value.alias(column)).agg(F.count("*").alias(count_name))
    total = counts.agg(F.sum(count_name)).scalar()
    return counts.select(column, F.col(count_name).cast("long"), round_percent(F.col(count_name), total).alias("percent"))


def top_titles_by_mean_loan(loans: DataFrame, k: int = 10) -> DataFrame:
    """The k job titles (exact text) with the highest mean requested amount, ties by title."""
    means = (
        unique_loans(loans, ["emp_title", "loan_amount"])
        .where(F.col("emp_title").isNotNull())
        .groupBy("emp_title")
        .agg(F.avg("loan_amount").alias("mean_loan_amount"))
    )
    return ranked_top(means, [F.col("mean_loan_amount").desc(), F.col("emp_title").asc()], k)


def loans_per_state(loans: DataFrame) -> DataFrame:
    """Loans and their share per upper-cased state."""
    return value_shares(unique_loans(loans, ["state"]), "state", F.upper("state"))


def loans_per_purpose(loans: DataFrame) -> DataFrame:
    """Loans and their share per lower-cased purpose."""
    return value_shares(unique_loans(loans, ["purpose"]), "purpose", F.lower("purpose"))


def payment_plan_status(loans: DataFrame) -> DataFrame:
    """Loan counts per (payment-plan flag, trimmed loan status); null flags form a group."""
    return (
        unique_loans(loans, ["pymnt_plan", "loan_status"])
        .groupBy("pymnt_plan", strip_whitespace_expr("loan_status").alias("loan_status"))
        .agg(F.count("*").alias("loan_count"))
    )


def loan_category_mix(loans: DataFrame) -> DataFrame:
    """Shares of loan status (trimmed), type (normalised) and home ownership, with labels."""
    u = unique_loans(loans, ["loan_status", "type", "home_ownership"])
    cats = {
        "loan_status": strip_whitespace_expr("loan_status"),
        "type": normalized_type("type"),
        "home_ownership": F.col("home_ownership"),
    }
    long = u.select(F.inline(F.array(*[F.struct(F.lit(k).alias("category"), v.alias("value")) for k, v in cats.items()])))
    counts = long.where(F.col("value").isNotNull()).groupBy("category", "value").agg(F.count("*").alias("loan_count"))
    total = F.sum("loan_count").over(Window.partitionBy("category"))
    pct = F.col("loan_count") * 100.0 / total
    return counts.select(
        "category", "value", F.col("loan_count").cast("long"), pct.alias("percent"), share_label(F.col("value"), pct).alias("label")
    )


def top_states_share(loans: DataFrame, k: int = 5) -> DataFrame:
    """Share of loans (with a state) held by the k states with the most loans."""
    counts = (
        unique_loans(loans, ["state"])
        .where(F.col("state").isNotNull())
        .groupBy(F.upper("state").alias("state"))
        .agg(F.count("*").alias("n"))
    )
    order = Window.orderBy(F.col("n").desc(), F.col("state").asc())
    ranked = counts.withColumns({"rk": F.row_number().over(order), "total": F.sum("n").over(Window.partitionBy())})
    top = ranked.where(F.col("rk") <= k).groupBy().agg(
        F.sort_array(F.collect_list(F.struct("rk", "state"))).alias("_s"),
        F.sum("n").alias("_top"),
        F.first("total").alias("_total"),
    )
    return top.select(
        F.lit(k).cast("int").alias("k"),
        F.array_join(F.transform("_s", lambda s: s["state"]), ",").alias("states"),
        (F.col("_top") * 100.0 / F.col("_total")).alias("top_share"),
    )


def find_duplicates(loans: DataFrame, key: str = KEY) -> DataFrame:
    """(loan_id, first_loan_id) for every loan that repeats another loan in all columns but the
    key; the lowest key of each group of copies is kept and not reported.

    Rows are compared by 128 bits of hashes, so the wide table itself is never shuffled, and groups
    are counted up in each task before, so a huge group of copies is never one task's buffer."""
    first, second = two_hashes(*[F.col(c) for c in loans.columns if c != key])
    rows = loans.select(key, first.alias("first"), second.alias("second")).distinct()
    groups = rows.groupBy("first", "second").agg(F.min(key).alias("first_loan_id"), F.count("*").alias("copies")).where("copies > 1")
    return rows.join(groups, ["first", "second"]).where(F.col(key) != F.col("first_loan_id")).select(key, "first_loan_id")


def columns_identical(loans: DataFrame) -> DataFrame:
    return profile.columns_identical(loans, [("state", "addr_state"), ("loan_amount", "funded_amount")])


def missing_when(loans: DataFrame) -> DataFrame:
    """Missing profile of every column within each normalised loan type. Copies of a loan are removed after each value
    has become a flag, so no long text is shuffled."""
    flags = [F.when(~profile.is_missing(loans, c), True).alias(c) for c in loans.columns if c not in (KEY, "type")]
    u = loans.select(KEY, normalized_type("type").alias("type"), *flags).distinct()
    return profile.missing_when(u, "type", loans.columns)


def describe_numeric(loans: DataFrame) -> DataFrame:
    cols = [f.name for f in loans.schema.fields if f.dataType.simpleString() in ("double", "bigint") and f.name != KEY]
    return profile.describe_numeric(unique_loans(loans, cols), cols)


def describe_categorical(loans: DataFrame) -> DataFrame:
    cols = profile.columns_of_kind(loans, "string")
    return profile.describe_categorical(unique_loans(loans, cols), cols)


def distinct_values(loans: DataFrame) -> DataFrame:
    return profile.distinct_values(loans, LOW_CARDINALITY)


def distinct_counts(loans: DataFrame) -> DataFrame:
    return profile.distinct_counts(loans, profile.columns_of_kind(loans, "text_or_bool"))


def iqr_bounds(loans: DataFrame, k: float = 1.5, approximate: bool = False) -> DataFrame:
    cols = profile.columns_of_kind(loans, "double")
    return profile.iqr_bounds(unique_loans(loans, cols), cols, k=k, approximate=approximate)


def loan_profile_report(loans: DataFrame) -> DataFrame:
    """Per column: type, missing count and percent, distinct count; and on every row the total
    rows, fully repeated rows and loans that copy another loan."""
    info = loans.sparkSession.createDataFrame(
        [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(loans.schema.fields)],
        "column_name string, position int, data_type string",
    )
    missing = profile.missing_profile(loans).select("column_name", "missing_count", "missing_percent")
    distinct = profile.distinct_count_per_column(loans)
    total = loans.count()
    repeated = profile.repeated_rows(loans)
    copied = find_duplicates(loans).count()
    out = info.join(missing, "column_name").join(distinct, "column_name", "left")
    return out.select(
        "column_name", F.col("position").cast("int"), "data_type", "missing_count", "missing_percent",
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        F.lit(total).cast("long").alias("total_rows"),
        F.lit(repeated).cast("long").alias("repeated_rows"),
        F.lit(copied).cast("long").alias("copied_loans"),
    )


# ---- (spark, base_dir) entry points -------------------------------------------------------

def top_titles_by_mean_loan_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_titles_by_mean_loan(read_loans(spark, base_dir))


def loans_per_state_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return loans_per_state(read_loans(spark, base_dir))


def loans_per_purpose_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return loans_per_purpose(read_loans(spark, base_dir))


def payment_plan_status_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_plan_status(read_loans(spark, base_dir))


def loan_category_mix_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_category_mix(read_loans(spark, base_dir))


def top_states_share_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_states_share(read_loans(spark, base_dir))


def find_duplicates_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_duplicates(read_loans(spark, base_dir))


def columns_identical_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return columns_identical(read_loans(spark, base_dir))


def missing_when_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_when(read_loans(spark, base_dir))


def column_info_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.column_info(read_loans(spark, base_dir))


def describe_numeric_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe_numeric(read_loans(spark, base_dir))


def describe_categorical_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe_categorical(read_loans(spark, base_dir))


def summary_all_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.summary_all(read_loans(spark, base_dir))


def missing_profile_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.missing_profile(read_loans(spark, base_dir))


def distinct_values_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_values(read_loans(spark, base_dir))


def distinct_counts_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_counts(read_loans(spark, base_dir))


def iqr_bounds_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return iqr_bounds(read_loans(spark, base_dir))


def approx_iqr_bounds_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return iqr_bounds(read_loans(spark, base_dir), approximate=True)


def loan_profile_report_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_profile_report(read_loans(spark, base_dir))


# ---- Reference SQL (DuckDB dialect, over a view per table) ---------------------------------
# Each states the same result as its DataFrame job, for cross-checking on another engine.

# Every column of the raw loan book, in stored order.
LOAN_COLUMNS = [
    "customer_id", "emp_title", "emp_length", "home_ownership", "annual_inc", "annual_inc_joint", "verification_status",
    "zip_code", "addr_state", "avg_cur_bal", "tot_cur_bal", "loan_id", "loan_status", "loan_amount", "state",
    "funded_amount", "term", "int_rate", "grade", "issue_date", "pymnt_plan", "type", "purpose", "description",
]
_FLOATING = {"annual_inc", "annual_inc_joint", "avg_cur_bal", "tot_cur_bal", "loan_amount", "funded_amount", "int_rate"}
_UNIQUE = "WITH u AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY loan_id) = 1)"


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _FLOATING else f"{c} IS NULL"


TOP_TITLES_BY_MEAN_LOAN_SQL = _UNIQUE + """
SELECT emp_title, avg(loan_amount) AS mean_loan_amount,
       CAST(row_number() OVER (ORDER BY avg(loan_amount) DESC, emp_title) AS INTEGER) AS rank
FROM u WHERE emp_title IS NOT NULL GROUP BY emp_title ORDER BY rank LIMIT 10"""

LOANS_PER_STATE_SQL = _UNIQUE + """
SELECT upper(state) AS state, count(*) AS loan_count,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 2)::DOUBLE AS percent
FROM u GROUP BY 1"""

LOANS_PER_PURPOSE_SQL = _UNIQUE + """
SELECT lower(purpose) AS purpose, count(*) AS loan_count,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 2)::DOUBLE AS percent
FROM u GROUP BY 1"""

PAYMENT_PLAN_STATUS_SQL = _UNIQUE + """
SELECT pymnt_plan, regexp_replace(loan_status, '^\\s+|\\s+$', '', 'g') AS loan_status, count(*) AS loan_count
FROM u GROUP BY 1, 2"""

LOAN_CATEGORY_MIX_SQL = _UNIQUE + """,
long AS (
  SELECT 'loan_status' AS category, regexp_replace(loan_status, '^\\s+|\\s+$', '', 'g') AS value FROM u
  UNION ALL SELECT 'type', CASE WHEN lower(type) = 'joint app' THEN 'joint' ELSE lower(type) END FROM u
  UNION ALL SELECT 'home_ownership', home_ownership FROM u),
c AS (SELECT category, value, count(*) AS loan_count FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT category, value, loan_count, 100.0 * loan_count / sum(loan_count) OVER (PARTITION BY category) AS percent,
       value || ' (' || printf('%.2f', 100.0 * loan_count / sum(loan_count) OVER (PARTITION BY category)) || '%)' AS label
FROM c"""

TOP_STATES_SHARE_SQL = _UNIQUE + """,
c AS (SELECT upper(state) AS s, count(*) AS n FROM u WHERE state IS NOT NULL GROUP BY 1),
r AS (SELECT s, n, row_number() OVER (ORDER BY n DESC, s) AS rk, sum(n) OVER () AS total FROM c)
SELECT CAST(5 AS INTEGER) AS k, string_agg(s, ',' ORDER BY rk) AS states, 100.0 * sum(n) / max(total) AS top_share
FROM r WHERE rk <= 5"""

FIND_DUPLICATES_SQL = _UNIQUE + """,
g AS (SELECT loan_id, min(loan_id) OVER (PARTITION BY """ + ", ".join(c for c in LOAN_COLUMNS if c != "loan_id") + """) AS first_loan_id FROM u)
SELECT loan_id, first_loan_id FROM g WHERE loan_id <> first_loan_id"""

COLUMNS_IDENTICAL_SQL = """
SELECT 'state' AS "left", 'addr_state' AS "right", true AS same_type,
       count(*) FILTER (WHERE state IS DISTINCT FROM addr_state) AS mismatched_rows,
       count(*) FILTER (WHERE state IS DISTINCT FROM addr_state) = 0 AS identical
FROM loan_applications
UNION ALL
SELECT 'loan_amount', 'funded_amount', true,
       count(*) FILTER (WHERE loan_amount IS DISTINCT FROM funded_amount),
       count(*) FILTER (WHERE loan_amount IS DISTINCT FROM funded_amount) = 0
FROM loan_applications"""

MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS position, count(*) FILTER (WHERE {_missing_sql(c)}) AS missing_count, "
    f"coalesce(round_even(100.0 * count(*) FILTER (WHERE {_missing_sql(c)}) / nullif(count(*), 0), 2), 0)::DOUBLE AS missing_percent "
    f"FROM loan_applications"
    for i, c in enumerate(LOAN_COLUMNS)
)

MISSING_WHEN_SQL = _UNIQUE + """,
t AS (SELECT * REPLACE (CASE WHEN lower(type) = 'joint app' THEN 'joint' ELSE lower(type) END AS type) FROM u)
""" + "\nUNION ALL\n".join(
    f"SELECT type, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {_missing_sql(c)}) AS missing_count, "
    f"round_even(100.0 * count(*) FILTER (WHERE {_missing_sql(c)}) / count(*), 2)::DOUBLE AS missing_percent FROM t GROUP BY type"
    for c in LOAN_COLUMNS
)

DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"Column\", count(DISTINCT {c}) AS \"NumDistinct\" FROM loan_applications"
    for c in LOAN_COLUMNS
    if c not in _FLOATING and c not in ("loan_id", "grade")
)

DISTINCT_VALUES_SQL = "\nUNION\n".join(
    f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM loan_applications" for c in LOW_CARDINALITY
)

_DESCRIBED = [c for c in LOAN_COLUMNS if c in _FLOATING or c == "grade"]
DESCRIBE_NUMERIC_SQL = _UNIQUE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM u"
    for c in _DESCRIBED
)

_DOUBLES = [c for c in LOAN_COLUMNS if c in _FLOATING]
IQR_BOUNDS_SQL = _UNIQUE + ",\nq AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM u" for c in _DOUBLES
) + "),\nlong AS (" + "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {c} AS v FROM u" for c in _DOUBLES) + """)
SELECT q.column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1)) AS below, count(*) FILTER (WHERE v > q3 + 1.5 * (q3 - q1)) AS above
FROM q JOIN long USING (column_name) GROUP BY ALL"""

# Stored Spark type of each loan column, in stored order.
LOAN_TYPES = {
    "customer_id": "string", "emp_title": "string", "emp_length": "string", "home_ownership": "string",
    "annual_inc": "double", "annual_inc_joint": "double", "verification_status": "string", "zip_code": "string",
    "addr_state": "string", "avg_cur_bal": "double", "tot_cur_bal": "double", "loan_id": "bigint",
    "loan_status": "string", "loan_amount": "double", "state": "string", "funded_amount": "double",
    "term": "string", "int_rate": "double", "grade": "bigint", "issue_date": "string", "pymnt_plan": "boolean",
    "type": "string", "purpose": "string", "description": "string",
}


def _mode_sql(c: str, source: str = "u") -> str:
    return f"(SELECT {c} FROM {source} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"


COLUMN_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS position, '{LOAN_TYPES[c]}' AS data_type, count({c}) AS non_null "
    f"FROM loan_applications"
    for i, c in enumerate(LOAN_COLUMNS)
)

_STRINGS = [c for c in LOAN_COLUMNS if LOAN_TYPES[c] == "string"]
DESCRIBE_CATEGORICAL_SQL = _UNIQUE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, count(DISTINCT {c}) AS \"unique\", {_mode_sql(c)} AS top, "
    f"(SELECT count(*) FROM u WHERE {c} = {_mode_sql(c)}) AS freq FROM u"
    for c in _STRINGS
)

LOAN_PROFILE_REPORT_SQL = """
WITH t AS (SELECT count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS repeated_rows,
                  (SELECT count(*) FROM (""" + FIND_DUPLICATES_SQL.replace("\n", " ") + """)) AS copied_loans
           FROM loan_applications),
c AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS position, '{LOAN_TYPES[c]}' AS data_type, "
    f"count(*) FILTER (WHERE {_missing_sql(c)}) AS missing_count, "
    f"round_even(100.0 * count(*) FILTER (WHERE {_missing_sql(c)}) / count(*), 2)::DOUBLE AS missing_percent, "
    f"count(DISTINCT {c}) AS distinct_count FROM loan_applications"
    for i, c in enumerate(LOAN_COLUMNS)
) + """)
SELECT c.*, t.total_rows, t.repeated_rows, t.copied_loans FROM c, t"""
