"""The loan warehouse job: a model-ready loan table, its lineage lookup, and the warehouse
questions asked of it.

Steps, in order (each statistic sees the previous step's output):

1. Trim loan status; upper-case both state columns; lower-case purpose and type.
2. Merge synonyms ('joint app' -> 'joint', 'ANY' -> 'OTHER'); drop customer id,
   description, funded amount, address state and zip code.
3. Fill a missing joint income from the individual income, logged with the note
   'From Annual Inc', and call the column 'Individual/Joint Annual Inc'.
4. Fill missing employment title and length with 'Not Specified' and a missing rate with the
   exact median, logged with the note 'median'. This is the basic-clean stage.
5. Replace outliers (outside 1.5 IQR) of both incomes, both balances, amount and rate with
   the median (the median is recomputed after the low side is replaced).
6. Replace the issue date by its day, month and year; add 'Letter Grade' (right-closed bins),
   'Monthly Installment' and 'Salary Can Cover'. This is the feature stage.
7. Encode: sorted codes for employment length and letter grade, months from the term, rare
   purposes (< 1% of rows) to 'other', one-hot for ownership, verification, status, type and
   purpose, booleans to 0/1, sorted codes for state. Every encoding is logged.
8. Standardise income, balances, amount and installment (population standard deviation).
9. Drop grade and employment title. This is the clean table.

The lookup is (Column, Original, Imputed/Encoded). It is built from the code tables and
changed cells directly, so it stays distributed even when a fill logs one row per income.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.scalars import extract_int, monthly_installment, salary_can_cover
from tabwright.operators.clean import fill_constant, medians, normalize_case, replace_outliers, replace_values, strip_whitespace
from tabwright.operators.encode import (
    bin_right_closed,
    bools_to_int,
    collapse_rare,
    one_hot_many,
    plain_number_text,
    standard_scale,
)
from tabwright.operators.indexing import value_codes_many
from tabwright.operators.profile import is_missing
from tabwright.operators.relational import distinct_rows
from tabwright.operators.distributions import compare_distributions, compare_histograms
from tabwright.operators.windows import ranked_top
from tabwright.plans.loans import LOANS, read_loans
from tabwright.plans.stages import session_stage
from tabwright.session import keep_stage, scratch_path, with_known_size
from tabwright.sources.files import write_parquet

JOINT = "Individual/Joint Annual Inc"
LOOKUP_COLUMNS = ("Column", "Original", "Imputed/Encoded")
OUTLIER_COLUMNS = ["annual_inc", JOINT, "avg_cur_bal", "tot_cur_bal", "loan_amount", "int_rate"]
ONE_HOT_COLUMNS = ["home_ownership", "verification_status", "loan_status", "type", "purpose"]
SCALED_COLUMNS = ["annual_inc", "avg_cur_bal", "tot_cur_bal", "loan_amount", "Monthly Installment"]
UNPAID_FLAGS = ["loan_status_Charged Off", "loan_status_Late (16-30 days)", "loan_status_Late (31-120 days)", "loan_status_Default"]


@dataclass
class PreparedLoans:
    basic: DataFrame
    outliers_replaced: DataFrame
    features: DataFrame
    clean: DataFrame
    lookup: DataFrame


def _log_rows(df: DataFrame, column: str, original, new) -> DataFrame:
    c, o, n = LOOKUP_COLUMNS
    return df.select(F.lit(column).alias(c), F.col(original).cast("string").alias(o) if isinstance(original, str) else original.cast("string").alias(o), new.cast("string").alias(n))


def normalised(raw: DataFrame) -> DataFrame:
    """Steps 1 and 2, with one row per loan."""
    df = strip_whitespace(raw, ["loan_status"])
    df = normalize_case(df, upper=["addr_state", "state"], lower=["purpose", "type"])
    df = replace_values(df, "type", {"joint app": "joint"})
    df = replace_values(df, "home_ownership", {"ANY": "OTHER"})
    df = df.drop("customer_id", "description", "funded_amount", "addr_state", "zip_code")
    return distinct_rows(df, "loan_id")  # rows with equal loan ids are copies: each loan counts once in every fit


def with_joint_income(df: DataFrame) -> DataFrame:
    """Step 3: the individual income where the joint one is missing, under the column's new name."""
    joint = F.when(is_missing(df, "annual_inc_joint"), F.col("annual_inc")).otherwise(F.col("annual_inc_joint"))
    return df.withColumn("annual_inc_joint", joint).withColumnRenamed("annual_inc_joint", JOINT)


def text_and_rate_fills(rate_median: float | None) -> dict:
    """Step 4's value for each column that it fills; a rate without a median stays missing."""
    fills = {"emp_title": "Not Specified", "emp_length": "Not Specified"}
    return fills if rate_median is None else fills | {"int_rate": rate_median}


def basic_clean(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Steps 1-4; returns (table, imputation log)."""
    df = normalised(raw)
    joint_missing = df.where(is_missing(df, "annual_inc_joint") & F.col("annual_inc").isNotNull())
    joint_log = _log_rows(
        joint_missing, "annual_inc_joint", F.col("annual_inc_joint"),
        F.concat(plain_number_text(F.col("annual_inc"), df.schema["annual_inc"].dataType), F.lit(" (From Annual Inc)")),
    )
    df = with_joint_income(df)

    rate_median = medians(df, ["int_rate"])["int_rate"]
    logs = []
    for c in ("emp_title", "emp_length"):
        logs.append(_log_rows(df.where(F.col(c).isNull()), c, F.col(c), F.lit("Not Specified")))
    if rate_median is not None:
        logs.append(
            _log_rows(df.where(is_missing(df, "int_rate")), "int_rate", F.col("int_rate"),
                      F.concat(plain_number_text(F.lit(rate_median), df.schema["int_rate"].dataType), F.lit(" (median)")))
        )
    df = fill_constant(df, text_and_rate_fills(rate_median))
    log = joint_log
    for part in logs:
        log = log.unionByName(part)
    return df, log


def add_features(df: DataFrame) -> DataFrame:
    """Step 6: date parts in place of the issue date, letter grade, installment, coverage."""
    parsed = F.try_to_date("issue_date", "d MMMM yyyy")
    pos = df.columns.index("issue_date")
    cols = [F.col(c) for c in df.columns]
    parts = [F.dayofmonth(parsed).alias("Issue Day"), F.month(parsed).alias("Issue Month"), F.year(parsed).alias("Issue Year")]
    out = df.select(*cols[:pos], *parts, *cols[pos + 1 :])
    installment = monthly_installment("loan_amount", "int_rate", extract_int("term"))
    out = out.withColumns({"Letter Grade": bin_right_closed("grade"), "Monthly Installment": installment})
    return out.withColumn("Salary Can Cover", salary_can_cover("annual_inc", "Monthly Installment"))


SORTED_CODES = ["emp_length", "Letter Grade", "state"]


def _apply_codes(df: DataFrame, codes: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Replaces a column by its code; returns the table and the (Column, Original, code) log."""
    mine = codes.where(F.col("column_name") == column).select(F.col("value").alias("_v"), F.col("code").alias("_code"))
    log = _log_rows(mine, column, F.col("_v"), F.col("_code"))
    out = df.join(mine, df[column].cast("string").eqNullSafe(F.col("_v")), "left").withColumn(column, F.col("_code"))
    return out.drop("_v", "_code").select(*df.columns), log


def encode(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Step 7; returns (table, encoding log). The three sorted code tables come from one job
    and are persisted: each holds one row per distinct value."""
    codes = with_known_size(value_codes_many(features, SORTED_CODES))
    df, log_len = _apply_codes(features, codes, "emp_length")
    df, log_grade = _apply_codes(df, codes, "Letter Grade")
    terms = features.select("term").where(F.col("term").isNotNull()).distinct()
    log_term = _log_rows(terms, "term", F.col("term"), extract_int("term"))
    df = df.withColumn("term", extract_int("term"))
    collapsed = collapse_rare(df, "purpose", 1.0, "other")
    log_purpose = _log_rows(
        df.select(F.col("purpose").alias("_o")).distinct().join(
            collapsed.select(F.col("purpose").alias("_n")).distinct(), how="left_anti", on=F.col("_o") == F.col("_n")
        ).where(F.col("_o").isNotNull()),
        "purpose", F.col("_o"), F.lit("other"),
    )
    df = one_hot_many(collapsed, ONE_HOT_COLUMNS)
    df = df.withColumns({c: F.lit(0) for c in UNPAID_FLAGS if c not in df.columns})
    df = bools_to_int(df)
    df, log_state = _apply_codes(df, codes, "state")
    log = log_len.unionByName(log_grade).unionByName(log_term).unionByName(log_purpose).unionByName(log_state)
    return df, log


def prepare_loans(raw: DataFrame) -> PreparedLoans:
    """The whole warehouse job over the stored rows. Each fitted step reads the persisted
    output of the step before, so a fit never replays the fits before it."""
    basic, imputation_log = basic_clean(raw)
    basic = keep_stage(basic)
    replaced, _ = replace_outliers(basic, OUTLIER_COLUMNS, k=1.5, sequential=True)
    replaced = keep_stage(replaced)
    features = add_features(replaced)
    encoded, encoding_log = encode(features)
    encoded = keep_stage(encoded)
    scaled = standard_scale(encoded, SCALED_COLUMNS)
    clean = scaled.drop("grade", "emp_title")
    lookup = imputation_log.unionByName(encoding_log).distinct()
    return PreparedLoans(basic, replaced, features, clean, lookup)


def decoded_states(prep: PreparedLoans) -> DataFrame:
    """Clean rows joined to the state rows of the lookup: the code, as text, matches the
    encoded value. The state lookup has one row per state; adaptive execution broadcasts it
    at run time when it is small."""
    states = prep.lookup.where(F.col("Column") == "state").select(
        F.col("Original").alias("Decoded_State"), F.col("Imputed/Encoded").alias("_code")
    )
    return prep.clean.join(states, F.col("state").cast("string") == F.col("_code")).drop("_code")


def largest_loans(prep: PreparedLoans, n: int = 20) -> DataFrame:
    """The n largest loans by (standardised) amount, ties by loan id."""
    return ranked_top(prep.clean, [F.col("loan_amount").desc(), F.col("loan_id").asc()], n, rank="position")


def avg_income_by_state(prep: PreparedLoans) -> DataFrame:
    return (
        decoded_states(prep)
        .groupBy("state", "Decoded_State")
        .agg(F.avg("annual_inc").alias("Average_Income"))
        .select(F.col("state").cast("int"), "Decoded_State", "Average_Income")
    )


def _single_rate(prep: PreparedLoans, highest: bool) -> DataFrame:
    rows = decoded_states(prep).where(F.col("int_rate").isNotNull())
    rate = F.col("int_rate").desc() if highest else F.col("int_rate").asc()
    return rows.orderBy(rate, F.col("state").asc()).limit(1).select(F.col("state").cast("int"), "Decoded_State", "int_rate")


def state_with_highest_rate(prep: PreparedLoans) -> DataFrame:
    return _single_rate(prep, True)


def state_with_lowest_rate(prep: PreparedLoans) -> DataFrame:
    return _single_rate(prep, False)


def top_grade_by_state(prep: PreparedLoans) -> DataFrame:
    counts = (
        decoded_states(prep)
        .where(F.col("Letter Grade").isNotNull())
        .groupBy("Decoded_State", F.col("Letter Grade").alias("grade"))
        .agg(F.count("*").alias("Grade_Count"))
    )
    w = Window.partitionBy("Decoded_State").orderBy(F.col("Grade_Count").desc(), F.col("grade").asc())
    return (
        counts.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("Decoded_State", F.col("grade").cast("int").alias("Most_Frequent_Grade"), F.col("Grade_Count").cast("long"))
    )


def state_with_most_unpaid(prep: PreparedLoans) -> DataFrame:
    present = [c for c in UNPAID_FLAGS if c in prep.clean.columns]
    cond = F.lit(False)
    for c in present:
        cond = cond | (F.col(c) == 1)
    counts = decoded_states(prep).where(cond).groupBy("state", "Decoded_State").agg(F.count("*").alias("non_paid_loans"))
    return counts.orderBy(F.col("non_paid_loans").desc(), F.col("state").asc()).limit(1).select(
        F.col("state").cast("int"), "Decoded_State", F.col("non_paid_loans").cast("long")
    )


def avg_loan_in_years(prep: PreparedLoans, first: int = 2015, last: int = 2018) -> DataFrame:
    return prep.clean.where(F.col("Issue Year").between(first, last)).agg(F.avg("loan_amount").alias("avg_loan_amount"))


def loan_outlier_comparison(prep: PreparedLoans, k: float = 1.5) -> DataFrame:
    """Per stage ('before' = basic clean, 'after' = outliers replaced) and treated column:
    rows, exact quartiles, min, max and the count outside that stage's own fences."""
    return compare_distributions({"before": prep.basic, "after": prep.outliers_replaced}, OUTLIER_COLUMNS, k)


def loan_outlier_histograms(prep: PreparedLoans) -> DataFrame:
    """Histograms of the treated columns before ('before' = basic clean) and after outlier replacement."""
    return compare_histograms({"before": prep.basic, "after": prep.outliers_replaced}, OUTLIER_COLUMNS)


# ---- (spark, base_dir) entry points -------------------------------------------------------

def prepared_stages(spark: SparkSession, base_dir: str) -> PreparedLoans:
    """The warehouse stages of one folder, shared in a session for as long as the loan table stays the same."""
    build = lambda: dict(vars(prepare_loans(read_loans(spark, base_dir))))
    return PreparedLoans(**session_stage(spark, "warehouse", f"{base_dir.rstrip('/')}/{LOANS}.parquet", build))


def _written(spark: SparkSession, **tables: DataFrame) -> dict[str, DataFrame]:
    """Writes the tables side by side into a new folder and reads them back."""
    folder = scratch_path(spark, "loan-warehouse")
    for name, table in tables.items():
        write_parquet(table, f"{folder}/{name}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}


def prepare_loans_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the clean table of the whole job and its lookup; returns the clean table."""
    prep = prepared_stages(spark, base_dir)
    return _written(spark, clean=prep.clean, lookup=prep.lookup)["clean"]


def loans_basic_clean_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepared_stages(spark, base_dir).basic


def loan_features_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the feature table that the dashboard reads, and returns it."""
    return _written(spark, features=prepared_stages(spark, base_dir).features)["features"]


def avg_income_by_state_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_income_by_state(prepared_stages(spark, base_dir))


def state_with_highest_rate_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_with_highest_rate(prepared_stages(spark, base_dir))


def state_with_lowest_rate_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_with_lowest_rate(prepared_stages(spark, base_dir))


def top_grade_by_state_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_grade_by_state(prepared_stages(spark, base_dir))


def state_with_most_unpaid_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_with_most_unpaid(prepared_stages(spark, base_dir))


def avg_loan_in_years_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_loan_in_years(prepared_stages(spark, base_dir))


def largest_loans_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return largest_loans(prepared_stages(spark, base_dir))


def loan_lookup_table_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepared_stages(spark, base_dir).lookup


def loan_outlier_histograms_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_outlier_histograms(prepared_stages(spark, base_dir))


def loan_outlier_comparison_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_outlier_comparison(prepared_stages(spark, base_dir))


# ---- Reference SQL (DuckDB dialect, over a view per table) ---------------------------------

_SQL_OUTLIER = {"annual_inc": "annual_inc", JOINT: "annual_inc_joint", "avg_cur_bal": "avg_cur_bal",
                "tot_cur_bal": "tot_cur_bal", "loan_amount": "loan_amount", "int_rate": "int_rate"}
_WS = "'^\\s+|\\s+$'"


def _fence_sql() -> str:
    q = ", ".join(
        f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3, quantile_cont({c}, 0.5) AS {c}_m1"
        for c in _SQL_OUTLIER.values()
    )
    low = ", ".join(
        f"CASE WHEN {c} < {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) THEN {c}_m1 ELSE {c} END AS {c}" for c in _SQL_OUTLIER.values()
    )
    m2 = ", ".join(f"quantile_cont({c}, 0.5) AS {c}_m2" for c in _SQL_OUTLIER.values())
    high = ", ".join(
        f"CASE WHEN {c} > {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) THEN {c}_m2 ELSE {c} END AS {c}" for c in _SQL_OUTLIER.values()
    )
    return f"""q AS (SELECT {q} FROM b),
low AS (SELECT b.* REPLACE ({low}) FROM b, q),
m2 AS (SELECT {m2} FROM low),
o AS (SELECT low.* REPLACE ({high}) FROM low, q, m2)"""


_WAREHOUSE_STAGES_SQL = f"""WITH r AS (
  SELECT * REPLACE (regexp_replace(loan_status, {_WS}, '', 'g') AS loan_status, upper(addr_state) AS addr_state,
                    upper(state) AS state, lower(purpose) AS purpose,
                    CASE WHEN lower(type) = 'joint app' THEN 'joint' ELSE lower(type) END AS type,
                    CASE WHEN home_ownership = 'ANY' THEN 'OTHER' ELSE home_ownership END AS home_ownership)
  FROM (SELECT DISTINCT * FROM loan_applications)),
rate AS (SELECT quantile_cont(int_rate, 0.5) AS m FROM r WHERE NOT isnan(int_rate)),
b AS (SELECT r.* EXCLUDE (customer_id, description, funded_amount, addr_state, zip_code) REPLACE (
        CASE WHEN annual_inc_joint IS NULL OR isnan(annual_inc_joint) THEN annual_inc ELSE annual_inc_joint END AS annual_inc_joint,
        coalesce(emp_title, 'Not Specified') AS emp_title, coalesce(emp_length, 'Not Specified') AS emp_length,
        CASE WHEN int_rate IS NULL OR isnan(int_rate) THEN rate.m ELSE int_rate END AS int_rate)
      FROM r, rate),
{_fence_sql()}"""

PREPARED_LOANS_SQL = _WAREHOUSE_STAGES_SQL + f""",
f AS (SELECT o.*, CAST(try_strptime(issue_date, '%d %B %Y') AS DATE) AS d,
        CASE WHEN grade > 0 AND grade <= 5 THEN 'A' WHEN grade > 5 AND grade <= 10 THEN 'B'
             WHEN grade > 10 AND grade <= 15 THEN 'C' WHEN grade > 15 AND grade <= 20 THEN 'D'
             WHEN grade > 20 AND grade <= 25 THEN 'E' WHEN grade > 25 AND grade <= 30 THEN 'F'
             WHEN grade > 30 AND grade <= 35 THEN 'G' END AS letter,
        int_rate / 12 AS mr, TRY_CAST(regexp_extract(term, '(\\d+)', 1) AS INTEGER) AS months FROM o),
g AS (SELECT f.*, CASE WHEN mr = 0 THEN loan_amount / months
                       ELSE loan_amount * mr * pow(1 + mr, months) / (pow(1 + mr, months) - 1) END AS installment FROM f),
codes AS (SELECT state, CAST(dense_rank() OVER (ORDER BY state) - 1 AS INTEGER) AS state_code FROM (SELECT DISTINCT state FROM g)),
letters AS (SELECT letter, CAST(dense_rank() OVER (ORDER BY letter) - 1 AS INTEGER) AS letter_code
            FROM (SELECT DISTINCT letter FROM g WHERE letter IS NOT NULL)),
s AS (SELECT avg(annual_inc) AS ai_m, stddev_pop(annual_inc) AS ai_s, avg(loan_amount) AS la_m, stddev_pop(loan_amount) AS la_s FROM g)
SELECT g.loan_id, codes.state_code AS state, g.state AS decoded_state, g.int_rate, letters.letter_code, g.loan_status,
       year(g.d) AS issue_year,
       CASE WHEN ai_s = 0 THEN 0 ELSE (g.annual_inc - ai_m) / ai_s END AS annual_inc,
       CASE WHEN la_s = 0 THEN 0 ELSE (g.loan_amount - la_m) / la_s END AS loan_amount
FROM g JOIN codes USING (state) LEFT JOIN letters USING (letter), s"""

AVG_INCOME_BY_STATE_SQL = f"""WITH p AS ({PREPARED_LOANS_SQL})
SELECT state, decoded_state AS "Decoded_State", avg(annual_inc) AS "Average_Income" FROM p GROUP BY 1, 2"""

STATE_WITH_HIGHEST_RATE_SQL = f"""WITH p AS ({PREPARED_LOANS_SQL})
SELECT state, decoded_state AS "Decoded_State", int_rate FROM p WHERE int_rate IS NOT NULL
ORDER BY int_rate DESC, state LIMIT 1"""

STATE_WITH_LOWEST_RATE_SQL = f"""WITH p AS ({PREPARED_LOANS_SQL})
SELECT state, decoded_state AS "Decoded_State", int_rate FROM p WHERE int_rate IS NOT NULL
ORDER BY int_rate, state LIMIT 1"""

TOP_GRADE_BY_STATE_SQL = f"""WITH p AS ({PREPARED_LOANS_SQL}),
c AS (SELECT decoded_state, letter_code, count(*) AS n FROM p WHERE letter_code IS NOT NULL GROUP BY 1, 2)
SELECT decoded_state AS "Decoded_State", letter_code AS "Most_Frequent_Grade", n AS "Grade_Count" FROM c
QUALIFY row_number() OVER (PARTITION BY decoded_state ORDER BY n DESC, letter_code) = 1"""

STATE_WITH_MOST_UNPAID_SQL = f"""WITH p AS ({PREPARED_LOANS_SQL})
SELECT state, decoded_state AS "Decoded_State", count(*) AS non_paid_loans FROM p
WHERE loan_status IN ('Charged Off', 'Late (16-30 days)', 'Late (31-120 days)', 'Default')
GROUP BY 1, 2 ORDER BY non_paid_loans DESC, state LIMIT 1"""

AVG_LOAN_IN_YEARS_SQL = f"""WITH p AS ({PREPARED_LOANS_SQL})
SELECT avg(loan_amount) FILTER (WHERE issue_year BETWEEN 2015 AND 2018) AS avg_loan_amount FROM p"""

_COMPARED = list(_SQL_OUTLIER.items())
LOAN_OUTLIER_COMPARISON_SQL = _WAREHOUSE_STAGES_SQL + """,
long AS (""" + "\nUNION ALL\n".join(
    f"SELECT 'before' AS stage, '{name}' AS column_name, {c} AS v FROM b UNION ALL SELECT 'after', '{name}', {c} FROM o"
    for name, c in _COMPARED
) + """),
st AS (SELECT stage, column_name, count(v) AS rows, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
              quantile_cont(v, 0.75) AS q3, min(v) AS min, max(v) AS max FROM long GROUP BY 1, 2)
SELECT st.stage, st.column_name, rows, q1, median, q3, min, max,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outside
FROM st JOIN long USING (stage, column_name) GROUP BY ALL"""


def salary_can_cover_share(prep: PreparedLoans) -> DataFrame:
    """Loans whose annual income covers the monthly installment, and those whose does not,
    with their share of all loans (feature stage)."""
    counts = prep.features.groupBy("Salary Can Cover").agg(F.count("*").alias("loan_count"))
    total = F.sum("loan_count").over(Window.partitionBy())
    return counts.select(
        F.col("Salary Can Cover").alias("salary_can_cover"), F.col("loan_count").cast("long"),
        F.bround(F.col("loan_count") * 100.0 / total, 2).alias("percent"),
    )


def salary_can_cover_share_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_can_cover_share(prepared_stages(spark, base_dir))


def unpaid_share_by_vintage(raw: DataFrame) -> DataFrame:
    """Percent of loans gone bad per issue year and letter grade. Reads four columns only; copies
    of a loan count once."""
    loans = strip_whitespace(raw.select("loan_id", "issue_date", "grade", "loan_status"), ["loan_status"]).distinct()
    unpaid = F.col("loan_status").isin([c.removeprefix("loan_status_") for c in UNPAID_FLAGS])
    year = F.year(F.try_to_date("issue_date", "d MMMM yyyy"))
    counts = loans.groupBy(year.alias("issue_year"), bin_right_closed("grade").alias("letter_grade")).agg(
        F.count("*").alias("loans"), F.count_if(unpaid).alias("unpaid_loans")
    )
    return counts.withColumn("unpaid_percent", 100 * F.col("unpaid_loans") / F.col("loans"))


def unpaid_share_by_vintage_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return unpaid_share_by_vintage(read_loans(spark, base_dir))


UNPAID_SHARE_BY_VINTAGE_SQL = f"""
WITH l AS (SELECT DISTINCT loan_id, issue_date, grade, regexp_replace(loan_status, {_WS}, '', 'g') AS status FROM loan_applications)
SELECT year(try_strptime(issue_date, '%d %B %Y')) AS issue_year,
       CASE WHEN grade BETWEEN 1 AND 35 THEN chr(64 + CAST(ceil(grade / 5.0) AS INTEGER)) END AS letter_grade,
       count(*) AS loans,
       count(*) FILTER (WHERE status IN ('Charged Off', 'Late (16-30 days)', 'Late (31-120 days)', 'Default')) AS unpaid_loans,
       100.0 * unpaid_loans / loans AS unpaid_percent
FROM l GROUP BY 1, 2"""
