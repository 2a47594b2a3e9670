"""What the loan book brings in and asks of its borrowers: repayments due each month, and each borrower's monthly burden.

Both read the cleaned loans before outliers are replaced, since money owed is owed, however unusual the amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.scalars import extract_int, monthly_installment
from tabwright.operators.profile import is_missing
from tabwright.plans.loans import KEY, read_loans
from tabwright.plans.warehouse import prepared_stages

ENDED = ["Fully Paid", "Charged Off"]


def repayments_by_month(loans: DataFrame) -> DataFrame:
    """(month, loans, interest, principal, owed): the installments due in each month by the loans' own terms, and the principal
    that these loans owe just before it.

    A loan of n months pays from the month after its issue on. Loans without amount, rate, term or readable issue date are left
    out. Loans of equal month, rate and term run alike, so only their sums are spread over the months, not the single loans."""
    terms = loans.select(
        F.trunc(F.try_to_date("issue_date", "d MMMM yyyy"), "month").alias("issued"), extract_int("term").alias("n"),
        F.when(~is_missing(loans, "int_rate"), F.col("int_rate") / 12).alias("r"),
        F.when(~is_missing(loans, "loan_amount"), F.col("loan_amount")).alias("lent"),
    )
    alike = terms.dropna().where("n > 0").groupBy("issued", "n", "r").agg(F.count("*").alias("loans"), F.sum("lent").alias("lent"))
    due = alike.select("*", F.explode(F.sequence(F.lit(1), "n")).alias("k"))
    # The share of the amount still owed before installment k: what is left of the growth to come.
    growth = F.pow(1 + F.col("r"), F.col("n"))
    still = F.try_divide(growth - F.pow(1 + F.col("r"), F.col("k") - 1), growth - 1)
    left = F.when(F.col("r") == 0, 1 - (F.col("k") - 1) / F.col("n")).otherwise(still)
    paid = due.withColumns({"owed": F.col("lent") * left, "installment": monthly_installment("lent", F.col("r") * 12, "n")})
    interest = F.col("owed") * F.col("r")
    return paid.groupBy(F.add_months("issued", F.col("k")).alias("month")).agg(
        F.sum("loans").alias("loans"), F.sum(interest).alias("interest"), F.sum(F.col("installment") - interest).alias("principal"),
        F.sum("owed").alias("owed"),
    )


def borrower_burden(loans: DataFrame, raw: DataFrame) -> DataFrame:
    """(customer_id, running_loans, monthly_installments, annual_inc, burden) for each borrower with a running loan.

    ``loans`` are cleaned loans and ``raw`` the records that name their borrowers. The income is that of the borrower's latest
    loan that states one, ended loans included; a loan without a readable date counts as oldest, and the higher loan id settles
    ties. The burden is the year's installments over the income, null if either is unknown or the income is 0."""
    status, income = F.col("loan_status"), F.when(~is_missing(loans, "annual_inc"), F.col("annual_inc"))
    running = ~F.coalesce(status.isin(ENDED), F.lit(False))
    installment = monthly_installment("loan_amount", "int_rate", extract_int("term"))
    terms = loans.select(
        KEY, running.alias("running"), F.when(running & ~F.isnan(installment), installment).alias("installment"), income.alias("income"),
        F.struct(F.try_to_date("issue_date", "d MMMM yyyy"), F.col(KEY)).alias("issued"),
    )
    owners = raw.select(KEY, "customer_id").distinct()
    burden = F.try_divide(12 * F.col("monthly_installments"), F.col("annual_inc"))
    return (
        owners.join(terms, KEY)
        .groupBy("customer_id")
        .agg(
            F.count_if("running").alias("running_loans"), F.sum("installment").alias("monthly_installments"),
            F.max_by("income", F.when(F.col("income").isNotNull(), F.col("issued"))).alias("annual_inc"),
        )
        .where("running_loans > 0")
        .withColumn("burden", burden)
    )


def repayments_by_month_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return repayments_by_month(prepared_stages(spark, base_dir).basic)


def borrower_burden_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return borrower_burden(prepared_stages(spark, base_dir).basic, read_loans(spark, base_dir))


# ---- Reference SQL (DuckDB dialect, over a view per table) ---------------------------------

CLEANED = """
WITH once AS (SELECT DISTINCT loan_id, customer_id, loan_amount, int_rate, term, annual_inc, issue_date, loan_status FROM loan_applications),
middle AS (SELECT median(int_rate) AS rate FROM once WHERE NOT isnan(int_rate)),
loans AS (
  SELECT loan_id, customer_id, CASE WHEN NOT isnan(loan_amount) THEN loan_amount END AS p,
    coalesce(CASE WHEN NOT isnan(int_rate) THEN int_rate END, rate) / 12 AS r,
    TRY_CAST(nullif(regexp_extract(term, '[0-9]+'), '') AS INTEGER) AS n, CASE WHEN NOT isnan(annual_inc) THEN annual_inc END AS income,
    CAST(try_strptime(issue_date, '%-d %B %Y') AS DATE) AS issued, regexp_replace(loan_status, '^\\s+|\\s+$', '', 'g') AS status
  FROM once, middle)"""

# Each loan's schedule, installment after installment: what is owed before one is what the one before has left.
REPAYMENTS_BY_MONTH_SQL = f"""
WITH RECURSIVE {CLEANED.strip().removeprefix('WITH')},
schedule AS (
  SELECT 1 AS k, n, r, p AS owed, date_trunc('month', issued) AS month0, CASE WHEN r = 0 THEN p / n ELSE p * r * (1 + r) ** n / ((1 + r) ** n - 1) END AS pay
  FROM loans WHERE issued IS NOT NULL AND p IS NOT NULL AND r IS NOT NULL AND n > 0
  UNION ALL SELECT k + 1, n, r, owed - (pay - owed * r), month0, pay FROM schedule WHERE k < n)
SELECT CAST(month0 + to_months(k) AS DATE) AS month, count(*) AS loans, sum(owed * r) AS interest, sum(pay - owed * r) AS principal, sum(owed) AS owed
FROM schedule GROUP BY 1"""

BORROWER_BURDEN_SQL = f"""{CLEANED},
paying AS (
  SELECT *, status IS NULL OR status NOT IN ('Fully Paid', 'Charged Off') AS running,
    CASE WHEN r = 0 THEN p / n ELSE p * r * (1 + r) ** n / ((1 + r) ** n - 1) END AS pay
  FROM loans),
latest AS (
  SELECT customer_id, income FROM loans WHERE income IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY issued DESC NULLS LAST, loan_id DESC) = 1),
owing AS (SELECT customer_id, count(*) AS running_loans, sum(pay) AS monthly_installments FROM paying WHERE running GROUP BY 1)
SELECT o.customer_id, running_loans, monthly_installments, income AS annual_inc, 12 * monthly_installments / nullif(income, 0) AS burden
FROM owing o LEFT JOIN latest l ON o.customer_id IS NOT DISTINCT FROM l.customer_id"""
