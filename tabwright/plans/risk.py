"""The risk that a newly issued loan goes unpaid, learnt from older loans.

A logistic regression over the prepared loan table. The fitted model is a table of one row for each feature, saved so that
later deliveries are scored without another fit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.scalars import strip_whitespace_expr
from tabwright.operators.profile import is_missing
from tabwright.plans.loans import read_loans
from tabwright.plans.new_loans import FIRST_NEW_YEAR, fit_preparation, load_figures, prepare_with, save_figures
from tabwright.plans.warehouse import UNPAID_FLAGS
from tabwright.session import keep_stage, scratch_path
from tabwright.sources.files import write_parquet

FEATURES = ["annual_inc", "avg_cur_bal", "tot_cur_bal", "loan_amount", "int_rate", "term", "Letter Grade", "Monthly Installment"]
UNPAID = [flag.removeprefix("loan_status_") for flag in UNPAID_FLAGS]
INTERCEPT = "(intercept)"
MODEL = "feature string, mean double, deviation double, weight double"

#: Weight of half the squared weights beside the mean log loss: enough to keep near-equal features, such as amount and installment, apart.
PENALTY = 0.01


def with_outcome(raw: DataFrame) -> DataFrame:
    """Loan records with ``unpaid``: 1 if the loan has gone bad or is late, else 0."""
    return raw.withColumn("unpaid", F.coalesce(strip_whitespace_expr("loan_status").isin(UNPAID), F.lit(False)).cast("int"))


def _standardised(df: DataFrame, scales: dict[str, tuple]) -> dict[str, Column]:
    """The features in units of the history's deviations, 0 (the mean) where missing."""
    out = {}
    for c, (mean, deviation) in scales.items():
        value = F.when(~is_missing(df, c), F.col(f"`{c}`").cast("double"))
        out[c] = F.coalesce((value - F.lit(mean).cast("double")) / F.lit(deviation or 1.0), F.lit(0.0))
    return out


def fit_risk(history: DataFrame) -> DataFrame:
    """(feature, mean, deviation, weight) fitted on prepared loans with their ``unpaid`` outcome, and a row for the intercept.

    If all outcomes are equal, the intercept is infinite and every probability that outcome; without loans the weights are null."""
    present = {c: F.when(~is_missing(history, c), F.col(f"`{c}`").cast("double")) for c in FEATURES}
    known = history.agg(
        F.min("unpaid").alias("least"), F.max("unpaid").alias("most"),
        *[f(v).alias(f"{name} {c}") for c, v in present.items() for f, name in ((F.avg, "mean"), (F.stddev_pop, "deviation"))],
    ).first()
    scales = {c: (known[f"mean {c}"], known[f"deviation {c}"]) for c in FEATURES}
    if known["least"] is None:
        weights, intercept = [None] * len(FEATURES), None
    elif known["least"] == known["most"]:
        weights, intercept = [0.0] * len(FEATURES), float("inf" if known["most"] else "-inf")
    else:
        x = history.select("unpaid", *[v.alias(f"x{i}") for i, v in enumerate(_standardised(history, scales).values())])
        rows = VectorAssembler(inputCols=x.columns[1:], outputCol="features").transform(x)
        fit = LogisticRegression(labelCol="unpaid", regParam=PENALTY, standardization=False, tol=1e-12, maxIter=500).fit(rows)
        weights, intercept = [float(w) for w in fit.coefficients], float(fit.intercept)
    table = [(c, *scales[c], w) for c, w in zip(FEATURES, weights)] + [(INTERCEPT, None, None, intercept)]
    return history.sparkSession.createDataFrame(table, MODEL)


def score(model: DataFrame, loans: DataFrame) -> DataFrame:
    """(loan_id, unpaid, unpaid_probability) of prepared loans; ``unpaid`` is what is known of them so far."""
    fitted = {r["feature"]: r for r in model.collect()}  # one row for each feature
    values = _standardised(loans, {c: (fitted[c]["mean"], fitted[c]["deviation"]) for c in FEATURES})
    terms = [F.lit(fitted[c]["weight"]).cast("double") * v for c, v in values.items()]
    total = reduce(lambda a, b: a + b, terms, F.lit(fitted[INTERCEPT]["weight"]).cast("double"))
    return loans.select("loan_id", "unpaid", (1 / (1 + F.exp(-total))).alias("unpaid_probability"))


def score_new_loans(spark: SparkSession, raw: DataFrame, folder: str, first_year: int = FIRST_NEW_YEAR) -> DataFrame:
    """Learns from the loans issued before ``first_year``, saves figures and model in ``folder``, and scores those issued since.

    A new loan's probability doesn't depend on other new loans. Loans without a readable issue date are in neither part."""
    year = F.year(F.try_to_date("issue_date", "d MMMM yyyy"))
    old, new = [with_outcome(raw.where(part)) for part in (year < first_year, year >= first_year)]
    save_figures(fit_preparation(old.drop("unpaid")), f"{folder}/figures")
    figures = load_figures(spark, f"{folder}/figures")
    history = keep_stage(prepare_with(figures, old))
    write_parquet(fit_risk(history), f"{folder}/model")
    history.unpersist()
    return score(spark.read.parquet(f"{folder}/model"), prepare_with(figures, new))


def score_new_loans_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_new_loans(spark, read_loans(spark, base_dir), scratch_path(spark, "loan-risk"))
