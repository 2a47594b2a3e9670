"""Damaged loan records are set aside whole, the others reach the table."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabwright.plans import intake
from tabwright.plans.loans import read_loans
from tabwright.sources.files import write_csv

from .compare import same_rows
from .conftest import data_dir


def test_sound_records_come_through_unchanged(spark, scratch_dir):
    loans = read_loans(spark, data_dir("odd")).distinct()
    write_csv(loans, f"{scratch_dir}/in")
    intake.take_in(spark, f"{scratch_dir}/in", f"{scratch_dir}/loans", f"{scratch_dir}/aside")
    table, aside = [spark.read.parquet(f"{scratch_dir}/{name}") for name in ("loans", "aside")]
    ids = [{r[0] for r in df.select(F.col("loan_id").cast("long")).collect()} for df in (table, aside)]
    assert table.schema == loans.schema and not ids[0] & ids[1]
    assert ids[0] | ids[1] == {r[0] for r in loans.select("loan_id").collect()}
    ok, why = same_rows(table.collect(), loans.join(table.select("loan_id"), "loan_id", "left_semi").select(*table.columns).collect())
    assert ok, why


def test_every_failed_field_is_named(spark):
    # Made-up records, each with fields that no loan can have.
    good = dict.fromkeys(f.name for f in intake.loan_fields()) | {
        "loan_id": "1", "loan_amount": "500.0", "grade": "35", "issue_date": "4 May 2019", "term": " 36 months", "state": "ca"}
    wrong = [
        {}, {"loan_amount": "Infinity"}, {"loan_amount": "NaN"}, {"loan_amount": "1e999"}, {"loan_amount": None}, {"grade": "0"}, {"grade": "3.5"}, {"grade": "9" * 30},
        {"issue_date": "31 April 2019"}, {"issue_date": ""}, {"term": None}, {"state": "ca\n"}, {"state": "C1"}, {"annual_inc": "12,5"},
        {"pymnt_plan": "perhaps"}, {"loan_id": "x"}, {"grade": "A", "state": None, "term": "long"},
    ]
    records = [tuple((good | w | {"description": str(i)}).values()) for i, w in enumerate(wrong)]
    df = spark.createDataFrame(records, ", ".join(f"{c} string" for c in good))
    found = {int(r["description"]): set(r[intake.REASONS]) for r in intake.examined(df).collect()}
    assert found == {i: set(w) for i, w in enumerate(wrong)}
    listed = intake.failures(intake.examined(df)).collect()
    assert sorted((r["column_name"], r["value"] or "") for r in listed) == sorted((c, v or "") for w in wrong for c, v in w.items())
