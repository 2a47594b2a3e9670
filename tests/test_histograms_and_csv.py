"""Before/after histograms against numpy, null words in typed CSV columns, and 0/1 columns of similar names."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabwright.operators.distributions import compare_histograms, histogram
from tabwright.operators.encode import one_hot
from tabwright.sources.files import read_csv

NAN = float("nan")


@pytest.fixture(scope="module")
def stages(spark):
    rng = np.random.default_rng(2)
    x = [*np.round(rng.lognormal(3, 1, 900), 1).tolist(), None, NAN]
    rows = [(v, 7.0 if i % 9 else None, None, float(i % 2)) for i, v in enumerate(x)]
    before = spark.createDataFrame(rows, "skewed double, same double, missing double, two double")
    return {"before": before, "after": before.selectExpr("if(skewed > 40 AND NOT isnan(skewed), 40, skewed) AS skewed", "same", "missing", "if(two > 5, 0, 1D) AS two")}


def test_histograms_of_both_stages(stages):
    rows = compare_histograms(stages, ["skewed", "same", "missing", "two"]).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["bin"]):
        found.setdefault((r["stage"], r["column_name"]), []).append(r)
    assert found.keys() == {(s, c) for s in stages for c in ("skewed", "same", "two")}
    for (stage, column), bins in found.items():
        values = np.array([r[0] for r in stages[stage].select(column).collect() if r[0] is not None and not math.isnan(r[0])])
        lo, hi, n = values.min(), values.max(), len(values)
        if lo == hi:
            assert [(r["lower"], r["upper"], r["count"], r["density"]) for r in bins] == [(lo - 0.5, lo + 0.5, n, 1.0)]
            continue
        iqr = np.subtract(*np.quantile(values, [0.75, 0.25]))
        width = min((hi - lo) / (math.log2(n) + 1), 2 * iqr / n ** (1 / 3) if iqr else math.inf)
        edges = lo + np.arange(math.ceil((hi - lo) / width) + 1) * (hi - lo) / math.ceil((hi - lo) / width)
        edges[-1] = hi
        assert [r["count"] for r in bins] == np.histogram(values, edges)[0].tolist()
        assert np.allclose([r["lower"] for r in bins] + [bins[-1]["upper"]], edges)
        assert sum(r["density"] * (r["upper"] - r["lower"]) for r in bins) == pytest.approx(1)


def test_counts_agree_and_edges_stay_inside(stages):
    rows = compare_histograms(stages, ["skewed"]).collect()
    of = lambda stage: [r for r in rows if r["stage"] == stage]
    assert sum(r["count"] for r in of("before")) == sum(r["count"] for r in of("after"))
    assert min(r["lower"] for r in of("before")) <= min(r["lower"] for r in of("after"))
    assert max(r["upper"] for r in of("before")) >= max(r["upper"] for r in of("after"))


def test_histogram_without_values(stages):
    assert histogram(stages["before"], "missing").collect() == []
    assert compare_histograms(stages, ["missing"]).collect() == []


def written(folder, text):
    with open(f"{folder}/a.csv", "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return f"{folder}/a.csv"


def test_null_words_in_columns_of_any_type(spark, scratch_dir):
    path = written(scratch_dir, 'n,x,b,t\nNA,1.5,true," a, ""b"""\n7,NA,NA,NA\n8,,false,na\n9,1e3,NA,""\n')
    words = dict(na_values=["NA", ""], schema="n bigint, x double, b boolean, t string")
    expected = [(None, 1.5, True, ' a, "b"'), (7, None, None, None), (8, None, False, "na"), (9, 1000.0, None, None)]
    assert [tuple(r) for r in read_csv(spark, path, **words).collect()] == expected
    inferred = read_csv(spark, path, na_values=["NA", ""])
    assert inferred.dtypes == [("n", "bigint"), ("x", "double"), ("b", "boolean"), ("t", "string")]
    assert [tuple(r) for r in inferred.collect()] == expected


@pytest.mark.parametrize("field", ["na", "12x", " NA", "1d", "12.5", "99999999999999999999"])
def test_a_field_that_is_no_number_fails_the_read(spark, scratch_dir, field):
    path = written(scratch_dir, f"n\n1\n{field}\n")
    with pytest.raises(Exception, match="n is declared bigint but holds"):
        read_csv(spark, path, schema="n bigint", na_values=["NA"]).collect()


def test_values_that_differ_only_in_case_get_a_column_each(spark):
    df = spark.createDataFrame([("Own",), ("OWN",), ("own",), (None,)], "home string")
    found = one_hot(df, "home")
    assert found.columns == ["home_OWN", "home_Own_2", "home_own_3"]
    assert sorted(map(tuple, found.collect())) == [(0, 0, 0), (0, 0, 1), (0, 1, 0), (1, 0, 0)]
