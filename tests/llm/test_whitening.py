"""Whitening against numpy's own eigenvectors and exact whole-number arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabwright.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, whitened int"


def rows_of(vectors):
    return [(i, v, "kept", None) for i, v in enumerate(vectors)]


def run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, folder).collect()


def test_components_equal_a_dense_eigensolver(spark, scratch_dir):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 40)) @ np.diag(np.linspace(0.2, 3, 40))).astype(np.float32)
    odd = [None, [None] + [1.0] * 39, [math.nan] + [1.0] * 39, [math.inf] * 40, []]
    listed = [v.tolist() for v in vectors] + [vectors[0].tolist()] * 5
    found = run(spark, scratch_dir, rows_of(listed + odd))

    x = np.floor(64 * np.array(listed, np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov((x - 1_000_000).T, bias=True))
    order = np.argsort(-values)[:32]
    expected = (x - sums / n) @ axes[:, order] / np.sqrt(values[order])
    got = {(r["vec_id"], r["component"]): r for r in found}
    assert len(found) == len(got) == n * 32
    whitened = np.array([[got[i, k + 1]["whitened"] for k in range(32)] for i in range(n)])
    signs = np.sign((whitened * expected).sum(0))
    assert np.allclose(whitened, expected * signs, atol=1e-7)
    assert np.allclose([got[0, k + 1]["explained"] for k in range(32)], values[order] / values.sum(), rtol=1e-9)
    for i in (0, 7, n - 1):
        assert got[i, 1]["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums, strict=True))
    assert {r["n"] for r in found} == {n} and found[0]["identity_error"] < 1e-9


def test_dependent_dimensions_have_no_component(spark, scratch_dir):
    rng = np.random.default_rng(6)
    free = np.round(rng.normal(size=(50, 3)) * 64) / 64
    vectors = np.column_stack([free, free[:, 0], free[:, 1] + free[:, 2], np.ones(50)])
    found = run(spark, scratch_dir, rows_of(vectors.tolist()))
    assert {r["component"] for r in found} == {1, 2, 3} and found[0]["identity_error"] < 1e-9
    assert sum({r["component"]: r["explained"] for r in found}.values()) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 4])
def test_without_variance_there_are_no_rows(spark, scratch_dir, rows):
    assert run(spark, scratch_dir, rows_of(rows)) == []


def test_arrays_of_different_lengths_are_refused(spark):
    frame = spark.createDataFrame([([1, 2],), ([1],)], "x array<long>")
    with pytest.raises(ValueError, match="differ in length"):
        whitening.moments(frame, "x")
