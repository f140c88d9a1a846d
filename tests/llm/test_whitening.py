"""Whitening against numpy's eigenvalues on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchstats.llm import whitening


@pytest.mark.parametrize("values", [[9, 5, 5, 5, 1, 0], [4, 4, 4, 4, 4], [7, 3 + 1e-9, 3, 1], [1, 0, 0], [1e9, 1, 1e-3, 0], [2]])
def test_eigenpairs_of_known_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    found, axes = whitening.leading_eigenpairs((matrix + matrix.T) / 2, 4)
    expected = [v for v in values if v > 0][:4]
    assert found == pytest.approx(expected, abs=1e-13 * values[0])
    assert np.abs(axes.T @ axes - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ axes - axes * found).max() < 1e-12 * values[0]
    for shift in (0.5, 3.5, 6):
        assert whitening.eigenvalues_above(matrix, shift) == sum(v > shift for v in values)


def test_whitened_vectors_against_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 7)) * [5, 3, 2, 1, 0.5, 0.2, 0.1] + 100).tolist()
    vectors += [vectors[0]] * 400 + [vectors[1][:6] + [0.0]]
    bad = [None, [None] + [1.0] * 6, [math.nan] + [1.0] * 6, [math.inf] * 7, [1e30] * 7]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + bad)], "vec_id int, embedding array<double>")
    scaled = whitening.scaled_vectors(df.withColumn("id", F.lit("x")).withColumn("steps", F.lit(0)))
    fitted = whitening.fit_whitening(scaled)
    rows = whitening.whiten(scaled, fitted).collect()

    steps = np.floor(np.array(vectors) * 256).astype(int)
    distinct = np.unique(steps, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert fitted.n == len(distinct) == 301 and fitted.identity_error < 1e-9
    assert fitted.variances == pytest.approx(values[::-1][:4], rel=1e-12) and fitted.total == pytest.approx(values.sum())
    assert len(rows) == 4 * len(vectors)
    for r in rows:
        axis = axes[:, -r.component] * np.sign(axes[:, -r.component] @ fitted.components[:, r.component - 1])
        assert r.whitened == pytest.approx((steps[r.id] - distinct.mean(0)) @ axis / math.sqrt(values[-r.component]), abs=1e-9)
        assert r.deviation == sum((301 * int(x) - int(s)) ** 2 for x, s in zip(steps[r.id], distinct.sum(0)))


def test_tables_without_variance(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id int, embedding array<float>")
    for table in (one, one.limit(0)):
        scaled = whitening.scaled_vectors(table)
        fitted = whitening.fit_whitening(scaled)
        assert len(fitted.variances) == 0 and whitening.whiten(scaled, fitted).count() == 0
