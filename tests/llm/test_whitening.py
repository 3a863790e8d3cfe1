"""Whitened vectors against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilens.llm import queries
from taxilens.llm.whitening import finite_vectors, identity_error, whiten


def whitened_rows(spark, x, count):
    table = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "vec_id long, vector array<double>")
    rows, model = whiten(table.repartition(3), count)
    return np.array([r["whitened"] for r in rows.orderBy("vec_id").collect()]), model, rows


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_those_of_the_covariance(spark, seed):
    random = np.random.default_rng(seed)
    x = random.standard_normal((200, 9)) @ random.standard_normal((9, 9)) + 1e5
    found, model, rows = whitened_rows(spark, x, 4)
    variances, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    variances, vectors = variances[::-1][:4], vectors[:, ::-1][:, :4]
    expected = (x - x.mean(axis=0)) @ vectors / np.sqrt(variances)
    np.testing.assert_allclose(model.variances, variances, rtol=1e-9)
    np.testing.assert_allclose(np.abs(found), np.abs(expected), atol=1e-7)
    assert identity_error(rows, model) < 1e-9


def test_steep_spectrum_ends_early_with_the_same_components(spark):
    random = np.random.default_rng(3)
    x = random.standard_normal((300, 30)) * 10.0 ** -np.minimum(np.arange(30), 6)
    _, model, _ = whitened_rows(spark, x, 3)
    np.testing.assert_allclose(model.variances, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][:3], rtol=1e-9)


def test_equal_variances_and_flat_directions(spark):
    corners = np.array([[s * (i == j) for j in range(4)] for i in range(3) for s in (-2.0, 2.0)])
    found, model, rows = whitened_rows(spark, corners, 8)
    np.testing.assert_allclose(model.variances, [4 / 3] * 3)  # the fourth dimension never varies
    assert found.shape == (6, 3) and identity_error(rows, model) < 1e-12


def test_equal_rows_have_no_component(spark):
    found, model, _ = whitened_rows(spark, np.ones((5, 3)), 2)
    assert found.shape == (5, 0) and len(model.variances) == 0


def test_unusable_vectors_go(spark):
    vectors = [[1.0, 2.0], [3.0, 1.0], None, [], [1.0, None], [1.0, float("nan")], [float("inf"), 0.0], [1.0, 2.0, 3.0], [0.0, 0.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, v array<float>")
    assert {r["vec_id"] for r in finite_vectors(table, "v").collect()} == {0, 1, 8}
    assert finite_vectors(table.where("v is null"), "v").count() == 0
    assert whiten(table.where("false").select("vec_id", F.col("v").alias("vector")), 2)[0].count() == 0


def test_query_over_a_table(spark, tiny_dir):
    table = spark.read.parquet(f"{tiny_dir}/embeddings.parquet").where("embedding is not null").toPandas()
    x = np.floor(np.stack(table["embedding"]).astype(float) * 1024) + 100_000
    variances, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    found = queries.whitened_vectors(spark, tiny_dir).toPandas().sort_values(["vec_id", "component"])
    np.testing.assert_allclose(np.abs(found["whitened"].to_numpy().reshape(-1, 8)), np.abs(expected[np.argsort(table["vec_id"])]), atol=1e-6)
    whole = x.astype(int)
    apart = ((len(whole) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert found["deviation"].to_list()[::8] == apart[np.argsort(table["vec_id"])].tolist()
    np.testing.assert_allclose(found["explained"].to_numpy()[:8], variances[::-1][:8] / variances.sum(), rtol=1e-9)
    assert found["identity_error"].max() < 1e-9
