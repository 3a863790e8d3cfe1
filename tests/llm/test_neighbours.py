"""Recall of the neighbour search, and exact answers on small tables."""

import numpy as np
from pyspark.sql import functions as F

from taxilens.llm import neighbours
from taxilens.llm.neighbours import build_graph, nearest, search_graph


def exact(rows, query_id, count):
    vectors = dict(rows)
    scores = [(-float(np.dot(vectors[query_id], v)), i) for i, v in rows if i != query_id]
    return [(i, -s) for s, i in sorted(scores)[:count]]


def test_small_tables_are_answered_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-5, 6, 4).astype(float).tolist()) for i in range(60)]  # not unit vectors, many ties
    rows += [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(100, 140)]
    rows = [(i, v) for i, v in rows if any(v)]
    odd = [(200, None), (201, [0.0] * 4), (202, [1.0, None, 1.0, 1.0]), (203, [float("nan"), 1.0, 1.0, 1.0]), (204, [float("inf")] * 4)]
    short = [(300, [1.0]), (301, [2.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd + short], "vec_id long, embedding array<double>, shard int")
    found = nearest(table, F.col("vec_id") % 10 == 0, 5).collect()
    for query_id in [i for i, _ in rows if i % 10 == 0]:
        answer = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query_id)
        assert [a[0] for a in answer] == [1, 2, 3, 4, 5]
        assert [a[1:] for a in answer] == exact(rows, query_id, 5)
    assert [(r.vec_id, r.score) for r in found if r.query_id == 300] == [(301, 2.0)]
    assert not {r.query_id for r in found} & {200}


def test_recall_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_SIZE", 700)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 16)) * rng.uniform(0.5, 2, (2000, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest(table, F.col("vec_id") % 50 == 0, 10).toPandas().groupby("query_id").vec_id.agg(set)
    scores = vectors @ vectors[::50].T
    scores[np.arange(0, 2000, 50), np.arange(40)] = -np.inf
    best = np.argsort(-scores, axis=0)[:10].T
    assert np.mean([len(found[50 * q] & set(b)) / 10 for q, b in enumerate(best.tolist())]) >= 0.95


def test_graph_reaches_clusters():
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(30, 8)), 40, axis=0) + 0.01 * rng.normal(size=(1200, 8))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    found = search_graph(build_graph(vectors), vectors[::10], 10)
    best = np.argsort(-(vectors[::10] @ vectors.T), axis=1)[:, :10]
    assert np.mean([len(set(a[:10]) & set(b)) / 10 for a, b in zip(found.tolist(), best.tolist(), strict=True)]) >= 0.9


def test_empty_table(spark):
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") > 0).count() == 0
