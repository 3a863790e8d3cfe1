"""Boosted trees: the same trees as Spark ML's, from rows of a few bytes."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from taxilens.operators import boosting


@pytest.fixture(scope="module")
def rows(spark):
    random = np.random.default_rng(3)
    a, b, c = random.exponential(10, 3000).round(2), random.integers(0, 7, 3000), random.normal(size=3000)
    y = np.where(b > 3, a, 3 * c) + random.normal(size=3000)
    made_up = [tuple(map(float, r)) for r in zip(a, b, c, y)]
    return spark.createDataFrame(made_up, "a double, b double, c double, y double").repartition(3).cache()


def test_trees_predict_what_spark_ml_predicts(rows, tmp_path):
    ours = Pipeline(stages=[boosting.BoostedTrees(["a", "b", "c"], "y", trees=4, depth=5)]).fit(rows)
    ours.write().save(str(tmp_path / "model"))
    found = PipelineModel.load(str(tmp_path / "model")).transform(rows).toPandas().sort_values(["a", "c"])
    vectors = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features")
    gbt = GBTRegressor(labelCol="y", maxIter=4, maxDepth=5, maxBins=64)
    wanted = Pipeline(stages=[vectors, gbt]).fit(rows).transform(rows).toPandas().sort_values(["a", "c"])
    assert np.allclose(found["prediction"], wanted["prediction"], atol=1e-9)


def test_training_rows_take_a_byte_for_each_feature(rows, monkeypatch):
    sizes, grow = [], boosting._grow

    def recorded(blocks, *rest):
        sizes.append(blocks.map(lambda block: (block[0].nbytes + block[1].nbytes, len(block[1]))).collect())
        return grow(blocks, *rest)

    monkeypatch.setattr(boosting, "_grow", recorded)
    boosting.BoostedTrees(["a", "b", "c"], "y", trees=2, depth=2).fit(rows)
    for blocks in sizes:
        assert sum(n for _, n in blocks) == 3000
        assert all(size == n * (3 + 8) for size, n in blocks)
