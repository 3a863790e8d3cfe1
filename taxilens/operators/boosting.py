"""Gradient-boosted regression trees over tables too large for a wide copy in memory.

Every feature is cut into at most 64 bins, so a training row takes one byte for
each feature and eight for its remaining error.  A level of a tree is one
distributed pass over all rows: every task adds up row counts and errors for
each node, feature and bin, and only those sums are merged.  Of two sibling
nodes only the smaller one is counted; the other is the difference to their
parent.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 64
#: The borders between bins come from about so many rows; the trees learn from all.
BORDER_ROWS = 10_000
#: Share of its prediction that every tree after the first adds.
LEARNING_RATE = 0.2

#: For each level of a tree: the feature that each node asks for, and the last bin that goes left.
Levels = list[tuple[np.ndarray, np.ndarray]]
Block = tuple[np.ndarray, np.ndarray]


def bin_borders(values: np.ndarray) -> np.ndarray:
    """At most 63 borders midway between neighbouring ``values``, with about equally many values between them."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = distinct[:-1] + (distinct[1:] - distinct[:-1]) / 2
    if len(middles) < BINS:
        return middles
    share = len(values) / BINS
    chosen, below = [], np.cumsum(counts)
    for i, middle in enumerate(middles):
        goal = share * (len(chosen) + 1)
        if abs(below[i] - goal) < abs(below[i + 1] - goal):
            chosen.append(middle)
    return np.array(chosen[: BINS - 1])


def _binned(rows: pd.DataFrame, features: list[str], borders: list[np.ndarray]) -> np.ndarray:
    """One row of bin numbers for each feature."""
    return np.stack([np.searchsorted(b, rows[f].to_numpy()) for f, b in zip(features, borders)]).astype(np.uint8)


def _nodes(bins: np.ndarray, levels: Levels) -> np.ndarray:
    """The node that each row reaches below ``levels``, counted from the left."""
    # Masks of single bytes for every node take a tenth of the time of looking up each row's node.
    node, inside = np.zeros(bins.shape[1], np.uint8), [np.ones(bins.shape[1], bool)]
    for feature, last in levels:
        right = [rows & (bins[f] > b) for rows, f, b in zip(inside, feature, last)]
        inside = [half for rows, r in zip(inside, right) for half in (rows ^ r, r)]
        node = 2 * node + np.logical_or.reduce(right)
    return node


def _sums(blocks: Iterator[Block], features: int, levels: Levels, counted: np.ndarray) -> Iterator[np.ndarray]:
    """Row counts and errors by node, feature and bin; below the root, of the ``counted`` child of every parent."""
    parents = max(1, len(counted) // 2)
    sums = np.zeros((2, features, parents * BINS))
    for bins, error in blocks:
        node = _nodes(bins, levels)
        if levels:
            rows = np.flatnonzero(counted[node])
            bins, error, node = bins.take(rows, axis=1), error[rows], node[rows] // 2
        first = node.astype(np.intp) * BINS
        for f, column in enumerate(bins):
            cell = first + column
            sums[0, f] += np.bincount(cell, minlength=parents * BINS)
            sums[1, f] += np.bincount(cell, error, parents * BINS)
    yield sums.reshape(2, features, parents, BINS).transpose(0, 2, 1, 3)


def _best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and last left bin of every node's best split, and the row count and error of its two children."""
    count, error = left = np.cumsum(sums, axis=-1)
    all_count, all_error = whole = left[..., -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = error**2 / count + (all_error - error) ** 2 / (all_count - count) - all_error**2 / all_count
    # A node without a split sends all its rows left, past the last bin.
    gain[(count == 0) | (count == all_count)] = 0.0
    gain[:, 0, -1] = np.finfo(float).tiny
    nodes = np.arange(len(gain))
    feature, last = np.divmod(gain.reshape(len(gain), -1).argmax(axis=1), BINS)
    to_left = left[:, nodes, feature, last]
    children = np.stack([to_left, whole[:, nodes, feature, 0] - to_left], axis=-1)
    return feature, last, children.reshape(2, -1)


def _grow(blocks: RDD, features: int, depth: int) -> tuple[Levels, np.ndarray]:
    """A tree that predicts the errors: its levels and the mean error of every leaf."""
    levels: Levels = []
    counted = np.ones(1, dtype=bool)
    for _ in range(depth):
        # Bound now, as the tasks run with the levels of this pass.
        task = lambda part, above=tuple(levels), counted=counted: _sums(part, features, above, counted)
        sums = blocks.mapPartitions(task).treeReduce(operator.add)
        if levels:
            both = np.repeat(parent, 2, axis=1)
            both[:, counted] = sums
            both[:, ~counted] = parent - sums
            sums = both
        feature, last, children = _best_splits(sums)
        levels.append((feature, last.astype(np.uint8)))
        left, right = children[0].reshape(-1, 2).T
        counted = np.stack([left <= right, left > right], axis=1).ravel()
        parent = sums
    return levels, children[1] / np.maximum(children[0], 1)


class BoostedTrees(Estimator):
    """Learns ``label`` from numeric ``features`` without nulls, by least squares."""

    def __init__(self, features: list[str], label: str, trees: int, depth: int = 5, seed: int = 11):
        super().__init__()
        self.features, self.label, self.trees, self.depth, self.seed = features, label, trees, depth, seed

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        features, label = self.features, self.label
        rows = dataset.count()
        if not rows:
            raise ValueError("there are no rows to learn from")
        some = dataset.select(features)
        if rows > BORDER_ROWS:
            some = some.sample(BORDER_ROWS / rows, self.seed)
        some = some.toPandas()
        borders = [bin_borders(some[f].to_numpy()) for f in features]

        def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                error = part[label].to_numpy(dtype=float)
                yield pd.DataFrame({"bins": [_binned(part, features, borders).tobytes()], "error": [error.tobytes()]})

        packed = dataset.select(*features, label).mapInPandas(pack, "bins binary, error binary")
        unpack = lambda r: (np.frombuffer(r[0], np.uint8).reshape(len(features), -1), np.frombuffer(r[1]))
        blocks, before, trees = packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK), None, []
        try:
            for i in range(self.trees):
                levels, leaves = _grow(blocks, len(features), self.depth)
                if before:
                    before.unpersist()
                leaves = leaves * (LEARNING_RATE if i else 1.0)
                trees.append((levels, leaves))
                learnt = lambda block, levels=levels, leaves=leaves: (block[0], block[1] - leaves[_nodes(block[0], levels)])
                before, blocks = blocks, blocks.map(learnt).persist(StorageLevel.MEMORY_AND_DISK)
        finally:
            for kept in (before, blocks):
                if kept:
                    kept.unpersist()
        return BoostedTreesModel(
            features=features,
            borders=[b.tolist() for b in borders],
            trees=[[[[f.tolist(), last.tolist()] for f, last in levels], leaves.tolist()] for levels, leaves in trees],
        )


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the column ``prediction``, the sum of what all trees say."""

    features = Param(Params._dummy(), "features", "names of the feature columns")
    borders = Param(Params._dummy(), "borders", "borders between the bins of every feature")
    trees = Param(Params._dummy(), "trees", "for every tree, the splits of each level and the values of the leaves")

    def __init__(self, **params: list):
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.getOrDefault("features")
        borders = [np.array(b) for b in self.getOrDefault("borders")]
        trees = [
            ([(np.array(f), np.array(last, np.uint8)) for f, last in levels], np.array(leaves))
            for levels, leaves in self.getOrDefault("trees")
        ]

        @F.pandas_udf("double")
        def predict(rows: pd.DataFrame) -> pd.Series:
            bins = _binned(rows, features, borders)
            return pd.Series(sum(leaves[_nodes(bins, levels)] for levels, leaves in trees))

        return dataset.withColumn("prediction", predict(F.struct(*features)))
