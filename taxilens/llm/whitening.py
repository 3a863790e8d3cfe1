"""Whiten vectors: project them on their principal components, each scaled to unit deviation.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred
rows X.  Each step is one distributed pass that forms u = Xv row by row and
adds up Xᵀu at once; both families of vectors are fully reorthogonalised.  The
driver holds a few small matrices of one row for each dimension, and the
singular values of a small bidiagonal matrix give the deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.scratch import saved

#: Lengths below this share of the largest singular value count as zero.
ZERO = 1e-10
#: Components have converged when their residual is below this share of the largest singular value.
CONVERGED = 1e-14


class Whitening(NamedTuple):
    """Row count, sum of each dimension, total variance, and the components (columns) with their variances."""

    rows: int
    sums: np.ndarray
    total: float
    components: np.ndarray
    variances: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``."""
        return _centred(x, self.rows, self.sums) @ (self.components / np.sqrt(self.variances))


def finite_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose array ``vector`` is neither null nor empty and holds neither nulls nor non-finite numbers.

    Where lengths differ, only rows of the commonest length stay (of equally
    common ones, the greatest).
    """
    number = lambda x: x.cast("double")
    bad = lambda x: x.isNull() | F.isnan(number(x)) | (F.abs(number(x)) == float("inf"))
    finite = table.where((F.size(vector) > 0) & ~F.exists(vector, bad))
    size = F.size(vector).alias("size")
    common = finite.groupBy(size).count().orderBy(F.desc("count"), F.desc("size")).first()
    return finite.where(F.size(vector) == (common["size"] if common else 0))


def _centred(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    return (x * rows - sums) / rows


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``part`` of all rows, which is the sum of ``part`` over blocks of rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                values = part(_matrix(batch.column(0)))
                total = values if total is None else total + values
        if total is not None:
            yield pa.record_batch({"place": np.arange(len(total), dtype=np.int32), "value": total})

    parts = vectors.select("vector").mapInArrow(partial, "place int, value double")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return found.column("value").to_numpy()


def _orthogonal(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = x - basis @ (basis.T @ x)
    return x


def fit_whitening(vectors: DataFrame, count: int, seed: int = 7) -> Whitening | None:
    """The ``count`` principal components with the largest variance over all rows of ``vectors``.

    ``vectors`` has ``vector``, arrays of finite numbers of one length, and is
    read once for each step, so pass a saved table.  There are at most as many
    steps as dimensions, fewer where the variances fall off.  Directions
    without variance are no components, so fewer than ``count`` may come back.
    None if there is no row.
    """
    moments = _total(vectors, lambda x: np.append(x.sum(axis=0), len(x)))
    if not len(moments):
        return None
    sums, rows = moments[:-1], int(moments[-1])
    width, random = len(sums), np.random.default_rng(seed)
    right = np.zeros((width, 0))  # the vectors v
    left = np.zeros((width, 0))  # X times a column is a vector u
    images = np.zeros((width, 0))  # Xᵀu for each u
    bidiagonal = np.zeros((width, width))
    following, beside, restarted, total = random.standard_normal(width), 0.0, False, 0.0
    for step in range(width):
        v = following / np.linalg.norm(following)
        source = v - beside * left[:, -1] if step else v

        def products(x: np.ndarray, source: np.ndarray = source, left: np.ndarray = left) -> np.ndarray:
            x = _centred(x, rows, sums)
            u = x @ source
            return np.concatenate([u @ x, u @ (x @ left), [u @ u, np.einsum("rd,rd->", x, x)]])

        found = _total(vectors, products)
        image, overlap, square, total = found[:width], found[width:-2], found[-2], found[-1]
        length = np.sqrt(max(0.0, square - overlap @ overlap))
        used = length > ZERO * np.sqrt(total)
        scale = 1 / length if used else 0.0
        right = np.column_stack([right, v])
        left = np.column_stack([left, (source - left @ overlap) * scale])
        images = np.column_stack([images, (image - images @ overlap) * scale])
        bidiagonal[step, step] = length if used else 0.0
        if step + 1 == width:
            break
        following = _orthogonal(images[:, -1], right)
        beside = float(np.linalg.norm(following))
        if beside <= ZERO * np.sqrt(total):  # nothing new from here: go on in a fresh direction
            following, beside, restarted = _orthogonal(random.standard_normal(width), right), 0.0, True
        outer, values, _ = np.linalg.svd(bidiagonal[: step + 1, : step + 1])
        if step + 1 >= count and not restarted and (beside * np.abs(outer[-1, :count]) <= CONVERGED * values[0]).all():
            break
        bidiagonal[step, step + 1] = beside
    size = right.shape[1]
    _, values, turned = np.linalg.svd(bidiagonal[:size, :size])
    kept = values[:count] > ZERO * np.sqrt(total)
    components = (right @ turned.T)[:, :count][:, kept]
    return Whitening(rows, sums, total / rows, components, values[:count][kept] ** 2 / rows)


def whitened(vector: str, model: Whitening) -> Column:
    """The coordinates of column ``vector`` on the components of ``model``, as an array."""

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(model.project(np.stack(vectors)))) if len(vectors) else pd.Series([], dtype=object)

    return project(F.col(vector).cast("array<double>"))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened rows and the identity."""
    width = len(model.variances)
    mean = _total(vectors, lambda x: model.project(x).sum(axis=0)) / model.rows

    def squares(x: np.ndarray) -> np.ndarray:
        z = model.project(x) - mean
        return (z.T @ z).ravel()

    covariance = _total(vectors, squares).reshape(width, width) / model.rows
    return float(np.abs(covariance - np.eye(width)).max(initial=0))


def whiten(vectors: DataFrame, count: int) -> tuple[DataFrame, Whitening | None]:
    """Add ``whitened``, the coordinates on up to ``count`` components, to all rows; also return the model.

    ``vectors`` has the array ``vector`` as for ``fit_whitening``; its other
    columns stay.  An empty table stays empty.
    """
    vectors = saved(vectors.withColumn("vector", F.col("vector").cast("array<double>")), "vectors")
    model = fit_whitening(vectors, count)
    coordinates = whitened("vector", model) if model else F.lit(None).cast("array<double>")
    return vectors.withColumn("whitened", coordinates), model
