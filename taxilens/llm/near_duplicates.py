"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

The documents and their distinct n-word shingles form a sparse incidence
matrix; its product with its own transpose counts the shingles that two
documents share.  Two documents link when the shared share of their union
reaches a threshold.  The product is computed in blocks, and only where a
link is possible:

* Documents with equal shingle sets are one row of the matrix.
* A shingle that one row alone holds adds to no overlap.  A row with more such
  shingles than its size allows for any partner is dropped.
* The shingle space is cut into slices, so many that two linked rows agree on
  a whole one.  Rows that agree on a slice meet in the block of that slice's
  smallest row.

Nothing here is sampled or capped: every pair that reaches the threshold is
found, while copies and dense groups are returned as members of a component
instead of as pairs.  Like the 64-bit hashes of shingles, the slices of rows of
several hundred shingles rest on chance: a link goes unseen with a probability
below 10^-15.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.components import connected_components
from taxilens.llm.scratch import saved
from taxilens.llm.words import U64, in_slices, mixed, shingles

#: Shingles, plus ``ROW_WEIGHT`` for each row, that one side of a block holds.
BLOCK_WEIGHT = 250_000
ROW_WEIGHT = 250
#: Buckets that document ids are hashed to, to find the texts that are still needed.
ID_BUCKETS = 2**20
#: Documents that a task holds at once.
ROWS_AT_ONCE = 500
#: Columns of the incidence matrix that are multiplied at once.
COLUMNS_AT_ONCE = 2048
#: Slices that linked large rows agree on, on average, at least; they agree on none with a chance of exp(-36).
AGREEMENTS = 36
#: Bounds of the size bands of rows, each half as large again as the one before.
BANDS = np.array([1, *np.unique(np.floor(2 * 1.5 ** np.arange(70)).astype(np.int64))])


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's shingle count and the smallest ``doc_id`` it reaches by links.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  Two documents link when 100 * shared shingles >= ``percent``
    * shingles of either.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, one row per input row.

    A null or wordless text has 0 shingles, links with nothing and is its own
    component.  A text of fewer than ``words`` words is one shingle.  Rows that
    share a ``doc_id`` count as linked; rows without a ``doc_id`` take the
    component of their copies, or null.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = saved(texts.mapInArrow(_row_keys(words), "doc_id long, n_shingles long, k1 long, k2 long"), "rows")
    classes = (
        rows.where("n_shingles > 0").groupBy("k1", "k2").agg(F.min("doc_id").alias("row"), F.first("n_shingles").alias("n"))
    )
    lone = (
        texts.select("text")
        .mapInArrow(_sampled_shingles(words, percent), "shingle long, k1 long")
        .groupBy("shingle")
        .agg(F.min("k1").alias("k1"), F.max("k1").alias("last"))
        .where("k1 = last")
        .groupBy("k1")
        .agg(F.count("*").alias("lone"))
    )
    possible = saved(
        classes.join(lone, "k1", "left")
        .where(F.coalesce("lone", F.lit(0)) * 100 <= F.col("n") * (100 - percent))
        .where("row is not null")
        .select(F.col("row").alias("doc_id"), "k1", "k2"),
        "possible",
    )
    # Most texts are out by now; a broadcast of at most ``ID_BUCKETS`` numbers spares them the shuffle.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS))
    buckets = possible.select(bucket.alias("bucket")).distinct()
    likely = texts.join(F.broadcast(buckets), bucket == F.col("bucket"), "left_semi")
    matrix = saved(likely.join(possible, "doc_id").mapInArrow(_rows_of(words), "row long, n long, text binary"), "matrix")
    links = _links(matrix, words, percent)
    found = connected_components(_same_id(rows, links)).withColumnRenamed("id", "row")
    placed = classes.join(found, "row", "left").select("k1", "k2", F.coalesce("component", "row").alias("component"))
    return rows.join(placed, ["k1", "k2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _same_id(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add links between the classes that rows of one id belong to."""
    classes = rows.where("n_shingles > 0 and doc_id is not null")
    least = classes.groupBy("k1", "k2").agg(F.min("doc_id").alias("b"))
    repeated = (
        classes.groupBy("doc_id")
        .agg(F.min("k1").alias("low"), F.max("k1").alias("high"))
        .where("low < high")
        .select("doc_id")
    )
    return links.union(classes.join(repeated, "doc_id").join(least, ["k1", "k2"]).select(F.col("doc_id").alias("a"), "b"))


def _key(row: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a whole shingle set."""
    return tuple(np.frombuffer(xxhash.xxh3_128_digest(row.tobytes()), np.int64).tolist())


def _row_keys(words: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, ROWS_AT_ONCE):
            sizes, first, second = [], [], []
            for text in batch.column("text"):
                row = shingles(text.as_py(), words)
                k1, k2 = _key(row) if len(row) else (None, None)
                sizes.append(len(row))
                first.append(k1)
                second.append(k2)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64())],
                names=["doc_id", "n_shingles", "k1", "k2"],
            )

    return keys


def _sampled_shingles(words: int, percent: int):
    """A fixed part of the shingle space, half as large again as the share in which linked rows may differ.

    Shingles are shortened to 48 bits; two that become one only keep a row that might have gone.
    """
    part = U64(min(2**32 - 1, 2**32 * 3 * (100 - percent) // 200))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in in_slices(batches, ROWS_AT_ONCE):
            rows, keys = [np.empty(0, U64)], [np.empty(0, np.int64)]
            for text in batch.column("text"):
                row = shingles(text.as_py(), words)
                if len(row) and (key := _key(row)[0]) not in seen:
                    seen.add(key)
                    row = row[(row & U64(0xFFFFFFFF)) < part]
                    rows.append(row >> U64(16))
                    keys.append(np.full(len(row), key))
            yield pa.record_batch([np.concatenate(rows).view(np.int64), np.concatenate(keys)], names=["shingle", "k1"])

    return sample


def _rows_of(words: int):
    """The texts whose shingle set has the expected key, once per task."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in in_slices(batches, ROWS_AT_ONCE):
            found = []
            for doc_id, text, *key in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "k1", "k2")), strict=True):
                row = shingles(text, words)
                if (doc_id, *key) not in seen and len(row) and _key(row) == tuple(key):
                    seen.add((doc_id, *key))
                    found.append((doc_id, len(row), text))
            ids, sizes, texts = zip(*found, strict=True) if found else ([],) * 3
            columns = {"row": pa.array(ids, pa.int64()), "n": pa.array(sizes, pa.int64()), "text": pa.array(texts, pa.binary())}
            yield pa.record_batch(columns)

    return rows


def _slices(band: int, percent: int) -> tuple[int, int]:
    """Number of slices for a band, and how many of them a row must fill to share a filled one with each partner.

    No slices: only equal rows link.  Large rows get fewer and wider slices than linked rows can differ in, as texts
    that share a mere passage seldom agree on a wide one.  Which shingles fall into a slice is random, so the
    chance that linked rows then agree on none is at most exp(-expected slices that they agree on).
    """
    low, top = int(BANDS[band]), int(BANDS[band + 1]) - 1
    differ, common = 2 * top * (100 - percent) // (100 + percent), percent * low // 100
    if not differ:
        return 0, 0
    count = 1
    while count <= differ:
        if -count * np.exp(-differ / count) * np.expm1(-common / count) >= AGREEMENTS:
            return count, 1
        count += 1 + count // 50
    count = differ + 1
    while count < 4 * low:
        empty = count * np.exp(-low / count)
        if count - empty >= differ + 1 + 2 * np.sqrt(empty):
            break
        count += 1 + count // 50
    return count, differ + 1


def slice_signatures(row: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the row's slices; rows that link have one in common.

    Linked rows differ in a bounded number of shingles, hence in as many slices
    at most.  A row that fills more slices than that shares a filled one with
    each partner; any other small row also gives its empty slices.
    """
    found = []
    band = int(np.searchsorted(BANDS, len(row), "right")) - 1
    for label in range(band, len(BANDS) - 1):
        if label > band and len(row) * 100 < percent * BANDS[label]:
            break  # no partner is as large, nor larger
        count, enough = _slices(label, percent)
        if not count:
            continue
        at = mixed(row + U64(1)) % U64(count)
        order = np.argsort(at, kind="stable")
        filled, starts = np.unique(at[order], return_index=True)
        sums = np.add.reduceat(mixed(row[order] + U64(2)), starts)
        if len(filled) < enough:
            empty = np.setdiff1d(np.arange(count, dtype=U64), filled)
            filled, sums = np.concatenate([filled, empty]), np.concatenate([sums, np.zeros(len(empty), U64)])
        found.append(mixed(mixed(sums) + filled * U64(1_000_003) + U64(label)))
    return np.concatenate(found) if found else np.empty(0, U64)


def _signatures(words: int, percent: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, ROWS_AT_ONCE):
            sets = [slice_signatures(shingles(t.as_py(), words), percent) for t in batch.column("text")]
            rows = np.repeat(batch.column("row").to_numpy(), [len(s) for s in sets])
            sizes = np.repeat(batch.column("n").to_numpy(), [len(s) for s in sets])
            flat = np.concatenate([np.empty(0, U64), *sets]).view(np.int64)
            yield pa.record_batch([flat, rows, sizes], names=["signature", "row", "n"])

    return signed


def _links(matrix: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that join all rows which reach the threshold, as columns ``a`` and ``b``."""
    signed = saved(matrix.mapInArrow(_signatures(words, percent), "signature long, row long, n long"), "signatures")
    shared = signed.groupBy("signature").agg(F.min("row").alias("block"), F.max("row").alias("last")).where("block < last")
    members = saved(signed.join(shared, "signature").select("block", "row", "n").distinct(), "members")
    sides = (
        members.groupBy("block")
        .agg(F.ceil(F.sum(F.col("n") + ROW_WEIGHT) / BLOCK_WEIGHT).alias("sides"))
    )
    own, other = F.pmod(F.xxhash64("row"), "sides"), F.col("other")
    dealt = (
        members.join(sides, "block")
        .withColumn("side", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
        .select("block", "row", "side", F.least("side", other).alias("x"), F.greatest("side", other).alias("y"))
    )
    return dealt.join(matrix, "row").groupBy("block", "x", "y").applyInArrow(_block_links(words, percent), "a long, b long")


def overlaps(rows: np.ndarray, columns: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Product of two sets of rows of a 0/1 matrix given by its filled cells, some columns at a time."""
    _, columns, held = np.unique(columns, return_inverse=True, return_counts=True)
    shared = np.cumsum(held > 1) - 1
    keep = held[columns] > 1  # a column with one row adds to no overlap
    rows, columns = rows[keep], shared[columns[keep]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    total = np.zeros((len(left), len(right)), np.float32)
    height = int(max(left.max(initial=-1), right.max(initial=-1))) + 1
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(columns, [first, first + COLUMNS_AT_ONCE])
        part = np.zeros((height, COLUMNS_AT_ONCE), np.float32)
        part[rows[a:b], columns[a:b] - first] = 1
        total += part[left] @ part[right].T
    return total


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links enough to join the rows that a matrix of links joins."""
    open_left, open_right = np.ones(len(left), bool), np.ones(len(right), bool)
    for start in range(len(left)):
        if not open_left[start]:
            continue
        open_left[start], edge = False, np.array([start])
        while len(edge):
            across = np.flatnonzero(linked[edge].any(axis=0) & open_right)
            open_right[across] = False
            yield from ((left[start], right[j]) for j in across)
            edge = np.flatnonzero(linked[:, across].any(axis=1) & open_left)
            open_left[edge] = False
            yield from ((left[start], left[i]) for i in edge)


def _block_links(words: int, percent: int):
    def links(table: pa.Table) -> pa.Table:
        ids, side, size = (table.column(c).to_numpy() for c in ("row", "side", "n"))
        sets = [shingles(t.as_py(), words) for t in table.column("text")]
        cells = np.repeat(np.arange(len(ids)), size)
        x, y = table.column("x")[0].as_py(), table.column("y")[0].as_py()
        left, right = np.flatnonzero(side == x), np.flatnonzero(side == y)
        shared = overlaps(cells, np.concatenate(sets), left, right)
        union = size[left][:, None] + size[right][None, :] - shared
        found = [(a, b) for a, b in _forest(100 * shared >= percent * union, ids[left], ids[right]) if a != b]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return links
