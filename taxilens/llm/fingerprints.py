"""Fingerprints of texts by winnowing.

A fingerprint keeps, from every window of consecutive k-grams, the one with
the smallest hash (the rightmost of equal ones) and its position.  Two texts
that share a run of at least ``gram + window - 1`` counted characters share a
mark, wherever the run lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from taxilens.llm.words import U64, in_slices, mixed

#: Characters in a k-gram, and k-grams in a window.
GRAM, WINDOW = 12, 24
#: Texts of a column that a task holds at once.
TEXTS_AT_ONCE = 200
BASE = 0x9E3779B97F4A7C15


def rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash modulo 2**64 of each run of ``size`` values, by doubling."""
    total, covered, run, length = None, 0, values, 1
    while True:
        power = U64(pow(BASE, length, 2**64))
        if size & length:
            if total is None:
                total = run
            else:
                ahead = run[covered:]
                total = total[: len(ahead)] * power + ahead
            covered += length
        if covered == size:
            return total
        run = run[:-length] * power + run[length:]
        length *= 2


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of each run of ``size`` values, by doubling."""
    length = 1
    while length * 2 <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = size - length
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes of a text's marks, in order of position.

    A-Z count as a-z; control characters and spaces up to U+0020 are passed
    over, but positions count them.  A text of fewer counted characters than a
    k-gram is one k-gram, and fewer k-grams than a window are one window.  A
    text without counted characters has no marks.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    places = np.flatnonzero(points > 0x20)
    if not len(places):
        return places, places
    points = points[places].astype(U64)
    points[(points >= 65) & (points <= 90)] += U64(32)
    hashes = mixed(rolling_hashes(points, min(gram, len(points)))) >> U64(32)
    last = U64(0xFFFFFFFF)
    ranked = hashes << U64(32) | (last - np.arange(len(hashes), dtype=U64))
    least = window_minima(ranked, min(window, len(ranked)))
    least = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return places[(last - (least & last)).astype(np.int64)], (least >> U64(32)).astype(np.int64)


def _arrays(marks: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(m) for m in marks])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int64), *marks]).astype(np.int64)).cast(kind))


def with_fingerprints(df: DataFrame, *texts: str, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Replace each text column by its fingerprint, a struct of ``positions`` and ``hashes``.

    Other columns stay.  Equal texts have equal fingerprints; null counts as
    an empty text, whose arrays are empty.
    """
    fingerprint = StructType().add("positions", ArrayType(IntegerType())).add("hashes", ArrayType(LongType()))
    schema = StructType([StructField(f.name, fingerprint if f.name in texts else f.dataType) for f in df.schema])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, TEXTS_AT_ONCE):
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            for name in texts:
                marks = [winnow(text, gram, window) for text in columns[name].to_pylist()]
                parts = [_arrays([m[0] for m in marks], pa.int32()), _arrays([m[1] for m in marks], pa.int64())]
                columns[name] = pa.StructArray.from_arrays(parts, ["positions", "hashes"])
            yield pa.record_batch(columns)

    return df.mapInArrow(marked, schema)


def likeness(a: str, b: str) -> Column:
    """Share of the distinct marks of two fingerprints that both have (0 to 1); two empty ones are alike."""
    one, two = F.col(f"{a}.hashes"), F.col(f"{b}.hashes")
    either = F.size(F.array_union(one, two))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(one, two)) / either)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as ``position:hash`` marks separated by spaces."""
    marks = F.zip_with(f"{fingerprint}.positions", f"{fingerprint}.hashes", lambda p, h: F.concat_ws(":", p, h))
    return F.array_join(marks, " ")
