"""Words and n-word shingles of texts as 64-bit numbers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; this is how ``bytes.split`` cuts a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

U64 = np.uint64


@F.pandas_udf(LongType())
def _words_in(texts: pd.Series) -> pd.Series:
    return pd.Series([len(t.split()) if t else 0 for t in texts], dtype="int64")


def word_count(text: str) -> Column:
    """Number of words in column ``text``; 0 for null."""
    return _words_in(F.col(text).cast("binary"))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, to bound what a task holds at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, A-Z lower-cased.

    A text of fewer words gives its whole sequence as one shingle; a text
    without words gives none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, U64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), U64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    runs = hashes[:count]
    for i in range(1, size):
        runs = mixed(runs) + hashes[i : i + count]
    return np.unique(mixed(runs + U64(size)))
