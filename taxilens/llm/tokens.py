"""Token ids of documents, cut into pieces that fit a sequence."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.words import in_slices

#: How byte-level BPE splits a text before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Documents whose ids a task holds at once.
DOCUMENTS_AT_ONCE = 500


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary by its bytes.

    Tokenizer files write printable bytes as themselves and the others, in
    order, as the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in word): i for word, i in vocabulary.items()}


def load_encoding(tokenizer: str) -> tiktoken.Encoding:
    """Encoder for the byte-level BPE model of a tokenizer file's text, with its special tokens."""
    model = json.loads(tokenizer)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = byte_ranks({w: i for w, i in model["model"]["vocab"].items() if w not in special})
    return tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of every document, each document ended by ``end_id``.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is a tokenizer file
    that the caller can read.  A document of more than ``capacity`` ids is cut
    into pieces of exactly ``capacity`` ids, except that the first piece may
    be shorter.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before the piece), ``length``, ``ids`` and ``ids_crc32``
    (over the ids as little-endian 32-bit numbers).  A special token's name in
    a text gives that token's id.  A null or empty text gives the one id
    ``end_id``.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    last = np.array([end_id], "<u4")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(model.value)
        for batch in in_slices(batches, DOCUMENTS_AT_ONCE):
            rows, piece, start, length, found, sums = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), last).astype("<u4")
                total = len(ids)
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for i, (a, b) in enumerate(pairwise(cuts)):
                    rows.append(row)
                    piece.append(i)
                    start.append(a)
                    length.append(b - a)
                    sums.append(zlib.crc32(ids[a:b]))
                found.append(ids)
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids": pa.ListArray.from_arrays(offsets, np.concatenate([last[:0], *found]).view("<i4")),
                "ids_crc32": pa.array(sums, pa.int64()),
            }
            yield pa.record_batch(columns)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long"
    )
