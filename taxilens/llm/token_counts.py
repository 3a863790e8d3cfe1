"""Count the tokens of texts, encoding each distinct text only once ever.

Counts are stored under two digests: one of the text, one of the tokenizer.
A later run, over the same corpus or a grown one, encodes only texts that no
earlier run has seen.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.scratch import saved, split_hot_keys
from taxilens.llm.tokens import DOCUMENTS_AT_ONCE, default_tokenizer, load_encoding
from taxilens.llm.words import in_slices

STORED = "digest binary, n_tokens long, tokenizer string"
#: Settings of a tokenizer file that stands for plain byte-level BPE.
PLAIN_BYTES = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def load_counter(name: str, model: bytes) -> Callable[[str], int]:
    """Token counter for a tokenizer file: sentencepiece for ``.model``, otherwise the tokenizers library.

    Plain byte-level BPE files are read by tiktoken, which gives the same ids
    in less time.  No begin, end or other token is added; a special token's
    name inside a text is handled as the file's library does by default.
    """
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda text: len(pieces.encode(text))
    settings = json.loads(model)
    before, bpe = settings["pre_tokenizer"] or {}, settings["model"]
    plain = not settings["normalizer"] and {k: before.get(k) for k in PLAIN_BYTES} == PLAIN_BYTES
    if plain and bpe["type"] == "BPE" and not any(bpe.get(k) for k in ("dropout", "end_of_word_suffix", "ignore_merges")):
        encoding = load_encoding(model.decode())
        return lambda text: len(encoding.encode_to_numpy(text, allowed_special="all"))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def tokenizer_digest(model: bytes) -> str:
    """Digest of a tokenizer file and of the libraries that read it."""
    libraries = " ".join(f"{x} {version(x)}" for x in ("sentencepiece", "tiktoken", "tokenizers"))
    return hashlib.sha256(libraries.encode() + b"\0" + model).hexdigest()


def stored_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """``digest`` and ``n_tokens`` of the texts counted so far with the tokenizer of that digest."""
    spark.createDataFrame([], STORED).write.mode("ignore").partitionBy("tokenizer").parquet(cache)
    stored = spark.read.schema(STORED).parquet(cache).where(F.col("tokenizer") == tokenizer)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, cache: str, tokenizer: str | None = None) -> DataFrame:
    """Number of UTF-8 bytes and of tokens of every document.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is a tokenizer file that
    the caller can read, and ``cache`` a folder that all executors reach.
    Before a text is digested, null becomes the empty text and broken UTF-8
    sequences become the replacement character, as tokenizers can't read them.
    Returns ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, also where
    ids are null or repeated.

    The cache only grows, by whole files of finished entries.  A run that broke
    off or ran beside another leaves entries that are right, perhaps twice.
    """
    tokenizer = tokenizer or default_tokenizer()
    with open(tokenizer, "rb") as file:
        content = file.read()
    spark, name, key = docs.sparkSession, os.path.basename(tokenizer), tokenizer_digest(content)
    model = spark.sparkContext.broadcast(content)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(name, model.value)
        for batch in in_slices(batches, DOCUMENTS_AT_ONCE):
            counts = pa.array([counter(text) for text in batch.column("text").to_pylist()], pa.int64())
            yield pa.record_batch({"digest": batch.column("digest"), "n_tokens": counts})

    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    texts = docs.select("doc_id", text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = saved(texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "digests")
    # One row stands for each distinct text, so that copies of a text don't meet in one task.
    row = F.xxhash64("doc_id")
    distinct = rows.groupBy("digest").agg(F.count("*").alias("n"), F.min(row).alias("row"))
    # Written, so that Spark knows its size: where few texts are new, the others don't move.
    missing = saved(distinct.join(stored_counts(spark, cache, key), "digest", "left_anti").drop("n"), "missing")
    new = texts.withColumn("row", row).join(missing, ["digest", "row"], "left_semi").select("digest", "text")
    counted = new.mapInArrow(count, "digest binary, n_tokens long").withColumn("tokenizer", F.lit(key))
    counted.write.mode("append").partitionBy("tokenizer").parquet(cache)
    rows, counts = split_hot_keys(rows, stored_counts(spark, cache, key), "digest", distinct)
    return rows.join(counts, ["digest", "_slice"]).select("doc_id", "n_bytes", "n_tokens")
