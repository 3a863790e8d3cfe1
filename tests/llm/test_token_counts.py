"""Token counts against the tokenizer libraries, and reuse of stored counts."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from taxilens.llm.token_counts import count_tokens, stored_counts, tokenizer_digest

TEXTS = [None, "", "a", "Hello  world\n\n", "Ünïcödé 東京 🎉", "x <|endoftext|> y", "word " * 3000, "a" * 5000, "a", "I'M HERE'S"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_count(name: str):
    if name.endswith(".model"):
        pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(name))
        return lambda text: len(pieces.encode(text))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_librarys(spark, tmp_path, name):
    count = library_count(name)
    found = count_tokens(table(spark, TEXTS), f"{tmp_path}/cache", tokenizer_file(name))
    expected = [(i, len((t or "").encode()), count(t or "")) for i, t in enumerate(TEXTS)]
    assert sorted(map(tuple, found.collect())) == expected


def test_only_new_texts_are_encoded(spark, tmp_path):
    cache, name = f"{tmp_path}/cache", tokenizer_file("byte_bpe_50k.json")
    with open(name, "rb") as file:
        key = tokenizer_digest(file.read())
    size = lambda: spark.read.parquet(cache).count()
    count_tokens(table(spark, ["one", "two", "two", None]), cache, name).collect()
    assert size() == 3
    # Changed on purpose: a stored count is used as it is.
    wrong = stored_counts(spark, cache, key).selectExpr("digest", "n_tokens + 100 as n_tokens", f"'{key}' as tokenizer").toPandas()
    spark.createDataFrame(wrong, "digest binary, n_tokens long, tokenizer string").write.partitionBy("tokenizer").mode("append").parquet(cache)
    counts = {r["doc_id"]: r["n_tokens"] for r in count_tokens(table(spark, ["two", "three"]), cache, name).collect()}
    assert counts == {0: 101, 1: 1} and size() == 7
    assert count_tokens(table(spark, ["two"]), cache, tokenizer_file("word_bpe_49k.json")).first()["n_tokens"] == 1


def test_null_and_repeated_ids_many_copies_and_broken_text(spark, tmp_path):
    rows = spark.range(25_000).selectExpr("if(id < 20, null, id % 20000) as doc_id", "'same' as text")
    broken = spark.sql("select -1L as doc_id, cast(X'61FF62' as string) as text")
    found = count_tokens(rows.union(broken), f"{tmp_path}/cache", tokenizer_file("byte_bpe_50k.json"))
    assert found.where("n_bytes = 4").count() == 25_000
    assert found.where("doc_id = -1").first()["n_bytes"] == 5
    assert count_tokens(rows.where("false"), f"{tmp_path}/cache", tokenizer_file("byte_bpe_50k.json")).count() == 0
