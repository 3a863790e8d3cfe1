"""Token pieces against the tokenizer, and packing plans against their limits."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from taxilens.llm.packing import pack_best_fit, plan_slots
from taxilens.llm.scratch import saved
from taxilens.llm.tokens import default_tokenizer, token_pieces

TEXTS = [
    "", None, "one", "a  b\n\n c ", "it's  ok don't",
    "<|endoftext|> x", "a <|endoftext|> b<|endoftext|><|endoftext|", "x y 　z", "é ñ 漢字 😀", "word " * 3000, "\x85 a\x1c b", "a.b,c 12 34x",
]


def test_pieces_hold_the_tokenizer_ids(spark, small_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = [*enumerate(TEXTS), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sample = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").where("doc_id >= 100")
    found = defaultdict(list)
    for r in sorted(token_pieces(docs.union(sample)).collect(), key=lambda r: r.piece):
        assert r.start == sum(map(len, found[r.doc_id])) and r.piece == len(found[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        found[r.doc_id].append(r.ids)
    texts = dict(rows) | {r.doc_id: r.text for r in sample.collect()}
    assert found.keys() == texts.keys()
    for doc_id, pieces in found.items():
        assert sum(pieces, []) == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        assert all(len(p) == 1024 for p in pieces[1:]) and 0 < len(pieces[0]) <= 1024


def test_plans_fill_without_gaps():
    rng = random.Random(5)
    for _ in range(200):
        capacity = rng.choice([7, 64, 1024])
        lengths = rng.sample(range(1, capacity + 1), rng.randint(1, min(capacity, 150)))
        counts = {n: rng.randint(1, rng.choice([3, 500])) for n in lengths}
        sequences, ranks = defaultdict(list), dict.fromkeys(counts, 0)
        for slot in sorted(plan_slots(counts, capacity), key=lambda s: s.first_rank):
            assert slot.first_rank == ranks[slot.length]
            ranks[slot.length] += slot.count
            for i in range(slot.count):
                sequences[slot.sequence + i].append((slot.offset, slot.length))
        assert ranks == counts and sorted(sequences) == list(range(len(sequences)))
        free = []
        for places in sequences.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity
            free.append(capacity - end)
        # Best fit never leaves two sequences that would fit into one.
        assert sum(f >= capacity / 2 for f in free) <= 1


def test_pieces_too_long_are_refused():
    with pytest.raises(ValueError, match="does not fit"):
        plan_slots({9: 1}, 8)


def test_packing_keeps_every_piece(spark, monkeypatch):
    monkeypatch.setattr("taxilens.llm.scratch.ROWS_PER_RANKING_TASK", 50)  # so that one length needs several tasks
    rows = [(i, 5 if i % 3 else 1 + i % 10, 7, 8) for i in range(900)]
    packed = pack_best_fit(saved(spark.createDataFrame(rows, "doc_id long, length long, offset long, count long"), "test"), 12).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == sorted(r[:2] for r in rows)
    ends = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 12


def test_no_pieces(spark):
    assert pack_best_fit(spark.createDataFrame([], "doc_id long, length long")).count() == 0
