"""Balance and stability of shard placement."""

from collections import Counter

import pytest

from taxilens.llm.shards import place_on_shards, shard_table

NAMES = [f"s{i}" for i in range(10)]


def test_slots_are_shared_evenly_and_few_move():
    before, after = shard_table(NAMES), shard_table(NAMES[:-1])
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != "s9")
    assert moved < 0.05 * len(before)
    assert shard_table(NAMES[::-1]) == before


def test_bad_shards_are_refused():
    for names in ([], ["a", "a"]):
        with pytest.raises(ValueError, match="shard"):
            shard_table(names)


def test_rows_with_equal_keys_stay_together(spark):
    rows = [(i % 50 if i % 3 else None, i) for i in range(3000)]
    placed = place_on_shards(spark.createDataFrame(rows, "id long, shard long"), ["id"], NAMES).collect()
    assert len(placed) == len(rows)
    assert len({(r.id, r.shard) for r in placed if r.id is not None}) == len({r.id for r in placed if r.id is not None})
    without = Counter(r.shard for r in placed if r.id is None)
    assert len(without) == 10 and max(without.values()) < 200
    table = shard_table(NAMES)
    assert all(table[r.slot] == r.shard for r in placed)
    assert place_on_shards(spark.createDataFrame([], "id long"), ["id"], NAMES).count() == 0
