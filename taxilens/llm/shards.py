"""Place rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime
size; the shards take turns claiming their next free slot until the table is
full.  All shards get equally many slots (within one), and when a shard joins
or leaves, few slots change hands.  The table is small and fixed in size, so
it is broadcast, and a row finds its shard by one hash and one lookup.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import blake2b
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime, at least a hundred times the number of shards.
SLOTS = 65_537


def _preferences(shard: str, slots: int) -> Iterator[int]:
    """All slots, in an order that only the shard's name decides."""
    digest = blake2b(shard.encode(), digest_size=16).digest()
    first, step = int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:]) % (slots - 1) + 1
    return ((first + i * step) % slots for i in range(slots))


def shard_table(shards: Sequence[str], slots: int = SLOTS) -> list[str]:
    """The shard of each slot.  ``slots`` is a prime; ``shards`` are distinct names, in any order."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("give at least one shard, no name twice, and no more shards than slots")
    names = sorted(shards)
    preferences = [_preferences(name, slots) for name in names]
    table: list[str | None] = [None] * slots
    for turn in range(slots):
        shard = turn % len(names)
        table[next(slot for slot in preferences[shard] if table[slot] is None)] = names[shard]
    return table


def place_on_shards(df: DataFrame, key: Sequence[str], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard``, chosen by the ``key`` columns, replacing columns of these names.

    Rows with equal keys share a shard, except that rows whose key is wholly
    null are spread by their other columns.
    """
    table = df.sparkSession.createDataFrame(list(enumerate(shard_table(shards, slots))), "slot int, shard string")
    keyed = reduce(or_, (F.col(k).isNotNull() for k in key))
    place = F.when(keyed, F.xxhash64(*key)).otherwise(F.xxhash64(*df.columns))
    placed = df.withColumn("_slot", F.pmod(place, F.lit(slots)).cast("int")).drop("slot", "shard")
    kept = [c for c in placed.columns if c != "_slot"]
    return placed.join(F.broadcast(table), F.col("_slot") == F.col("slot")).select(*kept, "slot", "shard")
