"""Best-fit packing of pieces into sequences of fixed capacity.

The plan is made from the number of pieces of each length, not from the
pieces: best fit, longest first, over those counts gives slots, and the pieces
of a length take its slots by their rank.  The histogram and the plan are
bounded by the capacity, whatever the number of pieces.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.scratch import rank_in_group


class Slots(NamedTuple):
    """Places for ``count`` pieces of one length in consecutive sequences, at one offset."""

    length: int
    first_rank: int
    count: int
    sequence: int
    offset: int


def plan_slots(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit plan for ``counts[length]`` pieces of each length, longest first."""
    slots: list[Slots] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free ids: ranges of sequences (first, count)
    opened = 0
    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} ids does not fit a sequence of {capacity}")
        placed, total = 0, counts[length]
        while placed < total:
            free = next((r for r in range(length, capacity) if room[r]), capacity)
            each = free // length
            left = total - placed
            wanted = max(1, left // each)
            if free == capacity:
                first, count = opened, wanted
                opened += wanted
            else:
                first, count = room[free].pop()
                if count > wanted:
                    room[free].append((first + wanted, count - wanted))
                    count = wanted
            each = min(each, left)
            for i in range(each):
                slots.append(Slots(length, placed, count, first, capacity - free + i * length))
                placed += count
            if free > each * length:
                room[free - each * length].append((first, count))
    return slots


def pack_best_fit(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a sequence and a place in it, using few sequences.

    ``pieces`` has ``length`` (1 to ``capacity``, else an error); pass a saved
    table, as it is read several times.  Adds ``sequence_id`` (from 0) and
    ``offset``, replacing columns of these names; the pieces of a sequence
    follow each other without gaps from offset 0.  Pieces of equal length take
    their slots in the order of a hash of the row.  No pieces give no sequences.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = pieces.sparkSession.createDataFrame(
        plan_slots(counts, capacity), "_length long, _first long, _count long, _sequence long, _offset long"
    )
    pieces = pieces.drop("sequence_id", "offset")
    ranked = rank_in_group(pieces, ["length"], F.xxhash64(*pieces.columns), "_rank")
    into = F.col("_rank") - F.col("_first")
    fits = (F.col("length") == F.col("_length")) & (into >= 0) & (into < F.col("_count"))
    return ranked.join(F.broadcast(slots), fits).select(
        *pieces.columns, (F.col("_sequence") + into).alias("sequence_id"), F.col("_offset").alias("offset")
    )
