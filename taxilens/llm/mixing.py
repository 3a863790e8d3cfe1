"""Mix documents of several sources to target shares of the total size.

The plan needs only the number of documents of each exact size in each source.
Whole passes over a source and an even share of every size bring the mix close
to the source's target; a bounded knapsack over the sizes left closes the gap.
Then documents are selected by their seeded rank among those of equal size.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.scratch import rank_in_group, saved
from taxilens.llm.words import word_count

#: Words that the knapsack places; the rest is spread evenly over all sizes.
KNAPSACK_WORDS = 20_000


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Shares of the total size by weight, none above ``most`` times its source's size.

    What a capped source leaves over goes to the others by weight, until no
    source is above its cap.
    """
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        above = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        for i in above or open_:
            targets[i] = most * sizes[i] if above else left * weights[i] / weight
        left -= sum(targets[i] for i in above)
        open_ = open_ - above if above else set()
    return targets


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each size to take so that their sizes add up to ``budget``, or just below.

    ``counts`` has the number of documents by size.  Every size gives its even
    share first.
    """
    total = sum(size * n for size, n in counts.items())
    if budget >= total:
        return dict(counts)
    taken = {size: n * budget // total for size, n in counts.items()}
    left = budget - sum(size * n for size, n in taken.items())
    for size in sorted(counts, reverse=True):  # down to what the knapsack places
        more = min(counts[size] - taken[size], max(0, left - KNAPSACK_WORDS) // size) if size else 0
        taken[size] += more
        left -= more * size
    reached, steps = 1, []  # bit i: some choice so far adds up to i
    for size in sorted(counts):
        spare, part = min(counts[size] - taken[size], left // size if size else 0), 1
        while spare and not reached >> left & 1:
            part = min(part, spare)
            steps.append((size, part, reached))
            reached |= (reached << size * part) & ((1 << left + 1) - 1)
            spare, part = spare - part, part * 2
    left = reached.bit_length() - 1
    for size, part, before in reversed(steps):
        if not before >> left & 1:
            taken[size] += part
            left -= size * part
    return taken


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 7, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``text`` and ``source``.  A document's size is its number of
    words (0 for null).  Sources in code point order, null last, take the
    weights in turn, repeating them; their targets add up to the size of all
    documents, and none exceeds ``most`` times its source's size.  Returns the
    columns in ``keep`` with ``size``, ``source_size`` and ``target`` (of the
    document's source) and ``times``, from 0 to ``most``.  The same rows give
    the same mix.  One row for each source goes through Spark's driver.
    """
    rows = saved(docs.select(*keep, F.col("source").alias("_source"), word_count("text").alias("size")), "sizes")
    found = rows.groupBy("_source").agg(F.sum("size").alias("n")).collect()
    found.sort(key=lambda r: (r["_source"] is None, r["_source"]))
    sizes = [r["n"] for r in found]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], most)
    sources = docs.sparkSession.createDataFrame(
        [(r["_source"], i, r["n"], targets[i]) for i, r in enumerate(found)],
        f"_name {rows.schema['_source'].dataType.simpleString()}, _number int, source_size long, target double",
    )
    numbered = rows.join(sources, F.col("_source").eqNullSafe(F.col("_name"))).drop("_name", "_source")

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        total, target = int(group["source_size"].iloc[0]), group["target"].iloc[0]
        passes = min(most, int(target // total)) if total else 0
        counts = dict(zip(group["size"].tolist(), group["n"].tolist(), strict=True))
        taken = fit_budget(counts, round(target - passes * total)) if total else dict.fromkeys(counts, 0)
        return group[["_number", "size"]].assign(passes=passes, part=group["size"].map(taken), n=group["n"])

    plans = saved(
        numbered.groupBy("_number", "size", "source_size", "target")
        .agg(F.count("*").alias("n"))
        .groupBy("_number")
        .applyInPandas(plan, "_number int, size long, passes int, part long, n long"),
        "plan",
    )
    planned = saved(numbered.join(plans, ["_number", "size"]), "planned")
    columns = [*keep, "size", "source_size", "target"]
    some = (F.col("part") > 0) & (F.col("part") < F.col("n"))
    ranked = rank_in_group(planned.where(some), ["_number", "size"], F.xxhash64(F.lit(seed), *keep), "_rank")
    whole = planned.where(~some).select(*columns, (F.col("passes") + (F.col("part") > 0).cast("int")).alias("times"))
    return whole.union(ranked.select(*columns, (F.col("passes") + (F.col("_rank") < F.col("part")).cast("int")).alias("times")))
