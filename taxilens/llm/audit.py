"""Audit how document filters interact: what each removes in every order of application.

Each document gets one bit for each filter that it fails.  Only the counts of
the bit combinations matter for the audit, so all orders are worked out from a
few rows instead of filtering the corpus again for each order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.scratch import saved, split_hot_keys

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def copies_of_earlier(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text also occurs under a smaller ``doc_id``.

    An existential self-join on hash, exact text and smaller id.  Texts whose
    hash occurs once never reach it, and a text with very many copies is split
    over several tasks.  ``doc_id`` null is neither smaller nor greater than
    another; a null text equals no other.
    """
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    counts = hashed.groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1")
    texts, repeated = split_hot_keys(hashed, counts.select("_hash"), "_hash", counts)
    candidates = saved(texts.join(repeated, ["_hash", "_slice"], "left_semi").drop("_slice"), "copies")
    first = candidates.groupBy("_hash", "text").agg(F.min("doc_id").alias("first"))
    later, first = split_hot_keys(candidates, first, "_hash", counts)
    same = [later[c] == first[c] for c in ("_hash", "_slice", "text")]
    return later.join(first, [*same, first["first"] < later["doc_id"]], "left_semi").select(*docs.columns)


def _outcomes(filters: str) -> Iterator[tuple]:
    """What happens to a document with each combination of failures at each step of each order."""
    for failed in range(1 << len(filters)):
        for order in permutations(filters):
            before = 0
            for step, name in enumerate(order, 1):
                bit = 1 << filters.index(name)
                fails, gone = bool(failed & bit), bool(failed & before)
                first_in = factorial(len(filters)) // failed.bit_count() if fails else 0
                yield (
                    *(failed, "".join(order), step, int(not fails and not gone), int(fails and not gone)),
                    *(int(fails and gone), int(failed == bit), first_in),
                )
                before |= bit


def audit_filters(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], copies: str) -> DataFrame:
    """Counts for each part, order of filters and step.

    ``docs`` has ``doc_id``, ``text`` and ``part``; ``failures`` gives a filter's
    letter and the condition on ``text`` under which a document fails it, and
    ``copies`` is the letter of the filter that removes texts which also occur
    under a smaller ``doc_id``.  ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``.  All orders are audited, so keep to about six filters.

    Returns ``part``, ``filter_order``, ``step`` (from 1), and of the part's
    documents: ``kept`` after the step, ``removed`` in it, ``redundant`` (they
    fail its filter but went earlier), ``unique_fails`` (they fail no other
    filter), ``good_lost`` and ``toxic_lost`` (removed here, with ``quality`` 1
    or ``toxic`` 1), and ``shapley``, the filter's removals summed over all
    orders.  Null texts and parts count as empty, a condition that is null as
    passed.  Every row counts, also where ids are null or repeated; of repeated
    labels, a 1 wins.  An empty table gives no rows.
    """
    docs = docs.select("doc_id", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "part")))
    filters = "".join(sorted([*failures, copies]))
    bit = {name: 1 << i for i, name in enumerate(filters)}
    failed = sum((F.when(fails, bit[name]).otherwise(0) for name, fails in failures.items()), F.lit(0))
    row = ("doc_id", "part", F.xxhash64("text").alias("hash"))
    marked = docs.select(*row, failed.alias("failed"), F.lit(1).alias("rows"))
    again = copies_of_earlier(docs).select(*row, F.lit(bit[copies]).alias("failed"), F.lit(0).alias("rows"))
    combined = (
        marked.union(again).groupBy("doc_id", "part", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("n"))
    )
    known = labels.groupBy("doc_id").agg(
        *(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic")))
    )
    combinations = (
        combined.join(known, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(
            F.sum("n").alias("n"),
            *(F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")),
        )
    )
    outcomes = docs.sparkSession.createDataFrame(
        list(_outcomes(filters)),
        "failed int, filter_order string, step int, kept int, removed int, redundant int, unique_fails int, shapley int",
    )
    weights = {"good_lost": ("removed", "good"), "toxic_lost": ("removed", "toxic")}
    totals = [F.sum(F.col(a) * F.col(b)).alias(name) for name in COUNTS for a, b in [weights.get(name, (name, "n"))]]
    return combinations.join(F.broadcast(outcomes), "failed").groupBy("part", "filter_order", "step").agg(*totals)
