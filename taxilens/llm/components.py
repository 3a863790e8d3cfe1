"""Connected components of a link table, by contraction on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.scratch import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has long columns ``a`` and ``b`` (neither null).  Returns ``id``
    and ``component`` for every id in ``links`` that is not the smallest of its
    component.  Each step points all neighbours of an id at the smallest of
    them (first for larger neighbours, then for smaller ones), until nothing
    changes; the number of steps grows with the logarithm of the longest
    chain.  Hot ids are minima taken in partial aggregates, and the joins that
    follow can be split by adaptive execution.
    """
    directed = lambda x: x.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    now = saved(directed(links), "links")
    shape = lambda x: x.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = shape(now)
    while before[0]:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = saved(directed(large), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        now = saved(directed(small), "links")
        after = shape(now)
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
