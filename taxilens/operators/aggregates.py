"""Grouped aggregates, top rows per group, sorting and quantiles.

All aggregates are plain ``groupBy`` aggregations, which Spark runs in two
phases: a partial aggregate inside each map task, then a shuffle of one
partial row per group and task.  A key holding a large share of all rows
therefore shuffles no more data than any other key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.money import sum_cents

Keys = Sequence[str | Column]


def mean_by(df: DataFrame, keys: Keys, measures: Mapping[str, str | Column]) -> DataFrame:
    """Mean of each measure per group; each mean skips its own NULLs."""
    return df.groupBy(*keys).agg(*(F.avg(c).alias(out) for out, c in measures.items()))


def sum_count_mean_by(df: DataFrame, keys: Keys, measures: Mapping[str, str | Column]) -> DataFrame:
    """Means as merged sums over one shared row count per group.

    Unlike :func:`mean_by`, a NULL measure still counts in the denominator.
    """
    sums = [F.sum(c).alias(f"__sum_{out}") for out, c in measures.items()]
    agg = df.groupBy(*keys).agg(*sums, F.count(F.lit(1)).alias("__n"))
    return agg.select(
        *agg.columns[: len(keys)],
        *((F.col(f"__sum_{out}") / F.col("__n")).alias(out) for out in measures),
    )


def with_grand_total(df: DataFrame, value: str | Column, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over all rows of ``df``.

    The total is a one-row aggregate joined back by broadcast, so no task
    has to hold every row; Spark reuses the work ``df`` shares with it.
    """
    total = df.agg(F.sum(value).alias(name)).withColumn("__one", F.lit(1))
    return df.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one").drop("__one")


def count_by(df: DataFrame, keys: Keys, name: str = "trips") -> DataFrame:
    """Row count per group; a NULL key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def pair_counts(df: DataFrame, origin: str, dest: str, name: str = "trips") -> DataFrame:
    """Directed origin-destination counts."""
    return count_by(df, [origin, dest], name)


def sum_by(
    df: DataFrame, keys: Keys, measures: Mapping[str, str | Column], exact_cents: bool = True
) -> DataFrame:
    """Named sums per group; an all-NULL measure gives NULL.

    With ``exact_cents`` the amounts are summed as whole cents (see
    :mod:`taxilens.functions.money`).
    """
    agg = sum_cents if exact_cents else F.sum
    return df.groupBy(*keys).agg(
        *(agg(F.col(c) if isinstance(c, str) else c).alias(out) for out, c in measures.items())
    )


def top_row_per_group(
    df: DataFrame, keys: Keys, rank_by: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """The row with the greatest ``rank_by`` tuple in each group.

    ``rank_by`` is compared lexicographically, greatest first; negate a
    numeric column to prefer its smallest value on ties.  Spark ranks NaN
    above every number and NULL below it.  Runs as a partial and final
    ``max`` over a struct, so each task shuffles one row per group however
    large or skewed the group is.
    """
    ranked = F.struct(
        *(r.alias(f"__rank{i}") for i, r in enumerate(rank_by)),
        *(F.col(c).alias(c) for c in columns),
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("__best"))
    key_names = best.columns[: len(keys)]
    return best.select(*key_names, *(F.col(f"__best.{c}").alias(c) for c in columns))


def ranked_within(
    df: DataFrame, partition_by: Keys, order_by: Sequence[Column], n: int, rank_name: str = "rank"
) -> DataFrame:
    """Number the rows of each partition by ``order_by`` and keep the first ``n``.

    Meant for already aggregated inputs; ties get distinct ranks, so the
    order must end with a unique column to be deterministic.  Spark applies
    the limit per task before the shuffle (``WindowGroupLimit``).
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Global ascending sort, NULLs first."""
    return df.orderBy(*(F.col(k).asc_nulls_first() for k in keys))


def sort_by_measure(df: DataFrame, measure: str, *ties: str) -> DataFrame:
    """Global descending sort on a measure, NULLs last, then ``ties`` ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *(F.col(t).asc_nulls_last() for t in ties))


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows when ``k`` is None).

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``k``
    and only those rows meet in one place.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def exact_quantiles(
    df: DataFrame, keys: Keys, value: str, quantiles: Mapping[str, float], count_name: str | None = None
) -> DataFrame:
    """Exact quantiles per group with linear interpolation.

    The q-quantile of n sorted values is the value at zero-based position
    ``q(n - 1)``, interpolated linearly between its two neighbours.

    Rows are first counted per (group, distinct value), which shuffles by
    both and is partially aggregated, so a group holding a large share of
    all rows is spread over many tasks.  Only the distinct values of a group
    then meet in one task, where a running count gives each value its range
    of positions; the value at position ``k`` is the largest value whose
    range starts at or before ``k``.
    """
    grouped = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("__v")).agg(
        F.count(F.lit(1)).alias("__c")
    )
    key_names = grouped.columns[: len(keys)]
    running = Window.partitionBy(*key_names).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranged = grouped.select(
        *key_names,
        "__v",
        (F.sum("__c").over(running) - F.col("__c")).alias("__start"),
        F.sum("__c").over(Window.partitionBy(*key_names)).alias("__n"),
    )
    aggs = [F.max("__n").alias("__n")]
    for i, q in enumerate(quantiles.values()):
        position = F.lit(q) * (F.col("__n") - 1)
        below = F.floor(position)
        aggs += [
            F.max(F.when(F.col("__start") <= below, F.col("__v"))).alias(f"__lo{i}"),
            F.max(F.when(F.col("__start") <= below + 1, F.col("__v"))).alias(f"__hi{i}"),
            F.max(position - below).alias(f"__f{i}"),
        ]
    per_group = ranged.groupBy(*key_names).agg(*aggs)
    out = [*key_names]
    if count_name:
        out.append(F.col("__n").alias(count_name))
    for i, name in enumerate(quantiles):
        lo, hi, frac = F.col(f"__lo{i}"), F.col(f"__hi{i}"), F.col(f"__f{i}")
        out.append(F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)).alias(name))
    return per_group.select(*out)


def approx_quantiles(
    df: DataFrame,
    keys: Keys,
    value: str,
    quantiles: Mapping[str, float],
    accuracy: int = 10_000,
    count_name: str | None = None,
) -> DataFrame:
    """Approximate quantiles per group from mergeable summaries.

    Each result is a value present in the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    qs = list(quantiles.values())
    aggs = [F.percentile_approx(F.col(value), qs, accuracy).alias("__q")]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(*aggs)
    keep = [c for c in out.columns if c != "__q"]
    return out.select(*keep, *(F.col("__q")[i].alias(name) for i, name in enumerate(quantiles)))
