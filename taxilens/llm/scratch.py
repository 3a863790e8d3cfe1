"""Intermediate tables, exact ranks inside groups of any size, and joins on hot keys."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.session import work_path

#: Rows of one group that a single task ranks; a larger group is split over several tasks.
ROWS_PER_RANKING_TASK = 100_000
#: Rows of one key that a single task joins; a hotter key is split over several tasks.
ROWS_PER_JOINING_TASK = 10_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    The table cuts the lineage: a lost executor costs its running tasks, not
    the steps before.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", f"{name}-{uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def rank_in_group(df: DataFrame, group: list[str], order: Column, name: str = "rank") -> DataFrame:
    """Number the rows of each group from 0, in an order that spreads groups of any size.

    ``order`` is a well-mixed 64-bit hash of the row; ``group`` columns are
    never null.  A group's rows are first dealt by hash into slices of about
    ``ROWS_PER_RANKING_TASK`` rows, ranked within the slice, and shifted by
    the number of rows in the slices before.  ``df`` is read three times, so
    pass a saved table.
    """
    slices = (
        df.groupBy(*group)
        .agg(F.ceil(F.count("*") / ROWS_PER_RANKING_TASK).alias("_slices"))
        .where("_slices > 1")
    )
    rows = (
        df.withColumn("_order", order)
        .join(slices, group, "left")
        .withColumn("_slice", F.when(F.col("_slices") > 1, F.pmod("_order", "_slices")).otherwise(F.lit(0)))
    )
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.where("_slices > 1")
        .groupBy(*group, "_slice")
        .agg(F.count("*").alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    place = F.row_number().over(Window.partitionBy(*group, "_slice").orderBy("_order")) - 1
    return (
        rows.join(starts, [*group, "_slice"], "left")
        .withColumn(name, (place + F.coalesce("_start", F.lit(0))).cast("long"))
        .drop("_order", "_slices", "_slice", "_start")
    )


def split_hot_keys(rows: DataFrame, lookup: DataFrame, key: str, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on ``key`` with a column ``_slice`` to join on as well.

    A key with many ``rows`` is dealt over several slices by ``doc_id``, and
    its ``lookup`` rows are repeated for each slice, so no task gets much more
    than ``ROWS_PER_JOINING_TASK`` rows of one key.  ``counts`` has the number
    of rows ``n`` for each ``key``; the list of hot keys that is broadcast has
    at most one entry for so many rows.
    """
    hot = F.broadcast(
        counts.where(F.col("n") > ROWS_PER_JOINING_TASK).select(
            key, F.ceil(F.col("n") / ROWS_PER_JOINING_TASK).alias("_slices")
        )
    )
    slices = F.coalesce("_slices", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn("_slice", F.pmod(F.xxhash64("doc_id"), slices))
    repeated = lookup.join(hot, key, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))
    return dealt.drop("_slices"), repeated.drop("_slices")
