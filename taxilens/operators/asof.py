"""As-of join: for each row, the latest event before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    rows: DataFrame, events: DataFrame, keys: list[str], time: str, event_time: str, slot_seconds: int = 3600
) -> DataFrame:
    """``rows`` with ``event_time`` added: that of the latest event of equal ``keys`` before the row's ``time``.

    Every row comes back once, repeated rows and rows with a NULL key or time
    included; without an earlier event the new column is NULL.  Both times are
    ``timestamp_ntz``.

    A key's time is cut into slots of ``slot_seconds``, and each slot starts
    with the latest event of the slots before it.  So a task sorts the rows of
    one key and slot at a time, however many a key has in total.
    """
    key = F.struct(*keys).alias("key")
    slot = lambda at: F.floor(F.unix_timestamp(at) / slot_seconds).alias("slot")
    marks = events.dropna(subset=[*keys, event_time]).select(key, F.col(event_time).alias("mark")).distinct()
    marks = marks.select("key", slot("mark"), "mark")
    slots = rows.select(key, slot(time), F.lit(None).cast("timestamp_ntz").alias("mark")).union(marks)
    before = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.groupBy("key", "slot").agg(F.max("mark").alias("mark")).withColumn("mark", F.max("mark").over(before))

    kept = F.struct(*rows.columns)
    none = F.lit(None).cast(rows.select(kept.alias("row")).schema["row"].dataType).alias("row")
    # Within a slot, the carried event (no time) comes first, and a row before events of its own second.
    line = (
        rows.select(key, slot(time), F.col(time).alias("at"), F.lit(None).cast("timestamp_ntz").alias("mark"), kept.alias("row"))
        .union(marks.select("key", "slot", F.col("mark").alias("at"), "mark", none))
        .union(carried.where("mark is not null").select("key", "slot", F.lit(None).cast("timestamp_ntz"), "mark", none))
    )
    so_far = (
        Window.partitionBy("key", "slot")
        .orderBy(F.col("at").asc_nulls_first(), F.col("mark").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return line.withColumn("latest", F.max("mark").over(so_far)).where("row is not null").select(
        "row.*", F.col("latest").alias(event_time)
    )
