"""Complete calendar grids for zero-filled reports.

Grids are generated with ``sequence`` and ``explode``, never by pairing two
tables, and their size is fixed by the calendar (366 dates, 12 months, 168
weekday-hours, the hours of a year) rather than by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def dates_of_year(year: int) -> Column:
    """Array of every date of ``year``."""
    return F.sequence(
        F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)), F.expr("INTERVAL 1 DAY")
    )


def date_spine(spark: SparkSession, year: int, name: str = "pickup_date") -> DataFrame:
    """One row per date of ``year``."""
    return spark.range(1).select(F.explode(dates_of_year(year)).alias(name))


def weekday_hour_grid(spark: SparkSession) -> DataFrame:
    """The 168 (weekday, hour) cells, weekday 1 = Monday to 7 = Sunday."""
    cells = spark.range(7 * 24)
    return cells.select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )


def fill_slots(
    counts: DataFrame, keys: list[str], slot: str, value: str, slots: Column, default: Column | None = None
) -> DataFrame:
    """Zero-fill ``value`` over every slot of ``slots`` for each key group of ``counts``.

    ``counts`` holds at most one row per group and slot (already
    aggregated).  Each group's values are packed into one map, whose size is
    bounded by the number of slots (dates, months, hours), and the calendar
    is unfolded from it: one pass over ``counts``, no join, no second
    computation of the groups.
    """
    filler = F.lit(0) if default is None else default
    packed = counts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(slot), F.col(value)))).alias("__values")
    )
    unfolded = packed.select(*keys, "__values", F.explode(slots).alias(slot))
    return unfolded.select(
        *keys, slot, F.coalesce(F.try_element_at("__values", F.col(slot)), filler).alias(value)
    )
