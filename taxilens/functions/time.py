"""Wall-clock time expressions over ``timestamp_ntz`` columns.

Trip times carry no zone.  All expressions here work on the wall-clock
value and give the same answer in every session time zone; none of them
passes through a zoned timestamp (``date_trunc`` would, and in a zone with
daylight saving it moves 02:30 on the spring-forward day to 03:00).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal, foldable and usable in pushed filters."""
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def year_start(year: int) -> Column:
    return ntz(f"{year:04d}-01-01 00:00:00")


def in_year(ts: Column, year: int) -> Column:
    """True when ``ts`` lies in calendar ``year``.

    Written as a half-open range on the column rather than ``year(ts) =``,
    so that the predicate reaches the Parquet scan.
    """
    return (ts >= year_start(year)) & (ts < year_start(year + 1))


def hour_band(hour: Column, start: int, end: int) -> Column:
    """True for hours from ``start`` to ``end`` inclusive.

    When ``start > end`` the band wraps past midnight, so ``(23, 6)`` means
    23:00:00 to 06:59:59.
    """
    if start <= end:
        return hour.between(start, end)
    return (hour >= start) | (hour <= end)


def duration_minutes(start: Column, end: Column) -> Column:
    """Signed, fractional minutes between two wall-clock times.

    Computed from whole epoch seconds, as ``(end - start) / 60``; fractions
    of a second in the inputs are dropped before subtracting.
    """
    return (F.unix_timestamp(end) - F.unix_timestamp(start)) / 60.0


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the hour, still ``timestamp_ntz``."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def iso_weekday(ts: Column) -> Column:
    """Day of week, 1 = Monday to 7 = Sunday."""
    return F.weekday(ts) + 1
