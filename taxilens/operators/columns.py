"""Column-adding operators and typing of text columns.

Each operator returns its input with one derived column added (or replaced),
built from the expressions in :mod:`taxilens.functions`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.geo import haversine_km
from taxilens.functions.text import decimal_from_text, int_from_text, lenient_time, strict_time
from taxilens.functions.time import duration_minutes


def with_hour(df: DataFrame, ts: str, name: str = "hour") -> DataFrame:
    """Add the hour of day (0 to 23) of wall-clock ``ts``."""
    return df.withColumn(name, F.hour(ts))


def with_year(df: DataFrame, ts: str, name: str = "year") -> DataFrame:
    """Add the calendar year of wall-clock ``ts``."""
    return df.withColumn(name, F.year(ts))


def with_timestamp(df: DataFrame, text: str, name: str | None = None) -> DataFrame:
    """Parse ``text`` leniently as a wall-clock time (see :func:`lenient_time`)."""
    return df.withColumn(name or text, lenient_time(F.col(text)))


def with_timestamp_strict(df: DataFrame, text: str, name: str | None = None) -> DataFrame:
    """Parse ``text`` strictly as ``year-month-day hour:minute:second`` (see :func:`strict_time`)."""
    return df.withColumn(name or text, strict_time(F.col(text)))


def with_duration_minutes(df: DataFrame, start: str, end: str, name: str = "duration_min") -> DataFrame:
    """Add signed, fractional minutes from ``start`` to ``end`` (whole seconds)."""
    return df.withColumn(name, duration_minutes(F.col(start), F.col(end)))


def with_haversine_km(
    df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, name: str = "haversine_km"
) -> DataFrame:
    """Add the great-circle distance in km between two positions in degrees."""
    return df.withColumn(name, haversine_km(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2)))


def project_columns(df: DataFrame, **exprs: str | Column) -> DataFrame:
    """Select, derive and rename columns: ``name=expression`` per output column."""
    return df.select(*((F.col(e) if isinstance(e, str) else e).alias(n) for n, e in exprs.items()))


def text_parser(dtype: str):
    """The text parser giving ``dtype``.

    Integers and decimals accept surrounding spaces, decimals also NaN and
    infinities; times parse leniently; ``strict_timestamp`` parses only
    ``year-month-day hour:minute:second``; strings stay as they are.
    """
    if dtype in ("int", "bigint", "smallint", "tinyint"):
        return lambda c: int_from_text(c, dtype)
    if dtype in ("double", "float"):
        return lambda c: decimal_from_text(c, dtype)
    if dtype == "timestamp_ntz":
        return lenient_time
    if dtype == "strict_timestamp":
        return strict_time
    if dtype == "string":
        return lambda c: c
    return lambda c: c.try_cast(dtype)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Retype text columns; a value that does not parse becomes NULL.

    Columns not named in ``types`` are kept unchanged and in place.
    """
    return df.select(
        *(text_parser(types[c])(F.col(c)).alias(c) if c in types else F.col(c) for c in df.columns)
    )
