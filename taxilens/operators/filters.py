"""Row filters over trip tables.

Each filter is a single predicate, so Catalyst can combine it with others,
push comparisons on stored columns into the Parquet scan and prune
partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.time import hour_band, in_year


def drop_header_lines(lines: DataFrame, header: str, column: str = "value") -> DataFrame:
    """Remove every line exactly equal to ``header``.

    Comparison is exact: case, spaces or another separator make a line
    different.  Empty and repeated lines stay.
    """
    return lines.where(F.col(column) != F.lit(header))


def filter_nonzero_coords(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Keep rows where both numbers are non-zero; NULL drops the row, NaN stays."""
    return df.where((F.col(lat) != 0) & (F.col(lon) != 0))


def filter_text_sentinel(df: DataFrame, columns: Sequence[str], sentinel: str = "0") -> DataFrame:
    """Keep rows whose texts all differ from ``sentinel``; NULL drops the row.

    The test is on the text itself, so ``0.0`` or `` 0`` pass.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) != F.lit(sentinel))
    return df.where(cond)


def filter_year(df: DataFrame, ts: str, year: int) -> DataFrame:
    """Keep rows whose wall-clock ``ts`` lies in calendar ``year``.

    A table partitioned by ``pickup_year`` reads only that year's partitions
    when ``ts`` is the pickup time.
    """
    if ts == "tpep_pickup_datetime" and "pickup_year" in df.columns:
        df = df.where(F.col("pickup_year") == year)
    return df.where(in_year(F.col(ts), year))


def filter_hour_band(df: DataFrame, ts: str, start: int, end: int) -> DataFrame:
    """Keep an inclusive band of hours of ``ts``, wrapping past midnight."""
    return df.where(hour_band(F.hour(F.col(ts)), start, end))


def filter_same_endpoints(df: DataFrame, a: str, b: str) -> DataFrame:
    """Keep rows whose two attributes are equal; NULL on either side drops."""
    return df.where(F.col(a) == F.col(b))


def filter_different_endpoints(df: DataFrame, a: str, b: str) -> DataFrame:
    """Keep rows whose two attributes differ; NULL on either side drops."""
    return df.where(F.col(a) != F.col(b))


def records_from_lines(
    lines: DataFrame, fields: Mapping[str, tuple[int, str]], column: str = "value"
) -> DataFrame:
    """Typed records from delimited text lines.

    Lines are split at every comma with no quote handling.  ``fields`` maps
    an output name to a zero-based position and a type (see
    :func:`taxilens.operators.columns.text_parser`).  A line is kept only when
    it has every named position and every chosen field parses, so short and
    malformed lines are dropped.

    The parsed values come out of a one-row generator, so the test for
    unparsed fields stays after the parse instead of being pushed beneath
    it, which would split and parse every line twice.
    """
    from taxilens.operators.columns import text_parser

    needed = max(pos for pos, _ in fields.values()) + 1
    parts = F.col("__fields")
    parsed = F.struct(
        *(text_parser(dtype)(F.get(parts, pos)).alias(name) for name, (pos, dtype) in fields.items())
    )
    typed = (
        lines.select(F.split(F.col(column), ",", -1).alias("__fields"))
        .where(F.size("__fields") >= needed)
        .select(F.inline(F.array(parsed)))
    )
    complete = F.lit(True)
    for name in fields:
        complete = complete & F.col(name).isNotNull()
    return typed.where(complete)


def filter_valid_trips(
    df: DataFrame,
    coordinates: Sequence[str] = ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"),
    duration: str = "duration_min",
) -> DataFrame:
    """Keep trips with a defined great-circle distance and a positive duration.

    The distance is NULL exactly when one of its four coordinates is, so the
    test is made on the coordinates: a test on the computed distance would be
    pushed beneath the projection that computes it and evaluated twice.
    """
    cond = F.col(duration) > 0
    for c in coordinates:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
