"""Data-quality questions over the 2024 zone-located trips.

Exact repeats are found by grouping on all 19 columns (NULL matches NULL,
NaN matches NaN).  The grouping is partially aggregated in each task, so
heavily repeated rows collapse before the shuffle; every other rule is a
per-row test evaluated in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.time import in_year
from taxilens.operators.lookups import known_key_flag
from taxilens.schemas import TOTAL_PARTS, ZONE_TRIP_COLUMNS

PU, DO, ZONE_ID = "PULocationID", "DOLocationID", "LocationID"
PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
#: Columns in which nearly every trip differs from the next.
VARIED = (PICKUP, DROPOFF, PU, DO, "trip_distance", "fare_amount", "tip_amount", "total_amount")


def row_copies(trips: DataFrame, columns=ZONE_TRIP_COLUMNS) -> DataFrame:
    """Each distinct row once, with ``copies``: how often it occurs."""
    return trips.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_zone_trips(trips: DataFrame) -> DataFrame:
    """Each distinct row exactly once, all columns unchanged."""
    # Columns that seldom change stand together in the shuffled rows, which then compress better.
    steady = (c for c in ZONE_TRIP_COLUMNS if c not in VARIED)
    return row_copies(trips, [*VARIED, *steady]).select(*ZONE_TRIP_COLUMNS)


def duplicate_trip_summary(trips: DataFrame) -> DataFrame:
    """Total rows, distinct rows, repeated groups and surplus copies."""
    copies = row_copies(trips)
    summary = copies.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_groups"),
    )
    return summary.select(
        F.col("total_rows").cast("bigint").alias("total_rows"),
        "distinct_rows",
        "repeated_groups",
        (F.col("total_rows") - F.col("distinct_rows")).cast("bigint").alias("surplus_copies"),
    )


def _seconds(trips_start: str = PICKUP, trips_end: str = DROPOFF) -> Column:
    return F.unix_timestamp(trips_end) - F.unix_timestamp(trips_start)


def quality_rules(year: int = 2024) -> dict[str, Column]:
    """Per-row data-quality rules over zone trips already flagged for known zones.

    Each rule is true for a row that breaks it.
    """
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in TOTAL_PARTS), F.lit(0.0))
    return {
        f"pickup_outside_{year}": ~in_year(F.col(PICKUP), year),
        "nonpositive_duration": ~(F.col(DROPOFF) > F.col(PICKUP)),
        "duration_over_24h": _seconds() > 24 * 3600,
        "zero_distance": F.col("trip_distance") == 0,
        "negative_total": F.col("total_amount") < 0,
        "unknown_pickup_zone": ~F.col("pu_known"),
        "unknown_dropoff_zone": ~F.col("do_known"),
        "total_mismatch": F.abs(F.col("total_amount") - parts) > 0.005,
        "missing_passenger_count": F.col("passenger_count").isNull(),
    }


def flag_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pu_known`` and ``do_known``: whether each end's id is in the lookup."""
    flagged = known_key_flag(trips, zones, PU, ZONE_ID, "pu_known")
    return known_key_flag(flagged, zones, DO, ZONE_ID, "do_known")


def zone_trip_quality_report(trips: DataFrame, zones: DataFrame, year: int = 2024) -> DataFrame:
    """Rows breaking each data-quality rule; all rules present, zero if unbroken.

    One pass: rows are grouped by all columns (which also yields the
    repeat count), zones are flagged on the grouped rows, and every rule is
    summed weighted by the copies of its row.
    """
    copies = flag_known_zones(row_copies(trips), zones)
    rules = quality_rules(year)
    sums = [
        F.coalesce(F.sum(F.when(rule, F.col("copies")).otherwise(0)), F.lit(0)).cast("bigint").alias(name)
        for name, rule in rules.items()
    ]
    sums.append(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("repeated_row")
    )
    wide = copies.agg(*sums)
    names = [*rules, "repeated_row"]
    return wide.unpivot([], names, "rule", "rows")


# Rules, besides the pickup year, that make a trip unusable.
VALIDITY_RULES = ("nonpositive_duration", "unknown_pickup_zone", "unknown_dropoff_zone")


def classify_zone_trips(trips: DataFrame, zones: DataFrame, year: int = 2024) -> DataFrame:
    """Trips with ``reasons``, the validity rules each breaks (empty when valid).

    A trip is valid when its pickup lies in ``year``, its drop-off is after
    its pickup and both zone ids are in the lookup.  Money, NULLs and
    refunds do not affect validity.
    """
    rules = quality_rules(year)
    flagged = flag_known_zones(trips.select(*ZONE_TRIP_COLUMNS), zones)
    names = [f"pickup_outside_{year}", *VALIDITY_RULES]
    reasons = F.array_compact(F.array(*(F.when(rules[n], F.lit(n)) for n in names)))
    return flagged.select(*ZONE_TRIP_COLUMNS, reasons.alias("reasons"))


def valid_zone_trips(trips: DataFrame, zones: DataFrame, year: int = 2024) -> DataFrame:
    """Valid trips only, all 19 columns unchanged."""
    classified = classify_zone_trips(trips, zones, year)
    return classified.where(F.size("reasons") == 0).select(*ZONE_TRIP_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the questions above return.

_ALL = ", ".join(ZONE_TRIP_COLUMNS)

DUPLICATE_TRIP_SUMMARY_SQL = f"""
WITH g AS (SELECT {_ALL}, count(*) AS copies FROM zone_trips GROUP BY ALL)
SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE copies > 1) AS repeated_groups,
       CAST(coalesce(sum(copies), 0) - count(*) AS BIGINT) AS surplus_copies
FROM g
"""

DEDUPE_ZONE_TRIPS_SQL = f"SELECT DISTINCT {_ALL} FROM zone_trips"

_PARTS = " + ".join(f"coalesce({c}, 0)" for c in TOTAL_PARTS)

ZONE_TRIP_QUALITY_REPORT_SQL = f"""
WITH g AS (SELECT {_ALL}, count(*) AS copies FROM zone_trips GROUP BY ALL),
f AS (
  SELECT g.*, PULocationID IN (SELECT LocationID FROM zones) AS pu_known,
         DOLocationID IN (SELECT LocationID FROM zones) AS do_known
  FROM g),
w AS (
  SELECT
    sum(CASE WHEN year(tpep_pickup_datetime) <> 2024 THEN copies ELSE 0 END) AS pickup_outside_2024,
    sum(CASE WHEN NOT (tpep_dropoff_datetime > tpep_pickup_datetime) THEN copies ELSE 0 END) AS nonpositive_duration,
    sum(CASE WHEN date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) > 86400 THEN copies ELSE 0 END) AS duration_over_24h,
    sum(CASE WHEN trip_distance = 0 THEN copies ELSE 0 END) AS zero_distance,
    sum(CASE WHEN total_amount < 0 THEN copies ELSE 0 END) AS negative_total,
    sum(CASE WHEN NOT pu_known THEN copies ELSE 0 END) AS unknown_pickup_zone,
    sum(CASE WHEN NOT do_known THEN copies ELSE 0 END) AS unknown_dropoff_zone,
    sum(CASE WHEN abs(total_amount - ({_PARTS})) > 0.005 THEN copies ELSE 0 END) AS total_mismatch,
    sum(CASE WHEN passenger_count IS NULL THEN copies ELSE 0 END) AS missing_passenger_count,
    sum(copies - 1) AS repeated_row
  FROM f)
SELECT rule, CAST(coalesce(rows, 0) AS BIGINT) AS rows
FROM (UNPIVOT w ON COLUMNS(*) INTO NAME rule VALUE rows)
"""

VALID_ZONE_TRIPS_SQL = f"""
SELECT {_ALL} FROM zone_trips
WHERE year(tpep_pickup_datetime) = 2024 AND tpep_dropoff_datetime > tpep_pickup_datetime
  AND PULocationID IN (SELECT LocationID FROM zones)
  AND DOLocationID IN (SELECT LocationID FROM zones)
"""

ZONE_TRIPS_SQL = f"SELECT {_ALL} FROM zone_trips"

ROUTED_ROWS_SQL = """
WITH r AS (
  SELECT CASE WHEN year(tpep_pickup_datetime) = 2024
                AND tpep_dropoff_datetime > tpep_pickup_datetime
                AND PULocationID IN (SELECT LocationID FROM zones)
                AND DOLocationID IN (SELECT LocationID FROM zones)
              THEN 'valid' ELSE 'quarantined' END AS outcome
  FROM zone_trips)
SELECT o.outcome, CAST(count(r.outcome) AS BIGINT) AS rows
FROM (VALUES ('valid'), ('quarantined')) o(outcome) LEFT JOIN r USING (outcome)
GROUP BY 1
"""
