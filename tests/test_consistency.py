"""Agreement between equivalent questions, time-zone independence, empty input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from taxilens.functions.geo import on_earth
from taxilens.jobs import batch
from taxilens.plans import calendar, coordinates, quality, zones
from taxilens.schemas import GEO_TRIP_COLUMNS
from taxilens.sources.tables import read_table
from tests.oracle import rows_close, spark_rows


def _same(a, b) -> bool:
    """Two result lists agree as multisets, floats within 1e-9 relative."""
    left, right = spark_rows(a), spark_rows(b)
    return len(left) == len(right) and all(rows_close(x, y) for x, y in zip(left, right))


def test_centroid_variants_agree_on_clean_data(spark, small_dir):
    geo = read_table(spark, small_dir, "geo_trips")
    clean = geo.where(on_earth(F.col("pickup_latitude"), F.col("pickup_longitude")))
    text = clean.select(*(F.col(c).cast("string").alias(c) for c in GEO_TRIP_COLUMNS))
    lines = text.select(F.concat_ws(",", *(F.coalesce(F.col(c), F.lit("")) for c in GEO_TRIP_COLUMNS)).alias("value"))
    typed = coordinates.hourly_pickup_centroid(clean)
    assert _same(typed, coordinates.hourly_pickup_centroid_text(text))
    assert _same(typed, coordinates.hourly_pickup_centroid_lines(lines))


TIME_QUESTIONS = [
    "daily_trip_counts",
    "trips_by_weekday_hour",
    "night_trips_per_vendor_by_month",
    "trip_duration_percentiles_by_hour",
    "out_of_period_trips_by_month",
    "hourly_pickup_centroid_by_day",
    "longest_trip_per_vendor",
]


@pytest.mark.parametrize("name", TIME_QUESTIONS)
def test_answers_do_not_depend_on_the_session_time_zone(spark, small_dir, name):
    job = getattr(batch, name)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = spark_rows(job(spark, small_dir))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        in_new_york = spark_rows(job(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert len(in_utc) == len(in_new_york)
    assert all(rows_close(x, y) for x, y in zip(in_utc, in_new_york))


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir):
    """The sf0.01 tables with every trip table emptied (the zone lookup kept)."""
    folder = tempfile.mkdtemp(prefix="taxilens-empty-", dir="/tmp")
    for name in ("zone_trips", "geo_trips", "geo_trip_text", "geo_trip_lines"):
        table = read_table(spark, small_dir, name)
        table.where(F.lit(False)).write.parquet(os.path.join(folder, f"{name}.parquet"))
    read_table(spark, small_dir, "zones").write.parquet(os.path.join(folder, "zones.parquet"))
    return folder


def test_empty_trip_tables(spark, empty_dir):
    trips = read_table(spark, empty_dir, "zone_trips")
    lookup = read_table(spark, empty_dir, "zones")
    daily = calendar.daily_trip_counts(trips)
    assert daily.count() == 366 and daily.where((F.col("trips") != 0) | (F.col("revenue") != 0)).count() == 0
    assert calendar.trips_by_weekday_hour(trips).agg(F.count(F.lit(1)), F.sum("trips")).first() == (168, 0)
    report = {r["rule"]: r["rows"] for r in quality.zone_trip_quality_report(trips, lookup).collect()}
    assert len(report) == 10 and set(report.values()) == {0}
    assert tuple(quality.duplicate_trip_summary(trips).first()) == (0, 0, 0, 0)
    per_zone = zones.trips_per_pickup_zone(trips, lookup)
    assert per_zone.count() == 265 and per_zone.where(F.col("share") != 0).count() == 0
    assert zones.revenue_by_pickup_borough(trips, lookup).count() == 0
    assert calendar.rolling_weekly_trips_by_borough(trips, lookup).count() == 0
    geo = read_table(spark, empty_dir, "geo_trips")
    assert coordinates.hourly_pickup_centroid(geo).count() == 0
    assert coordinates.longest_trip_per_vendor_typed(geo).count() == 0
    assert coordinates.hourly_pickup_centroid_lines(read_table(spark, empty_dir, "geo_trip_lines")).count() == 0
