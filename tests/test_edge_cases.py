"""Small hand-made trip tables with answers worked out by hand.

All rows below are made up for the tests: they mix clean records with
zero and NULL coordinates, malformed times, truncated lines, refunds and
unknown zone ids.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taxilens.plans import calendar, coordinates, zones
from taxilens.schemas import GEO_TRIP_COLUMNS, GEO_TRIP_HEADER

# Seven leading text fields of made-up 2015 trips; the first is the header.
DIRTY_LINES = [
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,pickup_longitude,pickup_latitude",
    "1,2015-01-15 08:00:00,,1,1.0,-74.0,40.0",
    "1,2015-01-15 08:59:59,,1,1.0,-73.0,41.0",
    "2,2015-01-15 08:10:00,,1,1.0,0,0",
    "2,2015-01-15 08:20:00,,1,1.0,0.0,0.0",
    "2,not-a-time,,1,1.0,-72.0,42.0",
    "1,2015-01-15 09:00:00,,1,1.0,,40.5",
    "1,2015-1-5 9:4:5,,1,1.0,-73.5,40.5",
    "1,2015-01-15T10:00:00,,1,1.0,-71.0,43.0",
    "1,2015-01-15 11:00:00",
]


def _text_table(spark):
    """The dirty lines as a text table with the 19 trip columns."""
    rows = []
    for line in DIRTY_LINES[1:]:
        fields = [f if f != "" else None for f in line.split(",")]
        fields += [None] * (7 - len(fields))
        rows.append(tuple(fields[:7]) + (None,) * 12)
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in GEO_TRIP_COLUMNS))


def _lines_table(spark):
    header_line = GEO_TRIP_HEADER
    lines = [header_line] + DIRTY_LINES[1:] + [header_line, ""]
    return spark.createDataFrame([(v,) for v in lines], "value string")


def _rows(df):
    return sorted(
        (tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()),
        key=lambda r: tuple((v is None, v) for v in r),
    )


def test_centroid_over_typed_text(spark):
    typed = coordinates.type_trip_text(_text_table(spark))
    got = _rows(coordinates.hourly_pickup_centroid(typed))
    assert got == [(8, 40.5, -73.5), (9, 40.5, -73.5), (10, 43.0, -71.0), (None, 42.0, -72.0)]


def test_centroid_over_text_fields(spark):
    got = _rows(coordinates.hourly_pickup_centroid_text(_text_table(spark)))
    assert got == [(8, 27.0, -49.0), (9, 40.5, -73.5), (None, 42.5, -71.5)]


def test_centroid_over_lines(spark):
    got = _rows(coordinates.hourly_pickup_centroid_lines(_lines_table(spark)))
    assert got == [(8, 40.5, -73.5), (9, 40.5, -73.5)]


def test_header_lines_are_dropped_but_empty_lines_stay(spark):
    lines = _lines_table(spark)
    kept = [r[0] for r in coordinates.drop_header_lines(lines).collect()]
    assert GEO_TRIP_HEADER not in kept
    assert "" in kept
    assert len(kept) == len(DIRTY_LINES) - 1 + 1


LONGEST = [
    ("1", "2015-01-15 08:00:00", "2015-01-15 08:45:00", "40", "-74", "41", "-74"),
    ("1", "2015-01-15 08:00:00", "2015-01-15 08:30:30", "40", "-74", "41", "-74"),
    ("1", "2015-01-15 08:00:00", "2015-01-15 08:00:00", "40", "-74", "50", "-74"),
    ("2", "2015-01-15 09:00:00", "2015-01-15 09:10:00", "0", "0", "0", "90"),
    ("2", "2015-01-15 09:00:00", "2015-01-15 09:20:00", None, "-74", "41", "-74"),
    (None, "2015-01-15 09:00:00", "2015-01-15 09:01:00", "40", "-74", "40", "-74"),
    ("3", "2015-01-15 09:00:00", "2015-01-15 08:00:00", "40", "-74", "41", "-74"),
    ("4", "2015-03-08 01:50:00", "2015-03-08 03:10:00", "8", "0", "-8", "180"),
]
LONGEST_EXPECTED = [
    (1, 111.194927, 30.5),
    (2, 10007.543398, 10.0),
    (4, 20015.086796, 80.0),
    (None, 0.0, 1.0),
]


def _longest_text(spark):
    cols = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
            "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
    return spark.createDataFrame(LONGEST, ", ".join(f"{c} string" for c in cols))


def test_longest_trip_over_text(spark):
    assert _rows(coordinates.longest_trip_per_vendor(_longest_text(spark))) == LONGEST_EXPECTED


def test_longest_trip_over_typed_rows(spark):
    typed = _longest_text(spark).select(
        F.col("VendorID").cast("int").alias("VendorID"),
        F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.col("tpep_dropoff_datetime").cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        *(F.col(c).cast("double").alias(c) for c in
          ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]),
    )
    assert _rows(coordinates.longest_trip_per_vendor_typed(typed)) == LONGEST_EXPECTED


# A made-up zone lookup: a placeholder borough, a NULL one and a shared name.
ZONES = [
    (1, "North", "Alpha", "Airports"),
    (2, "North", "Beta", "Core Zone"),
    (3, "South", "Gamma", "Core Zone"),
    (4, "South", "Gamma", "Outer Zone"),
    (5, "Unknown", "N/A", "N/A"),
    (6, None, None, None),
]

T = dt.datetime
# Made-up 2024 trips: boundary night hours, a 2023 row, refunds, unknown ids.
TRIPS = [
    (1, T(2024, 1, 1, 23, 0, 0), 1, 2, 10.0, 2.0, 0.0, 1.0, 0.5, 2.5, 0.0, 16.0),
    (1, T(2024, 1, 2, 6, 59, 59), 1, 2, 20.0, 0.0, 5.0, 0.0, 0.5, None, None, 25.5),
    (2, T(2024, 1, 2, 7, 0, 0), 1, 1, -10.0, 0.0, 0.0, 0.0, -0.5, 0.0, 0.0, -10.5),
    (2, T(2024, 1, 2, 22, 59, 59), 3, 4, 8.0, 1.0, 0.0, 0.0, 0.5, None, None, 9.5),
    (2, T(2023, 12, 31, 23, 30, 0), 2, 3, 30.0, 5.0, 0.0, 0.0, 0.5, 2.5, 1.75, 39.75),
    (None, T(2024, 6, 1, 0, 0, 0), 6, 1, 5.0, 0.0, 0.0, 0.0, 0.5, 0.0, 0.0, 5.5),
    (2, T(2024, 6, 1, 3, 0, 0), 99, 1, 7.0, 0.0, 0.0, 0.0, 0.5, 0.0, 0.0, 7.5),
    (1, T(2024, 6, 1, 12, 0, 0), 5, 5, 4.0, 0.0, 0.0, 0.0, 0.5, 0.0, 0.0, 6.0),
    (1, T(2024, 6, 1, 13, 0, 0), 3, 99, 6.0, 0.0, 0.0, 0.0, 0.5, None, None, 6.5),
]


@pytest.fixture(scope="module")
def zone_tables(spark):
    lookup = spark.createDataFrame(ZONES, "LocationID bigint, Borough string, Zone string, service_zone string")
    trips = spark.createDataFrame(
        TRIPS,
        "VendorID int, tpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int,"
        " fare_amount double, tip_amount double, tolls_amount double, extra double, mta_tax double,"
        " congestion_surcharge double, Airport_fee double, total_amount double",
    )
    return trips, lookup


def test_intra_borough_trips(spark, zone_tables):
    trips, lookup = zone_tables
    result = zones.intra_borough_trips(trips, lookup)
    assert [tuple(r) for r in result.collect()] == [("North", 3), ("South", 1), ("Unknown", 1)]
    assert [tuple(r) for r in zones.intra_borough_trips_sql(spark, trips, lookup).collect()] == [
        ("North", 3), ("South", 1), ("Unknown", 1),
    ]


def test_night_trips_per_vendor(zone_tables):
    trips, _ = zone_tables
    assert _rows(calendar.night_trips_per_vendor(trips)) == [(1, 2), (2, 1), (None, 1)]


def test_top_zone_pairs(zone_tables):
    trips, lookup = zone_tables
    got = [tuple(r) for r in zones.top_zone_pairs(trips, lookup).collect()]
    assert got == [("Alpha", "Beta", 2), ("Beta", "Gamma", 1)]


def test_revenue_by_pickup_borough(zone_tables):
    trips, lookup = zone_tables
    got = [tuple(r) for r in zones.revenue_by_pickup_borough(trips, lookup).collect()]
    assert got == [
        ("North", 50.0, 7.0, 5.0, 1.0, 1.0, 5.0, 1.75, 70.75),
        ("South", 14.0, 1.0, 0.0, 0.0, 1.0, None, None, 16.0),
        ("Unknown", 4.0, 0.0, 0.0, 0.0, 0.5, 0.0, 0.0, 6.0),
        (None, 5.0, 0.0, 0.0, 0.0, 0.5, 0.0, 0.0, 5.5),
    ]


def test_shared_zone_names(zone_tables):
    _, lookup = zone_tables
    got = [tuple(r) for r in zones.shared_zone_names(lookup).collect()]
    assert got == [("Gamma", 2, [3, 4], 1)]


def test_airport_pickups_by_vendor(zone_tables):
    trips, lookup = zone_tables
    assert _rows(zones.airport_pickups_by_vendor(trips, lookup)) == [(1, 2, 41.5), (2, 1, -10.5)]


def test_text_key_lookup_matches_padded_ids(spark, zone_tables):
    trips, lookup = zone_tables
    # A made-up text lookup: padded ids and one id that is not a number.
    text_lookup = spark.createDataFrame(
        [("01", "North", "Alpha"), (" 2", "North", "Beta"), ("n/a", "South", "Gamma"), ("5", "Unknown", "N/A")],
        "LocationID string, Borough string, Zone string",
    )
    got = _rows(zones.trips_with_pickup_zone_text_key(trips, text_lookup).select("PULocationID", "PickupZone"))
    assert got == [(1, "Alpha"), (1, "Alpha"), (1, "Alpha"), (2, "Beta"), (5, "N/A")]


def test_text_validation_reasons(spark):
    base = ["1", "2015-01-15 08:00:00", "2015-01-15 08:10:00", "1", "1.0", "-74.0", "40.0",
            "1", "N", "-73.9", "40.7", "1", "10.0", "0.5", "0.5", "2.0", "0", "0.3", "13.3"]

    def row(**changes):
        values = dict(zip(GEO_TRIP_COLUMNS, base))
        values.update(changes)
        return tuple(values[c] for c in GEO_TRIP_COLUMNS)

    # Made-up text rows, each breaking one rule (or none).
    rows = [
        row(),
        row(VendorID=None),
        row(tpep_dropoff_datetime="2015-01-15T08:10:00"),
        row(fare_amount="1e999"),
        row(tip_amount="nan"),
        row(payment_type="1.0"),
        row(passenger_count=" 2 ", trip_distance=" 3.5"),
        row(VendorID=None, fare_amount="x"),
    ]
    text = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in GEO_TRIP_COLUMNS))
    reasons = [r["reason"] for r in coordinates.classify_trip_text(text).collect()]
    assert reasons == [
        "valid", "missing_field", "bad_time", "bad_number", "bad_number", "bad_number", "valid", "missing_field",
    ]
