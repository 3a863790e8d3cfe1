"""Column expressions on hand-made values, including malformed ones."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from taxilens.functions.geo import haversine_km, on_earth
from taxilens.functions.money import sum_cents
from taxilens.functions.text import decimal_from_text, int_from_text, lenient_time, strict_time
from taxilens.functions.time import duration_minutes, hour_band, hour_start, in_year


def _values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_time_accepts_only_the_full_format(spark):
    texts = [
        "2015-01-15 08:00:00",
        "2015-1-5 9:4:5",
        "2015-01-15T10:00:00",
        "2015-01-15 10:00:00.000",
        " 2015-01-15 08:00:00",
        "2015-02-30 10:00:00",
        "2015-01-15 24:00:00",
        "2015-01-15 10:00:60",
        "17/09/2015 06:21",
        "not-a-time",
        None,
    ]
    got = _values(spark, texts, strict_time)
    assert got[0] == dt.datetime(2015, 1, 15, 8, 0, 0)
    assert got[1] == dt.datetime(2015, 1, 5, 9, 4, 5)
    assert got[2:] == [None] * 9


def test_lenient_time_keeps_fractions_and_rejects_impossible_dates(spark):
    texts = [
        "2015-01-15T10:00:00",
        "2015-01-15 10:00:00.250",
        "2015-3-7 4:5:6",
        "2015-01-15",
        "2015-02-30 10:00:00",
        "2015",
        "N/A",
        None,
    ]
    got = _values(spark, texts, lenient_time)
    assert got[:4] == [
        dt.datetime(2015, 1, 15, 10),
        dt.datetime(2015, 1, 15, 10, 0, 0, 250000),
        dt.datetime(2015, 3, 7, 4, 5, 6),
        dt.datetime(2015, 1, 15),
    ]
    assert got[4:] == [None] * 4


def test_decimal_from_text(spark):
    texts = [" -73.5", "0", "0.0", "nan", "NaN", "inf", "-Infinity", "1e3", "1d", "0x1p3", "", " ", "abc", None]
    got = _values(spark, texts, decimal_from_text)
    assert got[0] == -73.5 and got[1] == 0.0 and got[2] == 0.0
    assert math.isnan(got[3]) and math.isnan(got[4])
    assert got[5] == math.inf and got[6] == -math.inf and got[7] == 1000.0
    assert got[8:] == [None] * 6


def test_int_from_text(spark):
    got = _values(spark, ["1", " 2 ", "+3", "-4", "1.0", "99999999999", "x", None], int_from_text)
    assert got == [1, 2, 3, -4, None, None, None, None]


def test_haversine_known_distances_and_edge_values(spark):
    rows = [
        (40.0, -74.0, 41.0, -74.0),
        (0.0, 0.0, 0.0, 90.0),
        (8.0, 0.0, -8.0, 180.0),
        (None, -74.0, 41.0, -74.0),
        (float("nan"), -74.0, 41.0, -74.0),
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(*(F.col(c) for c in "abcd"))).collect()]
    assert round(got[0], 6) == 111.194927
    assert round(got[1], 6) == 10007.543398
    assert round(got[2], 6) == 20015.086796
    assert got[3] is None
    assert math.isnan(got[4])


def test_haversine_is_symmetric_and_bounded(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/geo_trips.parquet")
    pu = (F.col("pickup_latitude"), F.col("pickup_longitude"))
    do = (F.col("dropoff_latitude"), F.col("dropoff_longitude"))
    checked = trips.select(haversine_km(*pu, *do).alias("ab"), haversine_km(*do, *pu).alias("ba"))
    bad = checked.where(
        ~F.isnan("ab")
        & ((F.abs(F.col("ab") - F.col("ba")) > 1e-9) | (F.col("ab") < 0) | (F.col("ab") > 6371 * math.pi + 1e-9))
    )
    assert bad.count() == 0


def test_on_earth(spark):
    rows = [(40.7, -73.9), (0.0, -73.9), (91.0, 0.5), (40.7, 181.0), (float("nan"), 1.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    assert [r[0] for r in df.select(on_earth(F.col("lat"), F.col("lon"))).collect()] == [
        True, False, False, False, False, False,
    ]


def test_time_expressions_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "SELECT TIMESTAMP_NTZ'2015-03-08 01:50:00' AS a, TIMESTAMP_NTZ'2015-03-08 03:10:00' AS b,"
            " TIMESTAMP_NTZ'2015-03-08 02:30:10' AS c"
        )
        row = df.select(
            duration_minutes(F.col("a"), F.col("b")).alias("m"),
            hour_start(F.col("c")).alias("h"),
            F.hour("c").alias("hr"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["m"] == 80.0
    assert row["h"] == dt.datetime(2015, 3, 8, 2, 0)
    assert row["hr"] == 2


def test_year_and_hour_band_bounds(spark):
    df = spark.sql(
        "SELECT explode(array(TIMESTAMP_NTZ'2023-12-31 23:59:59', TIMESTAMP_NTZ'2024-01-01 00:00:00',"
        " TIMESTAMP_NTZ'2024-12-31 23:59:59', TIMESTAMP_NTZ'2025-01-01 00:00:00')) AS t"
    )
    assert [r[0] for r in df.select(in_year(F.col("t"), 2024)).collect()] == [False, True, True, False]
    hours = spark.range(24).select(F.col("id").cast("int").alias("h"))
    night = [r[0] for r in hours.where(hour_band(F.col("h"), 23, 6)).collect()]
    assert sorted(night) == [0, 1, 2, 3, 4, 5, 6, 23]
    day = [r[0] for r in hours.where(hour_band(F.col("h"), 9, 11)).collect()]
    assert sorted(day) == [9, 10, 11]


def test_sum_cents_is_exact_and_null_when_all_null(spark):
    df = spark.createDataFrame([(1, 0.1), (1, 0.2), (1, -0.3), (2, None)], "k int, x double")
    got = dict(df.groupBy("k").agg(sum_cents(F.col("x")).alias("s")).collect())
    assert got == {1: 0.0, 2: None}


def test_sum_scale_is_a_parameter(spark):
    df = spark.createDataFrame([(0.001,), (0.002,), (0.0004,)], "x double")
    assert df.agg(sum_cents(F.col("x"))).first()[0] == 0.0
    assert df.agg(sum_cents(F.col("x"), scale=3)).first()[0] == 0.003
