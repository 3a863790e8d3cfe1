"""Jobs that write: reruns, restarts after a stop, and what they leave behind."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from taxilens.jobs import outputs, streams
from taxilens.plans import calendar, coordinates, zones
from taxilens.schemas import GEO_TRIP_HEADER, ZONE_TRIP_COLUMNS
from taxilens.sources.convert import convert_lines_to_parquet, csv_to_parquet
from taxilens.sources.tables import read_table
from tests.oracle import assert_same


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def _same_multiset(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_tables(spark, small_dir):
    """A copy of the sf0.01 trip tables split into two arrivals of files each."""
    root = _fresh("taxilens-arrivals-")
    first, later = os.path.join(root, "first"), os.path.join(root, "later")
    trips = read_table(spark, small_dir, "zone_trips")
    lines = read_table(spark, small_dir, "geo_trip_lines")
    trips.repartition(3).write.parquet(first)
    trips.repartition(2).write.parquet(later)
    lines.repartition(2).write.parquet(os.path.join(root, "lines_first"))
    lines.repartition(2).write.parquet(os.path.join(root, "lines_later"))
    return root, trips, lines


def _arrive(src: str, dst: str) -> None:
    """Copy the data files of ``src`` into the table folder ``dst`` (a new arrival)."""
    os.makedirs(dst, exist_ok=True)
    for name in sorted(os.listdir(src)):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src, name), os.path.join(dst, f"{os.path.basename(src)}-{name}"))


def _stream_dir(spark, small_dir, root, with_lines=False):
    data = _fresh("taxilens-stream-input-")
    read_table(spark, small_dir, "zones").write.parquet(os.path.join(data, "zones.parquet"))
    _arrive(os.path.join(root, "first"), os.path.join(data, "zone_trips.parquet"))
    if with_lines:
        _arrive(os.path.join(root, "lines_first"), os.path.join(data, "geo_trip_lines.parquet"))
    return data


def test_stream_jobs_resume_after_a_stop(spark, small_dir, split_tables):
    root, trips, lines = split_tables
    data = _stream_dir(spark, small_dir, root, with_lines=True)
    outs = {name: _fresh(f"taxilens-{name}-") for name in ("ingest", "night", "revenue", "hourly", "lines", "route")}

    def run_all():
        return {
            "ingest": streams.stream_ingest_zone_trips(spark, data, outs["ingest"], 1),
            "night": streams.stream_night_trips_per_vendor(spark, data, outs["night"], 1),
            "revenue": streams.stream_revenue_by_pickup_borough(spark, data, outs["revenue"], 1),
            "hourly": streams.stream_hourly_trip_counts(spark, data, outs["hourly"], 1),
            "lines": streams.stream_hourly_pickup_centroid_lines(spark, data, outs["lines"], 1),
            "route": streams.stream_quarantine_zone_trips(spark, data, outs["route"], 1),
        }

    first = run_all()
    assert first["ingest"].count() == spark.read.parquet(os.path.join(root, "first")).count()
    # More files arrive; the rerun resumes from the kept progress.
    _arrive(os.path.join(root, "later"), os.path.join(data, "zone_trips.parquet"))
    _arrive(os.path.join(root, "lines_later"), os.path.join(data, "geo_trip_lines.parquet"))
    final = run_all()
    # Rerunning with nothing new changes nothing.
    again = run_all()

    everything = spark.read.parquet(os.path.join(data, "zone_trips.parquet"))
    all_lines = spark.read.parquet(os.path.join(data, "geo_trip_lines.parquet"))
    lookup = read_table(spark, data, "zones")
    for result in (final, again):
        assert _same_multiset(result["ingest"], everything.select(*ZONE_TRIP_COLUMNS))
        assert _same_multiset(result["night"], calendar.night_trips_per_vendor(everything))
        assert _same_multiset(result["revenue"], zones.revenue_by_pickup_borough(everything, lookup))
        hourly = everything.groupBy(F.window("tpep_pickup_datetime", "1 hour").start.alias("w")).count()
        assert result["hourly"].count() == hourly.count()
        assert result["hourly"].agg(F.sum("trips")).first()[0] == everything.count()
        expected_lines = coordinates.hourly_pickup_centroid_lines(all_lines).select(
            "hour", F.round("avg_latitude", 9), F.round("avg_longitude", 9)
        )
        got_lines = result["lines"].select("hour", F.round("avg_latitude", 9), F.round("avg_longitude", 9))
        assert _same_multiset(got_lines, expected_lines)
        routed = {r["outcome"]: r["rows"] for r in result["route"].collect()}
        assert set(routed) == {"valid", "quarantined"}
        assert sum(routed.values()) == everything.count()


def test_partitioned_write_is_rerunnable(spark, small_dir):
    out = _fresh("taxilens-months-")
    first = {tuple(r[:2]): r[2] for r in outputs.partition_trips_by_month(spark, small_dir, out).collect()}
    second = {tuple(r[:2]): r[2] for r in outputs.partition_trips_by_month(spark, small_dir, out).collect()}
    assert first == second
    table = spark.read.parquet(out).select(*ZONE_TRIP_COLUMNS)
    assert _same_multiset(table, read_table(spark, small_dir, "zone_trips").select(*ZONE_TRIP_COLUMNS))
    assert os.path.isdir(os.path.join(out, "pickup_year=2024", "pickup_month=1"))


def test_report_suite_rerun_rewrites_nothing(spark, small_dir):
    out = _fresh("taxilens-suite-")
    first = {r["report"]: r["rows"] for r in outputs.trip_report_suite(spark, small_dir, out).collect()}
    assert sorted(first) == sorted(outputs.SUITE)
    stamps = {
        name: sorted((f, os.path.getmtime(os.path.join(out, name, f))) for f in os.listdir(os.path.join(out, name)))
        for name in outputs.SUITE
    }
    second = {r["report"]: r["rows"] for r in outputs.trip_report_suite(spark, small_dir, out).collect()}
    assert first == second
    for name in outputs.SUITE:
        now = sorted((f, os.path.getmtime(os.path.join(out, name, f))) for f in os.listdir(os.path.join(out, name)))
        assert now == stamps[name]
    assert_same(outputs.trip_report_suite(spark, small_dir, out), outputs.TRIP_REPORT_SUITE_SQL, small_dir)


def test_quarantine_split_keeps_every_row_once(spark, small_dir):
    out = _fresh("taxilens-quarantine-")
    clean = outputs.quarantine_invalid_zone_trips(spark, small_dir, out)
    bad = outputs.quarantined_rows(spark, out)
    assert bad.where(F.size("reasons") == 0).count() == 0
    both = clean.unionByName(bad.select(*ZONE_TRIP_COLUMNS))
    assert _same_multiset(both, read_table(spark, small_dir, "zone_trips").select(*ZONE_TRIP_COLUMNS))


def test_text_validation_writes_each_row_once(spark, small_dir):
    out = _fresh("taxilens-validate-")
    counts = {r["reason"]: r["rows"] for r in outputs.validate_trip_text(spark, small_dir, out).collect()}
    total = read_table(spark, small_dir, "geo_trip_text").count()
    assert sum(counts.values()) == total
    bad = spark.read.parquet(out).where("outcome = 'quarantined'")
    typed_bad = bad.select("original.*").subtract(read_table(spark, small_dir, "geo_trip_text"))
    assert typed_bad.count() == 0 and bad.count() == total - counts["valid"]
    valid = spark.read.parquet(os.path.join(out, "outcome=valid"))
    assert dict(valid.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"
    assert dict(valid.dtypes)["VendorID"] == "int"
    assert valid.count() == counts["valid"]


def test_line_conversion_types_and_row_count(spark, small_dir):
    out = _fresh("taxilens-convert-")
    profile = {r["column_name"]: r for r in outputs.convert_trip_csv_to_parquet(spark, small_dir, out).collect()}
    assert list(profile) == GEO_TRIP_HEADER.split(",")
    lines = read_table(spark, small_dir, "geo_trip_lines")
    data_lines = lines.where((F.col("value") != GEO_TRIP_HEADER) & (F.col("value") != "")).count()
    written = spark.read.parquet(out)
    assert written.count() == data_lines
    types = dict(written.dtypes)
    assert {profile[c]["data_type"] for c in profile} <= {"int", "bigint", "double", "timestamp_ntz", "string"}
    assert all(types[c] == profile[c]["data_type"] for c in profile)
    for c in profile:
        assert profile[c]["non_null"] == written.where(F.col(c).isNotNull()).count()
    # Rerunning replaces the earlier copy rather than adding to it.
    outputs.convert_trip_csv_to_parquet(spark, small_dir, out)
    assert spark.read.parquet(out).count() == data_lines


def test_csv_files_convert_with_wall_clock_times(spark):
    folder = _fresh("taxilens-csv-")
    source = os.path.join(folder, "trips.csv")
    with open(source, "w") as fh:
        # Made-up trip rows, the second one with a refund.
        fh.write("VendorID,tpep_pickup_datetime,fare_amount\n")
        fh.write("1,2015-03-08 02:30:00,12.5\n")
        fh.write("2,2015-03-08 03:10:00,-4.0\n")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        written = csv_to_parquet(spark, {"trips": source}, os.path.join(folder, "out"))
        df = spark.read.parquet(written["trips"])
        assert dict(df.dtypes) == {
            "VendorID": "int", "tpep_pickup_datetime": "timestamp_ntz", "fare_amount": "double"
        }
        assert df.orderBy("VendorID").first()["tpep_pickup_datetime"].hour == 2
        csv_to_parquet(spark, {"trips": source}, os.path.join(folder, "out"))
        assert spark.read.parquet(written["trips"]).count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_line_conversion_of_a_small_made_up_file(spark):
    folder = _fresh("taxilens-lines-")
    # A made-up CSV file as raw lines: repeated and empty header names, a
    # quoted comma, a short line, a long line, an empty line and a repeated header.
    lines = [
        "id,when,amount,,id,note",
        '1,2015-01-02 03:04:05,1.5,x,7,"a,b"',
        "2,2015-01-02T03:04:06.5, 2 ,,8",
        "",
        "id,when,amount,,id,note",
        "3,2015-01-02 03:04:07,NaN,z,9,c,extra,fields",
        "4",
    ]
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.parquet(
        os.path.join(folder, "lines")
    )
    table = spark.read.parquet(os.path.join(folder, "lines"))
    profile = convert_lines_to_parquet(table, lines[0], os.path.join(folder, "out")).collect()
    assert [(r["column_name"], r["data_type"], r["non_null"]) for r in profile] == [
        ("id0", "int", 4),
        ("when", "timestamp_ntz", 3),
        ("amount", "double", 3),
        ("_c3", "string", 2),
        ("id4", "int", 3),
        ("note", "string", 2),
    ]
    written = spark.read.parquet(os.path.join(folder, "out")).orderBy("id0").collect()
    assert written[0]["note"] == "a,b"
    assert written[1]["when"].microsecond == 500000 and written[1]["amount"] == 2.0
    assert math.isnan(written[2]["amount"])
    assert written[3]["when"] is None


def test_streams_over_an_empty_input_return_empty_results(spark, small_dir):
    data = _fresh("taxilens-empty-input-")
    trips = read_table(spark, small_dir, "zone_trips")
    trips.where(F.lit(False)).write.parquet(os.path.join(data, "zone_trips.parquet"))
    read_table(spark, small_dir, "zones").write.parquet(os.path.join(data, "zones.parquet"))
    assert streams.stream_ingest_zone_trips(spark, data, _fresh("taxilens-e1-")).count() == 0
    assert streams.stream_night_trips_per_vendor(spark, data, _fresh("taxilens-e2-")).count() == 0
    routed = {r["outcome"]: r["rows"] for r in streams.stream_quarantine_zone_trips(spark, data, _fresh("taxilens-e3-")).collect()}
    assert routed == {"valid": 0, "quarantined": 0}


def test_raw_csv_file_through_the_string_and_line_readers(spark):
    from taxilens.sources.tables import read_csv_strings, read_lines

    folder = _fresh("taxilens-raw-csv-")
    path = os.path.join(folder, "trips.csv")
    # A made-up 2015 trip file: a zero written as "0" and as "0.0", a bad time.
    rows = [
        ["1", "2015-01-15 08:00:00", "2015-01-15 08:10:00", "1", "1.0", "-74.0", "40.0"],
        ["2", "2015-01-15 08:30:00", "2015-01-15 08:40:00", "1", "1.0", "0", "0"],
        ["2", "2015-01-15 08:45:00", "2015-01-15 08:50:00", "1", "1.0", "0.0", "0.0"],
        ["1", "yesterday", "2015-01-15 09:10:00", "1", "1.0", "-73.0", "41.0"],
    ]
    with open(path, "w") as fh:
        fh.write(",".join(GEO_TRIP_HEADER.split(",")[:7]) + "\n")
        for r in rows:
            fh.write(",".join(r + [""] * 12) + "\n")
    text = read_csv_strings(spark, path)
    assert dict(text.dtypes)["pickup_latitude"] == "string"
    got = {r["hour"]: (r["avg_latitude"], r["avg_longitude"]) for r in coordinates.hourly_pickup_centroid_text(text).collect()}
    assert got == {None: (41.0, -73.0), 8: (20.0, -37.0)}
    header = ",".join(GEO_TRIP_HEADER.split(",")[:7]) + "," * 12
    lines = read_lines(spark, path)
    got_lines = {r["hour"]: (r["avg_latitude"], r["avg_longitude"]) for r in coordinates.hourly_pickup_centroid_lines(lines, header).collect()}
    assert got_lines == {8: (40.0, -74.0)}


def test_zone_lookup_read_from_csv_gives_the_same_reports(spark, small_dir):
    from taxilens.sources.tables import read_csv_strings

    folder = _fresh("taxilens-zones-csv-")
    lookup = read_table(spark, small_dir, "zones")
    lookup.coalesce(1).write.option("header", "true").csv(os.path.join(folder, "zones"))
    text_lookup = read_csv_strings(spark, os.path.join(folder, "zones"))
    assert dict(text_lookup.dtypes)["LocationID"] == "string"
    trips = read_table(spark, small_dir, "zone_trips")
    assert _same_multiset(
        zones.revenue_by_pickup_borough(trips, text_lookup), zones.revenue_by_pickup_borough(trips, lookup)
    )
    assert _same_multiset(zones.top_zone_pairs(trips, text_lookup), zones.top_zone_pairs(trips, lookup))


def test_partitioned_write_makes_few_files_per_month(spark, small_dir):
    out = _fresh("taxilens-months-bounded-")
    counts = {tuple(r[:2]): r[2] for r in outputs.partition_trips_by_month(spark, small_dir, out).collect()}
    table = spark.read.parquet(out).select(*ZONE_TRIP_COLUMNS)
    assert _same_multiset(table, read_table(spark, small_dir, "zone_trips").select(*ZONE_TRIP_COLUMNS))
    assert sum(counts.values()) == table.count()
    month = os.path.join(out, "pickup_year=2024", "pickup_month=1")
    assert len([f for f in os.listdir(month) if f.endswith(".parquet")]) <= 2
