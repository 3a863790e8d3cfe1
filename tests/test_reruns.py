"""New, late and changed input, stops half way, and text at the edge of what parses."""

import glob
import os
import shutil
import time

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from taxilens.functions.text import int_from_text, lenient_time, strict_time
from taxilens.jobs import outputs, streams
from taxilens.operators.filters import filter_year
from taxilens.operators.graph import pagerank
from taxilens.plans import models
from taxilens.sources import read_csv_inferred, read_table
from taxilens.sources.convert import header_names, split_csv_lines

STREAMS = {
    "stream_ingest_zone_trips": "zone_trips",
    "stream_hourly_trip_counts": "zone_trips",
    "stream_revenue_by_pickup_borough": "zone_trips",
    "stream_night_trips_per_vendor": "zone_trips",
    "stream_quarantine_zone_trips": "zone_trips",
    "stream_hourly_pickup_centroid_lines": "geo_trip_lines",
}


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def tables(spark, tiny_dir, tmp_path):
    """A copy of the small tables in folders that files can be added to."""
    for name in ("zones", "zone_trips", "geo_trips", "geo_trip_lines"):
        os.makedirs(tmp_path / "data" / f"{name}.parquet")
        shutil.copy(os.path.join(tiny_dir, f"{name}.parquet"), tmp_path / "data" / f"{name}.parquet" / "a.parquet")
    return str(tmp_path / "data")


@pytest.mark.parametrize("job", STREAMS)
def test_streams_count_late_files_and_resume_after_a_stop(spark, tables, tmp_path, job):
    run = lambda out: getattr(streams, job)(spark, tables, str(tmp_path / out))
    run("kept")
    folder = os.path.join(tables, f"{STREAMS[job]}.parquet")
    shutil.copy(f"{folder}/a.parquet", f"{folder}/b.parquet")
    old = time.time() - 40 * 86400
    os.utime(f"{folder}/b.parquet", (old, old))
    # As after a stop: the last batch was planned but never committed.
    run("kept")
    commits = [c for c in glob.glob(str(tmp_path / "kept" / "**" / "commits" / "*"), recursive=True) if c[-1].isdigit()]
    assert commits
    last = max(commits, key=lambda c: int(os.path.basename(c)))
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    assert rows_of(run("kept")) == rows_of(run("fresh"))


def test_report_suite_follows_its_input(spark, tables, tiny_dir, tmp_path):
    out = str(tmp_path / "suite")
    outputs.trip_report_suite(spark, tables, out)
    written = lambda name: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{out}/{name}/part-*")}
    before = {name: written(name) for name in outputs.SUITE}
    os.remove(f"{out}/top_zone_pairs/_SUCCESS")  # as after a stop during this report
    outputs.trip_report_suite(spark, tables, out)
    assert [name for name in outputs.SUITE if written(name) != before[name]] == ["top_zone_pairs"]
    revenue = spark.read.parquet(f"{out}/revenue_by_pickup_borough").agg(F.sum("Total_Revenue")).first()[0]
    shutil.copy(f"{tables}/zone_trips.parquet/a.parquet", f"{tables}/zone_trips.parquet/b.parquet")
    outputs.trip_report_suite(spark, tables, out)
    doubled = spark.read.parquet(f"{out}/revenue_by_pickup_borough").agg(F.sum("Total_Revenue")).first()[0]
    assert doubled == pytest.approx(2 * revenue)


def test_partitioned_trips_report_only_what_was_written(spark, tables, tmp_path):
    out = str(tmp_path / "months")
    assert outputs.partition_trips_by_month(spark, tables, out).count() > 1
    january = read_table(spark, tables, "zone_trips").where("month(tpep_pickup_datetime) = 1 AND year(tpep_pickup_datetime) = 2024")
    january.write.parquet(str(tmp_path / "one" / "zone_trips.parquet"))
    (row,) = outputs.partition_trips_by_month(spark, str(tmp_path / "one"), out).collect()
    assert tuple(row) == (2024, 1, january.count())
    kept = filter_year(spark.read.parquet(out), "tpep_pickup_datetime", 2024)
    assert "PartitionFilters: [isnotnull(pickup_year" in kept._jdf.queryExecution().toString()
    assert kept.count() == filter_year(read_table(spark, tables, "zone_trips"), "tpep_pickup_datetime", 2024).count()


def test_saved_models_score_new_trips(spark, tiny_dir, tmp_path):
    trips, zones = read_table(spark, tiny_dir, "zone_trips"), read_table(spark, tiny_dir, "zones")
    later = trips.withColumn("tpep_pickup_datetime", F.expr("tpep_pickup_datetime + INTERVAL 400 DAYS"))
    running = later.withColumn("tpep_dropoff_datetime", F.lit(None).cast("timestamp_ntz"))
    for fit, target, new in ((models.tip_amount_model, "tip_amount", later), (models.trip_duration_model, "duration_min", running)):
        path = str(tmp_path / target)
        fit(trips, zones, max_iter=2).model.write().save(path)
        scored = models.score_trips(path, new, zones, target)
        assert scored.where("prediction IS NOT NULL").count() == trips.count()


def test_models_learn_from_bounded_partitions(spark, tiny_dir, monkeypatch):
    sizes = []

    class Recorded(Pipeline):
        def fit(self, dataset):
            sizes.extend(r["count"] for r in dataset.groupBy(F.spark_partition_id()).count().collect())
            return super().fit(dataset)

    monkeypatch.setattr(models, "Pipeline", Recorded)
    monkeypatch.setattr(models, "ROWS_PER_TASK", 50, raising=False)
    trips, zones = read_table(spark, tiny_dir, "zone_trips").coalesce(1), read_table(spark, tiny_dir, "zones")
    found = models.trip_duration_model(trips, zones, max_iter=1).scores.first()
    assert sum(sizes) == found["train_rows"] > 500 and max(sizes) <= 50


def test_models_prepare_their_training_rows_once(spark, tiny_dir, monkeypatch):
    seen = []

    class Recorded(Pipeline):
        def fit(self, dataset):
            seen.append((dataset, dataset.storageLevel.useDisk))
            return super().fit(dataset)

    monkeypatch.setattr(models, "Pipeline", Recorded)
    models.tip_amount_model(read_table(spark, tiny_dir, "zone_trips"), read_table(spark, tiny_dir, "zones"), max_iter=1)
    ((dataset, stored),) = seen
    assert stored and not dataset.storageLevel.useDisk  # kept for the training only


def test_text_parses_to_its_very_end(spark):
    made_up = [("5\n", "2015-01-02 03:04:05\n"), ("5", "2015-01-02 03:04:05")]
    df = spark.createDataFrame(made_up, "n string, t string")
    found = df.select(int_from_text(F.col("n")), strict_time(F.col("t")).isNull(), lenient_time(F.col("t")).isNull()).collect()
    assert [tuple(r) for r in found] == [(None, True, True), (5, False, False)]


def test_quotes_backslashes_and_very_wide_lines(spark):
    made_up = ['"x\\",y,1', '"a ""b"", c",2,3,4', "p,q,r" + "," * 30_000, '"open,q' + "," * 30_000, "only"]
    fields = split_csv_lines(spark.createDataFrame([(v,) for v in made_up], "value string"), header_names("a,b,c"), "a,b,c").collect()
    assert [tuple(r) for r in fields[:3]] == [("x\\", "y", "1"), ('a "b", c', "2", "3"), ("p", "q", "r")]
    assert tuple(fields[4]) == ("only", None, None)


def test_csv_times_are_wall_clock_in_every_format(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n2015-03-08 02:30:00,1\n2015-03-08T02:30:00.5,2\n")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = read_csv_inferred(spark, str(tmp_path / "t.csv"))
        assert dict(df.dtypes) == {"a": "timestamp_ntz", "b": "int"}
        assert {r.a.hour for r in df.collect()} == {2}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_raw_2024_files_round_trip(spark, tables, tiny_dir, tmp_path):
    for name in ("zone_trip_lines", "zone_lookup_lines"):
        shutil.copy(os.path.join(tiny_dir, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    profile = outputs.convert_zone_trip_csv_to_parquet(spark, tables, str(tmp_path / "csv")).collect()
    assert len(profile) == 23
    assert rows_of(spark.read.parquet(str(tmp_path / "csv" / "zones"))) == rows_of(
        read_table(spark, tables, "zones").withColumn("LocationID", F.col("LocationID").cast("int"))
    )
    reports = outputs.zone_reports_from_csv(spark, tables, str(tmp_path / "reports")).collect()
    assert {r.report for r in reports} == {
        "intra_borough_trips", "night_trips_per_vendor", "top_zone_pairs", "revenue_by_pickup_borough"
    }


def test_ranks_that_do_not_converge_are_an_error(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 2), (1, 3, 1)], "src long, dst long, weight long")
    with pytest.raises(RuntimeError, match="converge"):
        pagerank(nodes, edges, max_steps=2)
