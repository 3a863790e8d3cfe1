"""Jobs that write tables, as ``(spark, data_dir, out_dir=None)``.

Each job writes with Spark's file commit protocol, so a folder is either
absent or complete; replacing writes are safe to rerun after a stop.  The
returned DataFrame is read back from what was written, which also cuts the
lineage of the computation.  Without ``out_dir`` the output goes to
``results/<job>-<digest of data_dir>`` under the session's shared folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.operators.columns import cast_columns, with_year
from taxilens.plans import calendar, coordinates, fleet, quality, refunds, zones
from taxilens.schemas import (
    GEO_TRIP_HEADER,
    ZONE_LOOKUP_HEADER,
    ZONE_TRIP_COLUMNS,
    ZONE_TRIP_HEADER,
    ZONE_TRIP_TYPES,
)
from taxilens.session import keyed_name, work_path
from taxilens.sources.convert import convert_lines_to_parquet, header_names, split_csv_lines
from taxilens.sources.tables import read_parquet, read_table, write_parquet, write_partitioned


def _out(spark: SparkSession, name: str, data_dir: str, out_dir: str | None) -> str:
    return out_dir or work_path(spark, "results", keyed_name(name, data_dir))


def _written(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder was committed completely (has ``_SUCCESS``)."""
    try:
        spark.read.format("binaryFile").load(path.rstrip("/") + "/_SUCCESS").schema
    except AnalysisException:
        return False
    return True


def _input_digest(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> int:
    """A number that changes when a file of the tables is added, removed or replaced."""
    file = ("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    digest = F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))
    return hash(tuple(read_table(spark, data_dir, t).select(*file).distinct().agg(digest).first()[0] for t in tables))


def _made_from(spark: SparkSession, path: str) -> int | None:
    """The digest noted at ``path``, if any."""
    try:
        row = spark.read.schema("digest long").parquet(path).first()
    except AnalysisException:
        return None
    return row["digest"] if row else None


def intra_borough_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write trips within one borough, per borough, and return them largest first."""
    path = _out(spark, "intra_borough_trips", data_dir, out_dir)
    result = zones.intra_borough_trips(
        read_table(spark, data_dir, "zone_trips"), read_table(spark, data_dir, "zones")
    )
    write_parquet(result, path)
    return spark.read.parquet(path).orderBy(F.col("TotalTrips").desc(), F.col("Borough").asc())


def night_trips_per_vendor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write night trips per vendor (2024, 23:00:00 to 06:59:59) and return them."""
    path = _out(spark, "night_trips_per_vendor", data_dir, out_dir)
    write_parquet(calendar.night_trips_per_vendor(read_table(spark, data_dir, "zone_trips")), path)
    return spark.read.parquet(path)


def dedupe_zone_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the 2024 trips without exact repeats and return the written table."""
    path = _out(spark, "dedupe_zone_trips", data_dir, out_dir)
    write_parquet(quality.dedupe_zone_trips(read_table(spark, data_dir, "zone_trips")), path)
    return spark.read.parquet(path)


def quarantine_invalid_zone_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the 2024 trips into clean and quarantined rows; return the clean rows.

    One pass writes one table partitioned by ``outcome``: ``outcome=valid``
    is the clean table and ``outcome=quarantined`` the quarantine table,
    whose rows carry ``reasons``, the rules they break.  Valid plus
    quarantined rows are exactly the input rows.
    """
    path = _out(spark, "quarantine_invalid_zone_trips", data_dir, out_dir)
    classified = quality.classify_zone_trips(
        read_table(spark, data_dir, "zone_trips"), read_table(spark, data_dir, "zones")
    )
    outcome = F.when(F.size("reasons") == 0, "valid").otherwise("quarantined")
    write_parquet_by_outcome(classified.withColumn("outcome", outcome), path)
    return clean_rows(spark, path)


def write_parquet_by_outcome(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").partitionBy("outcome").parquet(path)


def clean_rows(spark: SparkSession, path: str) -> DataFrame:
    """The valid rows of a table split by ``outcome``, with the trip columns."""
    table = spark.read.parquet(path)
    return table.where(F.col("outcome") == "valid").select(*ZONE_TRIP_COLUMNS)


def quarantined_rows(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows of a table split by ``outcome``, with their reasons."""
    table = spark.read.parquet(path)
    return table.where(F.col("outcome") == "quarantined").drop("outcome")


def validate_trip_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed valid text trips and quarantined ones; return rows per reason.

    One pass writes one table partitioned by ``outcome``: ``outcome=valid``
    holds rows typed as the typed trips table, ``outcome=quarantined`` the other
    rows with their ``reason`` and their ``original`` text.
    """
    path = _out(spark, "validate_trip_text", data_dir, out_dir)
    write_parquet_by_outcome(coordinates.split_trip_text(read_table(spark, data_dir, "geo_trip_text")), path)
    return spark.read.parquet(path).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def partition_trips_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the 2024 trips partitioned by pickup year and month; return rows per partition written.

    Reruns replace only the partitions they write (dynamic partition
    overwrite), so a rerun or a restart after a stop leaves one copy of
    every row.  Spark's rebalancing gives each month files of the advised
    size and splits busy months over several tasks.  Partitions that other
    runs wrote are not reported.
    """
    path = _out(spark, "partition_trips_by_month", data_dir, out_dir)
    months = ["pickup_year", "pickup_month"]
    trips = with_year(
        read_table(spark, data_dir, "zone_trips").select(*ZONE_TRIP_COLUMNS), "tpep_pickup_datetime", "pickup_year"
    ).withColumn("pickup_month", F.month("tpep_pickup_datetime"))
    write_partitioned(trips.hint("rebalance", *months), path, months)
    table = spark.read.parquet(path).select(*(F.col(m).cast("int").alias(m) for m in months))
    return table.groupBy(*months).agg(F.count(F.lit(1)).alias("rows")).join(trips.select(*months).distinct(), months, "left_semi")


def convert_trip_csv_to_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the raw 2015 trip file to typed Parquet; return the column profile."""
    path = _out(spark, "convert_trip_csv_to_parquet", data_dir, out_dir)
    return convert_lines_to_parquet(read_table(spark, data_dir, "geo_trip_lines"), GEO_TRIP_HEADER, path)


# The raw 2024 files: table of lines and header by the name of the typed table.
RAW_2024_FILES = {
    "zone_trips": ("zone_trip_lines", ZONE_TRIP_HEADER),
    "zones": ("zone_lookup_lines", ZONE_LOOKUP_HEADER),
}


def convert_zone_trip_csv_to_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the raw 2024 trip file and zone lookup file to typed Parquet, one folder each; return their profiles."""
    base = _out(spark, "convert_zone_trip_csv_to_parquet", data_dir, out_dir)
    profiles = [
        convert_lines_to_parquet(read_table(spark, data_dir, lines), header, f"{base}/{name}").select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, (lines, header) in RAW_2024_FILES.items()
    ]
    return profiles[0].union(profiles[1])


def zone_reports_from_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the four 2024 reports on the raw trip file and the raw zone lookup file.

    The typed trips are written once for all reports.  The borough and
    night-trip results are also written, one folder each.
    """
    base = _out(spark, "zone_reports_from_csv", data_dir, out_dir)
    fields = {
        name: split_csv_lines(read_table(spark, data_dir, lines), header_names(header), header)
        for name, (lines, header) in RAW_2024_FILES.items()
    }
    write_parquet(cast_columns(fields["zone_trips"], ZONE_TRIP_TYPES), f"{base}/zone_trips")
    trips = read_parquet(spark, f"{base}/zone_trips")
    lookup = cast_columns(fields["zones"], {"LocationID": "bigint"})
    write_parquet(zones.intra_borough_trips(trips, lookup), f"{base}/intra_borough_trips")
    write_parquet(calendar.night_trips_per_vendor(trips), f"{base}/night_trips_per_vendor")
    no_name, no_trips, no_money = (F.lit(None).cast(t) for t in ("string", "bigint", "double"))
    reports = (
        ("intra_borough_trips", spark.read.parquet(f"{base}/intra_borough_trips"), "Borough", no_name, "TotalTrips", no_money),
        ("night_trips_per_vendor", spark.read.parquet(f"{base}/night_trips_per_vendor"), "VendorID", no_name, "NightTrips", no_money),
        ("top_zone_pairs", zones.top_zone_pairs(trips, lookup), "PickupZone", F.col("DropoffZone"), "TotalTrips", no_money),
        ("revenue_by_pickup_borough", zones.revenue_by_pickup_borough(trips, lookup), "Borough", no_name, no_trips, F.col("Total_Revenue")),
    )
    rows = [
        df.select(
            F.lit(report).alias("report"),
            F.col(name).cast("string").alias("name"),
            other.alias("other_name"),
            (F.col(count) if isinstance(count, str) else count).alias("trips"),
            money.alias("revenue"),
        )
        for report, df, name, other, count, money in reports
    ]
    return reduce(DataFrame.union, rows)


def combine_trip_years(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the 2015 and 2024 trips as one table with their common columns; compare the years by month."""
    path = _out(spark, "combine_trip_years", data_dir, out_dir)
    write_parquet(
        fleet.combined_trips(read_table(spark, data_dir, "geo_trips"), read_table(spark, data_dir, "zone_trips")), path
    )
    return fleet.months_compared(spark.read.parquet(path))


def match_refunds_to_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the trips of both deliveries by what their refunds leave of them; return a report per vendor and month.

    The table is partitioned by ``outcome``.  Revenue is the sum over
    ``standing`` and ``open_refund``; ``cancelled`` keeps the refunds that found
    their trip, and these trips.
    """
    path = _out(spark, "match_refunds_to_trips", data_dir, out_dir)
    trips = read_table(spark, data_dir, "zone_trips").unionByName(
        read_table(spark, data_dir, "new_zone_trips"), allowMissingColumns=True
    )
    write_parquet_by_outcome(refunds.match_refunds(trips), path)
    return refunds.refund_report(spark.read.parquet(path))


def store_daily_totals(trips: DataFrame, path: str, delivery: str) -> None:
    """Add the daily zone totals of one delivery of trips to the table at ``path``.

    Each delivery has its own partition, which a repeated load replaces, so a
    delivery counts once however often its load is started.  No other trips
    are read.
    """
    totals = calendar.daily_zone_totals(trips).withColumn("delivery", F.lit(delivery))
    write_partitioned(totals, path, ["delivery"])


def stored_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """Trips and revenue per pickup date and zone over all deliveries stored at ``path``."""
    table = spark.read.parquet(path).groupBy("pickup_date", "PULocationID")
    return table.agg(F.sum("trips").alias("trips"), (F.sum("cents") / 100.0).alias("revenue"))


def update_daily_zone_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the daily zone totals of the trips, add those of the new delivery, and return the stored totals."""
    path = _out(spark, "update_daily_zone_totals", data_dir, out_dir)
    for delivery in ("zone_trips", "new_zone_trips"):
        store_daily_totals(read_table(spark, data_dir, delivery), path, delivery)
    return stored_daily_totals(spark, path)


# The six trip questions run together, each under its own folder.
SUITE = (
    "hourly_pickup_centroid",
    "longest_trip_per_vendor_typed",
    "intra_borough_trips",
    "night_trips_per_vendor",
    "top_zone_pairs",
    "revenue_by_pickup_borough",
)


def _suite_result(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    trips = read_table(spark, data_dir, "zone_trips")
    lookup = read_table(spark, data_dir, "zones")
    geo = read_table(spark, data_dir, "geo_trips")
    if name == "hourly_pickup_centroid":
        return coordinates.hourly_pickup_centroid(geo)
    if name == "longest_trip_per_vendor_typed":
        return coordinates.longest_trip_per_vendor_typed(geo)
    if name == "intra_borough_trips":
        return zones.intra_borough_trips(trips, lookup)
    if name == "night_trips_per_vendor":
        return calendar.night_trips_per_vendor(trips)
    if name == "top_zone_pairs":
        return zones.top_zone_pairs(trips, lookup)
    if name == "revenue_by_pickup_borough":
        return zones.revenue_by_pickup_borough(trips, lookup)
    raise KeyError(name)


def trip_report_suite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the six trip questions, one folder each; return rows written per question.

    A folder is kept only if it was completed from the very same input files,
    so a run after a stop finishes the missing questions, and changed input
    replaces all of them.  What each folder was made from is noted under
    ``_made_from``, after the folder is complete.
    """
    base = _out(spark, "trip_report_suite", data_dir, out_dir)
    digest = _input_digest(spark, data_dir, ("zone_trips", "zones", "geo_trips"))
    counts = None
    for name in SUITE:
        path, note = f"{base}/{name}", f"{base}/_made_from/{name}"
        if _made_from(spark, note) != digest or not _written(spark, path):
            write_parquet(spark.createDataFrame([], "digest long"), note)
            write_parquet(_suite_result(spark, data_dir, name), path)
            write_parquet(spark.createDataFrame([(digest,)], "digest long"), note)
        written = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        written = written.select(F.lit(name).alias("report"), "rows")
        counts = written if counts is None else counts.unionByName(written)
    return counts


TRIP_REPORT_SUITE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS rows FROM ({sql})"
    for name, sql in (
        ("hourly_pickup_centroid", coordinates.HOURLY_PICKUP_CENTROID_SQL),
        ("longest_trip_per_vendor_typed", coordinates.LONGEST_TRIP_PER_VENDOR_TYPED_SQL),
        ("intra_borough_trips", zones.INTRA_BOROUGH_TRIPS_SQL),
        ("night_trips_per_vendor", calendar.NIGHT_TRIPS_PER_VENDOR_SQL),
        ("top_zone_pairs", zones.TOP_ZONE_PAIRS_SQL),
        ("revenue_by_pickup_borough", zones.REVENUE_BY_PICKUP_BOROUGH_SQL),
    )
)
