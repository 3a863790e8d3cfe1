"""Streaming jobs as ``(spark, data_dir, out_dir=None)``.

Progress lives in ``<out_dir>/checkpoint``; without ``out_dir`` everything
goes to ``streams/<job>-<digest of data_dir>`` under the session's shared
folder, so rerunning a job on the same input resumes it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxilens.plans import calendar, coordinates
from taxilens.schemas import ZONE_TRIP_COLUMNS
from taxilens.session import keyed_name, work_path
from taxilens.sources.tables import read_table
from taxilens.streaming import jobs as streaming


def _base(spark: SparkSession, name: str, data_dir: str, out_dir: str | None) -> str:
    return (out_dir or work_path(spark, "streams", keyed_name(name, data_dir))).rstrip("/")


def stream_ingest_zone_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int = 64,
) -> DataFrame:
    """Append the 2024 trips to a Parquet table as a stream; return the table."""
    base = _base(spark, "stream_ingest_zone_trips", data_dir, out_dir)
    trips = streaming.read_stream(spark, data_dir, "zone_trips", max_files_per_trigger)
    streaming.ingest_zone_trips(trips, f"{base}/table", f"{base}/checkpoint")
    return _read_or_empty(spark, f"{base}/table", trips.select(*ZONE_TRIP_COLUMNS).schema)


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty one when no micro-batch has written it yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _maintained(spark: SparkSession, base: str, aggregate: DataFrame) -> DataFrame:
    streaming.maintain_result(aggregate, f"{base}/result", f"{base}/checkpoint")
    return _read_or_empty(spark, f"{base}/result", aggregate.schema)


def stream_hourly_trip_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int = 64,
) -> DataFrame:
    """Trips per one-hour pickup window, maintained over the streamed 2024 trips."""
    base = _base(spark, "stream_hourly_trip_counts", data_dir, out_dir)
    trips = streaming.read_stream(spark, data_dir, "zone_trips", max_files_per_trigger)
    return _maintained(spark, base, streaming.hourly_trip_counts(trips))


def stream_night_trips_per_vendor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int = 64,
) -> DataFrame:
    """Night trips per vendor, maintained over the streamed 2024 trips."""
    base = _base(spark, "stream_night_trips_per_vendor", data_dir, out_dir)
    trips = streaming.read_stream(spark, data_dir, "zone_trips", max_files_per_trigger)
    return _maintained(spark, base, calendar.night_trips_per_vendor(trips))


def stream_revenue_by_pickup_borough(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int = 64,
) -> DataFrame:
    """Money totals per pickup borough, maintained over the streamed 2024 trips."""
    base = _base(spark, "stream_revenue_by_pickup_borough", data_dir, out_dir)
    trips = streaming.read_stream(spark, data_dir, "zone_trips", max_files_per_trigger)
    zones = read_table(spark, data_dir, "zones")
    result = _maintained(spark, base, streaming.revenue_by_pickup_borough(trips, zones))
    return result.orderBy(F.col("Total_Revenue").desc_nulls_last(), F.col("Borough").asc_nulls_last())


def stream_hourly_pickup_centroid_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int = 64,
) -> DataFrame:
    """Hourly pickup centroid, maintained over the raw 2015 lines read as a stream."""
    base = _base(spark, "stream_hourly_pickup_centroid_lines", data_dir, out_dir)
    lines = streaming.read_stream(spark, data_dir, "geo_trip_lines", max_files_per_trigger)
    return _maintained(spark, base, coordinates.hourly_pickup_centroid_lines(lines)).orderBy("hour")


def stream_quarantine_zone_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int = 64,
) -> DataFrame:
    """Route streamed 2024 trips to clean and quarantine tables; return rows per outcome.

    One exactly-once file sink partitioned by ``outcome``: ``outcome=valid``
    is the clean table, ``outcome=quarantined`` the quarantine table (with
    ``reasons``).  Both outcomes are always reported.
    """
    base = _base(spark, "stream_quarantine_zone_trips", data_dir, out_dir)
    trips = streaming.read_stream(spark, data_dir, "zone_trips", max_files_per_trigger)
    zones = read_table(spark, data_dir, "zones")
    routed = streaming.route_zone_trips(trips, zones)
    streaming.append_to_table(routed, f"{base}/table", f"{base}/checkpoint", ["outcome"])
    table = _read_or_empty(spark, f"{base}/table", routed.schema)
    counts = table.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
    outcomes = spark.range(1).select(
        F.explode(F.array(F.lit("valid"), F.lit("quarantined"))).alias("outcome")
    )
    return outcomes.join(counts, "outcome", "left").select(
        "outcome", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
