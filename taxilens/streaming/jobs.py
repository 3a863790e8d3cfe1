"""Streaming trip jobs.

Each job reads a trip table as a file stream (new files are picked up as
they arrive, ``max_files_per_trigger`` at a time), keeps its progress and
state in a checkpoint folder, and runs until the input available at start
is drained (``availableNow``).  Rerunning a job with the same checkpoint
resumes where it stopped, so a stop and restart neither loses nor doubles
rows:

* appends go to a Parquet file sink, which commits each micro-batch
  exactly once through its own log;
* running aggregates keep their state in the checkpoint and rewrite their
  complete (small) result folder at every micro-batch, which is idempotent.

Aggregates carry no watermark: late or out-of-order rows still count in
their group, and the state grows with the number of groups (hours, vendors,
boroughs), not with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.operators.aggregates import sum_by
from taxilens.operators.lookups import lookup_join
from taxilens.plans.quality import classify_zone_trips
from taxilens.schemas import REVENUE_SUMS, ZONE_TRIP_COLUMNS
from taxilens.sources.tables import table_path

PICKUP = "tpep_pickup_datetime"
PU, ZONE_ID = "PULocationID", "LocationID"


def read_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 64
) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a stream of rows.

    The schema is taken from the table's Parquet footers.  Files are read
    however old they are: by default Spark passes over new files dated more
    than a week before the newest one already read.  The path is
    written as a one-alternative glob so that the source accepts a table
    stored as a single file as well as a folder of files.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    head, _, leaf = path.rpartition("/")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .parquet(f"{head}/{{{leaf}}}")
    )


def append_to_table(stream: DataFrame, table: str, checkpoint: str, partition_by=()) -> None:
    """Append a stream to a Parquet table, exactly once, until the input is drained."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.trigger(availableNow=True).start(table).awaitTermination()


def maintain_result(aggregate: DataFrame, result: str, checkpoint: str) -> None:
    """Keep the complete result of a streaming aggregate in a Parquet folder.

    Every micro-batch rewrites the folder with the full current result,
    so replaying a batch after a restart writes the same content again.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def ingest_zone_trips(trips: DataFrame, table: str, checkpoint: str) -> None:
    """Append streamed 2024 trips to ``table``, all 19 columns unchanged."""
    append_to_table(trips.select(*ZONE_TRIP_COLUMNS), table, checkpoint)


def hourly_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per one-hour window of wall-clock pickup time, late rows included."""
    windows = trips.groupBy(F.window(PICKUP, "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    return windows.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips"
    )


def revenue_by_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Running exact money totals per pickup borough, in one aggregate as a stream needs it."""
    money = [c for _, c in REVENUE_SUMS]
    located = lookup_join(trips.select(PU, *money), zones, PU, ZONE_ID, {"Borough": "Borough"})
    return sum_by(located, ["Borough"], dict(REVENUE_SUMS))


def route_zone_trips(trips: DataFrame, zones: DataFrame, year: int = 2024) -> DataFrame:
    """Streamed trips with ``outcome`` (``valid`` or ``quarantined``) and the ``reasons`` for it."""
    outcome = F.when(F.size("reasons") == 0, "valid").otherwise("quarantined")
    return classify_zone_trips(trips, zones, year).withColumn("outcome", outcome)
