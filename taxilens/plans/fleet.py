"""How many taxis the trips need at once, and which trips could have shared one.

Trips are reduced to counts by second or by five-minute slot before any
window runs, so a window's size is bounded by the calendar, not by the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.time import in_year, year_start
from taxilens.operators.lookups import lookup_join
from taxilens.plans.quality import dedupe_zone_trips
from taxilens.schemas import ZONE_TRIP_COLUMNS

PU, DO, ZONE_ID = "PULocationID", "DOLocationID", "LocationID"
PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
DAY = 86_400
#: Greatest number of seconds between the pickups of two trips that share a taxi.
SHARING_SECONDS = 300


def peak_trips_under_way_by_date(trips: DataFrame, year: int = 2024) -> DataFrame:
    """For every date of ``year``, the most trips under way at one moment, and the first such moment.

    Trips last more than 0 and at most 24 hours, include their pickup and
    exclude their drop-off; exact repeats count once.  A date without trips
    has 0 at midnight.
    """
    start, end = F.unix_timestamp(PICKUP), F.unix_timestamp(DROPOFF)
    in_reach = (F.col(DROPOFF) > year_start(year)) & (F.col(PICKUP) < year_start(year + 1))
    spans = (
        dedupe_zone_trips(trips.where(in_reach))
        .select(start.alias("start"), end.alias("end"))
        .where((F.col("end") > F.col("start")) & (F.col("end") - F.col("start") <= DAY))
    )
    first, last = F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY)
    days = spans.withColumn("day", F.explode(F.sequence(first, last)))
    begins = F.struct(F.greatest(F.col("start"), F.col("day") * DAY).alias("second"), F.lit(1).alias("change"))
    ends = F.struct(F.col("end").alias("second"), F.lit(-1).alias("change"))
    day = F.floor(F.col("second") / DAY)
    # The day follows from the second, so it is added after the shuffles.
    # Seconds in which as many trips end as begin reach no new peak.
    changes = (
        days.select("day", F.inline(F.array(begins, ends)))
        .where(F.col("second") < (F.col("day") + 1) * DAY)
        .groupBy("second")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
        .repartition(day)
        .withColumn("day", day)
    )
    so_far = Window.partitionBy("day").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (
        changes.withColumn("n", F.sum("change").over(so_far))
        .groupBy("day")
        .agg(F.max(F.struct("n", (-F.col("second")).alias("before"))).alias("peak"))
    )
    dates = trips.sparkSession.range(1).select(
        F.explode(F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))).alias(
            "trip_date"
        )
    )
    midnight = F.col("trip_date").cast("timestamp_ntz")
    into_day = F.coalesce(-F.col("peak.before") - F.col("day") * DAY, F.lit(0))
    return dates.join(peaks, F.unix_date("trip_date") == F.col("day"), "left").select(
        "trip_date",
        F.coalesce("peak.n", F.lit(0)).cast("bigint").alias("peak_trips"),
        (midnight + F.make_dt_interval(secs=into_day)).alias("peak_time"),
    )


def shareable_trips_by_borough(trips: DataFrame, zones: DataFrame, year: int = 2024) -> DataFrame:
    """Per pickup borough, the trips with a partner between the same zones at most five minutes apart.

    Exact repeats count once.  Two trips in one five-minute slot are partners;
    a trip alone in its slot is compared with the nearest trips of the slots
    beside it.
    """
    second = F.unix_timestamp(PICKUP)
    slots = (
        trips.where(in_year(F.col(PICKUP), year))
        .select(*ZONE_TRIP_COLUMNS)
        .distinct()
        .groupBy(PU, DO, F.floor(second / SHARING_SECONDS).alias("slot"))
        .agg(F.count("*").alias("trips"), F.min(second).alias("first"), F.max(second).alias("last"))
    )
    in_order = Window.partitionBy(PU, DO).orderBy("slot")
    near = (F.col("first") - F.lag("last").over(in_order) <= SHARING_SECONDS) | (
        F.lead("first").over(in_order) - F.col("last") <= SHARING_SECONDS
    )
    shareable = F.when((F.col("trips") > 1) | F.coalesce(near, F.lit(False)), F.col("trips")).otherwise(0)
    by_zone = slots.withColumn("shareable", shareable).groupBy(PU).agg(
        F.sum("trips").alias("trips"), F.sum("shareable").alias("shareable")
    )
    found = lookup_join(by_zone, zones, PU, ZONE_ID, {"Borough": "Borough"}).groupBy("Borough")
    sums = found.agg(F.sum("trips").alias("trips"), F.sum("shareable").alias("shareable_trips"))
    return sums.withColumn("share", F.col("shareable_trips") / F.col("trips"))


def combined_trips(geo_trips: DataFrame, zone_trips: DataFrame) -> DataFrame:
    """All 2015 and 2024 trips with the columns they share and ``source_year``."""
    names = {c.lower(): c for c in geo_trips.columns}
    shared = [c for c in zone_trips.columns if c.lower() in names]
    older = geo_trips.select(*(F.col(names[c.lower()]).cast(zone_trips.schema[c].dataType).alias(c) for c in shared))
    return older.withColumn("source_year", F.lit(2015)).union(zone_trips.select(*shared, F.lit(2024)))


def months_compared(combined: DataFrame) -> DataFrame:
    """Trips and mean total of each calendar month in 2015 and 2024, and the change of the mean."""
    per_month = combined.where(F.year(PICKUP) == F.col("source_year")).groupBy(F.month(PICKUP).alias("month"))
    of = lambda year, c: F.when(F.col("source_year") == year, c)
    found = per_month.agg(
        *(F.count(of(y, F.lit(1))).alias(f"trips_{y}") for y in (2015, 2024)),
        *(F.avg(of(y, F.col("total_amount"))).alias(f"avg_total_{y}") for y in (2015, 2024)),
    )
    months = combined.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    change = F.when(F.col("avg_total_2015") != 0, F.col("avg_total_2024") / F.col("avg_total_2015") - 1)
    return months.join(found, "month", "left").na.fill(0, ["trips_2015", "trips_2024"]).withColumn("change", change)


# Reference SQL (DuckDB dialect) stating what the questions above return.

PEAK_TRIPS_UNDER_WAY_BY_DATE_SQL = """
WITH used AS (
  SELECT tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e FROM (SELECT DISTINCT * FROM zone_trips)
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime
    AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 24 HOUR
), dates AS (
  SELECT CAST(d AS DATE) AS d FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(d)
), moments AS (
  SELECT d, CAST(d AS TIMESTAMP) AS moment FROM dates
  UNION SELECT CAST(s AS DATE), s FROM used WHERE year(s) = 2024
), counted AS (
  SELECT d, moment, count(s) AS n FROM moments LEFT JOIN used ON s <= moment AND e > moment GROUP BY ALL
)
SELECT d AS trip_date, max(n) AS peak_trips, arg_max(moment, (n, -epoch(moment))) AS peak_time FROM counted GROUP BY d
"""

SHAREABLE_TRIPS_BY_BOROUGH_SQL = """
WITH used AS (
  SELECT row_number() OVER () AS id, PULocationID AS p, DOLocationID AS q, tpep_pickup_datetime AS t
  FROM (SELECT DISTINCT * FROM zone_trips) WHERE year(tpep_pickup_datetime) = 2024
), judged AS (
  SELECT p, EXISTS (
    FROM used b WHERE b.p = a.p AND b.q = a.q AND b.id <> a.id AND abs(epoch(b.t) - epoch(a.t)) <= 300
  ) AS shared FROM used a
)
SELECT Borough, count(*) AS trips, count(*) FILTER (shared) AS shareable_trips, count(*) FILTER (shared) / count(*) AS share
FROM judged JOIN zones ON p = LocationID GROUP BY Borough
"""

COMBINE_TRIP_YEARS_SQL = """
WITH a AS (
  SELECT month(tpep_pickup_datetime) AS m, count(*) AS n, avg(total_amount) AS x FROM geo_trips
  WHERE year(tpep_pickup_datetime) = 2015 GROUP BY 1
), b AS (
  SELECT month(tpep_pickup_datetime) AS m, count(*) AS n, avg(total_amount) AS x FROM zone_trips
  WHERE year(tpep_pickup_datetime) = 2024 GROUP BY 1
)
SELECT CAST(g AS INTEGER) AS month, coalesce(a.n, 0) AS trips_2015, coalesce(b.n, 0) AS trips_2024,
       a.x AS avg_total_2015, b.x AS avg_total_2024, b.x / nullif(a.x, 0) - 1 AS change
FROM range(1, 13) t(g) LEFT JOIN a ON a.m = g LEFT JOIN b ON b.m = g
"""
