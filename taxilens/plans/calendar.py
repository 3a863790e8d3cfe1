"""Time-based questions over the 2024 zone-located trips.

Most questions keep trips whose wall-clock pickup lies in one calendar year;
the test is a range on the stored column, so it reaches the Parquet scan.
Zero-filled reports extend the (small) aggregated result with a calendar
grid instead of pairing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.money import cents, sum_cents
from taxilens.functions.time import hour_band, in_year, iso_weekday
from taxilens.operators.aggregates import count_by, exact_quantiles, with_grand_total
from taxilens.operators.calendar import dates_of_year, date_spine, fill_slots, weekday_hour_grid
from taxilens.operators.filters import filter_hour_band, filter_year
from taxilens.operators.lookups import lookup_join

PU, DO, ZONE_ID = "PULocationID", "DOLocationID", "LocationID"
PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
NIGHT_START, NIGHT_END = 23, 6


def _in_year(trips: DataFrame, year: int) -> DataFrame:
    return filter_year(trips, PICKUP, year)


def _night(trips: DataFrame, year: int, start: int, end: int) -> DataFrame:
    return filter_hour_band(_in_year(trips, year), PICKUP, start, end)


def night_trips_per_vendor(
    trips: DataFrame, year: int = 2024, start: int = NIGHT_START, end: int = NIGHT_END
) -> DataFrame:
    """Trips of ``year`` picked up from ``start``:00:00 to ``end``:59:59, per vendor."""
    return count_by(_night(trips, year, start, end).select("VendorID"), ["VendorID"], "NightTrips")


def night_trips_per_vendor_by_month(
    trips: DataFrame, year: int = 2024, start: int = NIGHT_START, end: int = NIGHT_END
) -> DataFrame:
    """Night trips per vendor and pickup month; hours after midnight join the new month."""
    night = _night(trips, year, start, end)
    return count_by(night, ["VendorID", F.month(PICKUP).alias("pickup_month")], "NightTrips")


def night_trip_share_by_vendor(
    trips: DataFrame, year: int = 2024, start: int = NIGHT_START, end: int = NIGHT_END
) -> DataFrame:
    """Per vendor: trips of ``year``, night trips and the night share."""
    night = hour_band(F.hour(PICKUP), start, end)
    counts = _in_year(trips, year).groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("trips"), F.count(F.when(night, 1)).alias("night_trips")
    )
    return counts.withColumn("night_share", F.col("night_trips") / F.col("trips"))


def daily_trip_counts(trips: DataFrame, year: int = 2024) -> DataFrame:
    """Trips and recorded revenue for every date of ``year``, zero-filled."""
    per_day = _in_year(trips, year).groupBy(F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(cents(F.col("total_amount"))).alias("cents")
    )
    spine = date_spine(trips.sparkSession, year)
    joined = spine.join(per_day, "pickup_date", "left")
    return joined.select(
        "pickup_date",
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        (F.coalesce(F.col("cents"), F.lit(0)) / 100.0).alias("revenue"),
    )


def trips_by_weekday_hour(trips: DataFrame, year: int = 2024) -> DataFrame:
    """Trips of ``year`` per (weekday, hour); all 168 cells, zero-filled."""
    counts = count_by(
        _in_year(trips, year).select(
            iso_weekday(F.col(PICKUP)).cast("int").alias("weekday"), F.hour(PICKUP).alias("hour")
        ),
        ["weekday", "hour"],
        "trips",
    )
    grid = weekday_hour_grid(trips.sparkSession)
    joined = grid.join(counts, ["weekday", "hour"], "left")
    return joined.select(
        "weekday", "hour", F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips")
    )


def _borough_of_pickup(trips: DataFrame, zones: DataFrame, *columns: str) -> DataFrame:
    return lookup_join(trips.select(PU, *columns), zones, PU, ZONE_ID, {"Borough": "Borough"})


def rolling_weekly_trips_by_borough(trips: DataFrame, zones: DataFrame, year: int = 2024) -> DataFrame:
    """Daily pickups per borough of ``year`` with a trailing seven-day total.

    Every borough with a trip gets every date of the year; the seven-day
    window counts only dates of the year.
    """
    located = _borough_of_pickup(_in_year(trips, year), zones, PICKUP)
    per_day = count_by(located, ["Borough", F.to_date(PICKUP).alias("pickup_date")], "trips")
    daily = fill_slots(per_day, ["Borough"], "pickup_date", "trips", dates_of_year(year))
    week = Window.partitionBy("Borough").orderBy("pickup_date").rowsBetween(-6, 0)
    return daily.withColumn("trips", F.col("trips").cast("bigint")).withColumn(
        "trips_7d", F.sum("trips").over(week)
    )


def unusual_days_by_borough(
    trips: DataFrame, zones: DataFrame, year: int = 2024, weeks: int = 4, deviations: float = 6.0
) -> DataFrame:
    """Days of ``year`` on which a borough's pickups stray far from its season and weekday.

    Expected are the median pickups of the same weekday in the ``weeks`` before
    and after; the borough's usual deviation is the median distance from that,
    at least 1, so a few extreme days change neither.  Every borough with a trip
    gets every date.
    """
    by_zone = count_by(_in_year(trips, year), [PU, F.to_date(PICKUP).alias("pickup_date")], "trips")
    located = lookup_join(by_zone, zones, PU, ZONE_ID, {"Borough": "Borough"})
    per_day = located.groupBy("Borough", "pickup_date").agg(F.sum("trips").alias("trips"))
    daily = fill_slots(per_day, ["Borough"], "pickup_date", "trips", dates_of_year(year), F.lit(0).cast("bigint"))
    same_weekday = Window.partitionBy("Borough", F.weekday("pickup_date")).orderBy("pickup_date")
    around = F.sort_array(
        F.concat(*(F.collect_list("trips").over(same_weekday.rowsBetween(*rows)) for rows in ((-weeks, -1), (1, weeks))))
    )
    middle = lambda half: F.get(around, F.floor((F.size(around) - half) / 2).cast("int"))
    off = F.abs(F.col("trips") - F.col("expected_trips"))
    usual = F.greatest(F.median(off).over(Window.partitionBy("Borough")), F.lit(1.0))
    return daily.withColumn("expected_trips", (middle(1) + middle(0)) / 2.0).select(
        "Borough", "pickup_date", "trips", "expected_trips", (off > deviations * usual).alias("unusual")
    )


def daily_zone_totals(trips: DataFrame) -> DataFrame:
    """Trips and recorded revenue, in whole cents, per pickup date and pickup zone id."""
    return trips.groupBy(F.to_date(PICKUP).alias("pickup_date"), PU).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(cents(F.col("total_amount"))).alias("cents")
    )


def monthly_revenue_change_by_borough(trips: DataFrame, zones: DataFrame, year: int = 2024) -> DataFrame:
    """Recorded revenue per pickup borough and month of ``year``, with month-on-month change.

    Money is carried as whole cents until the end, so the change is exact.
    """
    located = _borough_of_pickup(_in_year(trips, year), zones, PICKUP, "total_amount")
    monthly = located.groupBy("Borough", F.month(PICKUP).alias("pickup_month")).agg(
        F.sum(cents(F.col("total_amount"))).alias("cents")
    )
    every_month = F.sequence(F.lit(1), F.lit(12))
    zero = F.lit(0).cast("bigint")
    filled = fill_slots(monthly, ["Borough"], "pickup_month", "cents", every_month, zero)
    by_month = Window.partitionBy("Borough").orderBy("pickup_month")
    return filled.select(
        "Borough",
        F.col("pickup_month").cast("int").alias("pickup_month"),
        (F.col("cents") / 100.0).alias("revenue"),
        ((F.col("cents") - F.lag("cents").over(by_month)) / 100.0).alias("change"),
    )


def trip_duration_percentiles_by_hour(trips: DataFrame, year: int = 2024) -> DataFrame:
    """Exact median and 90th percentile of minutes per pickup hour."""
    kept = _in_year(trips, year).where(F.col(DROPOFF) > F.col(PICKUP))
    minutes = kept.select(
        F.hour(PICKUP).alias("hour"),
        ((F.unix_timestamp(DROPOFF) - F.unix_timestamp(PICKUP)) / 60.0).alias("minutes"),
    )
    return exact_quantiles(minutes, ["hour"], "minutes", {"p50_min": 0.5, "p90_min": 0.9}, "trips")


def average_speed_by_hour(trips: DataFrame, year: int = 2024) -> DataFrame:
    """Metered miles over hours per pickup hour, over ordinary trips.

    Ordinary: 1 to 180 minutes long and more than 0 but under 100 miles.
    """
    seconds = F.unix_timestamp(DROPOFF) - F.unix_timestamp(PICKUP)
    kept = _in_year(trips, year).where(
        seconds.between(60, 180 * 60) & (F.col("trip_distance") > 0) & (F.col("trip_distance") < 100)
    )
    sums = kept.groupBy(F.hour(PICKUP).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("miles"),
        F.sum(seconds / 3600.0).alias("hours"),
    )
    return sums.withColumn("mph", F.col("miles") / F.col("hours"))


def vendor_share_by_month(trips: DataFrame, year: int = 2024) -> DataFrame:
    """Each vendor's share of the trips of each pickup month."""
    counts = count_by(
        _in_year(trips, year).select(F.month(PICKUP).alias("pickup_month"), "VendorID"),
        ["pickup_month", "VendorID"],
        "trips",
    )
    month_total = F.sum("trips").over(Window.partitionBy("pickup_month"))
    return counts.withColumn("share", F.col("trips") / month_total)


def vendor_daily_summary(trips: DataFrame, year: int = 2024) -> DataFrame:
    """Per vendor and pickup date: trips, exact revenue and mean distance."""
    return _in_year(trips, year).groupBy("VendorID", F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        sum_cents(F.col("total_amount")).alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def refunds_by_vendor_month(trips: DataFrame, year: int = 2024) -> DataFrame:
    """Count and exact value of negative-total rows per vendor and month."""
    refunds = _in_year(trips, year).where(F.col("total_amount") < 0)
    return refunds.groupBy("VendorID", F.month(PICKUP).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("refunds"), sum_cents(F.col("total_amount")).alias("refunded")
    )


def tip_rate_by_pickup_hour(trips: DataFrame, year: int = 2024, payment_type: int = 1) -> DataFrame:
    """Tip over fare and the share of tipped trips per pickup hour, card trips only."""
    card = _in_year(trips, year).where(
        (F.col("payment_type") == payment_type) & (F.col("fare_amount") > 0)
    )
    sums = card.groupBy(F.hour(PICKUP).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(cents(F.col("tip_amount"))).alias("tip_cents"),
        F.sum(cents(F.col("fare_amount"))).alias("fare_cents"),
        F.count(F.when(F.col("tip_amount") > 0, 1)).alias("tipped"),
    )
    return sums.select(
        "hour",
        "trips",
        (F.col("tip_cents") / F.col("fare_cents")).alias("tip_rate"),
        (F.col("tipped") / F.col("trips")).alias("tipped_share"),
    )


def out_of_period_trips_by_month(trips: DataFrame, year: int = 2024) -> DataFrame:
    """Trips picked up outside ``year``, per pickup year and month, with first and last pickup."""
    stray = trips.where(~in_year(F.col(PICKUP), year))
    return stray.groupBy(
        F.year(PICKUP).alias("pickup_year"), F.month(PICKUP).alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )


def revenue_by_payment_type(trips: DataFrame) -> DataFrame:
    """Trips and exact money totals per payment type."""
    return trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        sum_cents(F.col("fare_amount")).alias("fare"),
        sum_cents(F.col("tip_amount")).alias("tips"),
        sum_cents(F.col("total_amount")).alias("total"),
    )


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    """Trips per recorded passenger count and their share of all rows."""
    counts = count_by(trips.select("passenger_count"), ["passenger_count"], "trips")
    counts = with_grand_total(counts, "trips", "__all")
    return counts.withColumn("share", F.col("trips") / F.col("__all")).drop("__all")


def trip_distance_histogram(trips: DataFrame, width_miles: int = 1, overflow: int = 50) -> DataFrame:
    """Trips per one-mile distance bucket; ``overflow`` and above share one bucket, negatives are -1."""
    d = F.col("trip_distance")
    bucket = (
        F.when(d < 0, F.lit(-1))
        .when(d >= overflow, F.lit(overflow))
        .when(d >= 0, F.floor(d / width_miles) * width_miles)
    ).cast("int")
    buckets = trips.select(bucket.alias("bucket")).where(F.col("bucket").isNotNull())
    return count_by(buckets, ["bucket"], "trips")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the questions above return.

_Y = "year(tpep_pickup_datetime) = 2024"
_NIGHT = "(hour(tpep_pickup_datetime) >= 23 OR hour(tpep_pickup_datetime) <= 6)"


def _cents(c: str) -> str:
    return f"sum(CAST(round({c} * 100) AS BIGINT)) / 100.0"


NIGHT_TRIPS_PER_VENDOR_SQL = f"""
SELECT VendorID, count(*) AS NightTrips FROM zone_trips WHERE {_Y} AND {_NIGHT} GROUP BY 1
"""

NIGHT_TRIPS_PER_VENDOR_BY_MONTH_SQL = f"""
SELECT VendorID, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS NightTrips
FROM zone_trips WHERE {_Y} AND {_NIGHT} GROUP BY 1, 2
"""

NIGHT_TRIP_SHARE_BY_VENDOR_SQL = f"""
SELECT VendorID, count(*) AS trips, count(*) FILTER (WHERE {_NIGHT}) AS night_trips,
       count(*) FILTER (WHERE {_NIGHT}) / count(*) AS night_share
FROM zone_trips WHERE {_Y} GROUP BY 1
"""

DAILY_TRIP_COUNTS_SQL = f"""
WITH d AS (SELECT CAST(range AS DATE) AS pickup_date
           FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY)),
c AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
             sum(CAST(round(total_amount * 100) AS BIGINT)) AS cents
      FROM zone_trips WHERE {_Y} GROUP BY 1)
SELECT d.pickup_date, coalesce(c.trips, 0) AS trips, coalesce(c.cents, 0) / 100.0 AS revenue
FROM d LEFT JOIN c USING (pickup_date)
"""

TRIPS_BY_WEEKDAY_HOUR_SQL = f"""
WITH g AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
           FROM range(1, 8) t(w), range(0, 24) u(h)),
c AS (SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday,
             CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
      FROM zone_trips WHERE {_Y} GROUP BY 1, 2)
SELECT g.weekday, g.hour, coalesce(c.trips, 0) AS trips FROM g LEFT JOIN c USING (weekday, hour)
"""

ROLLING_WEEKLY_TRIPS_BY_BOROUGH_SQL = f"""
WITH c AS (
  SELECT z.Borough, CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
  FROM zone_trips t JOIN zones z ON t.PULocationID = z.LocationID
  WHERE {_Y} GROUP BY 1, 2),
b AS (SELECT DISTINCT Borough FROM c),
d AS (SELECT CAST(range AS DATE) AS pickup_date
      FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY)),
g AS (SELECT b.Borough, d.pickup_date, coalesce(c.trips, 0) AS trips
      FROM b CROSS JOIN d
      LEFT JOIN c ON c.Borough IS NOT DISTINCT FROM b.Borough AND c.pickup_date = d.pickup_date)
SELECT Borough, pickup_date, trips,
       CAST(sum(trips) OVER (PARTITION BY Borough ORDER BY pickup_date
                             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d
FROM g
"""

MONTHLY_REVENUE_CHANGE_BY_BOROUGH_SQL = f"""
WITH c AS (
  SELECT z.Borough, month(t.tpep_pickup_datetime) AS m,
         sum(CAST(round(t.total_amount * 100) AS BIGINT)) AS cents
  FROM zone_trips t JOIN zones z ON t.PULocationID = z.LocationID
  WHERE {_Y} GROUP BY 1, 2),
g AS (SELECT b.Borough, CAST(m.range AS INTEGER) AS pickup_month, coalesce(c.cents, 0) AS cents
      FROM (SELECT DISTINCT Borough FROM c) b CROSS JOIN range(1, 13) m
      LEFT JOIN c ON c.Borough IS NOT DISTINCT FROM b.Borough AND c.m = m.range)
SELECT Borough, pickup_month, cents / 100.0 AS revenue,
       (cents - lag(cents) OVER (PARTITION BY Borough ORDER BY pickup_month)) / 100.0 AS change
FROM g
"""

TRIP_DURATION_PERCENTILES_BY_HOUR_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       quantile_cont(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 0.5) AS p50_min,
       quantile_cont(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 0.9) AS p90_min
FROM zone_trips WHERE {_Y} AND tpep_dropoff_datetime > tpep_pickup_datetime GROUP BY 1
"""

AVERAGE_SPEED_BY_HOUR_SQL = f"""
WITH k AS (
  SELECT hour(tpep_pickup_datetime) AS hour, trip_distance,
         date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS s
  FROM zone_trips WHERE {_Y})
SELECT CAST(hour AS INTEGER) AS hour, count(*) AS trips, sum(trip_distance) AS miles,
       sum(s / 3600.0) AS hours, sum(trip_distance) / sum(s / 3600.0) AS mph
FROM k WHERE s BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance < 100
GROUP BY 1
"""

VENDOR_SHARE_BY_MONTH_SQL = f"""
WITH c AS (SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, VendorID,
                  count(*) AS trips
           FROM zone_trips WHERE {_Y} GROUP BY 1, 2)
SELECT pickup_month, VendorID, trips, trips / sum(trips) OVER (PARTITION BY pickup_month) AS share
FROM c
"""

VENDOR_DAILY_SUMMARY_SQL = f"""
SELECT VendorID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       {_cents('total_amount')} AS revenue, avg(trip_distance) AS avg_distance
FROM zone_trips WHERE {_Y} GROUP BY 1, 2
"""

REFUNDS_BY_VENDOR_MONTH_SQL = f"""
SELECT VendorID, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS refunds,
       {_cents('total_amount')} AS refunded
FROM zone_trips WHERE {_Y} AND total_amount < 0 GROUP BY 1, 2
"""

TIP_RATE_BY_PICKUP_HOUR_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       sum(CAST(round(tip_amount * 100) AS BIGINT)) / sum(CAST(round(fare_amount * 100) AS BIGINT)) AS tip_rate,
       count(*) FILTER (WHERE tip_amount > 0) / count(*) AS tipped_share
FROM zone_trips WHERE {_Y} AND payment_type = 1 AND fare_amount > 0 GROUP BY 1
"""

OUT_OF_PERIOD_TRIPS_BY_MONTH_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS trips,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM zone_trips WHERE year(tpep_pickup_datetime) <> 2024 GROUP BY 1, 2
"""

REVENUE_BY_PAYMENT_TYPE_SQL = f"""
SELECT payment_type, count(*) AS trips, {_cents('fare_amount')} AS fare, {_cents('tip_amount')} AS tips,
       {_cents('total_amount')} AS total
FROM zone_trips GROUP BY 1
"""

PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT passenger_count, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM zone_trips GROUP BY 1
"""

TRIP_DISTANCE_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN trip_distance < 0 THEN -1 WHEN trip_distance >= 50 THEN 50
                 ELSE floor(trip_distance) END AS INTEGER) AS bucket, count(*) AS trips
FROM zone_trips WHERE trip_distance IS NOT NULL GROUP BY 1
"""

HOURLY_TRIP_COUNTS_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start,
       date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end, count(*) AS trips
FROM zone_trips GROUP BY 1, 2
"""

ROWS_PER_PICKUP_MONTH_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS rows
FROM zone_trips GROUP BY 1, 2
"""

UNUSUAL_DAYS_BY_BOROUGH_SQL = """
WITH used AS (
  SELECT Borough, CAST(tpep_pickup_datetime AS DATE) AS d
  FROM zone_trips JOIN zones ON PULocationID = LocationID
  WHERE year(tpep_pickup_datetime) = 2024
), days AS (
  SELECT Borough, CAST(d AS DATE) AS d
  FROM (SELECT DISTINCT Borough FROM used), range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS r(d)
), daily AS (
  SELECT days.Borough, days.d, count(used.d) AS trips
  FROM days LEFT JOIN used ON used.Borough IS NOT DISTINCT FROM days.Borough AND used.d = days.d
  GROUP BY ALL
), expected AS (
  SELECT a.Borough, a.d, a.trips, median(b.trips) AS expected_trips
  FROM daily a JOIN daily b ON a.Borough IS NOT DISTINCT FROM b.Borough
    AND abs(a.d - b.d) IN (7, 14, 21, 28)
  GROUP BY ALL
)
SELECT Borough, d AS pickup_date, trips, CAST(expected_trips AS DOUBLE) AS expected_trips,
       abs(trips - expected_trips) > 6 * greatest(1, median(abs(trips - expected_trips)) OVER (PARTITION BY Borough)) AS unusual
FROM expected
"""

UPDATE_DAILY_ZONE_TOTALS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, count(*) AS trips,
       sum(CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS revenue
FROM (SELECT tpep_pickup_datetime, PULocationID, total_amount FROM zone_trips
      UNION ALL SELECT tpep_pickup_datetime, PULocationID, total_amount FROM new_zone_trips)
GROUP BY ALL
"""
