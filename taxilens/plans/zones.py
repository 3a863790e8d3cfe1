"""Questions over the 2024 trips located by zone id, with the zone lookup.

Totals are taken by zone id first and get their names afterwards, so the lookup
meets one row for each id, or pair of ids, instead of one for each trip, and a
zone holding a large share of all trips costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions.money import sum_cents
from taxilens.functions.time import in_year
from taxilens.operators.aggregates import (
    approx_quantiles,
    with_grand_total,
    count_by,
    exact_quantiles,
    pair_counts,
    ranked_within,
    sort_by_measure,
    sum_by,
    top_k,
)
from taxilens.operators.filters import filter_different_endpoints, filter_same_endpoints
from taxilens.operators.lookups import (
    endpoint_join,
    known_key_flag,
    lookup_join,
    lookup_join_text_key,
    semi_join_known,
)
from taxilens.operators.paths import cheapest_paths
from taxilens.schemas import REVENUE_SUMS
from taxilens.sources.tables import sql_over_tables

PU, DO, ZONE_ID = "PULocationID", "DOLocationID", "LocationID"
PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
TRIP_ID_COLUMNS = ("VendorID", PICKUP, PU, DO, "total_amount")


def intra_borough_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips starting and ending in the same borough, per borough, largest first.

    Both ids must be in the lookup and both boroughs non-NULL; same-zone
    trips count and a placeholder borough is an ordinary value.
    """
    ends = endpoint_join(zone_pair_counts(trips), zones, {"Borough": "Borough"})
    same = filter_same_endpoints(ends, "PickupBorough", "DropoffBorough")
    counted = same.groupBy(F.col("PickupBorough").alias("Borough")).agg(F.sum("trips").alias("TotalTrips"))
    return sort_by_measure(counted, "TotalTrips", "Borough")


# The same question as SQL over views named ``trips`` and ``zones``.
INTRA_BOROUGH_TRIPS_SPARK_SQL = """
WITH flows AS (
  SELECT PULocationID AS origin, DOLocationID AS target, count(*) AS n FROM trips GROUP BY ALL
), places AS (
  SELECT LocationID, Borough FROM zones WHERE Borough IS NOT NULL
)
SELECT Borough, sum(n) AS TotalTrips
FROM flows
JOIN places ON origin = LocationID
WHERE (target, Borough) IN (SELECT LocationID, Borough FROM places)
GROUP BY Borough
ORDER BY TotalTrips DESC, Borough
"""


def intra_borough_trips_sql(spark: SparkSession, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """:func:`intra_borough_trips` written in SQL over named views."""
    return sql_over_tables(spark, INTRA_BOROUGH_TRIPS_SPARK_SQL, trips=trips, zones=zones)


def zone_name_pair_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (pickup, drop-off) zone-name pair with different names.

    Names compare as exact strings, so ids sharing a name merge and trips
    between them vanish; NULL names are left out.
    """
    ends = endpoint_join(zone_pair_counts(trips), zones, {"Zone": "Zone"})
    differ = filter_different_endpoints(ends, "PickupZone", "DropoffZone")
    return differ.groupBy("PickupZone", "DropoffZone").agg(F.sum("trips").alias("TotalTrips"))


def top_zone_pairs(trips: DataFrame, zones: DataFrame, k: int | None = 20) -> DataFrame:
    """The ``k`` most frequent zone-name pairs, largest first, ties by names."""
    order = [F.col("TotalTrips").desc(), F.col("PickupZone").asc(), F.col("DropoffZone").asc()]
    return top_k(zone_name_pair_counts(trips, zones), order, k)


def revenue_by_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Exact sums of eight money columns per pickup borough, by total descending.

    Unknown pickup ids are left out, a NULL borough is its own group and the
    drop-off plays no part.  ``Total_Revenue`` is the recorded total.
    """
    by_zone = sum_by(trips, [PU], dict(REVENUE_SUMS))
    located = lookup_join(by_zone, zones, PU, ZONE_ID, {"Borough": "Borough"})
    sums = sum_by(located, ["Borough"], {out: out for out, _ in REVENUE_SUMS})
    return sums.orderBy(F.col("Total_Revenue").desc_nulls_last(), F.col("Borough").asc_nulls_last())


def trips_with_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose pickup zone is known, with its borough and name."""
    return lookup_join(
        trips.select(*TRIP_ID_COLUMNS),
        zones,
        PU,
        ZONE_ID,
        {"PickupBorough": "Borough", "PickupZone": "Zone"},
    )


def trips_with_both_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose two zones are known, with borough and name of both ends."""
    ends = endpoint_join(trips.select(*TRIP_ID_COLUMNS), zones, {"Borough": "Borough", "Zone": "Zone"})
    return ends.select(
        *TRIP_ID_COLUMNS, "PickupBorough", "PickupZone", "DropoffBorough", "DropoffZone"
    )


def trips_with_pickup_zone_text_key(trips: DataFrame, zones_text: DataFrame) -> DataFrame:
    """:func:`trips_with_pickup_zone` for a lookup whose ids arrive as text."""
    return lookup_join_text_key(
        trips.select(*TRIP_ID_COLUMNS),
        zones_text,
        PU,
        ZONE_ID,
        {"PickupBorough": "Borough", "PickupZone": "Zone"},
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Directed trip counts between pickup and drop-off boroughs."""
    ends = endpoint_join(zone_pair_counts(trips), zones, {"Borough": "Borough"})
    return ends.groupBy("PickupBorough", "DropoffBorough").agg(F.sum("trips").alias("trips"))


def unmatched_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Ids used by trips but missing from the lookup, per role, with trip counts.

    One scan: each trip is flagged for both ends, and only unknown ends are
    unfolded into (role, id) rows before counting.
    """
    flagged = known_key_flag(trips.select(PU, DO), zones, PU, ZONE_ID, "pu_known")
    flagged = known_key_flag(flagged, zones, DO, ZONE_ID, "do_known")
    ends = F.explode(
        F.array(
            F.struct(F.lit("pickup").alias("role"), F.col(PU).alias(ZONE_ID), F.col("pu_known").alias("known")),
            F.struct(F.lit("dropoff").alias("role"), F.col(DO).alias(ZONE_ID), F.col("do_known").alias("known")),
        )
    )
    unknown = (
        flagged.where(~F.col("pu_known") | ~F.col("do_known"))
        .select(ends.alias("end"))
        .where(~F.col("end.known"))
        .select("end.role", f"end.{ZONE_ID}")
    )
    return count_by(unknown, ["role", ZONE_ID], "trips")


def trips_per_pickup_zone(trips: DataFrame, zones: DataFrame, year: int = 2024) -> DataFrame:
    """Every zone with its pickups in ``year`` (0 if none) and its share.

    The share's denominator is the number of such trips whose pickup id is
    in the lookup.
    """
    counts = count_by(trips.where(in_year(F.col(PICKUP), year)), [PU], "trips")
    per_zone = zones.select(ZONE_ID, "Borough", "Zone").join(
        counts, F.col(ZONE_ID) == F.col(PU), "left"
    )
    per_zone = per_zone.select(
        ZONE_ID, "Borough", "Zone", F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips")
    )
    per_zone = with_grand_total(per_zone, "trips", "__total")
    share = F.when(F.col("__total") > 0, F.col("trips") / F.col("__total")).otherwise(F.lit(0.0))
    return per_zone.withColumn("share", share).drop("__total")


def top_pickup_zones_per_borough(trips: DataFrame, zones: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest pickup zones of each borough, ties by zone id."""
    counts = count_by(trips.select(PU), [PU], "trips")
    named = zones.select(ZONE_ID, "Borough", "Zone").join(counts, F.col(ZONE_ID) == F.col(PU))
    ranked = ranked_within(
        named, ["Borough"], [F.col("trips").desc(), F.col(ZONE_ID).asc()], n
    )
    return ranked.select("Borough", F.col("rank").cast("int").alias("rank"), ZONE_ID, "Zone", "trips")


def shared_zone_names(zones: DataFrame) -> DataFrame:
    """Zone names held by several ids, with the ids and their borough count."""
    named = zones.where(F.col("Zone").isNotNull())
    grouped = named.groupBy("Zone").agg(
        F.count(F.lit(1)).alias("ids"),
        F.sort_array(F.collect_list(ZONE_ID)).alias("location_ids"),
        F.count_distinct("Borough").alias("boroughs"),
    )
    return grouped.where(F.col("ids") >= 2)


def fare_per_mile_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Fare per metered mile per pickup borough, over paid trips with distance."""
    paid = trips.where((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0))
    by_zone = paid.groupBy(PU).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("miles"),
        sum_cents(F.col("fare_amount")).alias("fare"),
    )
    located = lookup_join(by_zone, zones, PU, ZONE_ID, {"Borough": "Borough"})
    sums = located.groupBy("Borough").agg(
        F.sum("trips").alias("trips"), F.sum("miles").alias("miles"), sum_cents(F.col("fare")).alias("fare")
    )
    return sums.withColumn("fare_per_mile", F.col("fare") / F.col("miles"))


def airport_pickups_by_vendor(
    trips: DataFrame, zones: DataFrame, service_zone: str = "Airports"
) -> DataFrame:
    """Per vendor, trips picked up in airport zones and their recorded revenue."""
    airports = zones.where(F.col("service_zone") == service_zone)
    picked = semi_join_known(trips.select("VendorID", PU, "total_amount"), airports, PU, ZONE_ID)
    return picked.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("trips"), sum_cents(F.col("total_amount")).alias("revenue")
    )


def _with_pickup_borough(trips: DataFrame, zones: DataFrame, *columns: str) -> DataFrame:
    return lookup_join(trips.select(PU, *columns), zones, PU, ZONE_ID, {"Borough": "Borough"})


def median_fare_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Exact fare quartiles per pickup borough (linear interpolation)."""
    located = _with_pickup_borough(trips, zones, "fare_amount")
    return exact_quantiles(
        located, ["Borough"], "fare_amount", {"p25": 0.25, "median": 0.5, "p75": 0.75}, "trips"
    )


def approx_fare_quantiles_by_borough(
    trips: DataFrame, zones: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Approximate fare quartiles and 99th percentile per pickup borough.

    Each value is an actual fare whose rank is within ``n / accuracy`` of
    the exact rank; the trip count is exact.  Every task keeps one small
    digest per borough and a borough's digests are merged once, so the
    default accuracy (rank error at most 0.1% of n) keeps that merge cheap
    even for a borough holding a large share of all trips.
    """
    located = _with_pickup_borough(trips, zones, "fare_amount")
    return approx_quantiles(
        located,
        ["Borough"],
        "fare_amount",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99},
        accuracy,
        "trips",
    )


def zone_pair_counts(trips: DataFrame) -> DataFrame:
    """The full directed origin-destination matrix by zone id."""
    return pair_counts(trips, PU, DO)


def approx_heavy_zone_pairs(trips: DataFrame, fraction: float = 0.002) -> DataFrame:
    """Zone-id pairs carrying at least ``fraction`` of all trips, in one scan.

    Pair counts are partially aggregated in every task; the number of trips
    is their sum, a one-row total joined back by broadcast that Spark
    computes from the same shuffle, so the trips are read once.  The counts
    are exact, which is within any error the question allows, and the
    number of pairs is bounded by the square of the zone count.
    """
    pairs = with_grand_total(zone_pair_counts(trips), "trips", "__total")
    return pairs.where(F.col("trips") >= F.lit(fraction) * F.col("__total")).drop("__total")


def approx_distinct_zone_pairs(trips: DataFrame, year: int = 2024, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (pickup, drop-off) id pairs per pickup month.

    HyperLogLog++ sketches are merged across tasks; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    dated = trips.where(in_year(F.col(PICKUP), year))
    return dated.groupBy(F.month(PICKUP).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(F.struct(PU, DO), rsd).alias("pairs"),
    )


def zone_pair_travel_stats(trips: DataFrame, year: int = 2024, max_hours: int = 24) -> DataFrame:
    """Mean minutes and miles per zone pair over trips of at most ``max_hours``."""
    seconds = F.unix_timestamp(DROPOFF) - F.unix_timestamp(PICKUP)
    kept = trips.where(
        in_year(F.col(PICKUP), year)
        & (F.col(DROPOFF) > F.col(PICKUP))
        & (seconds <= max_hours * 3600)
    )
    return kept.groupBy(PU, DO).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(seconds / 60.0).alias("avg_duration_min"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def fastest_zone_routes(trips: DataFrame, zones: DataFrame, year: int = 2024, change_seconds: int = 300) -> DataFrame:
    """The fastest way by taxi from each zone to each other one, changing taxis where that is quicker.

    A ride takes the mean time of the trips between its two zones, in whole
    seconds; each change of taxi adds ``change_seconds``.  ``direct_seconds``
    is NULL where no trip goes straight.  Trips with a zone id outside the
    lookup are left out, as nobody can tell where to change.
    """
    stats = semi_join_known(zone_pair_travel_stats(trips, year), zones, PU, ZONE_ID)
    seconds = F.round(F.col("avg_duration_min") * 60).cast("long")
    rides = semi_join_known(stats, zones, DO, ZONE_ID).select(F.col(PU).alias("src"), F.col(DO).alias("dst"), seconds.alias("cost"))
    direct = rides.withColumnRenamed("cost", "direct_seconds")
    return cheapest_paths(rides, change_seconds).join(direct, ["src", "dst"], "left").select(
        F.col("src").alias(PU), F.col("dst").alias(DO), "direct_seconds", F.col("cost").alias("fastest_seconds"), F.col("legs").alias("rides")
    )


def busiest_hour_per_pickup_zone(trips: DataFrame) -> DataFrame:
    """For each pickup id, the hour of day with most pickups (ties to the lower hour)."""
    per_hour = count_by(trips.select(PU, F.hour(PICKUP).alias("hour")), [PU, "hour"], "n")
    best = per_hour.groupBy(PU).agg(
        F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour"))).alias("best"),
        F.sum("n").alias("total_trips"),
    )
    return best.select(
        PU,
        (-F.col("best.neg_hour")).cast("int").alias("busiest_hour"),
        F.col("best.n").alias("trips"),
        "total_trips",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the questions above return.

_CENTS = "sum(CAST(round({c} * 100) AS BIGINT)) / 100.0"


def _cents(c: str) -> str:
    return _CENTS.format(c=c)


INTRA_BOROUGH_TRIPS_SQL = """
SELECT Borough, CAST(sum(n) AS BIGINT) AS TotalTrips
FROM (SELECT PULocationID, DOLocationID, count(*) AS n FROM zone_trips GROUP BY ALL)
JOIN (
  SELECT a.LocationID AS PULocationID, b.LocationID AS DOLocationID, Borough
  FROM zones a JOIN zones b USING (Borough)
) USING (PULocationID, DOLocationID)
GROUP BY Borough
"""

ZONE_NAME_PAIR_COUNTS_SQL = """
SELECT z1.Zone AS PickupZone, z2.Zone AS DropoffZone, count(*) AS TotalTrips
FROM zone_trips t
JOIN zones z1 ON t.PULocationID = z1.LocationID
JOIN zones z2 ON t.DOLocationID = z2.LocationID
WHERE z1.Zone <> z2.Zone
GROUP BY 1, 2
"""

TOP_ZONE_PAIRS_SQL = ZONE_NAME_PAIR_COUNTS_SQL + " ORDER BY 3 DESC, 1, 2 LIMIT 20"

REVENUE_BY_PICKUP_BOROUGH_SQL = (
    "SELECT z.Borough AS Borough, "
    + ", ".join(f"{_cents(c)} AS {out}" for out, c in REVENUE_SUMS)
    + """
FROM zone_trips t JOIN zones z ON t.PULocationID = z.LocationID
GROUP BY 1 ORDER BY Total_Revenue DESC NULLS LAST, Borough NULLS LAST
"""
)

TRIPS_WITH_PICKUP_ZONE_SQL = """
SELECT t.VendorID, t.tpep_pickup_datetime, t.PULocationID, t.DOLocationID, t.total_amount,
       z.Borough AS PickupBorough, z.Zone AS PickupZone
FROM zone_trips t JOIN zones z ON t.PULocationID = z.LocationID
"""

TRIPS_WITH_BOTH_ZONES_SQL = """
SELECT t.VendorID, t.tpep_pickup_datetime, t.PULocationID, t.DOLocationID, t.total_amount,
       z1.Borough AS PickupBorough, z1.Zone AS PickupZone,
       z2.Borough AS DropoffBorough, z2.Zone AS DropoffZone
FROM zone_trips t
JOIN zones z1 ON t.PULocationID = z1.LocationID
JOIN zones z2 ON t.DOLocationID = z2.LocationID
"""

BOROUGH_FLOW_MATRIX_SQL = """
SELECT z1.Borough AS PickupBorough, z2.Borough AS DropoffBorough, count(*) AS trips
FROM zone_trips t
JOIN zones z1 ON t.PULocationID = z1.LocationID
JOIN zones z2 ON t.DOLocationID = z2.LocationID
GROUP BY 1, 2
"""

UNMATCHED_ZONE_IDS_SQL = """
SELECT 'pickup' AS role, PULocationID AS LocationID, count(*) AS trips FROM zone_trips
WHERE PULocationID NOT IN (SELECT LocationID FROM zones) GROUP BY 1, 2
UNION ALL
SELECT 'dropoff', DOLocationID, count(*) FROM zone_trips
WHERE DOLocationID NOT IN (SELECT LocationID FROM zones) GROUP BY 1, 2
"""

TRIPS_PER_PICKUP_ZONE_SQL = """
WITH c AS (
  SELECT PULocationID, count(*) AS trips FROM zone_trips
  WHERE year(tpep_pickup_datetime) = 2024 GROUP BY 1
), j AS (
  SELECT z.LocationID, z.Borough, z.Zone, coalesce(c.trips, 0) AS trips
  FROM zones z LEFT JOIN c ON c.PULocationID = z.LocationID
)
SELECT LocationID, Borough, Zone, trips,
       CASE WHEN sum(trips) OVER () > 0 THEN trips / sum(trips) OVER () ELSE 0.0 END AS share
FROM j
"""

TOP_PICKUP_ZONES_PER_BOROUGH_SQL = """
WITH c AS (SELECT PULocationID, count(*) AS trips FROM zone_trips GROUP BY 1),
r AS (
  SELECT z.Borough, z.LocationID, z.Zone, c.trips,
         row_number() OVER (PARTITION BY z.Borough ORDER BY c.trips DESC, z.LocationID) AS rank
  FROM zones z JOIN c ON c.PULocationID = z.LocationID
)
SELECT Borough, CAST(rank AS INTEGER) AS rank, LocationID, Zone, trips FROM r WHERE rank <= 3
"""

SHARED_ZONE_NAMES_SQL = """
SELECT Zone, count(*) AS ids, list_sort(list(LocationID)) AS location_ids,
       count(DISTINCT Borough) AS boroughs
FROM zones WHERE Zone IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

FARE_PER_MILE_BY_BOROUGH_SQL = f"""
SELECT z.Borough, count(*) AS trips, sum(trip_distance) AS miles, {_cents('fare_amount')} AS fare,
       ({_cents('fare_amount')}) / sum(trip_distance) AS fare_per_mile
FROM zone_trips t JOIN zones z ON t.PULocationID = z.LocationID
WHERE fare_amount > 0 AND trip_distance > 0
GROUP BY 1
"""

AIRPORT_PICKUPS_BY_VENDOR_SQL = f"""
SELECT VendorID, count(*) AS trips, {_cents('total_amount')} AS revenue
FROM zone_trips
WHERE PULocationID IN (SELECT LocationID FROM zones WHERE service_zone = 'Airports')
GROUP BY 1
"""

MEDIAN_FARE_BY_BOROUGH_SQL = """
SELECT z.Borough, count(fare_amount) AS trips,
       quantile_cont(fare_amount, 0.25) AS p25,
       quantile_cont(fare_amount, 0.5) AS median,
       quantile_cont(fare_amount, 0.75) AS p75
FROM zone_trips t JOIN zones z ON t.PULocationID = z.LocationID
WHERE fare_amount IS NOT NULL
GROUP BY 1
"""

ZONE_PAIR_COUNTS_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS trips FROM zone_trips GROUP BY 1, 2
"""

APPROX_HEAVY_ZONE_PAIRS_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS trips FROM zone_trips GROUP BY 1, 2
HAVING count(*) >= 0.002 * (SELECT count(*) FROM zone_trips)
"""

APPROX_DISTINCT_ZONE_PAIRS_SQL = """
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS trips,
       count(DISTINCT (PULocationID, DOLocationID)) AS pairs
FROM zone_trips WHERE year(tpep_pickup_datetime) = 2024 GROUP BY 1
"""

ZONE_PAIR_TRAVEL_STATS_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS trips,
       avg(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0) AS avg_duration_min,
       avg(trip_distance) AS avg_distance
FROM zone_trips
WHERE year(tpep_pickup_datetime) = 2024 AND tpep_dropoff_datetime > tpep_pickup_datetime
  AND date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) <= 86400
GROUP BY 1, 2
"""

BUSIEST_HOUR_PER_PICKUP_ZONE_SQL = """
WITH c AS (
  SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS n
  FROM zone_trips GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY n DESC, hour) AS rn,
         sum(n) OVER (PARTITION BY PULocationID) AS total_trips
  FROM c
)
SELECT PULocationID, hour AS busiest_hour, n AS trips, CAST(total_trips AS BIGINT) AS total_trips
FROM r WHERE rn = 1
"""
