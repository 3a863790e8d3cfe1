"""Refunds and the trips they cancel.

A refund is a second record of a trip with every amount reversed.  Revenue is
right only if both records are left out together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.money import cents

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
#: Columns in which a refund equals the trip it cancels; the times first, as they alone put most trips in order.
TRIP = (PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance", "VendorID")
CANCELLED, OPEN_REFUND, STANDING = "cancelled", "open_refund", "standing"


def match_refunds(trips: DataFrame) -> DataFrame:
    """All trips with their ``outcome``.

    ``cancelled`` marks a refund and the charge it cancels, ``open_refund`` a
    refund without such a charge, ``standing`` every other row.  Refund and
    charge agree in :data:`TRIP` (NULL matches NULL) and their totals add up to
    zero.  Of several equal refunds and charges as many as possible are
    matched, the first refund with the first charge and so on.

    One shuffle brings the records of a trip together; a trip has a handful of
    them, however many trips its zone or vendor has.  It carries the columns of
    ``trips`` alone, as everything derived from them is added after it.
    """
    amount = cents(F.col("total_amount"))
    # Without the distance: windows treat 0.0 and -0.0 as one value, so Spark would shuffle once more for a double.
    near = [c for c in TRIP if c != "trip_distance"]
    together = Window.partitionBy(*TRIP, "__amount")
    refunds_first = together.orderBy("__sign", F.xxhash64(*trips.columns))
    placed = (
        trips.repartition(*near, F.abs(amount))
        .withColumns({"__amount": F.abs(amount), "__sign": F.signum(amount).cast("int")})
        .withColumn("__row", F.row_number().over(refunds_first))
        .withColumns({n: F.count(F.when(F.col("__sign") == s, 1)).over(together) for n, s in (("__charges", 1), ("__refunds", -1))})
    )
    place = F.when(F.col("__sign") < 0, F.col("__row")).otherwise(F.col("__row") - F.col("__refunds"))
    matched = (F.col("__sign") != 0) & (place <= F.least("__charges", "__refunds"))
    outcome = F.when(matched, CANCELLED).when(F.col("__sign") < 0, OPEN_REFUND).otherwise(STANDING)
    return placed.withColumn("outcome", outcome).select(*trips.columns, "outcome")


def refund_report(matched: DataFrame) -> DataFrame:
    """Charges, refunds, matched refunds and the value of the others, per vendor and pickup month."""
    month = F.trunc(F.to_date(PICKUP), "month").alias("pickup_month")
    total, outcome = F.col("total_amount"), F.col("outcome")
    is_open = outcome == OPEN_REFUND
    return (
        matched.where(total != 0)
        .groupBy("VendorID", month)
        .agg(
            F.count_if(total > 0).alias("charges"),
            F.count_if(total < 0).alias("refunds"),
            F.count_if((total < 0) & (outcome == CANCELLED)).alias("matched"),
            (F.sum(F.when(is_open, cents(total)).otherwise(0)) / 100.0).alias("unmatched_value"),
        )
    )


# Reference SQL (DuckDB dialect): a trip's refunds and charges cancel each other as far as both go.
MATCH_REFUNDS_TO_TRIPS_SQL = """
WITH records AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, total_amount
  FROM zone_trips
  UNION ALL
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, total_amount
  FROM new_zone_trips
), same AS (
  SELECT VendorID, tpep_pickup_datetime, abs(CAST(round(total_amount * 100) AS BIGINT)) AS amount,
         count(*) FILTER (total_amount > 0) AS charges, count(*) FILTER (total_amount < 0) AS refunds
  FROM records
  WHERE total_amount <> 0
  GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, amount
)
SELECT VendorID, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
       CAST(sum(charges) AS BIGINT) AS charges, CAST(sum(refunds) AS BIGINT) AS refunds,
       CAST(sum(least(charges, refunds)) AS BIGINT) AS matched,
       -sum((refunds - least(charges, refunds)) * amount) / 100.0 AS unmatched_value
FROM same
GROUP BY ALL
"""
