"""Read-only questions as jobs of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.plans import calendar, coordinates, fleet, quality, zones
from taxilens.sources.tables import read_table


def _zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_trips")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def _geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_trips")


def _text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_trip_text")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_trip_lines")


# Coordinate-located 2015 trips.

def hourly_pickup_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinates.hourly_pickup_centroid(_geo(spark, data_dir))


def latest_dropoff_near_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a taxi last became free near each pickup."""
    return coordinates.latest_dropoff_near_pickup(_geo(spark, data_dir))


def hourly_pickup_centroid_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinates.hourly_pickup_centroid_by_day(_geo(spark, data_dir))


def hourly_pickup_centroid_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinates.hourly_pickup_centroid_text(_text(spark, data_dir))


def hourly_pickup_centroid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinates.hourly_pickup_centroid_lines(_lines(spark, data_dir))


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinates.drop_header_lines(_lines(spark, data_dir))


def parse_pickup_fields_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinates.parse_pickup_fields_from_lines(_lines(spark, data_dir))


def parse_pickup_time_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinates.parse_pickup_time_strict(_text(spark, data_dir))


def type_trip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinates.type_trip_text(_text(spark, data_dir))


def trip_duration_and_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinates.trip_duration_and_distance(_geo(spark, data_dir))


def longest_trip_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinates.longest_trip_per_vendor(_text(spark, data_dir))


def longest_trip_per_vendor_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinates.longest_trip_per_vendor_typed(_geo(spark, data_dir))


def longest_trip_per_vendor_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinates.longest_trip_per_vendor_nonzero(_geo(spark, data_dir))


def pickup_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinates.pickup_grid_density(_geo(spark, data_dir))


def speed_outliers_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinates.speed_outliers_by_vendor(_geo(spark, data_dir))


# Zone-located 2024 trips with the zone lookup.

def top_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.top_zone_pairs(_zone_trips(spark, data_dir), _zones(spark, data_dir))


def zone_name_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_name_pair_counts(_zone_trips(spark, data_dir), _zones(spark, data_dir))


def revenue_by_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.revenue_by_pickup_borough(_zone_trips(spark, data_dir), _zones(spark, data_dir))


def trips_with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.trips_with_pickup_zone(_zone_trips(spark, data_dir), _zones(spark, data_dir))


def trips_with_both_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.trips_with_both_zones(_zone_trips(spark, data_dir), _zones(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.borough_flow_matrix(_zone_trips(spark, data_dir), _zones(spark, data_dir))


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.unmatched_zone_ids(_zone_trips(spark, data_dir), _zones(spark, data_dir))


def trips_per_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.trips_per_pickup_zone(_zone_trips(spark, data_dir), _zones(spark, data_dir))


def top_pickup_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.top_pickup_zones_per_borough(_zone_trips(spark, data_dir), _zones(spark, data_dir))


def shared_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.shared_zone_names(_zones(spark, data_dir))


def fare_per_mile_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.fare_per_mile_by_borough(_zone_trips(spark, data_dir), _zones(spark, data_dir))


def airport_pickups_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.airport_pickups_by_vendor(_zone_trips(spark, data_dir), _zones(spark, data_dir))


def median_fare_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.median_fare_by_borough(_zone_trips(spark, data_dir), _zones(spark, data_dir))


def approx_fare_quantiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.approx_fare_quantiles_by_borough(_zone_trips(spark, data_dir), _zones(spark, data_dir))


def zone_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_pair_counts(_zone_trips(spark, data_dir))


def approx_heavy_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.approx_heavy_zone_pairs(_zone_trips(spark, data_dir))


def approx_distinct_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.approx_distinct_zone_pairs(_zone_trips(spark, data_dir))


def zone_pair_travel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_pair_travel_stats(_zone_trips(spark, data_dir))


def busiest_hour_per_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.busiest_hour_per_pickup_zone(_zone_trips(spark, data_dir))


# Calendar reports.

def night_trips_per_vendor_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.night_trips_per_vendor_by_month(_zone_trips(spark, data_dir))


def night_trip_share_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.night_trip_share_by_vendor(_zone_trips(spark, data_dir))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.daily_trip_counts(_zone_trips(spark, data_dir))


def trips_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.trips_by_weekday_hour(_zone_trips(spark, data_dir))


def rolling_weekly_trips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, lookup = _zone_trips(spark, data_dir), _zones(spark, data_dir)
    return calendar.rolling_weekly_trips_by_borough(trips, lookup)


def monthly_revenue_change_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, lookup = _zone_trips(spark, data_dir), _zones(spark, data_dir)
    return calendar.monthly_revenue_change_by_borough(trips, lookup)


def trip_duration_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.trip_duration_percentiles_by_hour(_zone_trips(spark, data_dir))


def average_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.average_speed_by_hour(_zone_trips(spark, data_dir))


def vendor_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.vendor_share_by_month(_zone_trips(spark, data_dir))


def vendor_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.vendor_daily_summary(_zone_trips(spark, data_dir))


def refunds_by_vendor_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.refunds_by_vendor_month(_zone_trips(spark, data_dir))


def tip_rate_by_pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.tip_rate_by_pickup_hour(_zone_trips(spark, data_dir))


def out_of_period_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.out_of_period_trips_by_month(_zone_trips(spark, data_dir))


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.revenue_by_payment_type(_zone_trips(spark, data_dir))


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.passenger_count_distribution(_zone_trips(spark, data_dir))


def trip_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.trip_distance_histogram(_zone_trips(spark, data_dir))


# Data quality.

def duplicate_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_trip_summary(_zone_trips(spark, data_dir))


def zone_trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.zone_trip_quality_report(_zone_trips(spark, data_dir), _zones(spark, data_dir))


def intra_borough_trips_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips within one borough, computed through SQL over views named trips and zones."""
    return zones.intra_borough_trips_sql(spark, _zone_trips(spark, data_dir), _zones(spark, data_dir))


# Fleet questions.

def peak_trips_under_way_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.peak_trips_under_way_by_date(_zone_trips(spark, data_dir))


def shareable_trips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.shareable_trips_by_borough(_zone_trips(spark, data_dir), _zones(spark, data_dir))


def unusual_days_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.unusual_days_by_borough(_zone_trips(spark, data_dir), _zones(spark, data_dir))
