"""Every question with an exact answer, compared with DuckDB SQL.

Runs over the sf0.01 tables and the small table copy with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from taxilens.jobs import batch, outputs
from taxilens.plans import calendar, coordinates, fleet, quality, refunds, zones
from tests.conftest import scale_dir
from tests.oracle import assert_same

CASES = {
    "match_refunds_to_trips": (outputs.match_refunds_to_trips, refunds.MATCH_REFUNDS_TO_TRIPS_SQL),
    "unusual_days_by_borough": (batch.unusual_days_by_borough, calendar.UNUSUAL_DAYS_BY_BOROUGH_SQL),
    "update_daily_zone_totals": (outputs.update_daily_zone_totals, calendar.UPDATE_DAILY_ZONE_TOTALS_SQL),
    "peak_trips_under_way_by_date": (batch.peak_trips_under_way_by_date, fleet.PEAK_TRIPS_UNDER_WAY_BY_DATE_SQL),
    "shareable_trips_by_borough": (batch.shareable_trips_by_borough, fleet.SHAREABLE_TRIPS_BY_BOROUGH_SQL),
    "combine_trip_years": (outputs.combine_trip_years, fleet.COMBINE_TRIP_YEARS_SQL),
    "hourly_pickup_centroid": (batch.hourly_pickup_centroid, coordinates.HOURLY_PICKUP_CENTROID_SQL),
    "hourly_pickup_centroid_by_day": (batch.hourly_pickup_centroid_by_day, coordinates.HOURLY_PICKUP_CENTROID_BY_DAY_SQL),
    "hourly_pickup_centroid_text": (batch.hourly_pickup_centroid_text, coordinates.HOURLY_PICKUP_CENTROID_TEXT_SQL),
    "hourly_pickup_centroid_lines": (batch.hourly_pickup_centroid_lines, coordinates.HOURLY_PICKUP_CENTROID_LINES_SQL),
    "drop_header_lines": (batch.drop_header_lines, coordinates.DROP_HEADER_LINES_SQL),
    "parse_pickup_fields_from_lines": (batch.parse_pickup_fields_from_lines, coordinates.PARSE_PICKUP_FIELDS_FROM_LINES_SQL),
    "parse_pickup_time_strict": (batch.parse_pickup_time_strict, coordinates.PARSE_PICKUP_TIME_STRICT_SQL),
    "type_trip_text": (batch.type_trip_text, coordinates.TYPE_TRIP_TEXT_SQL),
    "trip_duration_and_distance": (batch.trip_duration_and_distance, coordinates.TRIP_DURATION_AND_DISTANCE_SQL),
    "longest_trip_per_vendor": (batch.longest_trip_per_vendor, coordinates.LONGEST_TRIP_PER_VENDOR_SQL),
    "longest_trip_per_vendor_typed": (batch.longest_trip_per_vendor_typed, coordinates.LONGEST_TRIP_PER_VENDOR_TYPED_SQL),
    "longest_trip_per_vendor_nonzero": (batch.longest_trip_per_vendor_nonzero, coordinates.LONGEST_TRIP_PER_VENDOR_NONZERO_SQL),
    "pickup_grid_density": (batch.pickup_grid_density, coordinates.PICKUP_GRID_DENSITY_SQL),
    "latest_dropoff_near_pickup": (batch.latest_dropoff_near_pickup, coordinates.LATEST_DROPOFF_NEAR_PICKUP_SQL),
    "speed_outliers_by_vendor": (batch.speed_outliers_by_vendor, coordinates.SPEED_OUTLIERS_BY_VENDOR_SQL),
    "top_zone_pairs": (batch.top_zone_pairs, zones.TOP_ZONE_PAIRS_SQL),
    "zone_name_pair_counts": (batch.zone_name_pair_counts, zones.ZONE_NAME_PAIR_COUNTS_SQL),
    "revenue_by_pickup_borough": (batch.revenue_by_pickup_borough, zones.REVENUE_BY_PICKUP_BOROUGH_SQL),
    "trips_with_pickup_zone": (batch.trips_with_pickup_zone, zones.TRIPS_WITH_PICKUP_ZONE_SQL),
    "trips_with_both_zones": (batch.trips_with_both_zones, zones.TRIPS_WITH_BOTH_ZONES_SQL),
    "borough_flow_matrix": (batch.borough_flow_matrix, zones.BOROUGH_FLOW_MATRIX_SQL),
    "unmatched_zone_ids": (batch.unmatched_zone_ids, zones.UNMATCHED_ZONE_IDS_SQL),
    "trips_per_pickup_zone": (batch.trips_per_pickup_zone, zones.TRIPS_PER_PICKUP_ZONE_SQL),
    "top_pickup_zones_per_borough": (batch.top_pickup_zones_per_borough, zones.TOP_PICKUP_ZONES_PER_BOROUGH_SQL),
    "shared_zone_names": (batch.shared_zone_names, zones.SHARED_ZONE_NAMES_SQL),
    "fare_per_mile_by_borough": (batch.fare_per_mile_by_borough, zones.FARE_PER_MILE_BY_BOROUGH_SQL),
    "airport_pickups_by_vendor": (batch.airport_pickups_by_vendor, zones.AIRPORT_PICKUPS_BY_VENDOR_SQL),
    "median_fare_by_borough": (batch.median_fare_by_borough, zones.MEDIAN_FARE_BY_BOROUGH_SQL),
    "zone_pair_counts": (batch.zone_pair_counts, zones.ZONE_PAIR_COUNTS_SQL),
    "approx_heavy_zone_pairs": (batch.approx_heavy_zone_pairs, zones.APPROX_HEAVY_ZONE_PAIRS_SQL),
    "zone_pair_travel_stats": (batch.zone_pair_travel_stats, zones.ZONE_PAIR_TRAVEL_STATS_SQL),
    "busiest_hour_per_pickup_zone": (batch.busiest_hour_per_pickup_zone, zones.BUSIEST_HOUR_PER_PICKUP_ZONE_SQL),
    "night_trips_per_vendor_by_month": (batch.night_trips_per_vendor_by_month, calendar.NIGHT_TRIPS_PER_VENDOR_BY_MONTH_SQL),
    "night_trip_share_by_vendor": (batch.night_trip_share_by_vendor, calendar.NIGHT_TRIP_SHARE_BY_VENDOR_SQL),
    "daily_trip_counts": (batch.daily_trip_counts, calendar.DAILY_TRIP_COUNTS_SQL),
    "trips_by_weekday_hour": (batch.trips_by_weekday_hour, calendar.TRIPS_BY_WEEKDAY_HOUR_SQL),
    "rolling_weekly_trips_by_borough": (batch.rolling_weekly_trips_by_borough, calendar.ROLLING_WEEKLY_TRIPS_BY_BOROUGH_SQL),
    "monthly_revenue_change_by_borough": (batch.monthly_revenue_change_by_borough, calendar.MONTHLY_REVENUE_CHANGE_BY_BOROUGH_SQL),
    "trip_duration_percentiles_by_hour": (batch.trip_duration_percentiles_by_hour, calendar.TRIP_DURATION_PERCENTILES_BY_HOUR_SQL),
    "average_speed_by_hour": (batch.average_speed_by_hour, calendar.AVERAGE_SPEED_BY_HOUR_SQL),
    "vendor_share_by_month": (batch.vendor_share_by_month, calendar.VENDOR_SHARE_BY_MONTH_SQL),
    "vendor_daily_summary": (batch.vendor_daily_summary, calendar.VENDOR_DAILY_SUMMARY_SQL),
    "refunds_by_vendor_month": (batch.refunds_by_vendor_month, calendar.REFUNDS_BY_VENDOR_MONTH_SQL),
    "tip_rate_by_pickup_hour": (batch.tip_rate_by_pickup_hour, calendar.TIP_RATE_BY_PICKUP_HOUR_SQL),
    "out_of_period_trips_by_month": (batch.out_of_period_trips_by_month, calendar.OUT_OF_PERIOD_TRIPS_BY_MONTH_SQL),
    "revenue_by_payment_type": (batch.revenue_by_payment_type, calendar.REVENUE_BY_PAYMENT_TYPE_SQL),
    "passenger_count_distribution": (batch.passenger_count_distribution, calendar.PASSENGER_COUNT_DISTRIBUTION_SQL),
    "trip_distance_histogram": (batch.trip_distance_histogram, calendar.TRIP_DISTANCE_HISTOGRAM_SQL),
    "duplicate_trip_summary": (batch.duplicate_trip_summary, quality.DUPLICATE_TRIP_SUMMARY_SQL),
    "zone_trip_quality_report": (batch.zone_trip_quality_report, quality.ZONE_TRIP_QUALITY_REPORT_SQL),
    "intra_borough_trips": (outputs.intra_borough_trips, zones.INTRA_BOROUGH_TRIPS_SQL),
    "night_trips_per_vendor": (outputs.night_trips_per_vendor, calendar.NIGHT_TRIPS_PER_VENDOR_SQL),
    "dedupe_zone_trips": (outputs.dedupe_zone_trips, quality.DEDUPE_ZONE_TRIPS_SQL),
    "quarantine_invalid_zone_trips": (outputs.quarantine_invalid_zone_trips, quality.VALID_ZONE_TRIPS_SQL),
    "validate_trip_text": (outputs.validate_trip_text, coordinates.VALIDATE_TRIP_TEXT_SQL),
    "partition_trips_by_month": (outputs.partition_trips_by_month, calendar.ROWS_PER_PICKUP_MONTH_SQL),
    "trip_report_suite": (outputs.trip_report_suite, outputs.TRIP_REPORT_SUITE_SQL),
    "intra_borough_trips_sql": (batch.intra_borough_trips_sql, zones.INTRA_BOROUGH_TRIPS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    data_dir = scale_dir(scale)
    assert_same(job(spark, data_dir), sql, data_dir)
