"""Column names and types of the trip tables."""

from __future__ import annotations

# Columns of the 2024 zone-located trip records, in file order.
ZONE_TRIP_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
)

# Columns of the 2015 coordinate-located trip records, in file order.
GEO_TRIP_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "RateCodeID",
    "store_and_fwd_flag",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

# The header line of the raw 2015 trip file.
GEO_TRIP_HEADER = ",".join(GEO_TRIP_COLUMNS)

# The header lines of the raw 2024 trip file and of the zone lookup file.
ZONE_TRIP_HEADER = ",".join(ZONE_TRIP_COLUMNS)
ZONE_LOOKUP_HEADER = '"LocationID","Borough","Zone","service_zone"'

# Spark types of the 2024 trips, keyed by column.
ZONE_TRIP_TYPES = {
    "VendorID": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "PULocationID": "int",
    "DOLocationID": "int",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "Airport_fee": "double",
}

# Spark types of the typed 2015 table, keyed by column.
GEO_TRIP_TYPES = {
    "VendorID": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "RateCodeID": "int",
    "store_and_fwd_flag": "string",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
}

GEO_INT_COLUMNS = tuple(c for c, t in GEO_TRIP_TYPES.items() if t == "int")
GEO_DOUBLE_COLUMNS = tuple(c for c, t in GEO_TRIP_TYPES.items() if t == "double")
GEO_TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")

# Money columns summed by the revenue report, with their output names.
REVENUE_SUMS = (
    ("Fare", "fare_amount"),
    ("Tips", "tip_amount"),
    ("Tolls", "tolls_amount"),
    ("Extras", "extra"),
    ("MTA_Tax", "mta_tax"),
    ("Congestion", "congestion_surcharge"),
    ("Airport_Fee", "Airport_fee"),
    ("Total_Revenue", "total_amount"),
)

# Parts that make up total_amount when a trip is recorded consistently.
TOTAL_PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
)
