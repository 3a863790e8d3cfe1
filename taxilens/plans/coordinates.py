"""Questions over the 2015 trips located by coordinates.

The same trips arrive in three shapes: a typed table, a table of text
fields read by header name, and the raw file lines.  Each shape has its own
typing rules, and the hourly-centroid question is answered over all three.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.geo import on_earth
from taxilens.functions.text import (
    decimal_from_text,
    int_from_text,
    lenient_time,
    strict_time,
)
from taxilens.functions.time import duration_minutes, hour_start
from taxilens.operators.aggregates import mean_by, sort_by_key, sum_count_mean_by, top_row_per_group
from taxilens.operators.asof import latest_before
from taxilens.operators.filters import drop_header_lines as _drop_header
from taxilens.operators.columns import (
    cast_columns,
    project_columns,
    with_duration_minutes,
    with_haversine_km,
    with_hour,
    with_timestamp,
    with_timestamp_strict,
)
from taxilens.operators.filters import (
    filter_nonzero_coords,
    filter_text_sentinel,
    filter_valid_trips,
    records_from_lines,
)
from taxilens.schemas import (
    GEO_DOUBLE_COLUMNS,
    GEO_INT_COLUMNS,
    GEO_TIME_COLUMNS,
    GEO_TRIP_COLUMNS,
    GEO_TRIP_HEADER,
    GEO_TRIP_TYPES,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PU_LAT, PU_LON = "pickup_latitude", "pickup_longitude"
DO_LAT, DO_LON = "dropoff_latitude", "dropoff_longitude"

# Zero-based positions of pickup time, longitude and latitude in a raw line.
LINE_TIME_FIELD, LINE_LON_FIELD, LINE_LAT_FIELD = 1, 5, 6
# Fewest fields a raw line needs to carry the pickup fields.
LINE_MIN_FIELDS = 7


def _centroid(df: DataFrame, hour: Column) -> DataFrame:
    return sort_by_key(
        mean_by(df, [hour.alias("hour")], {"avg_latitude": PU_LAT, "avg_longitude": PU_LON}),
        "hour",
    )


def hourly_pickup_centroid(trips: DataFrame) -> DataFrame:
    """Mean pickup position per hour of day over typed trips.

    Zero and NULL coordinates are left out; NaN is kept and makes its hour's
    mean NaN.  All dates pool into 24 hours; sorted by hour, NULL first.
    """
    return _centroid(filter_nonzero_coords(trips, PU_LAT, PU_LON), F.hour(PICKUP))


def hourly_pickup_centroid_by_day(trips: DataFrame) -> DataFrame:
    """Mean non-zero pickup position per calendar date and hour."""
    kept = filter_nonzero_coords(trips, PU_LAT, PU_LON)
    return kept.groupBy(hour_start(F.col(PICKUP)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(PU_LAT).alias("avg_latitude"),
        F.avg(PU_LON).alias("avg_longitude"),
    )


def parse_pickup_time_strict(text: DataFrame) -> DataFrame:
    """The text pickup time, its strict parse and the parsed hour."""
    parsed = with_timestamp_strict(project_columns(text, pickup_text=PICKUP), "pickup_text", "pickup_time")
    return with_hour(parsed, "pickup_time")


def hourly_pickup_centroid_text(text: DataFrame) -> DataFrame:
    """Hourly centroid over text fields.

    Zero is tested on the text, so only the exact text ``0`` is left out
    (``0.0`` passes and counts as 0.0).  Times that are not strict form one
    NULL-hour group.  Non-numeric coordinates become NULL and each mean
    skips its own NULLs.
    """
    kept = filter_text_sentinel(text, [PU_LAT, PU_LON], "0")
    typed = kept.select(
        F.hour(strict_time(F.col(PICKUP))).alias("hour"),
        decimal_from_text(F.col(PU_LAT)).alias(PU_LAT),
        decimal_from_text(F.col(PU_LON)).alias(PU_LON),
    )
    return _centroid(typed, F.col("hour"))


def hourly_pickup_centroid_csv(fields: DataFrame) -> DataFrame:
    """:func:`hourly_pickup_centroid_text` over the fields of a CSV file, found by header name.

    ``fields`` comes from :func:`taxilens.sources.tables.read_csv_strings`.
    Further copies of the header inside the file are left out, and a quoted
    empty field is missing like an unquoted one.
    """
    header = reduce(and_, (F.col(c).eqNullSafe(F.lit(c)) for c in fields.columns))
    used = {c: F.nullif(F.col(c), F.lit("")) for c in (PICKUP, PU_LAT, PU_LON)}
    return hourly_pickup_centroid_text(project_columns(fields.where(~header), **used))


def drop_header_lines(lines: DataFrame, header: str = GEO_TRIP_HEADER) -> DataFrame:
    """Every raw line except exact copies of the header."""
    return _drop_header(lines, header)


def parse_pickup_fields_from_lines(lines: DataFrame, header: str = GEO_TRIP_HEADER) -> DataFrame:
    """Typed pickup time and position from raw lines.

    Lines are split at every comma with no quote handling.  A line is kept
    when it has at least seven fields, field 1 is a strict time and fields 5
    and 6 are numbers; other lines are dropped.  Zero coordinates stay.
    """
    fields = {
        PICKUP: (LINE_TIME_FIELD, "strict_timestamp"),
        PU_LON: (LINE_LON_FIELD, "double"),
        PU_LAT: (LINE_LAT_FIELD, "double"),
    }
    return records_from_lines(drop_header_lines(lines, header), fields)


def hourly_pickup_centroid_lines(lines: DataFrame, header: str = GEO_TRIP_HEADER) -> DataFrame:
    """Hourly centroid from raw lines; every line that does not parse is dropped.

    The means are merged sums over one count per hour, as a map-side
    combine of (latitude, longitude, 1) triples would compute them.
    """
    points = filter_nonzero_coords(parse_pickup_fields_from_lines(lines, header), PU_LAT, PU_LON)
    means = sum_count_mean_by(
        points, [F.hour(PICKUP).alias("hour")], {"avg_latitude": PU_LAT, "avg_longitude": PU_LON}
    )
    return sort_by_key(means, "hour")


def with_duration_and_distance(
    df: DataFrame, distance: str = "haversine_km", duration: str = "duration_min"
) -> DataFrame:
    """Add signed wall-clock minutes and great-circle kilometres."""
    return with_haversine_km(with_duration_minutes(df, PICKUP, DROPOFF, duration), PU_LAT, PU_LON, DO_LAT, DO_LON, distance)


def trip_duration_and_distance(trips: DataFrame) -> DataFrame:
    """Each trip with its duration in minutes and distance in km."""
    cols = ["VendorID", PICKUP, DROPOFF, PU_LON, PU_LAT, DO_LON, DO_LAT]
    return with_duration_and_distance(trips.select(*cols))


def _longest(trips: DataFrame) -> DataFrame:
    measured = with_duration_and_distance(trips, distance="haversine_distance")
    valid = filter_valid_trips(measured, (PU_LAT, PU_LON, DO_LAT, DO_LON))
    return top_row_per_group(
        valid,
        ["VendorID"],
        [F.col("haversine_distance"), -F.col("duration_min")],
        ["haversine_distance", "duration_min"],
    )


def longest_trip_per_vendor_typed(trips: DataFrame) -> DataFrame:
    """Per vendor, the longest trip of positive duration and its duration.

    Zero and out-of-range coordinates stay, NaN distances rank highest and
    ties go to the shorter duration.  NULL vendors form one group.
    """
    return _longest(trips)


def longest_trip_per_vendor_nonzero(trips: DataFrame) -> DataFrame:
    """:func:`longest_trip_per_vendor_typed` over trips with both ends on earth."""
    real = trips.where(on_earth(F.col(PU_LAT), F.col(PU_LON)) & on_earth(F.col(DO_LAT), F.col(DO_LON)))
    return _longest(real)


def longest_trip_per_vendor(text: DataFrame) -> DataFrame:
    """Per vendor, the longest trip of positive duration in the text trips.

    Coordinates are narrowed to single precision before the distance is
    computed in double precision; times parse leniently.  The parsed row comes
    out of a generator, so that later filters use it instead of parsing again.
    """
    parsed = F.struct(
        int_from_text(F.col("VendorID")).alias("VendorID"),
        lenient_time(F.col(PICKUP)).alias(PICKUP),
        lenient_time(F.col(DROPOFF)).alias(DROPOFF),
        *(
            decimal_from_text(F.col(c), "float").cast("double").alias(c)
            for c in (PU_LAT, PU_LON, DO_LAT, DO_LON)
        ),
    )
    return _longest(text.select(F.inline(F.array(parsed))))


def pickup_grid_density(trips: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Pickups per grid cell of ``1 / cells_per_degree`` degrees.

    A cell is named by the integer floor of its south-west corner times
    ``cells_per_degree``.
    """
    real = trips.where(on_earth(F.col(PU_LAT), F.col(PU_LON)))
    cells = real.select(
        F.floor(F.col(PU_LAT) * cells_per_degree).cast("int").alias("cell_lat"),
        F.floor(F.col(PU_LON) * cells_per_degree).cast("int").alias("cell_lon"),
    )
    return cells.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("trips"))


def latest_dropoff_near_pickup(trips: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """For each pickup at a real position, when a taxi last became free in its grid cell, and how long before.

    One row for each trip, repeated trips included.  Only trips that end after
    their start free a taxi; a drop-off in the pickup's own second is too late.
    Without an earlier drop-off in the cell, the last two columns are NULL.
    """
    cell = lambda at, name: F.floor(F.col(at) * cells_per_degree).cast("int").alias(name)
    pickups = trips.where(on_earth(F.col(PU_LAT), F.col(PU_LON))).select(
        "VendorID", PICKUP, cell(PU_LAT, "cell_lat"), cell(PU_LON, "cell_lon")
    )
    freed = trips.where(on_earth(F.col(DO_LAT), F.col(DO_LON)) & (F.col(DROPOFF) > F.col(PICKUP))).select(
        F.col(DROPOFF).alias("latest_dropoff"), cell(DO_LAT, "cell_lat"), cell(DO_LON, "cell_lon")
    )
    found = latest_before(pickups, freed, ["cell_lat", "cell_lon"], PICKUP, "latest_dropoff")
    return found.withColumn("minutes_before", duration_minutes(F.col("latest_dropoff"), F.col(PICKUP)))


def speed_outliers_by_vendor(trips: DataFrame, max_kmh: float = 120.0) -> DataFrame:
    """Per vendor, trips checked and those faster than ``max_kmh`` in a straight line."""
    real = trips.where(on_earth(F.col(PU_LAT), F.col(PU_LON)) & on_earth(F.col(DO_LAT), F.col(DO_LON)))
    measured = with_duration_and_distance(real).where(F.col("duration_min") > 0)
    speed = F.col("haversine_km") / (F.col("duration_min") / 60.0)
    return measured.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(speed > max_kmh, 1)).alias("outliers"),
    )


def type_trip_text(text: DataFrame) -> DataFrame:
    """Text trips with the column types of the typed table; bad values NULL."""
    return cast_columns(text.select(*GEO_TRIP_COLUMNS), GEO_TRIP_TYPES)


# Order in which text rows are checked; the first failing rule is the reason.
TEXT_REASONS = ("missing_field", "bad_time", "bad_number")
VALID = "valid"


def text_row_reason() -> Column:
    """The first rule a text trip row breaks, or ``valid``.

    * ``missing_field``: vendor, either time or either pickup coordinate is NULL
    * ``bad_time``: either time is not a strict time
    * ``bad_number``: a non-NULL numeric field is not a finite decimal number,
      or a code field is not an integer
    """
    required = ["VendorID", PICKUP, DROPOFF, PU_LAT, PU_LON]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    bad_time = strict_time(F.col(PICKUP)).isNull() | strict_time(F.col(DROPOFF)).isNull()
    bad_number = F.lit(False)
    for c in GEO_DOUBLE_COLUMNS:
        value = decimal_from_text(F.col(c), allow_special=False)
        finite = value.isNotNull() & (F.abs(value) < F.lit(float("inf")))
        bad_number = bad_number | (F.col(c).isNotNull() & ~finite)
    for c in GEO_INT_COLUMNS:
        bad_number = bad_number | (F.col(c).isNotNull() & int_from_text(F.col(c)).isNull())
    return (
        F.when(missing, "missing_field")
        .when(bad_time, "bad_time")
        .when(bad_number, "bad_number")
        .otherwise(VALID)
    )


def classify_trip_text(text: DataFrame) -> DataFrame:
    """Text trips with a ``reason`` column (``valid`` or the first rule broken)."""
    return text.withColumn("reason", text_row_reason())


def split_trip_text(text: DataFrame) -> DataFrame:
    """Text trips typed as the typed table, with ``outcome``, ``reason`` and the ``original`` text.

    ``outcome`` is ``valid`` or ``quarantined``.  A quarantined row keeps what
    could be typed and its original fields; a valid one needs no original.
    """
    bad = F.col("reason") != VALID
    original = F.when(bad, F.struct(*GEO_TRIP_COLUMNS))
    kept = classify_trip_text(text).select(*GEO_TRIP_COLUMNS, "reason", original.alias("original"))
    others = {c: t for c, t in GEO_TRIP_TYPES.items() if c not in GEO_TIME_COLUMNS}
    typed = with_timestamp(with_timestamp(cast_columns(kept, others), PICKUP), DROPOFF)
    return typed.withColumn("outcome", F.when(bad, "quarantined").otherwise("valid"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the questions above return.

def _sql_strict_time(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} "
        f"[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END"
    )


def _sql_lenient_time(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}"
        f"([ T][0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}(\\.[0-9]+)?)?') "
        f"THEN try_cast({x} AS TIMESTAMP) END"
    )


def _sql_number(x: str, dtype: str = "DOUBLE") -> str:
    t = f"trim({x})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN try_cast({t} AS {dtype}) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN CAST('nan' AS {dtype}) "
        f"WHEN regexp_full_match(lower({t}), '\\+?inf(inity)?') THEN CAST('inf' AS {dtype}) "
        f"WHEN regexp_full_match(lower({t}), '-inf(inity)?') THEN CAST('-inf' AS {dtype}) END"
    )


def _sql_int(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN try_cast(trim({x}) AS INTEGER) END"


def _sql_haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"(sin(radians({lat2} - {lat1}) / 2) * sin(radians({lat2} - {lat1}) / 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * "
        f"sin(radians({lon2} - {lon1}) / 2) * sin(radians({lon2} - {lon1}) / 2))"
    )
    capped = f"(CASE WHEN {a} > 1 AND NOT isnan({a}) THEN 1.0 ELSE {a} END)"
    return f"(2 * 6371.0 * atan2(sqrt({capped}), sqrt(1 - {capped})))"


def _sql_minutes(a: str, b: str) -> str:
    return f"((epoch_ms({b}) // 1000 - epoch_ms({a}) // 1000) / 60.0)"


HOURLY_PICKUP_CENTROID_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       avg(pickup_latitude) AS avg_latitude,
       avg(pickup_longitude) AS avg_longitude
FROM geo_trips
WHERE pickup_latitude <> 0 AND pickup_longitude <> 0
GROUP BY 1
ORDER BY 1 NULLS FIRST
"""

HOURLY_PICKUP_CENTROID_BY_DAY_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start,
       count(*) AS trips,
       avg(pickup_latitude) AS avg_latitude,
       avg(pickup_longitude) AS avg_longitude
FROM geo_trips
WHERE pickup_latitude <> 0 AND pickup_longitude <> 0
GROUP BY 1
"""

PARSE_PICKUP_TIME_STRICT_SQL = f"""
SELECT tpep_pickup_datetime AS pickup_text,
       {_sql_strict_time('tpep_pickup_datetime')} AS pickup_time,
       CAST(hour({_sql_strict_time('tpep_pickup_datetime')}) AS INTEGER) AS hour
FROM geo_trip_text
"""

HOURLY_PICKUP_CENTROID_TEXT_SQL = f"""
SELECT CAST(hour({_sql_strict_time('tpep_pickup_datetime')}) AS INTEGER) AS hour,
       avg({_sql_number('pickup_latitude')}) AS avg_latitude,
       avg({_sql_number('pickup_longitude')}) AS avg_longitude
FROM geo_trip_text
WHERE pickup_latitude <> '0' AND pickup_longitude <> '0'
GROUP BY 1
ORDER BY 1 NULLS FIRST
"""

DROP_HEADER_LINES_SQL = f"""
SELECT value FROM geo_trip_lines WHERE value <> '{GEO_TRIP_HEADER}'
"""

PARSE_PICKUP_FIELDS_FROM_LINES_SQL = f"""
WITH f AS (
  SELECT string_split(value, ',') AS p FROM geo_trip_lines
  WHERE value <> '{GEO_TRIP_HEADER}'
), t AS (
  SELECT {_sql_strict_time('p[2]')} AS tpep_pickup_datetime,
         {_sql_number('p[6]')} AS pickup_longitude,
         {_sql_number('p[7]')} AS pickup_latitude
  FROM f WHERE len(p) >= 7
)
SELECT * FROM t
WHERE tpep_pickup_datetime IS NOT NULL AND pickup_longitude IS NOT NULL
  AND pickup_latitude IS NOT NULL
"""

HOURLY_PICKUP_CENTROID_LINES_SQL = f"""
WITH p AS ({PARSE_PICKUP_FIELDS_FROM_LINES_SQL})
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       sum(pickup_latitude) / count(*) AS avg_latitude,
       sum(pickup_longitude) / count(*) AS avg_longitude
FROM p WHERE pickup_latitude <> 0 AND pickup_longitude <> 0
GROUP BY 1 ORDER BY 1
"""

TRIP_DURATION_AND_DISTANCE_SQL = f"""
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       {_sql_minutes('tpep_pickup_datetime', 'tpep_dropoff_datetime')} AS duration_min,
       {_sql_haversine('pickup_latitude', 'pickup_longitude', 'dropoff_latitude', 'dropoff_longitude')}
         AS haversine_km
FROM geo_trips
"""


def _sql_longest(source: str) -> str:
    return f"""
WITH m AS (
  SELECT VendorID,
         {_sql_haversine('pickup_latitude', 'pickup_longitude', 'dropoff_latitude', 'dropoff_longitude')}
           AS haversine_distance,
         {_sql_minutes('tpep_pickup_datetime', 'tpep_dropoff_datetime')} AS duration_min
  FROM {source}
), r AS (
  SELECT *, row_number() OVER (PARTITION BY VendorID
             ORDER BY haversine_distance DESC, duration_min ASC) AS rn
  FROM m WHERE haversine_distance IS NOT NULL AND duration_min > 0
)
SELECT VendorID, haversine_distance, duration_min FROM r WHERE rn = 1
"""


def _sql_on_earth(lat: str, lon: str) -> str:
    return (
        f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon}) "
        f"AND {lat} <> 0 AND {lon} <> 0 AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)"
    )


LONGEST_TRIP_PER_VENDOR_TYPED_SQL = _sql_longest("geo_trips")

LONGEST_TRIP_PER_VENDOR_NONZERO_SQL = _sql_longest(
    f"(SELECT * FROM geo_trips WHERE {_sql_on_earth('pickup_latitude', 'pickup_longitude')} "
    f"AND {_sql_on_earth('dropoff_latitude', 'dropoff_longitude')})"
)

LONGEST_TRIP_PER_VENDOR_SQL = _sql_longest(
    f"""(SELECT {_sql_int('VendorID')} AS VendorID,
        {_sql_lenient_time('tpep_pickup_datetime')} AS tpep_pickup_datetime,
        {_sql_lenient_time('tpep_dropoff_datetime')} AS tpep_dropoff_datetime,
        CAST({_sql_number('pickup_latitude', 'FLOAT')} AS DOUBLE) AS pickup_latitude,
        CAST({_sql_number('pickup_longitude', 'FLOAT')} AS DOUBLE) AS pickup_longitude,
        CAST({_sql_number('dropoff_latitude', 'FLOAT')} AS DOUBLE) AS dropoff_latitude,
        CAST({_sql_number('dropoff_longitude', 'FLOAT')} AS DOUBLE) AS dropoff_longitude
     FROM geo_trip_text)"""
)

PICKUP_GRID_DENSITY_SQL = f"""
SELECT CAST(floor(pickup_latitude * 100) AS INTEGER) AS cell_lat,
       CAST(floor(pickup_longitude * 100) AS INTEGER) AS cell_lon,
       count(*) AS trips
FROM geo_trips WHERE {_sql_on_earth('pickup_latitude', 'pickup_longitude')}
GROUP BY 1, 2
"""

LATEST_DROPOFF_NEAR_PICKUP_SQL = f"""
WITH pickups AS (
  SELECT VendorID, tpep_pickup_datetime, CAST(floor(pickup_latitude * 100) AS INTEGER) AS cell_lat,
         CAST(floor(pickup_longitude * 100) AS INTEGER) AS cell_lon
  FROM geo_trips WHERE {_sql_on_earth('pickup_latitude', 'pickup_longitude')}
), freed AS (
  SELECT DISTINCT CAST(floor(dropoff_latitude * 100) AS INTEGER) AS cell_lat,
         CAST(floor(dropoff_longitude * 100) AS INTEGER) AS cell_lon, tpep_dropoff_datetime AS latest_dropoff
  FROM geo_trips
  WHERE {_sql_on_earth('dropoff_latitude', 'dropoff_longitude')} AND tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT p.*, f.latest_dropoff, {_sql_minutes('f.latest_dropoff', 'p.tpep_pickup_datetime')} AS minutes_before
FROM pickups p ASOF LEFT JOIN freed f
  ON p.cell_lat = f.cell_lat AND p.cell_lon = f.cell_lon AND p.tpep_pickup_datetime > f.latest_dropoff
"""

SPEED_OUTLIERS_BY_VENDOR_SQL = f"""
WITH m AS (
  SELECT VendorID,
         {_sql_haversine('pickup_latitude', 'pickup_longitude', 'dropoff_latitude', 'dropoff_longitude')} AS km,
         {_sql_minutes('tpep_pickup_datetime', 'tpep_dropoff_datetime')} AS minutes
  FROM geo_trips
  WHERE {_sql_on_earth('pickup_latitude', 'pickup_longitude')}
    AND {_sql_on_earth('dropoff_latitude', 'dropoff_longitude')}
)
SELECT VendorID, count(*) AS checked, count(*) FILTER (WHERE km / (minutes / 60.0) > 120) AS outliers
FROM m WHERE minutes > 0 GROUP BY 1
"""

TYPE_TRIP_TEXT_SQL = "SELECT " + ", ".join(
    (
        f"{_sql_int(c)} AS {c}"
        if c in GEO_INT_COLUMNS
        else f"{_sql_number(c)} AS {c}"
        if c in GEO_DOUBLE_COLUMNS
        else f"{_sql_lenient_time(c)} AS {c}"
        if c in GEO_TIME_COLUMNS
        else c
    )
    for c in GEO_TRIP_COLUMNS
) + " FROM geo_trip_text"


def _sql_reason() -> str:
    missing = " OR ".join(
        f"{c} IS NULL" for c in ("VendorID", PICKUP, DROPOFF, PU_LAT, PU_LON)
    )
    bad_time = (
        f"{_sql_strict_time(PICKUP)} IS NULL OR {_sql_strict_time(DROPOFF)} IS NULL"
    )
    bad_numbers = [
        f"({c} IS NOT NULL AND NOT coalesce(regexp_full_match(trim({c}), "
        f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(try_cast(trim({c}) AS DOUBLE)), false))"
        for c in GEO_DOUBLE_COLUMNS
    ] + [f"({c} IS NOT NULL AND {_sql_int(c)} IS NULL)" for c in GEO_INT_COLUMNS]
    return (
        f"CASE WHEN {missing} THEN 'missing_field' WHEN {bad_time} THEN 'bad_time' "
        f"WHEN {' OR '.join(bad_numbers)} THEN 'bad_number' ELSE 'valid' END"
    )


VALIDATE_TRIP_TEXT_SQL = f"""
SELECT reason, count(*) AS rows FROM (SELECT {_sql_reason()} AS reason FROM geo_trip_text)
GROUP BY 1
"""
