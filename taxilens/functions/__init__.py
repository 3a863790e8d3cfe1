"""Column expressions: text parsing, time, geometry and money."""

from taxilens.functions.geo import haversine_km, on_earth
from taxilens.functions.money import cents, sum_cents
from taxilens.functions.text import (
    decimal_from_text,
    int_from_text,
    is_decimal_text,
    lenient_time,
    strict_time,
)
from taxilens.functions.time import (
    duration_minutes,
    hour_band,
    hour_start,
    in_year,
    ntz,
    year_start,
)

__all__ = [
    "cents",
    "decimal_from_text",
    "duration_minutes",
    "haversine_km",
    "hour_band",
    "hour_start",
    "in_year",
    "int_from_text",
    "is_decimal_text",
    "lenient_time",
    "ntz",
    "on_earth",
    "strict_time",
    "sum_cents",
    "year_start",
]
