"""Questions answered straight from files, as functions of ``(spark, path)``.

``path`` is a file or a folder of files; every file of a folder starts with
the header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.plans import coordinates
from taxilens.sources.tables import read_csv_strings, read_lines


def hourly_pickup_centroid_csv(spark: SparkSession, path: str) -> DataFrame:
    """Mean pickup position per hour of day over a 2015 CSV file, its fields found by header name."""
    return coordinates.hourly_pickup_centroid_csv(read_csv_strings(spark, path))


def hourly_pickup_centroid_text_file(spark: SparkSession, path: str) -> DataFrame:
    """Mean pickup position per hour of day over the lines of a 2015 file, its fields found by position."""
    return coordinates.hourly_pickup_centroid_lines(read_lines(spark, path))
