"""Reading and writing trip tables.

Paths are any URI Spark can open (HDFS, object stores, local files).  Every
reader returns a lazy DataFrame, so projections and filters applied later
reach the Parquet scan as pruned columns and pushed predicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan of a file or folder."""
    return spark.read.parquet(path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """CSV scan with a header line, every column a string.

    Columns bind by header name; type them afterwards with the parsers in
    ``taxilens.functions.text``.
    """
    return spark.read.csv(path, header=True, escape='"')


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in a column named ``value``."""
    return spark.read.text(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet folder, replacing what was there.

    Spark's file commit protocol publishes the files only when the job
    commits, so a rerun after a failure leaves one complete copy.
    """
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write a Parquet table partitioned by ``columns``.

    Dynamic partition overwrite replaces only the partitions present in
    ``df`` and leaves every other partition of the table in place, so the
    write can be rerun, or resumed after a stop, without losing or doubling
    rows.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def sql_over_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword DataFrame visible as a temporary view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
