"""Readers, writers and format conversion."""

from taxilens.sources.convert import read_csv_inferred
from taxilens.sources.tables import (
    read_csv_strings,
    read_lines,
    read_parquet,
    read_table,
    sql_over_tables,
    table_path,
    write_parquet,
    write_partitioned,
)

__all__ = [
    "read_csv_inferred",
    "read_csv_strings",
    "read_lines",
    "read_parquet",
    "read_table",
    "sql_over_tables",
    "table_path",
    "write_parquet",
    "write_partitioned",
]
