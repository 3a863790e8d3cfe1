"""Conversion of CSV trip files to typed Parquet tables.

Two entry points:

* :func:`csv_to_parquet` converts CSV files on storage with Spark's own CSV
  reader and schema inference.
* :func:`convert_lines_to_parquet` converts a CSV file that has already been
  loaded as a table of raw lines (one row per line, in any order).  It
  splits fields with Spark's CSV parser, infers each column's type with one
  distributed aggregate, and writes the typed table.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from taxilens.sources.tables import read_csv_strings, write_parquet

# Candidate column types, narrowest first; a column takes the first one that
# every non-NULL value parses as, and ``string`` otherwise.
TYPE_ORDER = ("int", "bigint", "double", "timestamp_ntz")
# A time with two-digit fields, a space or T, and an optional fraction.
INFERRED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def csv_to_parquet(spark: SparkSession, inputs: Mapping[str, str], out_dir: str) -> dict[str, str]:
    """Convert each named CSV file to Parquet at ``out_dir/<name>``.

    Reads with a header and inferred types (times stay wall-clock
    ``timestamp_ntz`` in every session) and replaces any earlier copy.
    Returns the output path of each name.
    """
    written = {name: f"{out_dir.rstrip('/')}/{name}" for name in inputs}
    for name, path in inputs.items():
        write_parquet(read_csv_inferred(spark, path), written[name])
    return written


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header, each column in the narrowest type that all its values parse as.

    Inference costs an extra pass over the file.  Times are wall-clock
    ``timestamp_ntz``, whether written with a space, a ``T`` or a fraction.
    """
    fields = read_csv_strings(spark, path)
    return apply_types(fields, infer_types(fields))


def header_names(header: str) -> list[str]:
    """Column names of a CSV header line, with enclosing quotes dropped.

    Names are made safe as Spark's CSV reader makes them: an empty name
    becomes ``_c<position>`` and a name that occurs more than once (ignoring
    case) gets its position appended.
    """
    names = next(csv.reader([header]), [])
    lowered = [n.lower() for n in names if n]
    repeated = {n for n in lowered if lowered.count(n) > 1}
    safe = []
    for i, name in enumerate(names):
        if not name:
            safe.append(f"_c{i}")
        elif name.lower() in repeated:
            safe.append(f"{name}{i}")
        else:
            safe.append(name)
    return safe


def _col(name: str) -> Column:
    """A column by its exact name, even one holding dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def _leading_fields(line: Column, count: int) -> Column:
    """The line without the fields after the first ``count``, so that a very wide line still parses.

    Commas inside double quotes do not end a field.  A line whose quotes do
    not pair up keeps its first 20,000 comma-separated parts, fewer than the
    CSV parser takes.
    """
    field = r'[^,"]*+(?:"[^"]*+"[^,"]*+)*+'
    kept = F.regexp_extract(line, rf"^{field}(?:,{field}){{{count - 1}}}(?=,)", 0)
    return F.when(kept != "", kept).otherwise(F.substring_index(line, ",", 20_000))


def split_csv_lines(lines: DataFrame, names: list[str], header: str, column: str = "value") -> DataFrame:
    """Data lines split into string columns ``names``.

    Lines equal to ``header`` and empty lines are skipped.  Fields are split
    at commas outside double quotes and the quotes dropped; missing trailing
    fields and empty fields are NULL and extra fields are dropped.
    """
    schema = ", ".join(f"`c{i}` STRING" for i in range(len(names)))
    data = lines.where((F.col(column) != F.lit(header)) & (F.col(column) != F.lit("")))
    # A doubled quote stands for one, and a backslash for itself.
    options = {"mode": "PERMISSIVE", "escape": '"'}
    parsed = data.select(F.from_csv(_leading_fields(F.col(column), len(names)), schema, options).alias("r"))
    return parsed.select(*(F.col(f"r.c{i}").alias(n) for i, n in enumerate(names)))


def _narrowest_kind(c: Column) -> Column:
    """Index in :data:`TYPE_ORDER` of the narrowest type the value parses as.

    ``len(TYPE_ORDER)`` when it parses as none of them; NULL for NULL.
    """
    stripped = F.trim(c)
    integer = c.rlike(INTEGER_PATTERN)
    return (
        F.when(c.isNull(), F.lit(None))
        .when(integer & c.try_cast("int").isNotNull(), F.lit(0))
        .when(integer & c.try_cast("bigint").isNotNull(), F.lit(1))
        .when(stripped.rlike(DECIMAL_PATTERN) | (stripped == F.lit("NaN")), F.lit(2))
        .when(c.rlike(INFERRED_TIME_PATTERN) & c.try_cast("timestamp_ntz").isNotNull(), F.lit(3))
        .otherwise(F.lit(len(TYPE_ORDER)))
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """The narrowest type every non-NULL value of each string column parses as.

    Each value gets the index of its own narrowest type; numbers widen
    (int, bigint, double), so a column's type is the largest index, unless
    it mixes numbers with times or holds other text, which makes it a
    string.  Evaluated as one aggregate over the table (partial in every
    task); two small numbers per column reach the driver.
    """
    aggs = []
    for i, name in enumerate(df.columns):
        kind = _narrowest_kind(_col(name))
        aggs += [F.min(kind).alias(f"lo{i}"), F.max(kind).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    time_kind = TYPE_ORDER.index("timestamp_ntz")
    types = {}
    for i, name in enumerate(df.columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if hi is None or hi >= len(TYPE_ORDER) or (hi == time_kind and lo < time_kind):
            types[name] = "string"
        else:
            types[name] = TYPE_ORDER[hi]
    return types


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the inferred types."""
    out = []
    for name in df.columns:
        dtype = types[name]
        c = _col(name)
        if dtype == "double":
            stripped = F.trim(c)
            c = F.when(stripped == F.lit("NaN"), F.lit(float("nan"))).otherwise(stripped.try_cast("double"))
        elif dtype != "string":
            c = c.try_cast(dtype)
        out.append(c.alias(name))
    return df.select(*out)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, type in simple form and non-NULL count."""
    counts = df.agg(*(F.count(_col(f.name)).alias(f"n{i}") for i, f in enumerate(df.schema.fields)))
    rows = F.array(
        *(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").alias("non_null"),
            )
            for i, f in enumerate(df.schema.fields)
        )
    )
    return counts.select(F.inline(rows))


def convert_lines_to_parquet(lines: DataFrame, header: str, out_path: str, column: str = "value") -> DataFrame:
    """Convert a table of CSV lines to a typed Parquet table.

    ``header`` is the line that names the columns, wherever it stands among
    the others; every copy of it is left out.  Writes ``out_path``, replacing
    any earlier copy, and returns the profile of what was written.
    """
    fields = split_csv_lines(lines, header_names(header), header, column)
    write_parquet(apply_types(fields, infer_types(fields)), out_path)
    return column_profile(lines.sparkSession.read.parquet(out_path))
