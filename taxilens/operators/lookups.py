"""Joins of trips to the zone lookup.

The lookup is a dimension keyed by zone id.  Spark chooses how to join from the
lookup's size in bytes, and adaptive execution may change the choice at run
time; nothing is counted while a query is built.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.text import int_from_text


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Add dimension attributes to each fact row by an equi-join.

    ``columns`` maps output names to dimension columns.  With ``how="inner"``
    a NULL or unmatched key drops the fact row; dimension keys are expected
    to be unique, otherwise a fact row repeats once per match.  A dimension
    key held as text (a lookup read from CSV) is parsed as an integer first,
    as in :func:`lookup_join_text_key`.
    """
    key = f"__{fact_key}_lookup_key"
    side = dim.select(
        _typed_key(fact, dim, fact_key, dim_key).alias(key),
        *(F.col(src).alias(out) for out, src in columns.items()),
    )
    return fact.join(side, F.col(fact_key) == F.col(key), how).drop(key)


def _typed_key(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> Column:
    """The dimension key, parsed as an integer when it is text and the fact key is not."""
    fact_type = dict(fact.dtypes)[fact_key]
    if dict(dim.dtypes)[dim_key] == "string" and fact_type != "string":
        return int_from_text(F.col(dim_key), "bigint")
    return F.col(dim_key)


def endpoint_join(
    trips: DataFrame,
    zones: DataFrame,
    columns: Mapping[str, str],
    pickup_key: str = "PULocationID",
    dropoff_key: str = "DOLocationID",
    zone_key: str = "LocationID",
    how: str = "inner",
) -> DataFrame:
    """Join the zone lookup twice, once per trip end.

    ``columns`` maps a suffix to a zone column; the output has
    ``Pickup<suffix>`` and ``Dropoff<suffix>`` for each.
    """
    picked = lookup_join(
        trips, zones, pickup_key, zone_key, {f"Pickup{k}": v for k, v in columns.items()}, how
    )
    return lookup_join(
        picked, zones, dropoff_key, zone_key, {f"Dropoff{k}": v for k, v in columns.items()}, how
    )


def lookup_join_text_key(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """:func:`lookup_join` for a dimension whose key arrives as text.

    A key matches when its text, without surrounding spaces, is an integer
    equal to the fact key; text that is not an integer matches nothing
    (rather than failing the query under ANSI mode).
    """
    typed = dim.withColumn(dim_key, int_from_text(F.col(dim_key), "bigint"))
    return lookup_join(fact, typed, fact_key, dim_key, columns, how)


def known_key_flag(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, flag: str
) -> DataFrame:
    """Add boolean ``flag``: whether ``fact_key`` occurs among ``dim_key``.

    Every fact row is kept exactly once, however often a key repeats in the
    dimension.  Written as a correlated ``EXISTS``, which Spark plans as an
    existence join: broadcast when the dimension is small by Spark's own
    size threshold, shuffled otherwise.  Streams, which take no correlated
    subqueries, use a left join with the distinct keys instead.
    """
    if not fact.isStreaming:
        found = dim.where(_typed_key(fact, dim, fact_key, dim_key) == F.col(fact_key).outer()).exists()
        return fact.select("*", found.alias(flag))
    key = f"__{flag}_key"
    keys = dim.select(_typed_key(fact, dim, fact_key, dim_key).alias(key))
    keys = keys.where(F.col(key).isNotNull()).distinct()
    keys = keys.withColumn(flag, F.lit(True))
    joined = fact.join(keys, F.col(fact_key) == F.col(key), "left").drop(key)
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def semi_join_known(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Keep fact rows whose key occurs in the dimension (no columns added)."""
    keys = dim.select(_typed_key(fact, dim, fact_key, dim_key).alias("__semi_key"))
    return fact.join(keys, F.col(fact_key) == F.col("__semi_key"), "left_semi")
