"""Exact sums of dollar amounts.

Trip amounts are whole cents stored as doubles.  Summing the doubles makes
the last digits depend on partitioning and summation order; summing integer
cents is exact, order-independent and still a plain ``LongType`` aggregate
with map-side partial aggregation (a decimal sum would fall back to
arbitrary-precision arithmetic in the aggregation buffer).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(c: Column, scale: int = 2) -> Column:
    """The amount in units of ``10 ** -scale`` (whole cents by default) as a long.

    ``rint`` rounds to the nearest integer in floating point; for amounts
    held at that scale it gives the same integer as decimal rounding
    without the cost of ``round``, which goes through ``BigDecimal``.
    Amounts with more decimals than ``scale`` are rounded to it.
    """
    return F.rint(c * float(10**scale)).cast("bigint")


def sum_cents(c: Column, scale: int = 2) -> Column:
    """Exact sum of an amount column at ``scale`` decimals, back as a double.

    NULLs are skipped; a sum over only NULLs is NULL.
    """
    return F.sum(cents(c, scale)) / float(10**scale)
