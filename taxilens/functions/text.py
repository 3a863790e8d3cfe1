"""Typing of text fields with Spark expressions.

Spark's own casts are more permissive than trip files call for (a double
cast takes ``1d`` and hexadecimal floats, a timestamp cast takes a bare year
or a zone suffix), so every parse here is guarded by a regular expression
that states the accepted text up to its very end, and the conversion itself is a ``try_cast``
or ``try_make_timestamp_ntz`` that yields NULL instead of failing under ANSI
mode.  Everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Not-a-number and infinities, any letter case, optional sign.
SPECIAL_PATTERN = r"^(?i)[+-]?(nan|inf|infinity)\z"
# An optionally signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# year-month-day hour:minute:second, four-digit year, other fields one or two digits.
STRICT_TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
# A date, optionally followed by a time with a space or T and an optional fraction.
LENIENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?)?\z"
)


def _stripped(c: Column) -> Column:
    """The text without surrounding spaces."""
    return F.trim(c)


def is_decimal_text(c: Column, allow_special: bool = True) -> Column:
    """True when the text, without surrounding spaces, is a number."""
    t = _stripped(c)
    ok = t.rlike(DECIMAL_PATTERN)
    if allow_special:
        ok = ok | t.rlike(SPECIAL_PATTERN)
    return ok


def decimal_from_text(c: Column, dtype: str = "double", allow_special: bool = True) -> Column:
    """Parse a decimal number; surrounding spaces are ignored.

    ``nan``, ``inf`` and ``infinity`` in any letter case (with a sign for the
    infinities) become NaN and infinity when ``allow_special`` is set.  Any
    other text, and NULL, gives NULL.  ``dtype`` is ``double`` or ``float``;
    a float is read from the text directly, as a CSV reader narrowing to
    single precision would.
    """
    t = _stripped(c)
    lowered = F.lower(t)
    parsed = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(dtype))
    if allow_special:
        parsed = (
            parsed.when(lowered.rlike(r"^[+-]?nan\z"), F.lit(float("nan")).cast(dtype))
            .when(lowered.rlike(r"^\+?inf(inity)?\z"), F.lit(float("inf")).cast(dtype))
            .when(lowered.rlike(r"^-inf(inity)?\z"), F.lit(float("-inf")).cast(dtype))
        )
    return parsed


def int_from_text(c: Column, dtype: str = "int") -> Column:
    """Parse an optionally signed integer, surrounding spaces allowed.

    Values outside the range of ``dtype`` and any other text give NULL.
    """
    t = _stripped(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(dtype))


def strict_time(c: Column) -> Column:
    """Parse ``year-month-day hour:minute:second`` as a wall-clock time.

    The whole text must match: a four-digit year, one- or two-digit other
    fields, a single space, and a real calendar date and time (second 60,
    hour 24 or 30 February give NULL).  No surrounding spaces, ``T``
    separators or fractions.  The result is ``timestamp_ntz``.
    """

    # Once the shape is confirmed, the six fields are the pieces between
    # the separators.
    parts = F.split(c, "[- :]", 6)
    year, month, day, hour, minute, second = (parts[i].try_cast("int") for i in range(6))
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        c.rlike(STRICT_TIME_PATTERN) & in_range,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def lenient_time(c: Column) -> Column:
    """Parse a date with an optional time as a wall-clock time.

    Accepts ``year-month-day`` optionally followed by a space or ``T`` and
    ``hour:minute:second`` with an optional fraction of a second, which is
    kept.  Unpadded fields are accepted.  Impossible dates, other orders,
    words and NULL give NULL.  The result is ``timestamp_ntz``.
    """
    return F.when(c.rlike(LENIENT_TIME_PATTERN), c.try_cast("timestamp_ntz"))
