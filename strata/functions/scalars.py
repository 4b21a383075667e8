"""Scalar column functions used by the jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per statute mile.
KM_PER_MILE = 1.60934


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname; NULL when either part is NULL."""
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def wall_clock_utc(date: Column | str, time: Column | str) -> Column:
    """A date and an exact ``HH:mm:ss`` time read as a UTC wall-clock time.

    Any other time text (missing, empty, ``\\N``, ``14:00``, ``25:70:00``,
    padded with spaces) gives NULL instead of failing the load. The explicit
    offset keeps the result independent of the session time zone.
    """
    text = F.concat(_col(date).cast("string"), F.lit(" "), _col(time), F.lit("+00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def upper_text(c: Column | str) -> Column:
    """Upper case by full Unicode mapping (``ß`` becomes ``SS``)."""
    return F.upper(_col(c))


def lower_text(c: Column | str) -> Column:
    return F.lower(_col(c))


def truncate_to_int(c: Column | str) -> Column:
    """Whole units toward zero: 19.99 -> 19, -0.5 -> 0, 12.5 -> 12."""
    return _col(c).cast("int")


def line_total(quantity: Column | str, amount: Column | str) -> Column:
    """Quantity times unit amount, exact in decimal; NULL if either is NULL."""
    return _col(quantity) * _col(amount)


def points_for_position(position: Column | str, base: int = 11) -> Column:
    """Score ``base - position``: 10 for a win, 1 for tenth place."""
    return F.lit(base) - _col(position)


def miles_to_km(c: Column | str) -> Column:
    """A miles column converted to kilometres as single precision; NULL stays
    NULL. Runs in the JVM, with no Python worker."""
    return (_col(c) * F.lit(KM_PER_MILE)).cast("float")
