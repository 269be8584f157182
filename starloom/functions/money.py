"""Money expressions.

Measures are computed in doubles and rounded the way Python's ``round`` does:
to the nearest value on the exact binary number, true ties to even. Spark's
``round`` and ``bround`` round the printed decimal instead (2.675 -> 2.68);
``format_number`` with a pattern string rounds the binary value half-even, but it writes
and parses text, so only values close to a tie go through it.
"""

from __future__ import annotations

from math import inf, nextafter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDE_MONEY = T.DecimalType(38, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: Column | str) -> Column:
    """Number to double, NULL as 0."""
    return F.coalesce(_col(c).cast("double"), F.lit(0.0))


def round_money(c: Column | str) -> Column:
    """Round a double to cents on its exact binary value, ties to even.

    Returns ``decimal(38,2)`` so that overflow of a narrower target type can
    be detected before the value is narrowed.
    """
    value = _col(c)
    cents = value * F.lit(100.0)
    whole = F.rint(cents)
    # Below 1e9 the product is off by less than 1e-7, which can't carry it over a tie this far away.
    clear = (F.abs(cents - whole) < F.lit(0.5 - 1e-6)) & (F.abs(cents) < F.lit(1e9))
    exact = F.call_function("format_number", value, F.lit("0.00")).cast(WIDE_MONEY)
    return F.when(clear, (whole / F.lit(100.0)).cast(WIDE_MONEY)).otherwise(exact)


def round_whole(c: Column | str) -> Column:
    """Round a double to a whole number, ties to even, as a long."""
    return F.rint(_col(c)).cast("long")


def fits_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """True when a rounded value fits ``decimal(precision, scale)``; NULL fits."""
    limit = F.lit(10 ** (precision - scale)).cast(T.DecimalType(38, 0))
    c = _col(c)
    return c.isNull() | (F.abs(c) < limit)


def rounds_into(c: Column | str, precision: int, scale: int) -> Column:
    """True when a double, once rounded to ``scale`` places, fits ``decimal(precision, scale)``; NULL fits."""
    beyond = 10 ** (precision - scale)
    limit = beyond - 0.5 / 10 ** scale
    if round(limit, scale) < beyond:
        limit = nextafter(limit, inf)  # the smallest double that rounds up to ``beyond``
    c = _col(c)
    return c.isNull() | (F.abs(c) < F.lit(limit))


def fits_short(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | c.between(-32768, 32767)
