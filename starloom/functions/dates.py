"""Calendar expressions: date keys, year padding, day spines and day parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """The calendar day of a date, timestamp or ISO string (first ten characters)."""
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return F.to_date(F.substring(c, 1, 10))
    return F.to_date(c)


def date_key(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """``YYYYMMDD`` integer of a day; NULL stays NULL."""
    d = to_day(c, dtype)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(c: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    return F.to_date(_col(c).cast("string"), "yyyyMMdd")


def padded_year_start(lo: Column | str) -> Column:
    """1 January of the year before ``lo``."""
    return F.make_date(F.year(_col(lo)) - 1, F.lit(1), F.lit(1))


def padded_year_end(hi: Column | str) -> Column:
    """31 December of the year after ``hi``."""
    return F.make_date(F.year(_col(hi)) + 1, F.lit(12), F.lit(31))


def date_spine(start: Column | str, end: Column | str) -> Column:
    """Every day from ``start`` to ``end`` inclusive, as one exploded column."""
    return F.explode(F.sequence(_col(start), _col(end), F.expr("INTERVAL 1 DAY")))


def iso_weekday(d: Column | str) -> Column:
    """Day of week with Monday = 1 .. Sunday = 7 (``dayofweek`` starts on Sunday)."""
    return F.weekday(_col(d)) + 1


def is_weekend(d: Column | str) -> Column:
    return F.weekday(_col(d)) >= 5


def month_name(d: Column | str) -> Column:
    """Full English month name (``monthname`` abbreviates)."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: Column | str) -> Column:
    """Full English day name (``dayname`` abbreviates)."""
    return F.date_format(_col(d), "EEEE")
