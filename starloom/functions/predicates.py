"""Predicates used by filters and joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# End of an open-ended validity period.
OPEN_END = dt.datetime(9999, 12, 31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_at(instant: Column | str, start: Column | str, end: Column | str) -> Column:
    """True when ``instant`` lies in [start, end], both inclusive; NULL end is open."""
    end_or_open = F.coalesce(_col(end), F.lit(OPEN_END).cast("timestamp_ntz"))
    return (_col(instant) >= _col(start)) & (_col(instant) <= end_or_open)
