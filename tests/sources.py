"""Small source snapshots built from literal rows for unit tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starloom.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from starloom.sources.tables import SourceTables

D = Decimal
T0 = dt.datetime(2022, 1, 1)


def rows_for(table: str, rows: list[dict]) -> list[tuple]:
    names = SOURCE_SCHEMAS[table].fieldNames()
    return [tuple(r.get(n) for n in names) for r in rows]


def snapshot(spark, **tables: list[dict]) -> SourceTables:
    """A source snapshot holding the given rows; every other table is empty."""
    frames = {}
    for name in SOURCE_TABLES:
        frames[name] = spark.createDataFrame(rows_for(name, tables.get(name, [])),
                                             SOURCE_SCHEMAS[name])
    return SourceTables(frames)
