"""Dated columnar snapshots of the source tables.

Each table is copied whole with its declared schema (nothing inferred,
filtered, deduplicated or trimmed) into ``<root>/<snapshot_id>/<table>``;
a ``_COMPLETE`` marker table is written last, so a snapshot without it is
incomplete and is never read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from starloom.sources.tables import SourceTables

MARKER = "_COMPLETE"


def new_snapshot_id(day: dt.date | None = None) -> str:
    day = day or dt.datetime.now(dt.timezone.utc).date()
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%H%M%S%f")
    return f"{day.isoformat()}-{stamp}"


def write_snapshot(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str, snapshot_id: str
) -> dict[str, int]:
    """Copy each source table into the snapshot folder; return row counts per table."""
    folder = f"{root.rstrip('/')}/{snapshot_id}"
    counts = {}
    for name in SOURCE_TABLES:
        schema = SOURCE_SCHEMAS[name]
        df = tables[name].select(*[tables[name][f.name].cast(f.dataType) for f in schema.fields])
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        counts[name] = spark.read.parquet(f"{folder}/{name}").count()
    marker = spark.createDataFrame(list(counts.items()), "table_name string, row_count long")
    marker.coalesce(1).write.mode("overwrite").json(f"{folder}/{MARKER}")
    return counts


def read_snapshot(spark: SparkSession, root: str, snapshot_id: str) -> SourceTables:
    """A complete snapshot as source tables; an incomplete one raises."""
    folder = f"{root.rstrip('/')}/{snapshot_id}"
    try:
        spark.read.schema("table_name string, row_count long").json(f"{folder}/{MARKER}")
    except AnalysisException as exc:
        raise RuntimeError(f"snapshot {snapshot_id} is incomplete") from exc
    return SourceTables({n: spark.read.schema(SOURCE_SCHEMAS[n]).parquet(f"{folder}/{n}")
                         for n in SOURCE_TABLES})
