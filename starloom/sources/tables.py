"""The source snapshot: the twelve order-entry tables as lazily read DataFrames."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one source table with its declared schema; nothing is inferred."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)


class SourceTables(Mapping[str, DataFrame]):
    """An immutable mapping from source table name to DataFrame.

    Builders take the tables they need from it, so one snapshot feeds every
    table of a run and lookups always see the same data.
    """

    def __init__(self, frames: Mapping[str, DataFrame]):
        self._frames = dict(frames)

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES
    ) -> SourceTables:
        """Read ``<folder>/<name>.parquet`` for each source table."""
        folder = folder.rstrip("/")
        return cls({n: read_parquet_table(spark, f"{folder}/{n}.parquet", n) for n in names})

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    @property
    def spark(self) -> SparkSession:
        return next(iter(self._frames.values())).sparkSession

    def modified_until(self, watermark: dt.datetime) -> SourceTables:
        """The rows of every table that were last modified no later than ``watermark``."""
        until = F.lit(watermark).cast("timestamp_ntz")
        return SourceTables({n: df.where(F.col("modified_date") <= until)
                             for n, df in self._frames.items()})

    def replace(self, **frames: DataFrame) -> SourceTables:
        """A copy with some tables swapped, e.g. an extended or filtered table."""
        merged = dict(self._frames)
        merged.update(frames)
        return SourceTables(merged)
