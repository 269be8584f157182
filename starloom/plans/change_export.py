"""Export of the rows in which two versions of the warehouse differ.

Copies of the warehouse elsewhere then import only these rows instead of all nine tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schemas import WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES

CHANGE = "change"  #: added, changed or removed


def changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that differ, with the columns of ``new`` and ``change``.

    Added and changed rows are those of ``new``; of a removed row only the key is filled.
    NULL equals NULL. Both versions meet in one grouping by the key, so each is read once.
    """
    row = F.struct(*new.columns)
    key = [F.col(k).alias(f"_{k}") for k in keys]
    both = old.select(*key, row.alias("old")).unionByName(
        new.select(*key, row.alias("new")), allowMissingColumns=True)
    pairs = both.groupBy(*[f"_{k}" for k in keys]).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    columns = [F.col(f"_{c}" if c in keys else f"new.{c}").alias(c) for c in new.columns]
    return pairs.select(*columns, change.alias(CHANGE)).where(F.col(CHANGE).isNotNull())


def merge_changed_rows(old: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A copy of the old version brought up to date with the exported rows."""
    same = [old[k].eqNullSafe(changes[k]) for k in keys]
    kept = old.join(changes, reduce(lambda a, b: a & b, same), "left_anti")
    return kept.unionByName(changes.where(F.col(CHANGE) != "removed").drop(CHANGE))


def export_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write the differing rows of each warehouse table to ``<folder>/<table>`` and list them.

    Files are Parquet, in one folder for each kind of change. Returns ``table_name``, ``row_key`` (the
    key as text, its parts joined by '/') and ``change``. ``folder`` must be new.
    """
    listed = []
    for table in WAREHOUSE_TABLES:
        keys, path = WAREHOUSE_KEYS[table], f"{folder.rstrip('/')}/{table}"
        changed_rows(old[table], new[table], keys).write.partitionBy(CHANGE).parquet(path)
        schema = T.StructType([*WAREHOUSE_SCHEMAS[table], T.StructField(CHANGE, T.StringType())])
        listed.append(new[table].sparkSession.read.schema(schema).parquet(path).select(
            F.lit(table).alias("table_name"),
            F.concat_ws("/", *[F.col(k).cast("string") for k in keys]).alias("row_key"), CHANGE))
    return reduce(DataFrame.unionByName, listed)
