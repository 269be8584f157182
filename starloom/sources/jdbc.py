"""Reading source tables from the order-entry database over JDBC.

Large tables are read by many tasks, each with its own range of the key. The database
itself finds the ranges, so that each holds about as many rows: keys have gaps where
orders were deleted or imported, and ranges of equal width would leave some tasks with
most of the rows. Writes to a JDBC target are not atomic; publish through the Parquet
store when a reload must be all-or-nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_extract(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a query on the source database and return its rows (the query runs there)."""
    return (spark.read.format("jdbc").option("url", url).option("query", query)
            .options(**dict(properties or {})).load())


def range_starts_query(table: str, key: str, ranges: int) -> str:
    """SQL for the first key of each of ``ranges`` ranges with about equally many rows."""
    return (f"SELECT MIN({key}) AS range_start FROM "
            f"(SELECT {key}, NTILE({ranges}) OVER (ORDER BY {key}) AS range_number "
            f"FROM {table} WHERE {key} IS NOT NULL) numbered GROUP BY range_number")


def range_conditions(key: str, starts: Iterable[int]) -> list[str]:
    """Conditions that put each row of a table in exactly one range, given the ranges' first keys.

    Rows of one key stay together; rows without a key go to the first range, and so do keys that
    came in below it since the starts were read.
    """
    bounds = sorted(set(starts))[1:]
    if not bounds:
        return ["1 = 1"]
    between = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{key} < {bounds[0]} OR {key} IS NULL", *between, f"{key} >= {bounds[-1]}"]


def jdbc_table(
    spark: SparkSession,
    url: str,
    dbtable: str,
    range_key: str | None = None,
    properties: Mapping[str, str] | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read one table under its own column names, by ranges of the whole number ``range_key`` if given."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if not range_key:
        return spark.read.jdbc(url, dbtable, properties=props)
    starts = jdbc_extract(spark, url, range_starts_query(dbtable, range_key, num_partitions), properties)
    conditions = range_conditions(range_key, [int(r[0]) for r in starts.collect()])
    return spark.read.jdbc(url, dbtable, predicates=conditions, properties=props)
