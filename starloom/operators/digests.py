"""Digests of whole tables, and comparisons that start from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST = ("row_count", "sum_a", "sum_b")


def row_hash(df: DataFrame, seed: int) -> Column:
    """A 64-bit hash of a row's values by column; NULLs count by their place."""
    values = [F.col(f"`{c}`") for c in sorted(df.columns)]
    return F.xxhash64(F.lit(seed), *values, *[v.isNull() for v in values])


def table_digest(df: DataFrame) -> DataFrame:
    """One row that tells a table's content: the row count and two sums of row hashes.

    Sums don't depend on the order of rows or on how files and tasks cut the table, and repeated
    rows count each time. So two tables can be compared by one pass over each, without
    moving their rows. Different tables have the same 128 bits of sums only by an unlikely chance.
    """
    return df.agg(F.count(F.lit(1)).alias("row_count"), *[
        F.coalesce(F.sum(row_hash(df, seed).cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)").alias(name)
        for seed, name in ((11, "sum_a"), (23, "sum_b"))])


def difference_counts(first: Mapping[str, DataFrame], second: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: row counts of two results and the rows of each that the other lacks.

    Repeated rows count as often as they occur. Tables with equal digests are equal; only the rows of others
    are shuffled and compared. Columns go by name, so their order doesn't matter.
    """
    spark = next(iter(first.values())).sparkSession
    digests = None
    for side, tables in (("first", first), ("second", second)):
        for name, df in tables.items():
            one = table_digest(df).select(F.lit(name).alias("table_name"), F.lit(side).alias("side"), *DIGEST)
            digests = one if digests is None else digests.unionByName(one)
    known = {(r.table_name, r.side): tuple(r[c] for c in DIGEST) for r in digests.collect()}
    rows = []
    for name in first:
        a, b = known[name, "first"], known[name, "second"]
        only_first = only_second = 0
        if a != b:
            only_first, only_second = _unmatched(first[name], second[name].select(*first[name].columns))
        rows.append((name, a[0], b[0], only_first, only_second))
    return spark.createDataFrame(rows, "table_name string, rows_first long, rows_second long, "
                                       "only_first long, only_second long")


def _unmatched(first: DataFrame, second: DataFrame) -> tuple[int, int]:
    """Rows of each table that the other lacks, counted in one grouping of both."""
    both = first.withColumn("_balance", F.lit(1)).unionByName(second.withColumn("_balance", F.lit(-1)))
    balance = both.groupBy(*[F.col(f"`{c}`") for c in first.columns]).agg(F.sum("_balance").alias("_balance"))
    more = balance.agg(F.sum(F.greatest("_balance", F.lit(0))), F.sum(F.greatest(-F.col("_balance"), F.lit(0))))
    return tuple(v or 0 for v in more.first())
