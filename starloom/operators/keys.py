"""Surrogate keys, dense keys and per-group line numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(cols: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in cols]


def surrogate_key(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    key_col: str,
    *,
    distributed: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add gap-free keys 1..n in the ascending order of ``order_cols`` (NULLs first).

    ``order_cols`` must be a total order (unique per row) for the keys to be
    reproducible. The plain form is one unpartitioned window, which runs in a
    single task: use it for member sets of bounded size (card types, countries).

    ``distributed=True`` numbers large member sets without a single-task
    step: rows are range-partitioned on the order, the partition assignment
    is checkpointed so that it cannot change on recomputation, rows are
    numbered inside their range, and each range adds the row count of all
    ranges before it. Only one row per range (a bounded table) is broadcast.
    """
    if not distributed:
        window = Window.orderBy(*_asc(order_cols))
        return df.withColumn(key_col, F.row_number().over(window).cast("long"))

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *_asc(order_cols))
        .withColumn("_range_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "_range_pos",
        F.row_number().over(Window.partitionBy("_range_part").orderBy(*_asc(order_cols))),
    )
    before = Window.orderBy("_range_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range_part").agg(F.count(F.lit(1)).alias("_range_rows"))
        .withColumn("_range_offset", F.coalesce(F.sum("_range_rows").over(before), F.lit(0)))
        .select("_range_part", "_range_offset")
    )
    return (
        local.join(F.broadcast(offsets), "_range_part")
        .withColumn(key_col, (F.col("_range_offset") + F.col("_range_pos")).cast("long"))
        .drop("_range_part", "_range_pos", "_range_offset")
    )


def grouped_surrogate_key(df: DataFrame, order_cols: Sequence[str], key_col: str) -> DataFrame:
    """Gap-free keys 1..n in the ascending order of ``order_cols``, numbered per group.

    Rows are numbered inside groups of the first order column (for example
    per country), and each group adds the row count of all groups before it.
    Only the small table of group counts needs a global order; the rows of a
    group, bounded by the natural size of the group, stay in one window
    partition. The plan is lazy and deterministic.
    """
    first, rest = order_cols[0], list(order_cols[1:])
    within = Window.partitionBy(first).orderBy(*_asc(rest))
    numbered = df.withColumn("_grp_pos", F.row_number().over(within))
    sizes = df.groupBy(first).agg(F.count(F.lit(1)).alias("_grp_rows"))
    before = Window.orderBy(F.col(first).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn(
        "_grp_offset", F.coalesce(F.sum("_grp_rows").over(before), F.lit(0))
    ).select(F.col(first).alias("_grp_key"), "_grp_offset")
    joined = numbered.join(offsets, numbered[first].eqNullSafe(offsets["_grp_key"]), "left")
    return joined.withColumn(
        key_col, (F.col("_grp_offset") + F.col("_grp_pos")).cast("long")
    ).drop("_grp_pos", "_grp_key", "_grp_offset")


def dense_key(df: DataFrame, column: str, key_col: str) -> DataFrame:
    """Add one gap-free key per distinct value of ``column``, ascending, shared by its rows.

    Equivalent to ``dense_rank() OVER (ORDER BY column)`` but ranks only the
    distinct values and joins them back, so the full rows never pass through
    one task.
    """
    ranks = surrogate_key(df.select(column).distinct(), [column], key_col)
    return df.join(ranks, df[column].eqNullSafe(ranks[column]), "left").drop(ranks[column])


def line_number(
    df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Number each group's rows from 1 in the order of ``order_cols``."""
    window = Window.partitionBy(*partition_cols).orderBy(*_asc(order_cols))
    return df.withColumn(key_col, F.row_number().over(window))
