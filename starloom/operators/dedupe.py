"""Exact-repeat removal and key conflict counting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_repeats(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Each row once, where equal rows share ``group_cols``.

    The rows of a group are sorted by ``order_cols`` and then all others, and a row equal to the
    one before it is dropped. Windows over the same groups in that order need no further
    shuffle or sort, and no task holds its rows in a hash table. Columns are compared one by one:
    a struct of them would be shuffled and sorted along with each row and double its size.
    """
    others = [c for c in df.columns if c not in group_cols]
    rest = [c for c in others if c not in order_cols]
    window = Window.partitionBy(*group_cols).orderBy(*order_cols, *rest)
    before = {f"_before_{i}": F.lag(c).over(window) for i, c in enumerate(others)}
    same = [F.col(c).eqNullSafe(F.col(b)) for c, b in zip(others, before)]
    return (df.select("*", F.row_number().over(window).alias("_place"),
                      *[lag.alias(b) for b, lag in before.items()])
            .where(~reduce(and_, same, F.col("_place") > 1)).select(*df.columns))


def key_conflicts(distinct_rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Distinct rows whose key is also held by another, different row."""
    counts = distinct_rows.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_holders"))
    return distinct_rows.join(
        counts.where(F.col("_holders") > 1), list(key_cols), "left_semi"
    )
