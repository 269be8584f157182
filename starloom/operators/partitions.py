"""Partitions by key that stay small as a table grows."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 400_000


def deal_by_key(df: DataFrame, key_cols: Sequence[str], most: int = ROWS_PER_PARTITION) -> DataFrame:
    """The same rows, those of a key in one partition, with some ``most`` rows in each.

    Windows, sorts and joins on the key keep these partitions. Without them, a large table
    has only the session's number of shuffle partitions, and a task's memory grows with the
    table. Rows are counted in the footers of the Parquet files behind ``df``, so nothing is computed
    twice. Where the session's number is enough, or there are no such files, rows are left as they are.
    """
    files = [unquote(f) for f in df.inputFiles() if f.endswith(".parquet")]
    if not files:
        return df
    needed = ceil(df.sparkSession.read.schema(df.schema).parquet(*files).count() / most)
    if needed <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(needed, *key_cols)
