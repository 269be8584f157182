"""Group totals and proportional allocation of an amount over a group's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import round_money


def group_total(
    df: DataFrame, partition_cols: Sequence[str], value_col: str, out_col: str
) -> DataFrame:
    """Attach the group's sum of ``value_col`` (NULL as 0) to each row.

    The sum runs in exact decimal, so the result does not depend on how rows
    are partitioned.
    """
    window = Window.partitionBy(*partition_cols)
    value = F.coalesce(F.col(value_col), F.lit(0))
    return df.withColumn(out_col, F.sum(value).over(window))


def proportional_share(amount: Column, weight: Column, total: Column) -> Column:
    """``amount * weight / total``, unrounded; when the total is 0 or less, the whole amount."""
    return F.when(total > F.lit(0.0), amount * weight / total).otherwise(amount)


def allocate_proportionally(amount: Column, weight: Column, total: Column) -> Column:
    """The :func:`proportional_share` rounded to cents.

    All three arguments are doubles. Lost cents are not redistributed.
    """
    return round_money(proportional_share(amount, weight, total))
