"""Set operators: default members and missing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_default_member(dim: DataFrame, values: dict) -> DataFrame:
    """``UNION ALL`` of one literal row (e.g. key 0, 'None') with a dimension."""
    row = dim.sparkSession.range(1).select(
        *[F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in dim.schema.fields]
    )
    return row.unionByName(dim)


def missing_keys(source_keys: DataFrame, target_keys: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL source keys absent from the target keys."""
    src = source_keys.select(column).where(F.col(column).isNotNull()).distinct()
    tgt = target_keys.select(column).distinct()
    return src.join(tgt, column, "left_anti")
