"""Profiles of table columns: NULLs, distinct values, lengths, white space and extremes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import UNICODE_WHITESPACE


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column of a table.

    One pass takes all simple measures. Distinct values are counted apart, over
    (column, value) rows grouped before the shuffle, so a value on most rows of a column
    costs one row per task and no task holds a column's values whole.
    """
    measures = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        is_text = isinstance(field.dataType, T.StringType)
        stripped = F.btrim(c, F.lit(UNICODE_WHITESPACE))

        def text_only(measure, dtype):
            return measure.cast(dtype) if is_text else F.lit(None).cast(dtype)
        measures.append(F.struct(
            F.lit(i).alias("position"), F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"), F.count_if(c.isNull()).alias("null_count"),
            text_only(F.count_if(stripped == ""), "long").alias("blank_count"),
            text_only(F.count_if(stripped != c), "long").alias("padded_count"),
            text_only(F.max(F.char_length(c)) if is_text else F.lit(None), "int").alias("max_length"),
            F.min(c).cast("string").alias("min_value"), F.max(c).cast("string").alias("max_value")))
    profile = df.agg(F.array(*measures).alias("_m")).select(F.inline("_m"))
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"`{c}`").cast("string").alias("value"))
        for i, c in enumerate(df.columns)])).alias("_v")).select("_v.*")
    distinct = values.where("value is not null").distinct().groupBy("position").agg(
        F.count(F.lit(1)).alias("distinct_count"))
    return profile.join(distinct, "position", "left").select(
        F.lit(name).alias("table_name"), "column_name", "row_count", "null_count",
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        "blank_count", "padded_count", "max_length", "min_value", "max_value")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The profiles of all columns of the given tables."""
    return reduce(DataFrame.unionByName, [profile_table(n, df) for n, df in tables.items()])
