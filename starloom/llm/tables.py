"""Reading input tables and settling intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.store import new_run_id, shared_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` (null text: empty) of a documents table, with further columns."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run under the cluster's shared checkpoint folder."""
    return shared_folder(spark, f"llm/{job}-{new_run_id()}")


def settle(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to ``path`` and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a task and not the work before it.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
