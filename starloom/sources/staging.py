"""JSON staging of an intermediate row set, read back with a declared schema.

Decimals are written as JSON numbers with their scale and timestamps with
microseconds, so reading back with the declared schema restores every value.
Files are compressed (lz4): the column names repeated on each line make up most of them.
The staging folder is overwritten on each run, never appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_staging(df: DataFrame, folder: str) -> None:
    """Write rows as JSON lines, replacing whatever the folder held."""
    (df.write.mode("overwrite")
     .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
     .option("ignoreNullFields", "false")
     .option("compression", "lz4")
     .json(folder))


def read_json_staging(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read staged JSON lines with a declared schema; nothing is inferred."""
    return (spark.read.schema(schema)
            .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
            .option("mode", "FAILFAST")
            .json(folder))


def stage_json(df: DataFrame, folder: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` to a JSON staging folder and return it read back."""
    write_json_staging(df, folder)
    return read_json_staging(df.sparkSession, folder, schema)
