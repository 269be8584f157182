"""A versioned Parquet store for warehouse tables with atomic, all-or-nothing publication.

Layout under the store root::

    data/<table>/run=<run_id>/   the table as built by one run (immutable once logged)
    _stage_log/                  JSON lines: a table staged completely by a run
    _manifest/                   JSON lines: tables published together, one publish per run

A table is rewritten (``overwrite``) into its run folder, counted from the
written files and then logged; a run restarted with the same id skips
tables already logged, so it neither repeats nor loses rows. Publishing
appends one manifest entry per table of the publish; readers take, per
table, the newest publish whose entries are all present. Nothing is ever
overwritten in place, so a failed run leaves the published tables as they were.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAGE_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("partition_cols", T.StringType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("publish_id", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("partition_cols", T.StringType()),
    T.StructField("tables_in_publish", T.IntegerType()),
])


def new_run_id() -> str:
    """A sortable, unique run id."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; the store needs a shared folder")
    return f"{base.rstrip('/')}/{name}"


def _read_json_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class WarehouseStore:
    """Staging, publication and reading of versioned warehouse tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- staging -------------------------------------------------------------------------
    def table_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/data/{table}/run={run_id}"

    def stage_log(self) -> DataFrame:
        return _read_json_log(self.spark, f"{self.root}/_stage_log", STAGE_LOG_SCHEMA)

    def staged(self, run_id: str) -> dict[str, tuple[str, int, str]]:
        """Tables a run has staged completely: name -> (path, row count, partition columns)."""
        rows = self.stage_log().where(F.col("run_id") == run_id).collect()
        return {r.table_name: (r.path, r.row_count, r.partition_cols or "") for r in rows}

    def stage(
        self,
        run_id: str,
        table: str,
        df: DataFrame,
        partition_cols: tuple[str, ...] = (),
        sort_within: tuple[str, ...] = (),
    ) -> int:
        """Write a table for a run unless the run already staged it; return its row count."""
        done = self.staged(run_id)
        if table in done:
            return done[table][1]
        path = self.table_path(run_id, table)
        self._write(df, path, partition_cols, sort_within)
        return self._log_staged(run_id, {table: path}, partition_cols)[table]

    def stage_split(
        self,
        run_id: str,
        df: DataFrame,
        column: str,
        tables: dict[str, bool],
        sort_within: tuple[str, ...] = (),
    ) -> None:
        """Write the rows of several tables at once, unless the run already staged them.

        The boolean ``column`` tells which table a row belongs to; ``tables`` maps each name to
        its value. Rows are computed once, and each table reads only its own files.
        """
        if tables.keys() <= self.staged(run_id).keys():
            return
        path = self.table_path(run_id, next(iter(tables)))
        self._write(df, path, (column,), sort_within)
        self._log_staged(run_id, {t: f"{path}/{column}={str(v).lower()}" for t, v in tables.items()})

    def _write(self, df: DataFrame, path: str, partition_cols: tuple[str, ...],
               sort_within: tuple[str, ...]) -> None:
        if sort_within:  # the writer keeps this order only where it starts with the partition columns
            df = df.sortWithinPartitions(*partition_cols, *sort_within)
        writer = df.write.mode("overwrite")
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        writer.parquet(path)

    def _log_staged(self, run_id: str, paths: dict[str, str],
                    partition_cols: tuple[str, ...] = ()) -> dict[str, int]:
        """Log tables as staged together, with the rows counted in their files."""
        counts = {}
        for table, path in paths.items():
            try:
                counts[table] = self.spark.read.parquet(path).count()
            except AnalysisException:
                counts[table] = 0  # an empty partition leaves no data files
        log = self.spark.createDataFrame(
            [(run_id, t, path, counts[t], ",".join(partition_cols)) for t, path in paths.items()],
            STAGE_LOG_SCHEMA)
        log.coalesce(1).write.mode("append").json(f"{self.root}/_stage_log")
        return counts

    def read_path(self, path: str, schema: T.StructType | None, partition_cols: str = "") -> DataFrame:
        try:
            df = self.spark.read.parquet(path)
        except AnalysisException:
            if schema is None:
                raise
            return self.spark.createDataFrame([], schema)
        if partition_cols:
            df = df.drop(*partition_cols.split(","))
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return df

    def read_staged(self, run_id: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        path, _, parts = self.staged(run_id)[table]
        return self.read_path(path, schema, parts)

    # -- publication ---------------------------------------------------------------------
    def manifest(self) -> DataFrame:
        return _read_json_log(self.spark, f"{self.root}/_manifest", MANIFEST_SCHEMA)

    def publish(self, run_id: str, tables: list[str]) -> str:
        """Publish staged tables of a run together; returns the publish id."""
        done = self.staged(run_id)
        missing = [t for t in tables if t not in done]
        if missing:
            raise RuntimeError(f"tables not staged by run {run_id}: {missing}")
        return self._publish([(run_id, t, *done[t]) for t in tables])

    def _publish(self, entries: list[tuple]) -> str:
        publish_id = new_run_id()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(publish_id, now, *entry, len(entries)) for entry in entries]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").json(f"{self.root}/_manifest"))
        return publish_id

    def _complete(self) -> DataFrame:
        """Manifest entries of publishes whose entries are all present."""
        m = self.manifest()
        complete = (m.groupBy("publish_id", "tables_in_publish")
                    .agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") == F.col("tables_in_publish"))
                    .select("publish_id"))
        return m.join(complete, "publish_id", "left_semi")

    @staticmethod
    def _latest(entries: DataFrame) -> dict[str, Row]:
        """Per table, its newest entry; at most one row per table reaches the driver."""
        rows = entries.groupBy("table_name").agg(F.max_by(
            F.struct("run_id", "path", "row_count", "partition_cols"),
            F.struct("published_at", "publish_id")).alias("_latest"))
        return {r.table_name: r for r in rows.select("table_name", "_latest.*").collect()}

    def current(self) -> dict[str, tuple[str, int, str]]:
        """Per table, (path, row count, partition columns) of its newest complete publish."""
        return {t: (r.path, r.row_count, r.partition_cols or "")
                for t, r in self._latest(self._complete()).items()}

    def version(self) -> str | None:
        """The id of the newest complete publish: the state of all tables since then."""
        return self._complete().agg(F.max_by(
            "publish_id", F.struct("published_at", "publish_id"))).first()[0]

    def restore(self, version: str) -> None:
        """Put all tables back as they were right after the publish ``version``.

        The old files are published again, together, under a new publish, so the
        replaced state stays restorable. An unknown version raises ``ValueError``;
        restoring the present state writes nothing.
        """
        entries = self._complete()
        at = entries.where(F.col("publish_id") == version).agg(F.max("published_at")).first()[0]
        if at is None:
            raise ValueError(f"unknown version: {version!r}")
        order = F.struct("published_at", "publish_id")
        then = self._latest(entries.where(order <= F.struct(
            F.lit(at).cast("timestamp_ntz").alias("published_at"),
            F.lit(version).alias("publish_id"))))
        now = self.current()
        if any(now[t][0] != r.path for t, r in then.items()):
            self._publish([(r.run_id, t, r.path, r.row_count, r.partition_cols)
                           for t, r in then.items()])

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The published version of a table, or None if it was never published."""
        cur = self.current()
        if table not in cur:
            return None
        path, _, parts = cur[table]
        return self.read_path(path, schema, parts)
