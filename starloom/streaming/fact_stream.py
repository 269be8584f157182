"""The online sales fact and daily revenue maintained from streams of headers and lines.

Order headers and lines arrive as two file streams, unioned into one
streaming query. Each micro-batch (``foreachBatch``):

1. stores its raw rows under ``raw/<table>/batch=<id>``;
2. rebuilds the orders it touches, and only those, from all their raw rows
   received so far, with the same builder as the batch load, so late lines,
   repeated rows and lines that arrive before their header all end in the
   exact batch result (nothing is dropped for lateness);
3. writes the rebuilt lines, loadable or set aside, to ``lines/batch=<id>`` and
   then the touched order ids to ``orders/batch=<id>``.

An order's rows are those of the last batch that touched it; an order that lost
all its lines there has none. Nothing written by an earlier batch changes.

A batch takes all files that are there when it starts, unless a caller limits them: each
batch looks through all rows received before, so a batch per file would take time that
grows with the square of the number of files.

Progress lives in the query's checkpoint; a restarted query replays the last
unfinished batch, which only replaces that batch's own folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.dimensions import conform
from starloom.plans.fact import build_fact_online_sales
from starloom.plans.reports import sum_revenue
from starloom.plans.warehouse import build_dimensions
from starloom.schemas import SOURCE_SCHEMAS
from starloom.sources.tables import SourceTables


def table_file_pattern(folder: str, table: str) -> str:
    """A glob matching exactly ``<folder>/<table>.parquet``.

    The file source accepts a directory or a glob; a one-character class on
    the last letter of the name makes a single file a glob.
    """
    return f"{folder.rstrip('/')}/{table[:-1]}[{table[-1]}].parquet"


@dataclass
class FactStream:
    """State folders of one streamed fact."""

    spark: SparkSession
    static: SourceTables
    state_root: str

    def path(self, name: str) -> str:
        return f"{self.state_root.rstrip('/')}/{name}"

    # -- input -----------------------------------------------------------------------------
    def input_stream(self, header_path: str, detail_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
        """Headers and lines as one stream of (kind, header, line) rows, in file order."""
        limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}

        def read(path: str, table: str) -> DataFrame:
            return self.spark.readStream.schema(SOURCE_SCHEMAS[table]).options(**limit).parquet(path)

        header_type = SOURCE_SCHEMAS["order_header"].simpleString()
        line_type = SOURCE_SCHEMAS["order_detail"].simpleString()
        h = read(header_path, "order_header").select(
            F.lit("order_header").alias("kind"), F.struct("*").alias("header"),
            F.lit(None).cast(line_type).alias("line"))
        d = read(detail_path, "order_detail").select(
            F.lit("order_detail").alias("kind"), F.lit(None).cast(header_type).alias("header"),
            F.struct("*").alias("line"))
        return h.unionByName(d)

    # -- state -----------------------------------------------------------------------------
    def _raw(self, table: str, batch: str = "") -> DataFrame:
        return self.spark.read.schema(SOURCE_SCHEMAS[table]).parquet(
            self.path(f"raw/{table}{batch}")).select(*SOURCE_SCHEMAS[table].names)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: store its raw rows and rebuild the orders they belong to."""
        own = f"/batch={batch_id}"
        for table, field in (("order_header", "header"), ("order_detail", "line")):
            (batch.where(F.col("kind") == table).select(f"{field}.*")
             .write.mode("overwrite").parquet(self.path(f"raw/{table}{own}")))
        touched = self._raw("order_header", own).select("sales_order_id").unionByName(
            self._raw("order_detail", own).select("sales_order_id")).distinct()
        received = self.static.replace(order_header=self._raw("order_header"),
                                       order_detail=self._raw("order_detail"))
        src = received
        if batch_id > 0:  # all rows of the first batch belong to orders that it touches
            src = received.replace(**{
                t: received[t].join(touched, "sales_order_id", "left_semi").select(*received[t].columns)
                for t in ("order_header", "order_detail")})
        built = build_fact_online_sales(src, build_dimensions(received))
        built.candidates.write.mode("overwrite").parquet(self.path(f"lines{own}"))
        touched.write.mode("overwrite").parquet(self.path(f"orders{own}"))

    # -- running ---------------------------------------------------------------------------
    def run_available(self, header_path: str, detail_path: str,
                      max_files_per_trigger: int | None = None) -> None:
        """Process everything available now, then stop (restartable from the checkpoint)."""
        query = (self.input_stream(header_path, detail_path, max_files_per_trigger)
                 .writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", self.path("_checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    # -- results ---------------------------------------------------------------------------
    def candidates(self) -> DataFrame:
        """All lines as last rebuilt, those set aside with their reason."""
        orders = self.spark.read.parquet(self.path("orders"))
        lines = self.spark.read.parquet(self.path("lines"))
        if len(orders.select("batch").distinct().limit(2).collect()) < 2:
            return lines.drop("batch")  # no later batch can have rebuilt an order
        last = orders.groupBy("sales_order_id").agg(F.max("batch").alias("batch"))
        return lines.join(last, ["sales_order_id", "batch"], "left_semi").drop("batch")

    def fact(self) -> DataFrame:
        return conform(self.candidates().where("quarantine_reason is null"), "fact_online_sales")

    def quarantine(self) -> DataFrame:
        return self.candidates().where("quarantine_reason is not null")

    def daily_revenue(self) -> DataFrame:
        """Orders, lines and revenue per order day."""
        return self.fact().groupBy("order_date_key").agg(
            F.count_distinct("order_key").alias("orders"),
            F.count(F.lit(1)).alias("lines"), sum_revenue())
