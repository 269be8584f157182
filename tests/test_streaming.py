"""The streamed fact equals the batch fact when rows arrive in several files and runs."""

import os

from pyspark.sql import functions as F

from starloom.plans.fact import build_fact_online_sales
from starloom.sources.tables import SourceTables
from starloom.streaming.fact_stream import FactStream


def test_stream_over_split_files_equals_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    src = SourceTables.from_parquet(spark, folder)
    # Rows arrive in modification order, split over several files per table. The stream
    # stops once before the later headers are there, though their lines are.
    late = F.col("modified_date") > F.lit("2023-06-01").cast("timestamp_ntz")
    headers = src["order_header"]
    (src["order_detail"].repartitionByRange(3, "modified_date")
     .sortWithinPartitions("modified_date").write.parquet(f"{scratch}/in/order_detail"))
    for part in (headers.where(~late), headers.where(late)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in/order_header")
        stream = FactStream(spark, src, f"{scratch}/state")
        stream.run_available(f"{scratch}/in/order_header", f"{scratch}/in/order_detail")
    built = build_fact_online_sales(src)
    batch = built.fact
    streamed = stream.fact()
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    set_aside = [sorted(r.sales_order_detail_id for r in q.select("sales_order_detail_id").collect())
                 for q in (stream.quarantine(), built.quarantine)]
    assert set_aside[0] == set_aside[1] != []
    daily = stream.daily_revenue()
    expected = batch.groupBy("order_date_key").agg(
        F.countDistinct("order_key").alias("orders"), F.count("*").alias("lines"),
        F.sum(F.col("quantity") * F.col("transaction_price")).cast("decimal(38,2)")
        .alias("revenue"))
    assert daily.exceptAll(expected).count() == 0 and expected.exceptAll(daily).count() == 0


def test_files_that_are_there_together_are_one_batch(spark, data_dir, scratch):
    src = SourceTables.from_parquet(spark, f"{data_dir}/sf0.001")
    for table in ("order_header", "order_detail"):
        src[table].repartition(5).write.parquet(f"{scratch}/in/{table}")
    runs = {}
    for name, limit in (("whole", {}), ("limited", {"max_files_per_trigger": 3})):
        stream = FactStream(spark, src, f"{scratch}/{name}")
        stream.run_available(f"{scratch}/in/order_header", f"{scratch}/in/order_detail", **limit)
        runs[name] = stream.fact()
    batches = {name: sum(d.startswith("batch=") for d in os.listdir(f"{scratch}/{name}/orders"))
               for name in runs}
    assert batches == {"whole": 1, "limited": 2}
    # Only where a later batch may have rebuilt an order do lines have to meet the orders.
    joins = {name: "Join" in df._jdf.queryExecution().executedPlan().toString()
             for name, df in runs.items()}
    assert joins == {"whole": False, "limited": True}
    assert runs["whole"].count() > 0
    assert runs["whole"].exceptAll(runs["limited"]).count() == 0
    assert runs["limited"].exceptAll(runs["whole"]).count() == 0
