"""Incremental refresh of the fact: rebuild only orders changed after a watermark.

A fact line depends only on its own order (line numbers, the order total
that shares out the freight) and on the dimensions, so rebuilding every
order touched after the watermark from all its current rows, and replacing
those orders' rows, yields exactly the full build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.fact import LOADS, build_fact_online_sales, split_rows
from starloom.plans.warehouse import (
    FACT, QUARANTINE, WarehouseCheckError, build_dimensions, stage_fact, warehouse_gate_for)
from starloom.schemas import SET_ASIDE_SCHEMA, WAREHOUSE_SCHEMAS
from starloom.sources.store import WarehouseStore, new_run_id
from starloom.sources.tables import SourceTables

WATERMARK_SCHEMA = "watermark timestamp_ntz, run_id string, merged_at timestamp_ntz"


def source_as_of(src: SourceTables, watermark: dt.datetime) -> SourceTables:
    """The source as it stood at the watermark: order rows modified no later than it."""
    wm = F.lit(watermark).cast("timestamp_ntz")
    return src.replace(
        order_header=src["order_header"].where(F.col("modified_date") <= wm),
        order_detail=src["order_detail"].where(F.col("modified_date") <= wm))


def changed_orders(src: SourceTables, watermark: dt.datetime) -> DataFrame:
    """Order ids with any header or line row modified after the watermark."""
    wm = F.lit(watermark).cast("timestamp_ntz")
    h = src["order_header"].where(F.col("modified_date") > wm).select("sales_order_id")
    d = src["order_detail"].where(F.col("modified_date") > wm).select("sales_order_id")
    return h.unionByName(d).distinct()


def restrict_to_orders(src: SourceTables, order_ids: DataFrame) -> SourceTables:
    """The source with order headers and lines limited to the given orders."""
    return src.replace(
        order_header=src["order_header"].join(order_ids, "sales_order_id", "left_semi"),
        order_detail=src["order_detail"].join(order_ids, "sales_order_id", "left_semi"))


def merge_orders(current: DataFrame, rebuilt: DataFrame, replaced_keys: DataFrame) -> DataFrame:
    """Replace whole orders: drop every row of a replaced order, add the rebuilt rows.

    Both hold fact rows and lines set aside as :func:`split_rows` gives them. Rows of a
    changed order that are no longer produced disappear, and a line can move between the two.
    """
    key = F.coalesce("order_key", "set_aside.order_key")
    kept = current.withColumn("_key", key).join(
        replaced_keys.withColumnRenamed("order_key", "_key"), "_key", "left_anti")
    return kept.drop("_key").unionByName(rebuilt)


def _published_rows(store: WarehouseStore) -> DataFrame | None:
    """The published fact rows and lines set aside in one table, or None before the first publish."""
    fact = store.read(FACT, WAREHOUSE_SCHEMAS[FACT])
    aside = store.read(QUARANTINE, SET_ASIDE_SCHEMA)
    if fact is None:
        return None
    rows = fact.withColumn(LOADS, F.lit(True))
    return rows.unionByName(aside.withColumn(LOADS, F.lit(False)), allowMissingColumns=True)


def incremental_fact_merge(
    src: SourceTables,
    store: WarehouseStore,
    watermark: dt.datetime,
    dims: dict[str, DataFrame] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Merge orders changed after ``watermark`` into the published fact and publish it.

    When no fact is published yet, the start is the fact built from the
    source as it stood at the watermark. Dimension lookups use ``dims``, by
    default built from the current source. Quarantined lines are merged by
    order like the fact. The latest modification merged is recorded as the next
    watermark once the checked fact is published; rerunning with the same watermark
    rebuilds the same orders to the same rows.
    """
    spark = src.spark
    run_id = run_id or new_run_id()
    # Built once and written: the merge and the checks after it look up the same members.
    dims = dims or {name: df.checkpoint() for name, df in build_dimensions(src).items()}
    ids = changed_orders(src, watermark)
    rebuilt = split_rows(build_fact_online_sales(restrict_to_orders(src, ids), dims))
    current = _published_rows(store)
    if current is None:
        current = split_rows(build_fact_online_sales(source_as_of(src, watermark), dims))
    replaced = (src["order_header"].join(ids, "sales_order_id", "left_semi")
                .select(F.col("sales_order_number").alias("order_key")).distinct())
    stage_fact(store, run_id, merge_orders(current, rebuilt, replaced))
    staged = {**dims, FACT: store.read_staged(run_id, FACT, WAREHOUSE_SCHEMAS[FACT])}
    problems = warehouse_gate_for(staged, [FACT]).collect()
    if problems:
        raise WarehouseCheckError(problems)
    store.publish(run_id, [FACT, QUARANTINE])
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    modified = src["order_header"].select("modified_date").unionByName(
        src["order_detail"].select("modified_date"))
    merged_until = modified.agg(F.max("modified_date")).first()[0] or watermark
    (spark.createDataFrame([(max(watermark, merged_until), run_id, now)], WATERMARK_SCHEMA)
     .coalesce(1).write.mode("append").json(f"{store.root}/_watermarks"))
    return store.read(FACT, WAREHOUSE_SCHEMAS[FACT])


def last_watermark(store: WarehouseStore) -> dt.datetime | None:
    """The watermark of the last successful merge, if any."""
    from pyspark.errors import AnalysisException

    try:
        row = store.spark.read.schema(WATERMARK_SCHEMA).json(
            f"{store.root}/_watermarks").agg(F.max("watermark")).first()
    except AnalysisException:
        return None
    return row[0] if row else None
