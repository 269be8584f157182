"""Publication is all-or-nothing and a restarted run neither repeats nor loses rows."""

import pytest
from pyspark.sql import functions as F
from test_builders import one_order

from starloom.plans.load_log import load_log, logged_refresh
from starloom.plans.warehouse import (
    WarehouseCheckError, cascade_reload, refresh_single_table, warehouse_refresh,
    warehouse_status_counts,
)
from starloom.schemas import WAREHOUSE_SCHEMAS
from starloom.sources.store import WarehouseStore


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_refresh_publishes_and_failed_refresh_keeps_old_tables(spark, scratch):
    src = one_order(spark)
    store = WarehouseStore(spark, scratch)
    first = counts(warehouse_refresh(src, store, run_id="r1"))
    assert first["fact_online_sales"] == 2 and first["dim_product"] == 2
    assert counts(warehouse_status_counts(store)) == first

    # A repeated product id (made up for the test) must block publication.
    bad = src.replace(product=src["product"].unionByName(src["product"].limit(1)))
    with pytest.raises(WarehouseCheckError):
        warehouse_refresh(bad, store, run_id="r2")
    assert counts(warehouse_status_counts(store)) == first
    assert store.read("dim_product").count() == 2


def test_restart_with_same_run_id_does_not_duplicate(spark, scratch):
    from starloom.plans.dimensions import build_dim_date, build_dim_product

    src = one_order(spark)
    store = WarehouseStore(spark, scratch)
    # A stopped run: dim_product staged and logged, dim_date half written, not logged.
    store.stage("r1", "dim_product", build_dim_product(src))
    build_dim_date(src).limit(5).write.parquet(store.table_path("r1", "dim_date"))
    again = counts(warehouse_refresh(src, store, run_id="r1"))
    assert again["dim_product"] == 2
    assert store.read("dim_product").count() == 2
    assert store.read("dim_date").count() == again["dim_date"] == 3 * 365
    warehouse_refresh(src, store, run_id="r1")
    assert store.read("fact_online_sales").count() == 2


def test_single_table_and_cascade(spark, scratch):
    src = one_order(spark)
    store = WarehouseStore(spark, scratch)
    warehouse_refresh(src, store)
    assert set(counts(refresh_single_table(src, store, "dim_geography"))) == {
        "dim_geography", "dim_customer", "fact_online_sales"}
    assert set(counts(refresh_single_table(src, store, "dim_order_channel"))) == {
        "dim_order_channel", "fact_online_sales"}
    with pytest.raises(ValueError):
        refresh_single_table(src, store, "DIM_PRODUCT")
    assert counts(cascade_reload(src, store, "dim_geography")) == {"dim_geography": 1}
    after = counts(cascade_reload(src, store, "dim_product"))
    assert after == {"dim_product": 2, "fact_online_sales": 0}
    assert store.read("fact_online_sales").columns[0] == "order_key"
    assert store.read("fact_online_sales").count() == 0


def test_restore_puts_all_tables_back_and_can_be_undone(spark, scratch):
    store = WarehouseStore(spark, scratch)

    def publish(run, **values):
        for table, value in values.items():
            store.stage(run, table, spark.createDataFrame([(value,)], "v int"))
        return store.publish(run, list(values))

    def state():
        return {t: path.rsplit("=", 1)[1] for t, (path, *_) in store.current().items()}
    first = publish("r1", a=1, b=1)
    second = publish("r2", a=2)
    third = publish("r3", a=3, b=3)
    assert store.version() == third
    store.restore(second)
    assert state() == {"a": "r2", "b": "r1"}
    store.restore(third)
    assert state() == {"a": "r3", "b": "r3"}
    now = store.version()
    store.restore(now)
    with pytest.raises(ValueError):
        store.restore("never published")
    assert store.version() == now
    store.restore(first)
    assert state() == {"a": "r1", "b": "r1"} and store.read("a").first().v == 1


def test_failed_refresh_is_logged_beside_earlier_runs(spark, scratch):
    src, store = one_order(spark), WarehouseStore(spark, scratch)
    good = {r.table_name: r for r in logged_refresh(src, store).collect()}
    fact = good["fact_online_sales"]
    assert len(good) == 9 and {r.status for r in good.values()} == {"published"}
    assert (fact.rows_read, fact.rows_written, fact.rows_quarantined, fact.error) == (3, 2, 0, None)
    # A repeated product id (made up for the test) stops the second run.
    bad = src.replace(product=src["product"].unionByName(src["product"].limit(1)))
    failed = logged_refresh(bad, store).collect()
    assert {(r.status, r.rows_written) for r in failed} == {("failed", 0)} and len(failed) == 9
    assert all("dim_product" in r.error for r in failed)
    assert load_log(store).select("run_id").distinct().count() == 2
    assert store.read("dim_product").count() == 2


def test_a_refresh_reads_the_order_lines_once_for_fact_and_lines_set_aside(spark, scratch):
    src, store = one_order(spark), WarehouseStore(spark, scratch)
    rows = src["order_detail"].unionByName(src["order_detail"].limit(1).withColumns({
        "sales_order_detail_id": F.lit(9).cast("long"), "product_id": F.lit(999).cast("long")}))  # no such product
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    src = src.replace(order_detail=rows.coalesce(1).mapInArrow(counted, rows.schema))
    warehouse_refresh(src, store, run_id="r1")
    assert read.value == 4
    fact, aside = store.read("fact_online_sales"), store.read("fact_quarantine").select("set_aside.*")
    assert fact.count() == 2
    assert [(r.product_key, r.quarantine_reason) for r in aside.collect()] == [(999, "unknown product_key")]
    assert fact.schema["catalog_price"].dataType == WAREHOUSE_SCHEMAS["fact_online_sales"]["catalog_price"].dataType
