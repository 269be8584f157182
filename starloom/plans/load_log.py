"""A lasting log of warehouse refreshes: what each run read, wrote and set aside per table."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.warehouse import FACT, QUARANTINE, warehouse_refresh
from starloom.schemas import WAREHOUSE_TABLES
from starloom.sources.store import WarehouseStore, new_run_id
from starloom.sources.tables import SourceTables

LOG_SCHEMA = ("run_id string, table_name string, status string, rows_read long, "
              "rows_written long, rows_quarantined long, error string")

# The source table whose rows become those of each warehouse table.
MAIN_SOURCE = {
    "dim_date": "order_header",
    "dim_order_channel": "order_header",
    "dim_sales_territory": "sales_territory",
    "dim_delivery_method": "ship_method",
    "dim_payment_method": "credit_card",
    "dim_geography": "address",
    "dim_product": "product",
    "dim_customer": "sales_customer",
    "fact_online_sales": "order_detail",
}


def _row_count(src: SourceTables, table: str) -> int | None:
    """Rows of a source table, or None where it cannot be read."""
    try:
        return src[table].count()
    except (KeyError, PySparkException):
        return None


def load_log(store: WarehouseStore) -> DataFrame:
    """The log of all refreshes of a store that has one."""
    return store.spark.read.schema(LOG_SCHEMA).json(f"{store.root}/_load_log")


def logged_refresh(src: SourceTables, store: WarehouseStore) -> DataFrame:
    """Refresh the warehouse, log the run and return its nine log rows.

    A refresh that fails leaves the published tables as they were. It is logged and
    returned like any other, with what stopped it, and does not raise.
    """
    run_id = new_run_id()
    written: dict[str, int] = {}
    status, error = "published", None
    try:
        written = {r.table_name: r.row_count
                   for r in warehouse_refresh(src, store, run_id).collect()}
    except Exception as failure:  # whatever stopped the load belongs in its log
        status, error = "failed", str(failure) or type(failure).__name__
    read = {t: _row_count(src, t) for t in set(MAIN_SOURCE.values())}
    set_aside = store.staged(run_id).get(QUARANTINE)
    rows = [(run_id, t, status, read[MAIN_SOURCE[t]], written.get(t, 0),
             0 if t != FACT else set_aside and set_aside[1], error) for t in WAREHOUSE_TABLES]
    (store.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
     .write.mode("append").json(f"{store.root}/_load_log"))
    return load_log(store).where(F.col("run_id") == run_id)
