"""Ready-to-run jobs: each takes a SparkSession and the folder holding the source
tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that write (refreshes, exports, staging, snapshots) write under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), each run in a
folder of its own, and return what they report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.digests import difference_counts
from starloom.plans import checks as C
from starloom.plans import dimensions as D
from starloom.plans import extracts as E
from starloom.plans import load_reports as L
from starloom.plans import quality as Q
from starloom.plans import reports as R
from starloom.plans import warehouse as W
from starloom.plans import fact as FB
from starloom.plans.change_export import export_changes
from starloom.plans.load_log import logged_refresh
from starloom.plans.order_changes import CHANGED_TABLES, with_changes
from starloom.plans.order_changes import apply_order_changes as apply_changes
from starloom.plans.profiling import profile_columns
from starloom.plans.subset import write_subset
from starloom.schemas import WAREHOUSE_SCHEMAS
from starloom.sources.store import WarehouseStore, new_run_id, shared_folder
from starloom.sources.tables import SourceTables

#: Up to here the source rows of an earlier load were modified, unless a caller says otherwise.
EARLIER = dt.datetime(2023, 1, 1)


def source(spark: SparkSession, folder: str) -> SourceTables:
    return SourceTables.from_parquet(spark, folder)


def warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The nine tables built lazily from the folder's source tables."""
    return W.build_warehouse(source(spark, folder))


def fresh_store(spark: SparkSession, job: str) -> WarehouseStore:
    """A new, empty store for one run of a job, under the shared checkpoint folder."""
    return WarehouseStore(spark, shared_folder(spark, f"starloom/{job}-{new_run_id()}"))


# -- table builders --------------------------------------------------------------------------

def build_dim_date(spark, folder):
    return D.build_dim_date(source(spark, folder))


def build_dim_order_channel(spark, folder):
    return D.build_dim_order_channel(source(spark, folder))


def build_dim_sales_territory(spark, folder):
    return D.build_dim_sales_territory(source(spark, folder))


def build_dim_delivery_method(spark, folder):
    return D.build_dim_delivery_method(source(spark, folder))


def build_dim_payment_method(spark, folder):
    return D.build_dim_payment_method(source(spark, folder))


def build_dim_geography(spark, folder):
    return D.build_dim_geography(source(spark, folder))


def build_dim_product(spark, folder):
    return D.build_dim_product(source(spark, folder))


def build_dim_product_history(spark, folder):
    return D.build_dim_product_history(source(spark, folder))


def build_dim_customer(spark, folder):
    return D.build_dim_customer(source(spark, folder))


def build_fact_online_sales_table(spark, folder):
    return FB.build_fact_online_sales(source(spark, folder)).fact


# -- extracts --------------------------------------------------------------------------------

def extract_product_rows(spark, folder):
    return E.extract_product_rows(source(spark, folder))


def extract_customer_rows(spark, folder):
    return E.extract_customer_rows(source(spark, folder))


def extract_online_order_lines(spark, folder):
    return E.extract_online_order_lines(source(spark, folder))


# -- reports over the star -------------------------------------------------------------------

def _report(fn):
    def run(spark, folder):
        return fn(warehouse(spark, folder))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


customer_lifetime_value = _report(R.customer_lifetime_value)
first_order_per_customer = _report(R.first_order_per_customer)
rfm_segments = _report(R.rfm_segments)
cohort_retention = _report(R.cohort_retention)
repeat_purchase_interval = _report(R.repeat_purchase_interval)
payment_method_mix = _report(R.payment_method_mix)
delivery_cost_by_method = _report(R.delivery_cost_by_method)
discount_band_summary = _report(R.discount_band_summary)
basket_product_pairs = _report(R.basket_product_pairs)
products_never_sold = _report(R.products_never_sold)
customers_without_orders = _report(R.customers_without_orders)
revenue_by_customer_geography = _report(R.revenue_by_customer_geography)
monthly_revenue_growth = _report(R.monthly_revenue_growth)
star_join_wide = _report(R.star_join_wide)
sales_measures_by_attributes = _report(R.sales_measures_by_attributes)
daily_revenue_calendar = _report(R.daily_revenue_calendar)
weekday_revenue = _report(R.weekday_revenue)
iso_week_revenue = _report(R.iso_week_revenue)
territory_revenue_rollup = _report(R.territory_revenue_rollup)
territory_year_over_year = _report(R.territory_year_over_year)
category_subcategory_rollup = _report(R.category_subcategory_rollup)
gross_margin_by_product = _report(R.gross_margin_by_product)
top_products_per_category = _report(R.top_products_per_category)
approx_distinct_customers_by_month = _report(R.approx_distinct_customers_by_month)
approx_line_revenue_quantiles = _report(R.approx_line_revenue_quantiles)
approx_top_products = _report(R.approx_top_products)


# -- source quality --------------------------------------------------------------------------

def shipped_before_ordered(spark, folder):
    return Q.shipped_before_ordered(source(spark, folder))


def shipping_lag_stats(spark, folder):
    return Q.shipping_lag_stats(source(spark, folder))


def unshipped_backlog_aging(spark, folder):
    return Q.unshipped_backlog_aging(source(spark, folder))


def channel_mix_by_year(spark, folder):
    return Q.channel_mix_by_year(source(spark, folder))


def cost_history_anomalies(spark, folder):
    return Q.cost_history_anomalies(source(spark, folder))


def customers_without_geography(spark, folder):
    src = source(spark, folder)
    return Q.customers_without_geography(src, D.build_dim_customer(src))


def geography_ambiguity_report(spark, folder):
    return Q.geography_ambiguity_report(D.build_dim_geography(source(spark, folder)))


def dedupe_order_source(spark, folder):
    out = shared_folder(spark, f"starloom/dedupe-{new_run_id()}")
    return Q.dedupe_order_source(source(spark, folder), out)


def orphan_order_lines(spark, folder):
    """Quarantines orphan lines into their own table and returns them."""
    lines = Q.orphan_order_lines(source(spark, folder))
    path = shared_folder(spark, f"starloom/orphan-lines-{new_run_id()}")
    lines.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def subtotal_mismatch_orders(spark, folder):
    return Q.subtotal_mismatch_orders(source(spark, folder))


def late_row_report(spark, folder):
    return Q.late_row_report(source(spark, folder))


def missing_product_keys(spark, folder):
    return Q.missing_product_keys(source(spark, folder))


# -- checks ----------------------------------------------------------------------------------

def check_primary_key(spark, folder):
    return C.check_primary_key(source(spark, folder))


def key_cardinality(spark, folder):
    return C.key_cardinality(source(spark, folder))


def check_not_empty(spark, folder):
    tables = warehouse(spark, folder)
    return C.check_not_empty({t: tables[t] for t in W.WAREHOUSE_TABLES})


def _wide_warehouse(src: SourceTables) -> dict[str, DataFrame]:
    dims = W.build_dimensions(src, wide=True)
    return {**dims, "fact_online_sales": FB.build_fact_online_sales(src, dims).candidates}


def check_required_columns(spark, folder):
    return C.check_required_columns(_wide_warehouse(source(spark, folder)))


def check_domains(spark, folder):
    return C.check_domains(_wide_warehouse(source(spark, folder)))


def check_foreign_keys(spark, folder):
    src = source(spark, folder)
    dims = W.build_dimensions(src)
    return C.foreign_key_orphans(FB.build_fact_online_sales(src, dims).candidates, dims)


def reconcile_counts(spark, folder):
    src = source(spark, folder)
    dims = W.build_dimensions(src)
    fact = FB.build_fact_online_sales(src, dims)
    return C.reconcile_counts(
        {"product": src["product"], "customer": src["sales_customer"],
         "delivery_method": src["ship_method"], "fact": Q.distinct_online_lines(src)},
        {"product": dims["dim_product"], "customer": dims["dim_customer"],
         "delivery_method": dims["dim_delivery_method"],
         "fact": fact.fact.select("order_key").unionByName(fact.quarantine.select("order_key"))})


def fact_quarantine_report(spark, folder):
    return L.fact_quarantine_report(FB.build_fact_online_sales(source(spark, folder)).quarantine)


def reconcile_amounts(spark, folder):
    src = source(spark, folder)
    return L.reconcile_amounts(src, FB.build_fact_online_sales(src).candidates)


def profile_source_columns(spark, folder):
    return profile_columns(source(spark, folder))


def dimension_reload_impact(spark, folder, watermark=EARLIER):
    """What a reload of each dimension changes for tables built from rows up to ``watermark``."""
    src = source(spark, folder)
    return L.dimension_reload_impact(
        W.build_warehouse(src.modified_until(watermark)), W.build_dimensions(src))


# -- warehouse jobs --------------------------------------------------------------------------

def warehouse_refresh(spark, folder):
    return W.warehouse_refresh(source(spark, folder), fresh_store(spark, "warehouse"))


def load_audit_log(spark, folder):
    """Refreshes the warehouse and returns the log of that run."""
    return logged_refresh(source(spark, folder), fresh_store(spark, "logged"))


def restore_warehouse_version(spark, folder, watermark=EARLIER):
    """Loads the rows up to ``watermark``, then all rows, and puts the first load back."""
    src = source(spark, folder)
    store = fresh_store(spark, "restore")
    W.warehouse_refresh(src.modified_until(watermark), store)
    first = store.version()
    W.warehouse_refresh(src, store)
    replaced = W.warehouse_status_counts(store).withColumnRenamed("row_count", "replaced_count")
    store.restore(first)
    restored = W.warehouse_status_counts(store).withColumnRenamed("row_count", "restored_count")
    return replaced.join(restored, "table_name")


def warehouse_status_counts(spark, folder):
    store = fresh_store(spark, "warehouse")
    W.warehouse_refresh(source(spark, folder), store)
    return W.warehouse_status_counts(store)


def check_rerun_stable(spark, folder):
    src = source(spark, folder)
    first, second = fresh_store(spark, "rerun-a"), fresh_store(spark, "rerun-b")
    W.warehouse_refresh(src, first)
    W.warehouse_refresh(src, second)
    names = list(W.WAREHOUSE_TABLES)
    return difference_counts(
        *[{t: store.read(t, WAREHOUSE_SCHEMAS[t]) for t in names} for store in (first, second)])


def check_schema(spark, folder):
    from pyspark.errors import AnalysisException

    from starloom.schemas import SOURCE_TABLES

    found = {}
    for name in SOURCE_TABLES:
        try:
            found[name] = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
        except AnalysisException:
            found[name] = None
    src = SourceTables({n: df for n, df in found.items() if df is not None})
    complete = all(df is not None for df in found.values())
    built = ({t: df for t, df in warehouse(spark, folder).items() if t in W.WAREHOUSE_TABLES}
             if complete else {})
    extracts = {"extract_product_rows": E.extract_product_rows(src)} if complete else {}
    return C.check_schema(spark, found, built, extracts)


def cascade_reload(spark, folder):
    """Reloads dim_product after a full refresh; the fact is emptied."""
    src = source(spark, folder)
    store = fresh_store(spark, "cascade")
    W.warehouse_refresh(src, store)
    return W.cascade_reload(src, store, "dim_product")


def refresh_single_table(spark, folder):
    """Rebuilds dim_geography, and with it dim_customer and the fact, after a full refresh."""
    src = source(spark, folder)
    store = fresh_store(spark, "single")
    W.warehouse_refresh(src, store)
    return W.refresh_single_table(src, store, "dim_geography")


def export_tables_csv(spark, folder):
    from starloom.plans.serving import export_tables_csv as export

    tables = warehouse(spark, folder)
    out = shared_folder(spark, f"starloom/export-{new_run_id()}")
    return export({t: tables[t] for t in W.WAREHOUSE_TABLES}, out)


def stage_fact_extract_json(spark, folder):
    from starloom.sources.staging import stage_json

    out = shared_folder(spark, f"starloom/staging-{new_run_id()}/fact_extract")
    extract = E.extract_online_order_lines(source(spark, folder))
    return stage_json(extract, out, E.ORDER_LINE_EXTRACT_SCHEMA)


AD_HOC_QUERY = """
SELECT p.category_name, count(*) AS lines, sum(f.quantity * f.transaction_price) AS revenue,
       min(h.order_date) AS first_order
FROM fact_online_sales f
JOIN dim_product p ON f.product_key = p.product_key
JOIN order_header h ON h.sales_order_number = f.order_key
GROUP BY p.category_name
ORDER BY revenue DESC, p.category_name
"""


def ad_hoc_sql_json(spark, folder):
    """A read-only query over source and warehouse views, one JSON object per row."""
    from starloom.plans.serving import register_views, sql_to_json

    src = source(spark, folder)
    tables = W.build_warehouse(src)
    register_views(dict(src))
    register_views({t: tables[t] for t in W.WAREHOUSE_TABLES})
    return sql_to_json(spark, AD_HOC_QUERY)


def insert_select_product(spark, folder):
    from starloom.plans.serving import create_tables, insert_select_product as refill
    from starloom.plans.serving import register_views

    src = source(spark, folder)
    register_views({"product": src["product"], "product_subcategory": src["product_subcategory"]})
    run = new_run_id().replace("-", "_")
    location = shared_folder(spark, f"starloom/tables-{run}")
    create_tables(spark, location, prefix=f"t{run}_")
    return refill(spark, f"t{run}_dim_product")


def create_warehouse_tables(spark, folder):
    """Creates the nine tables in the catalog, fills them, and describes their columns."""
    from starloom.plans.serving import create_tables, describe_tables, fill_tables

    run = new_run_id().replace("-", "_")
    create_tables(spark, shared_folder(spark, f"starloom/tables-{run}"), prefix=f"t{run}_")
    fill_tables(source(spark, folder), prefix=f"t{run}_")
    return describe_tables(spark, prefix=f"t{run}_")


def stable_dimension_keys(spark, folder, watermark=EARLIER):
    """Loads the rows up to ``watermark``, then all rows; members of the first load keep their keys."""
    from starloom.plans.stable_keys import reload_with_stable_keys

    src = source(spark, folder)
    store = fresh_store(spark, "stable-keys")
    reload_with_stable_keys(src.modified_until(watermark), store)
    return reload_with_stable_keys(src, store)


def snapshot_source_tables(spark, folder):
    from starloom.sources.snapshot import new_snapshot_id, write_snapshot

    root = shared_folder(spark, "starloom/snapshots")
    counts = write_snapshot(spark, source(spark, folder), root, new_snapshot_id())
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count long")


def incremental_fact_merge(spark, folder):
    """Merges orders changed in the last 90 days of modifications into the earlier fact."""
    from starloom.plans.incremental import incremental_fact_merge as merge

    src = source(spark, folder)
    latest = src["order_header"].agg({"modified_date": "max"}).first()[0]
    watermark = latest - dt.timedelta(days=90)
    return merge(src, fresh_store(spark, "incremental"), watermark)


def _streamed(spark, folder):
    from starloom.streaming.fact_stream import FactStream, table_file_pattern

    stream = FactStream(spark, source(spark, folder),
                        shared_folder(spark, f"starloom/stream-{new_run_id()}"))
    stream.run_available(table_file_pattern(folder, "order_header"),
                         table_file_pattern(folder, "order_detail"))
    return stream


def _order_changes(spark, folder):
    return {table: spark.read.parquet(f"{folder.rstrip('/')}/{table}_change.parquet")
            for table in CHANGED_TABLES}


def apply_order_changes(spark, folder):
    """Applies all changes in the folder to its orders and returns the fact afterwards."""
    return apply_changes(source(spark, folder), _order_changes(spark, folder), fresh_store(spark, "changes"))


def export_warehouse_changes(spark, folder, watermark=EARLIER):
    """Exports what differs between the warehouse of rows up to ``watermark`` and that of all rows and changes."""
    src = source(spark, folder)
    return export_changes(
        W.build_warehouse(src.modified_until(watermark)),
        W.build_warehouse(with_changes(src, _order_changes(spark, folder))),
        shared_folder(spark, f"starloom/change-export-{new_run_id()}"))


def subset_source_database(spark, folder, divisor=10):
    """Writes a copy with every ``divisor``-th customer to a folder of its own and counts its rows."""
    out = shared_folder(spark, f"starloom/subset-{new_run_id()}")
    return write_subset(source(spark, folder), out, divisor)


def stream_fact_online_sales(spark, folder):
    return _streamed(spark, folder).fact()


def stream_daily_revenue(spark, folder):
    return _streamed(spark, folder).daily_revenue()
