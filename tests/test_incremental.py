"""Merging changed orders into a published fact gives what a full build gives."""

import datetime as dt
from decimal import Decimal as D

from test_builders import header, line, one_order

from starloom.plans.fact import build_fact_online_sales
from starloom.plans.incremental import incremental_fact_merge
from starloom.schemas import SET_ASIDE_SCHEMA, SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from starloom.sources.store import WarehouseStore
from starloom.sources.tables import SourceTables
from sources import rows_for


def with_rows(src: SourceTables, spark, table, *rows):
    new = spark.createDataFrame(rows_for(table, list(rows)), SOURCE_SCHEMAS[table])
    return src.replace(**{table: src[table].unionByName(new)})


def assert_equals_full_build(store, src):
    full = build_fact_online_sales(src)
    assert sorted(store.read("fact_online_sales", WAREHOUSE_SCHEMAS["fact_online_sales"]).collect()) == sorted(full.fact.collect())
    aside = store.read("fact_quarantine", SET_ASIDE_SCHEMA).select("set_aside.*")
    assert sorted(map(str, aside.collect())) == sorted(map(str, full.quarantine.collect()))


def test_two_merges_equal_full_builds(spark, scratch):
    """All rows are made up; later ones carry later modification times."""
    src, store = one_order(spark), WarehouseStore(spark, scratch)
    may, june = dt.datetime(2022, 5, 1), dt.datetime(2022, 6, 1)
    src = with_rows(src, spark, "order_header", header(71, ship_date=None), header(72, modified_date=may))
    src = with_rows(src, spark, "order_detail", line(71, 11, 999, 1, "5", "0", "5"),  # no such product
                    line(72, 12, 21, 2, "3", "0", "6") | {"modified_date": may})
    incremental_fact_merge(src, store, dt.datetime(2022, 4, 1))
    assert_equals_full_build(store, src)

    # Order 70 gets a line that doesn't fit, order 71 a known product instead of the unknown one.
    src = src.replace(order_detail=src["order_detail"].where("sales_order_id != 71"))
    src = with_rows(src, spark, "order_detail", line(70, 13, 22, 1, "123456", "0", "123456") | {"modified_date": june},
                    line(71, 14, 22, 1, "5", "0", "5") | {"modified_date": june})
    incremental_fact_merge(src, store, may)
    assert_equals_full_build(store, src)
    assert store.read("fact_online_sales").where("order_key = 'SO71'").first().catalog_price == D("5.00")
