"""A small, consistent copy of the source tables: some customers with all that belongs to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.tables import SourceTables


def subset_tables(src: SourceTables, divisor: int = 10) -> SourceTables:
    """The customers whose id ``divisor`` divides, with their orders, lines, cards and addresses.

    Orders are chosen by their customer id, also where that customer has no row. Tables that
    don't grow with the customers stay whole, so each copied row keeps the partners that it has in
    the full tables. Rows are copied as stored, repeats included.
    """
    if divisor < 1:
        raise ValueError("the divisor must be 1 or more")
    customers = src["sales_customer"].where(F.col("customer_id") % divisor == 0)
    orders = src["order_header"].where(F.col("customer_id") % divisor == 0)
    people = customers.select(F.col("person_id").alias("business_entity_id"))
    return src.replace(
        sales_customer=customers,
        order_header=orders,
        order_detail=src["order_detail"].join(orders.select("sales_order_id"), "sales_order_id", "left_semi")
        .select(*src["order_detail"].columns),
        credit_card=src["credit_card"].join(orders.select("credit_card_id"), "credit_card_id", "left_semi")
        .select(*src["credit_card"].columns),
        address=src["address"].join(people, "business_entity_id", "left_semi").select(*src["address"].columns))


def write_subset(src: SourceTables, folder: str, divisor: int = 10) -> DataFrame:
    """Write the copy as ``<folder>/<table>.parquet``, where every job can read it, and count its rows.

    Returns one row per table with its rows in the full tables and in the copy. Existing tables in
    ``folder`` stop the job, so that the full tables can't be overwritten.
    """
    spark, rows = src.spark, []
    for name, df in subset_tables(src, divisor).items():
        path = f"{folder.rstrip('/')}/{name}.parquet"
        df.write.parquet(path)
        rows.append((name, src[name].count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, source_count long, row_count long")
