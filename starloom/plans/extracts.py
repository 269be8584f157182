"""Source extracts: the joined rows each table builder starts from, before transformation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.dedupe import drop_repeats
from starloom.operators.joins import effective_dated_join
from starloom.operators.keys import line_number
from starloom.operators.allocation import group_total
from starloom.operators.partitions import deal_by_key
from starloom.plans.dimensions import customer_primary_address, online_headers
from starloom.sources.tables import SourceTables

# Card type of an order without a card, or whose card has no type.
NO_CARD = "None"

PRODUCT_EXTRACT_SCHEMA = T.StructType([
    T.StructField(n, t, True) for n, t in [
        ("product_id", T.LongType()), ("product_number", T.StringType()),
        ("product_name", T.StringType()), ("product_subcategory_id", T.LongType()),
        ("subcategory_name", T.StringType()), ("product_category_id", T.LongType()),
        ("category_name", T.StringType()),
    ]
])
PRODUCT_EXTRACT_COLUMNS = tuple(PRODUCT_EXTRACT_SCHEMA.fieldNames())

ORDER_LINE_EXTRACT_SCHEMA = T.StructType([
    T.StructField(n, t, True) for n, t in [
        ("order_key", T.StringType()), ("order_line_number", T.IntegerType()),
        ("customer_id", T.LongType()), ("product_id", T.LongType()),
        ("territory_id", T.LongType()), ("ship_method_id", T.LongType()),
        ("card_type", T.StringType()), ("order_date", T.TimestampNTZType()),
        ("ship_date", T.TimestampNTZType()), ("order_qty", T.ShortType()),
        ("unit_price", T.DecimalType(19, 4)), ("unit_price_discount", T.DecimalType(19, 4)),
        ("line_total", T.DecimalType(38, 6)), ("freight", T.DecimalType(19, 4)),
        ("sub_total", T.DecimalType(19, 4)), ("product_cost", T.DecimalType(19, 4)),
    ]
])


def extract_product_rows(src: SourceTables) -> DataFrame:
    """Each product with its subcategory and category, values as stored, seven columns."""
    product = src["product"].select(
        "product_id", "product_number", F.col("name").alias("product_name"),
        F.col("product_subcategory_id").alias("_sub_ref"))
    sub = src["product_subcategory"].select(
        "product_subcategory_id", F.col("name").alias("subcategory_name"),
        "product_category_id", "category_name")
    joined = product.join(
        sub, product["_sub_ref"] == sub["product_subcategory_id"], "left")
    return joined.select(*PRODUCT_EXTRACT_COLUMNS)


def extract_customer_rows(src: SourceTables) -> DataFrame:
    """Each customer with names, and city, state code and country code of its primary address."""
    return customer_primary_address(src).select(
        "customer_id", "first_name", "last_name", "city", "state_province_code",
        "country_region_code")


def online_order_headers(src: SourceTables) -> DataFrame:
    """Online order headers, repeats once, with the card type of the order's card.

    A missing card or a NULL type reads 'None'; an empty type stays ''.
    Rows that share an order id are exact copies, so one row per order id is
    kept; deduplicating by the key combines copies map-side and leaves the
    headers partitioned by the order id, the key of the join with the lines.
    """
    headers = online_headers(src["order_header"]).select(
        "sales_order_id", "sales_order_number", "customer_id", "territory_id",
        "ship_method_id", "credit_card_id", "order_date", "ship_date", "freight",
        "sub_total",
    ).dropDuplicates(["sales_order_id"])
    cards = src["credit_card"].select(
        F.col("credit_card_id").alias("_card_id"), F.col("card_type").alias("_card_type"))
    with_card = headers.join(cards, headers["credit_card_id"] == cards["_card_id"], "left")
    return with_card.withColumn(
        "card_type", F.coalesce(F.col("_card_type"), F.lit(NO_CARD))
    ).drop("_card_id", "_card_type")


LINE_COLUMNS = ("sales_order_id", "sales_order_detail_id", "product_id", "order_qty",
                "unit_price", "unit_price_discount", "line_total")


def online_order_lines(src: SourceTables, headers: DataFrame | None = None) -> DataFrame:
    """Online order lines joined to their header, costed, numbered and totalled.

    ``order_line_number`` ranks the detail id within the order and ``order_total`` sums the
    order's line totals in exact decimal, NULL as 0. Both are computed on the narrow lines
    (exact repeats once), in the one sort by order id that the join with the online headers
    needs too, in partitions whose size doesn't grow with the table. Each line then meets the one
    cost interval of its product that holds the order date.
    """
    if headers is None:
        headers = online_order_headers(src)
    order, detail = ["sales_order_id"], ["sales_order_detail_id"]
    lines = drop_repeats(deal_by_key(src["order_detail"].select(*LINE_COLUMNS), order), order, detail)
    numbered = line_number(lines, order, detail, "order_line_number")
    joined = group_total(numbered, order, "line_total", "order_total").join(headers, order, "inner")
    costed = effective_dated_join(
        joined, src["product_cost_history"], "product_id", "order_date", "start_date",
        "end_date", "standard_cost", "_history_cost")
    product = src["product"].select(
        F.col("product_id").alias("_product_id"), F.col("standard_cost").alias("_product_cost"))
    with_cost = costed.join(product, costed["product_id"] == product["_product_id"], "left")
    return with_cost.withColumn(
        "product_cost",
        F.coalesce("_history_cost", "_product_cost", F.lit(0)).cast(T.DecimalType(19, 4)),
    ).drop("_history_cost", "_product_id", "_product_cost")


def extract_online_order_lines(src: SourceTables) -> DataFrame:
    """The fact's source extract, one row per online order line, before transformation."""
    rows = online_order_lines(src).withColumnRenamed("sales_order_number", "order_key")
    return rows.select(*[
        F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDER_LINE_EXTRACT_SCHEMA.fields
    ])
