"""Declared schemas, keys and column rules of the source and warehouse tables.

Nothing is inferred: sources are read with these schemas and every warehouse
table is conformed to its declared column order and types before it is
written.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.ShortType()
_I = T.IntegerType()
_STR = T.StringType()
_TS = T.TimestampNTZType()
_BOOL = T.BooleanType()
_MONEY = T.DecimalType(19, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_header": _struct(
        ("sales_order_id", _L), ("revision_number", _S), ("order_date", _TS),
        ("due_date", _TS), ("ship_date", _TS), ("status", _S),
        ("online_order_flag", _BOOL), ("sales_order_number", _STR),
        ("purchase_order_number", _STR), ("customer_id", _L), ("territory_id", _L),
        ("ship_method_id", _L), ("credit_card_id", _L), ("sub_total", _MONEY),
        ("tax_amt", _MONEY), ("freight", _MONEY), ("total_due", _MONEY),
        ("comment", _STR), ("modified_date", _TS),
    ),
    "order_detail": _struct(
        ("sales_order_id", _L), ("sales_order_detail_id", _L),
        ("carrier_tracking_number", _STR), ("order_qty", _S), ("product_id", _L),
        ("special_offer_id", _L), ("unit_price", _MONEY),
        ("unit_price_discount", _MONEY), ("line_total", T.DecimalType(38, 6)),
        ("modified_date", _TS),
    ),
    "product": _struct(
        ("product_id", _L), ("name", _STR), ("product_number", _STR),
        ("make_flag", _BOOL), ("finished_goods_flag", _BOOL), ("color", _STR),
        ("safety_stock_level", _S), ("standard_cost", _MONEY), ("list_price", _MONEY),
        ("size", _STR), ("weight", T.DecimalType(8, 2)),
        ("product_subcategory_id", _L), ("sell_start_date", _TS),
        ("sell_end_date", _TS), ("modified_date", _TS),
    ),
    "product_cost_history": _struct(
        ("product_id", _L), ("start_date", _TS), ("end_date", _TS),
        ("standard_cost", _MONEY), ("modified_date", _TS),
    ),
    "product_subcategory": _struct(
        ("product_subcategory_id", _L), ("product_category_id", _L), ("name", _STR),
        ("category_name", _STR), ("modified_date", _TS),
    ),
    "credit_card": _struct(
        ("credit_card_id", _L), ("card_type", _STR), ("card_number", _STR),
        ("exp_month", _S), ("exp_year", _S), ("modified_date", _TS),
    ),
    "sales_customer": _struct(
        ("customer_id", _L), ("person_id", _L), ("store_id", _L), ("territory_id", _L),
        ("account_number", _STR), ("title", _STR), ("first_name", _STR),
        ("middle_name", _STR), ("last_name", _STR), ("email_promotion", _S),
        ("modified_date", _TS),
    ),
    "address": _struct(
        ("address_id", _L), ("business_entity_id", _L), ("address_type_id", _L),
        ("address_line1", _STR), ("address_line2", _STR), ("city", _STR),
        ("state_province_id", _L), ("postal_code", _STR), ("modified_date", _TS),
    ),
    "state_province": _struct(
        ("state_province_id", _L), ("state_province_code", _STR),
        ("country_region_code", _STR), ("name", _STR), ("territory_id", _L),
        ("is_only_state_province_flag", _BOOL), ("modified_date", _TS),
    ),
    "country_region": _struct(
        ("country_region_code", _STR), ("name", _STR), ("modified_date", _TS),
    ),
    "sales_territory": _struct(
        ("territory_id", _L), ("name", _STR), ("country_region_code", _STR),
        ("group_name", _STR), ("sales_ytd", _MONEY), ("modified_date", _TS),
    ),
    "ship_method": _struct(
        ("ship_method_id", _L), ("name", _STR), ("ship_base", _MONEY),
        ("ship_rate", _MONEY), ("modified_date", _TS),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Declared key of each source table.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "order_header": ("sales_order_id",),
    "order_detail": ("sales_order_detail_id",),
    "product": ("product_id",),
    "product_cost_history": ("product_id", "start_date"),
    "product_subcategory": ("product_subcategory_id",),
    "credit_card": ("credit_card_id",),
    "sales_customer": ("customer_id",),
    "address": ("address_id",),
    "state_province": ("state_province_id",),
    "country_region": ("country_region_code",),
    "sales_territory": ("territory_id",),
    "ship_method": ("ship_method_id",),
}

_DEC72 = T.DecimalType(7, 2)

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _struct(
        ("date_key", _I), ("full_date", T.DateType()), ("calendar_year", _S),
        ("calendar_quarter", _S), ("month_number_of_year", _S), ("month_name", _STR),
        ("week_number_of_year", _S), ("day_number_of_year", _S),
        ("day_number_of_month", _S), ("day_number_of_week", _S),
        ("day_name_of_week", _STR), ("is_weekend", _BOOL),
    ),
    "dim_order_channel": _struct(("order_channel_key", _S), ("channel_name", _STR)),
    "dim_sales_territory": _struct(
        ("sales_territory_key", _S), ("sales_territory_name", _STR),
        ("country_key", _S), ("country_name", _STR), ("country_code", _STR),
    ),
    "dim_delivery_method": _struct(
        ("delivery_method_key", _S), ("delivery_method_name", _STR),
    ),
    "dim_payment_method": _struct(
        ("payment_method_key", _S), ("payment_method_name", _STR),
    ),
    "dim_geography": _struct(
        ("geography_key", _S), ("country_key", _S), ("country_name", _STR),
        ("country_code", _STR), ("city_key", _S), ("city_name", _STR),
        ("sales_territory_key", _S),
    ),
    "dim_product": _struct(
        ("product_key", _I), ("product_code", _STR), ("product_name", _STR),
        ("subcategory_key", _S), ("subcategory_name", _STR), ("category_key", _S),
        ("category_name", _STR),
    ),
    "dim_customer": _struct(
        ("customer_key", _L), ("first_name", _STR), ("last_name", _STR),
        ("geography_key", _S),
    ),
    "fact_online_sales": _struct(
        ("order_key", _STR), ("order_line_number", _S), ("customer_key", _L),
        ("product_key", _I), ("sales_territory_key", _S), ("channel_key", _S),
        ("payment_method_key", _S), ("delivery_method_key", _S),
        ("order_date_key", _I), ("ship_date_key", _I), ("quantity", _S),
        ("catalog_price", _DEC72), ("discount_amount", _DEC72), ("discount_pctg", _S),
        ("transaction_price", _DEC72), ("delivery_cost", _DEC72),
        ("product_cost", T.DecimalType(8, 2)),
    ),
}

# Lines set aside by the fact load, with values too wide for the fact and the reason.
SET_ASIDE_SCHEMA = T.StructType([T.StructField("set_aside", _struct(
    ("sales_order_id", _L), ("sales_order_detail_id", _L), ("line_total", T.DecimalType(38, 6)),
    *[(f.name, T.DecimalType(38, 2) if isinstance(f.dataType, T.DecimalType)
       else f.dataType if isinstance(f.dataType, T.StringType) else _L)
      for f in WAREHOUSE_SCHEMAS["fact_online_sales"].fields],
    ("quarantine_reason", _STR),
))])

# Build order: dimensions first, geography before customer, the fact last.
WAREHOUSE_TABLES: tuple[str, ...] = (
    "dim_date", "dim_order_channel", "dim_sales_territory", "dim_delivery_method",
    "dim_payment_method", "dim_geography", "dim_product", "dim_customer",
    "fact_online_sales",
)

WAREHOUSE_KEYS: dict[str, tuple[str, ...]] = {
    "dim_date": ("date_key",),
    "dim_order_channel": ("order_channel_key",),
    "dim_sales_territory": ("sales_territory_key",),
    "dim_delivery_method": ("delivery_method_key",),
    "dim_payment_method": ("payment_method_key",),
    "dim_geography": ("geography_key",),
    "dim_product": ("product_key",),
    "dim_customer": ("customer_key",),
    "fact_online_sales": ("order_key", "order_line_number"),
}

# Fact foreign keys: fact column -> (dimension, dimension key column).
FACT_FOREIGN_KEYS: dict[str, tuple[str, str]] = {
    "customer_key": ("dim_customer", "customer_key"),
    "product_key": ("dim_product", "product_key"),
    "sales_territory_key": ("dim_sales_territory", "sales_territory_key"),
    "channel_key": ("dim_order_channel", "order_channel_key"),
    "payment_method_key": ("dim_payment_method", "payment_method_key"),
    "delivery_method_key": ("dim_delivery_method", "delivery_method_key"),
    "order_date_key": ("dim_date", "date_key"),
    "ship_date_key": ("dim_date", "date_key"),
}

# Nullable warehouse columns; every other column is required.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_product": ("subcategory_key", "subcategory_name", "category_key", "category_name"),
    "dim_customer": ("first_name", "last_name", "geography_key"),
    "dim_geography": ("sales_territory_key",),
    "fact_online_sales": (
        "customer_key", "sales_territory_key", "payment_method_key",
        "delivery_method_key", "ship_date_key", "delivery_cost", "product_cost",
    ),
}

# Declared string lengths of the warehouse columns, in characters.
STRING_LENGTHS: dict[str, dict[str, int]] = {
    "dim_product": {"product_code": 12, "product_name": 40, "subcategory_name": 40,
                    "category_name": 30},
    "dim_geography": {"city_name": 30, "country_name": 50, "country_code": 2},
    "dim_sales_territory": {"sales_territory_name": 50, "country_name": 50,
                            "country_code": 2},
    "dim_order_channel": {"channel_name": 20},
    "dim_payment_method": {"payment_method_name": 20},
    "dim_delivery_method": {"delivery_method_name": 20},
    "dim_date": {"month_name": 12, "day_name_of_week": 12},
    "dim_customer": {"first_name": 25, "last_name": 45},
    "fact_online_sales": {"order_key": 10},
}


def required_columns(table: str) -> list[str]:
    """Columns of a warehouse table that must never be NULL."""
    optional = set(OPTIONAL_COLUMNS.get(table, ()))
    return [f.name for f in WAREHOUSE_SCHEMAS[table].fields if f.name not in optional]
