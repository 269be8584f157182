"""Builders of the eight dimensions.

Each builder is a pure function from source DataFrames to a DataFrame with
the declared warehouse schema. ``wide=True`` keeps keys as long and strings
unchecked, so that the domain checks can see values that would not fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import (
    date_key, date_spine, day_name, is_weekend, iso_weekday, month_name,
    padded_year_end, padded_year_start,
)
from starloom.functions.text import clean_text
from starloom.operators.joins import decode_map, effective_intervals, normalized_lookup, top1_join
from starloom.operators.keys import dense_key, grouped_surrogate_key, surrogate_key
from starloom.operators.sets import add_default_member
from starloom.schemas import WAREHOUSE_SCHEMAS
from starloom.sources.tables import SourceTables

# Order channel codes: the online flag decodes to (key, name).
CHANNELS = [(True, 1, "Online"), (False, 2, "In-Store")]

# Name and key of the payment member used by orders without a card.
DEFAULT_PAYMENT_KEY = 0
DEFAULT_PAYMENT_NAME = "None"


def conform(df: DataFrame, table: str, wide: bool = False) -> DataFrame:
    """Select a warehouse table's columns in declared order, cast to declared types.

    With ``wide=True`` the column order is applied but values keep their
    wide types, so that out-of-range values can still be counted.
    """
    fields = WAREHOUSE_SCHEMAS[table].fields
    if wide:
        return df.select(*[f.name for f in fields])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def online_headers(order_header: DataFrame) -> DataFrame:
    """Order headers of online orders (a NULL flag is not online)."""
    return order_header.where(F.col("online_order_flag"))  # drops NULL too, and reaches the scan


def build_dim_date(src: SourceTables, wide: bool = False) -> DataFrame:
    """One row per day from 1 January of the year before the first online order
    to 31 December of the year after the last ship date (order date if unshipped).

    Only two aggregates run over the headers; the spine is generated from that
    one row, so its size depends on the calendar span, not on the data.
    Without online orders the result is empty.
    """
    bounds = online_headers(src["order_header"]).agg(
        F.min("order_date").alias("lo"),
        F.max(F.coalesce("ship_date", "order_date")).alias("hi"),
    )
    days = bounds.select(date_spine(padded_year_start("lo"), padded_year_end("hi")).alias("d"))
    out = days.select(
        date_key("d").alias("date_key"),
        F.col("d").alias("full_date"),
        F.year("d").alias("calendar_year"),
        F.quarter("d").alias("calendar_quarter"),
        F.month("d").alias("month_number_of_year"),
        month_name("d").alias("month_name"),
        F.weekofyear("d").alias("week_number_of_year"),
        F.dayofyear("d").alias("day_number_of_year"),
        F.dayofmonth("d").alias("day_number_of_month"),
        iso_weekday("d").alias("day_number_of_week"),
        day_name("d").alias("day_name_of_week"),
        is_weekend("d").alias("is_weekend"),
    )
    return conform(out, "dim_date", wide)


def build_dim_order_channel(src: SourceTables, wide: bool = False) -> DataFrame:
    """One row per online flag value present: true is (1, Online), false (2, In-Store)."""
    flags = (
        src["order_header"].select("online_order_flag")
        .where(F.col("online_order_flag").isNotNull()).distinct()
    )
    out = decode_map(flags, "online_order_flag", CHANNELS, "boolean",
                     "order_channel_key", "channel_name")
    return conform(out, "dim_order_channel", wide)


def build_dim_sales_territory(src: SourceTables, wide: bool = False) -> DataFrame:
    """Territories with their country; countries numbered densely by code.

    Territories whose country code has no country row are dropped. Names are
    cleaned after ranking, so the ranking sees codes as stored.
    """
    territory = src["sales_territory"].select(
        "territory_id", F.col("name").alias("territory_name"), "country_region_code")
    country = src["country_region"].select(
        "country_region_code", F.col("name").alias("country_name"))
    joined = territory.join(country, "country_region_code", "inner")
    ranked = dense_key(joined, "country_region_code", "country_key")
    out = ranked.select(
        F.col("territory_id").alias("sales_territory_key"),
        clean_text("territory_name").alias("sales_territory_name"),
        "country_key",
        clean_text("country_name").alias("country_name"),
        clean_text("country_region_code").alias("country_code"),
    )
    return conform(out, "dim_sales_territory", wide)


def build_dim_delivery_method(src: SourceTables, wide: bool = False) -> DataFrame:
    """Each ship method under its own id with a cleaned name."""
    out = src["ship_method"].select(
        F.col("ship_method_id").alias("delivery_method_key"),
        clean_text("name").alias("delivery_method_name"),
    )
    return conform(out, "dim_delivery_method", wide)


def build_dim_payment_method(src: SourceTables, wide: bool = False) -> DataFrame:
    """Distinct card types numbered 1..n by code point (NULL first), plus (0, 'None').

    Types are numbered as stored and cleaned afterwards, so ' Lumen' and
    'Lumen' are two members that share a name but never a key.
    """
    types = src["credit_card"].select("card_type").distinct()
    numbered = surrogate_key(types, ["card_type"], "payment_method_key")
    members = numbered.select(
        "payment_method_key", clean_text("card_type").alias("payment_method_name"))
    out = add_default_member(
        members,
        {"payment_method_key": DEFAULT_PAYMENT_KEY, "payment_method_name": DEFAULT_PAYMENT_NAME},
    )
    return conform(out, "dim_payment_method", wide)


def geography_members(src: SourceTables, pairs: DataFrame | None = None) -> DataFrame:
    """Distinct (city, state) pairs, by default of all addresses, with their state and country.

    Pairs whose state or country is missing are dropped. The distinct runs
    before the joins, so the joins see one row per member.
    """
    if pairs is None:
        pairs = src["address"].select("city", "state_province_id").distinct()
    state = src["state_province"].select(
        "state_province_id", "country_region_code", "territory_id")
    country = src["country_region"].select(
        "country_region_code", F.col("name").alias("country_name"))
    return pairs.join(state, "state_province_id", "inner").join(
        country, "country_region_code", "inner")


def build_dim_geography(src: SourceTables, wide: bool = False) -> DataFrame:
    """One member per distinct (city, state), numbered by (country code, city, state).

    ``city_key`` equals ``geography_key``; ``country_key`` is the dense rank of
    the country code. Names are cleaned after numbering. Members are numbered
    within each country and offset by the members of the countries before it,
    so no step orders all members in one task.
    """
    return geography_dimension(number_geography(geography_members(src)), wide)


def number_geography(members: DataFrame) -> DataFrame:
    """Members with keys 1..n in the order of country code, city and state."""
    return grouped_surrogate_key(
        members, ["country_region_code", "city", "state_province_id"], "geography_key")


def geography_dimension(numbered: DataFrame, wide: bool = False) -> DataFrame:
    """The geography dimension of members that have their keys."""
    ranked = dense_key(numbered, "country_region_code", "country_key")
    out = ranked.select(
        "geography_key",
        "country_key",
        clean_text("country_name").alias("country_name"),
        clean_text("country_region_code").alias("country_code"),
        F.col("geography_key").alias("city_key"),
        clean_text("city").alias("city_name"),
        F.col("territory_id").alias("sales_territory_key"),
    )
    return conform(out, "dim_geography", wide)


def build_dim_product(src: SourceTables, wide: bool = False) -> DataFrame:
    """Products flattened with subcategory and category; uncategorized products kept.

    Only code and product name are cleaned; subcategory and category fields
    are taken as stored from the matched subcategory row.
    """
    product = src["product"].select(
        "product_id", "product_number", "name", "product_subcategory_id")
    sub = src["product_subcategory"].select(
        F.col("product_subcategory_id").alias("_sub_id"),
        F.col("name").alias("subcategory_name"),
        F.col("product_category_id").alias("category_key"),
        "category_name",
    )
    joined = product.join(sub, product["product_subcategory_id"] == sub["_sub_id"], "left")
    out = joined.select(
        F.col("product_id").alias("product_key"),
        clean_text("product_number").alias("product_code"),
        clean_text("name").alias("product_name"),
        F.col("_sub_id").alias("subcategory_key"),
        "subcategory_name",
        "category_key",
        "category_name",
    )
    return conform(out, "dim_product", wide)


FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"


def build_dim_product_history(src: SourceTables) -> DataFrame:
    """Products in versions, one per period of unchanged cost, without gaps or overlaps.

    The cost history's rule for a day's cost is that of the fact. Days it leaves open have
    the product's own cost. Each day on which the cost may change starts a candidate
    version; those that change nothing are dropped and every version lasts until the next.
    """
    iv = effective_intervals(src["product_cost_history"], "product_id", "start_date",
                             "end_date", "standard_cost")
    # A day counts by its midnight.
    day = F.to_date("_iv_from")
    pieces = iv.select(
        F.col("_iv_key").alias("product_key"), F.col("_iv_value").alias("_cost"),
        F.when(F.col("_iv_from") > day, F.date_add(day, 1)).otherwise(day).alias("_from"),
        F.to_date(F.col("_iv_until") - F.expr("INTERVAL 1 MICROSECOND")).alias("_to"),
    ).where("_to is null or _from <= _to")
    product = src["product"].select(F.col("product_id").alias("_id"),
                                    F.col("standard_cost").alias("_own_cost"))
    last = F.lit(LAST_DAY).cast("date")
    starts = (
        pieces.select("product_key", F.col("_from").alias("valid_from"),
                      F.lit(True).alias("_dated"), "_cost")
        .unionByName(pieces.where(F.col("_to") < last).select(
            "product_key", F.date_add("_to", 1).alias("valid_from"),
            F.lit(False).alias("_dated"), F.lit(None).cast("decimal(19,4)").alias("_cost")))
        .unionByName(product.select(
            F.col("_id").alias("product_key"), F.lit(FIRST_DAY).cast("date").alias("valid_from"),
            F.lit(False).alias("_dated"), F.lit(None).cast("decimal(19,4)").alias("_cost"))))
    costs = (starts.groupBy("product_key", "valid_from")
             .agg(F.max(F.struct("_dated", "_cost")).alias("_best"))
             .join(product, F.col("product_key") == F.col("_id"))
             .withColumn("product_cost", F.when(F.col("_best._dated"), F.col("_best._cost"))
                         .otherwise(F.col("_own_cost"))))
    by_day = Window.partitionBy("_id").orderBy("valid_from")
    changes = costs.select(
        "_id", "valid_from", "product_cost", F.row_number().over(by_day).alias("_n"),
        F.lag("product_cost").over(by_day).alias("_before"),
    ).where((F.col("_n") == 1) | ~F.col("product_cost").eqNullSafe(F.col("_before")))
    versions = changes.select(
        "_id", "valid_from", F.row_number().over(by_day).alias("version_number"),
        F.coalesce(F.date_sub(F.lead("valid_from").over(by_day), 1), last).alias("valid_to"),
        "product_cost")
    named = build_dim_product(src)
    return named.join(versions, named["product_key"] == versions["_id"]).select(
        "product_key", "version_number", "valid_from", "valid_to", "product_code",
        "product_name", "subcategory_name", "category_name", "product_cost")


def customer_primary_address(src: SourceTables) -> DataFrame:
    """Each customer with the city, state and country code of its primary address.

    The primary address of a person is the one with the lowest address type,
    ties to the lowest address id; NULLs without a person or an address. The
    state is left-joined, so an unknown state keeps the city but no codes.
    """
    customer = src["sales_customer"].select(
        "customer_id", "person_id", "first_name", "last_name")
    address = src["address"].select(
        "business_entity_id", "address_type_id", "address_id", "city", "state_province_id")
    with_address = top1_join(
        customer, address, "person_id", "business_entity_id",
        ["address_type_id", "address_id"], ["city", "state_province_id"],
    )
    state = src["state_province"].select(
        "state_province_id", "state_province_code", "country_region_code")
    return with_address.join(state, "state_province_id", "left")


def build_dim_customer(
    src: SourceTables, dim_geography: DataFrame | None = None, wide: bool = False
) -> DataFrame:
    """Every customer with names as stored and the geography key of its primary address.

    The key is found by (city, country code), stripped and lower-cased; where
    several geography members share them the largest key wins. Pass the
    ``dim_geography`` of the same run; it is built from ``src`` otherwise.
    """
    if dim_geography is None:
        dim_geography = build_dim_geography(src)
    rows = customer_primary_address(src)
    keyed = normalized_lookup(
        rows, dim_geography, ["city", "country_region_code"],
        ["city_name", "country_code"], "geography_key", "geography_key",
    )
    out = keyed.select(
        F.col("customer_id").alias("customer_key"), "first_name", "last_name", "geography_key")
    return conform(out, "dim_customer", wide)
