"""Reports over the star: revenue, customers, products, calendars and roll-ups.

Each report takes the warehouse tables (``tables["fact_online_sales"]`` and
the dimensions) and returns a lazy DataFrame. Revenue of a line is
``quantity * transaction_price`` in exact decimal. Aggregations are written
so that they combine map-side before any shuffle; where a global order is
needed over data that grows (customer ranks), keys come from range
partitions instead of one unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import key_to_date
from starloom.operators.joins import top1_per_key
from starloom.operators.keys import surrogate_key

REVENUE = T.DecimalType(38, 2)


def line_revenue() -> Column:
    """Revenue of one fact line: quantity times transaction price, exact."""
    return F.col("quantity").cast(T.DecimalType(5, 0)) * F.col("transaction_price")


def sum_revenue(alias: str = "revenue") -> Column:
    return F.coalesce(F.sum(line_revenue()), F.lit(0)).cast(REVENUE).alias(alias)


def _fact(tables: Mapping[str, DataFrame]) -> DataFrame:
    return tables["fact_online_sales"]


def _order_day(col: str = "order_date_key") -> Column:
    return key_to_date(col)


# -- customers ---------------------------------------------------------------------------

def customer_lifetime_value(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per customer: online orders, lines, revenue, first and last order dates."""
    return _fact(tables).groupBy("customer_key").agg(
        F.count_distinct("order_key").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        sum_revenue(),
        _order_day(F.min("order_date_key")).alias("first_order_date"),
        _order_day(F.max("order_date_key")).alias("last_order_date"),
    )


def _orders(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per order: customer, order date key, lines and revenue."""
    return _fact(tables).groupBy("customer_key", "order_key", "order_date_key").agg(
        F.count(F.lit(1)).alias("lines"), sum_revenue())


def first_order_per_customer(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each customer's first order (earliest date, then smallest order key)."""
    first = top1_per_key(_orders(tables), "customer_key",
                         ["order_date_key", "order_key"], ["lines", "revenue"])
    return first.select("customer_key", "order_key",
                        _order_day().alias("order_date"), "lines", "revenue")


def rfm_measures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Recency in days before the day after the last order, frequency and monetary value."""
    fact = _fact(tables)
    per_customer = fact.groupBy("customer_key").agg(
        F.max("order_date_key").alias("_last"),
        F.count_distinct("order_key").alias("frequency"),
        sum_revenue("monetary"))
    reference = fact.agg(F.date_add(_order_day(F.max("order_date_key")), 1)).scalar()
    return per_customer.select(
        "customer_key",
        F.datediff(reference, _order_day("_last")).alias("recency_days"),
        "frequency", "monetary")


def rfm_segments(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 by position in each ranking.

    Position i (from 1) of n customers scores ``1 + floor(5 * (i - 1) / n)``.
    Positions are global, so they come from range-partitioned numbering.
    """
    measures = rfm_measures(tables)
    n = measures.agg(F.count(F.lit(1))).scalar()
    ranked = measures
    orders = {
        "r": [-F.col("recency_days"), F.col("customer_key")],
        "f": [F.col("frequency"), F.col("customer_key")],
        "m": [F.col("monetary"), F.col("customer_key")],
    }
    for name, order in orders.items():
        ranked = surrogate_key(ranked, order, f"_{name}_pos", distributed=True)
    score = lambda c: (F.lit(1) + F.floor(F.lit(5) * (F.col(c) - 1) / n)).cast("int")
    return ranked.select(
        "customer_key", F.col("recency_days").cast("int"), "frequency", "monetary",
        score("_r_pos").alias("r_score"), score("_f_pos").alias("f_score"),
        score("_m_pos").alias("m_score"))


def cohort_retention(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Customers of each first-order month active in each later month."""
    months = _fact(tables).select(
        "customer_key", F.trunc(_order_day(), "month").alias("month")).distinct()
    cohorts = months.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(cohorts, "customer_key")
              .withColumn("month_offset",
                          F.months_between("month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "month_offset")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"))


def repeat_purchase_interval(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Days between consecutive distinct order dates of customers with two or more.

    The window runs over one customer's distinct order dates, a set bounded
    by the calendar however many orders the customer has.
    """
    days = _fact(tables).select("customer_key", _order_day().alias("d")).distinct()
    gaps = days.withColumn(
        "gap", F.datediff("d", F.lag("d").over(Window.partitionBy("customer_key").orderBy("d"))))
    return (gaps.groupBy("customer_key")
            .agg(F.count(F.lit(1)).alias("order_days"),
                 F.min("d").alias("_first"), F.max("d").alias("_last"),
                 F.max("gap").cast("int").alias("max_gap_days"))
            .where(F.col("order_days") >= 2)
            .select("customer_key", "order_days",
                    (F.datediff("_last", "_first") / (F.col("order_days") - 1))
                    .cast("double").alias("avg_gap_days"),
                    "max_gap_days"))


def customers_without_orders(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Customers of the dimension that no fact row refers to."""
    return tables["dim_customer"].join(
        _fact(tables).select("customer_key"), "customer_key", "left_anti")


def products_never_sold(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Products of the dimension that appear on no fact row."""
    return tables["dim_product"].join(
        _fact(tables).select("product_key"), "product_key", "left_anti"
    ).select("product_key", "product_code", "product_name", "category_name")


def revenue_by_customer_geography(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Revenue by the customer's country and city, through its geography key."""
    geo = tables["dim_geography"].select("geography_key", "country_name", "city_name")
    cust = tables["dim_customer"].select("customer_key", "geography_key")
    rows = _fact(tables).join(cust, "customer_key", "left").join(geo, "geography_key", "left")
    return rows.groupBy("country_name", "city_name").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_key").alias("orders"),
        sum_revenue())


# -- payment, delivery, discount -----------------------------------------------------------

def _with_year(fact: DataFrame) -> DataFrame:
    return fact.withColumn("calendar_year", (F.col("order_date_key") / 10000).cast("short"))


def payment_method_mix(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orders, revenue and share of the year's revenue per payment method name."""
    pm = tables["dim_payment_method"]
    rows = _with_year(_fact(tables)).join(pm, "payment_method_key", "left")
    grouped = rows.groupBy("calendar_year", "payment_method_name").agg(
        F.count_distinct("order_key").alias("orders"), sum_revenue())
    year_total = F.sum("revenue").over(Window.partitionBy("calendar_year"))
    return grouped.withColumn(
        "share", F.try_divide(F.col("revenue").cast("double"), year_total.cast("double")))


def delivery_cost_by_method(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Allocated delivery cost against revenue per delivery method name."""
    dm = tables["dim_delivery_method"]
    rows = _fact(tables).join(dm, "delivery_method_key", "left")
    grouped = rows.groupBy("delivery_method_name").agg(
        F.count_distinct("order_key").alias("orders"),
        F.coalesce(F.sum("delivery_cost"), F.lit(0)).cast(REVENUE).alias("delivery_cost"),
        sum_revenue())
    return grouped.withColumn(
        "cost_ratio",
        F.when(F.col("revenue") != 0,
               F.col("delivery_cost").cast("double") / F.col("revenue").cast("double")))


def discount_band_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Lines, quantity, revenue and discount given per whole discount percentage."""
    qty = F.col("quantity").cast(T.DecimalType(5, 0))
    return _fact(tables).groupBy("discount_pctg").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("quantity"),
        sum_revenue(),
        F.coalesce(F.sum(qty * F.col("discount_amount")), F.lit(0))
        .cast(REVENUE).alias("discount_given"),
        F.avg(F.col("transaction_price").cast("double")).alias("avg_transaction_price"))


def gross_margin_by_product(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Revenue, cost (quantity times product cost) and margin per product."""
    qty = F.col("quantity").cast(T.DecimalType(5, 0))
    per_product = _fact(tables).groupBy("product_key").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        sum_revenue(),
        F.coalesce(F.sum(qty * F.coalesce("product_cost", F.lit(0))), F.lit(0))
        .cast(REVENUE).alias("cost"))
    names = tables["dim_product"].select("product_key", "product_name")
    return per_product.join(names, "product_key", "left").select(
        "product_key", "product_name", "quantity", "revenue", "cost",
        (F.col("revenue") - F.col("cost")).cast(REVENUE).alias("margin"),
        F.when(F.col("revenue") != 0,
               (F.col("revenue") - F.col("cost")).cast("double")
               / F.col("revenue").cast("double"))
        .alias("margin_pct"))


def top_products_per_category(tables: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    """The ``k`` products with most revenue in each category (ties by product key)."""
    per_product = _fact(tables).groupBy("product_key").agg(sum_revenue())
    products = tables["dim_product"].select("product_key", "product_name", "category_name")
    rows = per_product.join(products, "product_key", "left")
    window = Window.partitionBy("category_name").orderBy(
        F.col("revenue").desc(), F.col("product_key").asc())
    return (rows.withColumn("rank", F.row_number().over(window))
            .where(F.col("rank") <= k)
            .select("category_name", "rank", "product_key", "product_name", "revenue"))


# -- calendar ------------------------------------------------------------------------------

def _by_date(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Order count, lines and revenue per order date key."""
    return _fact(tables).groupBy("order_date_key").agg(
        F.count_distinct("order_key").alias("orders"),
        F.count(F.lit(1)).alias("lines"), sum_revenue())


def daily_revenue_calendar(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every calendar day from the first to the last order date, zeros on quiet days."""
    daily = _by_date(tables)
    lo = daily.agg(F.min("order_date_key")).scalar()
    hi = daily.agg(F.max("order_date_key")).scalar()
    days = tables["dim_date"].select("date_key", "full_date").where(
        F.col("date_key").between(lo, hi))
    joined = days.join(daily, days["date_key"] == daily["order_date_key"], "left")
    return joined.select(
        "date_key", "full_date",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"))


def _with_calendar(tables: Mapping[str, DataFrame], *cols: str) -> DataFrame:
    cal = tables["dim_date"].select(F.col("date_key").alias("order_date_key"), *cols)
    return _fact(tables).join(cal, "order_date_key", "left")


def weekday_revenue(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Lines, revenue and share of all revenue per day of week of the order date."""
    rows = _with_calendar(tables, "day_number_of_week", "day_name_of_week", "is_weekend")
    grouped = rows.groupBy("day_number_of_week", "day_name_of_week", "is_weekend").agg(
        F.count(F.lit(1)).alias("lines"), sum_revenue())
    total = F.sum("revenue").over(Window.partitionBy())
    return grouped.withColumn(
        "revenue_share", F.try_divide(F.col("revenue").cast("double"), total.cast("double")))


def iso_week_revenue(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orders, lines and revenue per calendar year and ISO week of the order date."""
    rows = _with_calendar(tables, "calendar_year", "week_number_of_year")
    return rows.groupBy("calendar_year", "week_number_of_year").agg(
        F.count_distinct("order_key").alias("orders"),
        F.count(F.lit(1)).alias("lines"), sum_revenue())


def monthly_revenue(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Revenue per order month for every month from the first to the last, zeros included."""
    monthly = _fact(tables).groupBy(
        F.trunc(_order_day(), "month").alias("order_month")).agg(sum_revenue())
    bounds = monthly.agg(F.min("order_month").alias("_lo"), F.max("order_month").alias("_hi"))
    spine = bounds.select(F.explode(F.sequence(
        "_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("order_month"))
    return spine.join(monthly, "order_month", "left").select(
        "order_month", F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"))


def monthly_revenue_growth(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Monthly revenue with month-over-month and year-over-year change.

    The months form a gap-free spine, so the month twelve rows earlier is the
    same month a year before. The window runs over months only.
    """
    months = monthly_revenue(tables)
    w = Window.orderBy("order_month")
    growth = lambda prev: F.when(prev.isNotNull() & (prev != 0),
                                 F.col("revenue").cast("double") / prev.cast("double") - 1)
    prev_m = F.col("prev_month_revenue")
    prev_y = F.col("prev_year_revenue")
    return (months.withColumn("prev_month_revenue", F.lag("revenue", 1).over(w))
            .withColumn("prev_year_revenue", F.lag("revenue", 12).over(w))
            .select("order_month", "revenue", "prev_month_revenue",
                    growth(prev_m).alias("mom_growth"), "prev_year_revenue",
                    growth(prev_y).alias("yoy_growth")))


# -- star and roll-ups ---------------------------------------------------------------------

def star_join_wide(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every fact row with the attributes of its seven dimensions, dates twice.

    All joins are left joins on unique dimension keys, so fact rows are never
    lost or repeated. Spark broadcasts each dimension whose size is below its
    threshold at run time and sort-merges the others.
    """
    fact = _fact(tables)
    cal = tables["dim_date"]
    order_day = cal.select(F.col("date_key").alias("order_date_key"),
                           F.col("full_date").alias("order_date"))
    ship_day = cal.select(F.col("date_key").alias("ship_date_key"),
                          F.col("full_date").alias("ship_date"))
    cust = tables["dim_customer"].select("customer_key", "first_name", "last_name")
    prod = tables["dim_product"].select("product_key", "product_name", "category_name")
    terr = tables["dim_sales_territory"].select(
        "sales_territory_key", "sales_territory_name", "country_name")
    chan = tables["dim_order_channel"].select(
        F.col("order_channel_key").alias("channel_key"), "channel_name")
    pay = tables["dim_payment_method"]
    dlv = tables["dim_delivery_method"]
    rows = (fact.join(order_day, "order_date_key", "left")
            .join(ship_day, "ship_date_key", "left")
            .join(cust, "customer_key", "left")
            .join(prod, "product_key", "left")
            .join(terr, "sales_territory_key", "left")
            .join(chan, "channel_key", "left")
            .join(pay, "payment_method_key", "left")
            .join(dlv, "delivery_method_key", "left"))
    return rows.select(
        "order_key", "order_line_number", "order_date", "ship_date", "first_name",
        "last_name", "product_name", "category_name", "sales_territory_name",
        "country_name", "channel_name", "payment_method_name", "delivery_method_name",
        "quantity", "transaction_price", "delivery_cost")


def sales_measures_by_attributes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Revenue and lines by year, category and territory; prices averaged, never summed."""
    prod = tables["dim_product"].select("product_key", "category_name")
    terr = tables["dim_sales_territory"].select("sales_territory_key", "sales_territory_name")
    rows = (_with_year(_fact(tables)).join(prod, "product_key", "left")
            .join(terr, "sales_territory_key", "left"))
    return rows.groupBy("calendar_year", "category_name", "sales_territory_name").agg(
        sum_revenue(), F.count(F.lit(1)).alias("lines"),
        F.avg(F.col("catalog_price").cast("double")).alias("avg_catalog_price"),
        F.avg(F.col("discount_pctg").cast("double")).alias("avg_discount_pctg"))


def _rollup(rows: DataFrame, outer: str, inner: str, levels: tuple[str, str, str],
            *aggs: Column) -> DataFrame:
    """Roll ``rows`` up from (outer, inner) to outer to a grand total, labelled by level."""
    grouped = rows.rollup(outer, inner).agg(F.grouping_id().alias("_gid"), *aggs)
    level = (F.when(F.col("_gid") == 0, F.lit(levels[0]))
             .when(F.col("_gid") == 1, F.lit(levels[1])).otherwise(F.lit(levels[2])))
    return grouped.select(level.alias("level"), outer, inner,
                          *[c for c in grouped.columns if c not in (outer, inner, "_gid")])


def territory_revenue_rollup(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Lines and revenue per territory, per country and in total."""
    terr = tables["dim_sales_territory"].select(
        "sales_territory_key", "sales_territory_name", "country_name")
    rows = _fact(tables).join(terr, "sales_territory_key", "left")
    return _rollup(rows, "country_name", "sales_territory_name",
                   ("territory", "country", "total"),
                   F.count(F.lit(1)).alias("lines"), sum_revenue())


def territory_year_over_year(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Revenue per territory and order year beside the year before, with growth.

    Every territory has a row for each year of the whole fact, 0 where nothing was sold.
    After the first aggregation there is one row per territory with a map of its years,
    so the fact is read once.
    """
    terr = tables["dim_sales_territory"].select("sales_territory_key", "sales_territory_name")
    year = F.floor(F.col("order_date_key") / 10000).cast("int")
    yearly = _fact(tables).groupBy("sales_territory_key", year.alias("_year")).agg(sum_revenue())
    sales = yearly.groupBy("sales_territory_key").agg(
        F.map_from_entries(F.collect_list(F.when(
            F.col("_year").isNotNull(), F.struct("_year", "revenue")))).alias("_sales"),
        F.min("_year").alias("_first"), F.max("_year").alias("_last"))
    everywhere = Window.partitionBy()  # one row per territory
    spans = sales.withColumn("_first", F.min("_first").over(everywhere)).withColumn(
        "_last", F.max("_last").over(everywhere))
    years = spans.withColumn("order_year", F.explode(F.sequence("_first", "_last")))

    def revenue_of(y: Column) -> Column:
        return F.coalesce(F.try_element_at("_sales", y), F.lit(0)).cast(REVENUE)
    previous = F.when(F.col("order_year") > F.col("_first"), revenue_of(F.col("order_year") - 1))
    rows = years.withColumn("revenue", revenue_of(F.col("order_year"))).withColumn(
        "prev_year_revenue", previous).join(terr, "sales_territory_key", "left")
    return rows.select(
        "sales_territory_key", "sales_territory_name",
        F.col("order_year").cast("short").alias("order_year"), "revenue", "prev_year_revenue",
        F.when(F.col("prev_year_revenue") != 0, F.col("revenue").cast("double")
               / F.col("prev_year_revenue").cast("double") - 1).alias("yoy_growth"))


def category_subcategory_rollup(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Quantity, lines and revenue per subcategory, per category and in total."""
    prod = tables["dim_product"].select("product_key", "category_name", "subcategory_name")
    rows = _fact(tables).join(prod, "product_key", "left")
    return _rollup(rows, "category_name", "subcategory_name",
                   ("subcategory", "category", "total"),
                   F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
                   F.count(F.lit(1)).alias("lines"), sum_revenue())


# -- approximate ---------------------------------------------------------------------------

def approx_distinct_customers_by_month(
    tables: Mapping[str, DataFrame], rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct customers per order month (HyperLogLog++), exact line counts."""
    return _fact(tables).groupBy(F.trunc(_order_day(), "month").alias("order_month")).agg(
        F.approx_count_distinct("customer_key", rsd).alias("customers"),
        F.count(F.lit(1)).alias("lines"))


def approx_line_revenue_quantiles(
    tables: Mapping[str, DataFrame], accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line revenue per category.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    summaries of all tasks, so no group is ever sorted whole.
    """
    prod = tables["dim_product"].select("product_key", "category_name")
    rows = _fact(tables).join(prod, "product_key", "left").withColumn("_rev", line_revenue())
    q = F.percentile_approx("_rev", [0.5, 0.9, 0.99], accuracy)
    grouped = rows.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return grouped.select(
        "category_name", "lines",
        *[F.col("_q")[i].cast(REVENUE).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_products(tables: Mapping[str, DataFrame], min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all fact lines, with their line counts.

    Counting per product combines map-side, so every task sends at most one
    partial count per product; the counts are therefore exact, well inside
    any error an approximate sketch would be allowed.
    """
    fact = _fact(tables)
    per_product = fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("lines"))
    total = fact.agg(F.count(F.lit(1))).scalar()
    return (per_product
            .withColumn("share", (F.col("lines") / total).cast("double"))
            .where(F.col("share") >= min_share)
            .select("product_key", "lines", "share"))


# -- baskets -------------------------------------------------------------------------------

def basket_product_pairs(tables: Mapping[str, DataFrame], top: int = 100) -> DataFrame:
    """The ``top`` product pairs bought together in the most orders.

    Pairs come from a self-join of the distinct (order, product) rows on the
    order, so each order contributes its own pairs only; their counts are
    combined map-side and the top pairs are taken with a distributed top-k.
    An order with k distinct products yields k(k-1)/2 pairs, k bounded by the
    catalog; when one order's rows swamp a partition of the sort-merge join,
    adaptive execution splits that partition across tasks (skew join).
    """
    items = _fact(tables).select("order_key", "product_key").distinct()
    a = items.select("order_key", F.col("product_key").alias("product_a"))
    b = items.select("order_key", F.col("product_key").alias("product_b"))
    pairs = a.join(b, "order_key").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    best = counted.orderBy(F.col("orders").desc(), "product_a", "product_b").limit(top)
    window = Window.orderBy(F.col("orders").desc(), "product_a", "product_b")
    return best.select(F.row_number().over(window).alias("rank"),
                       "product_a", "product_b", "orders")
