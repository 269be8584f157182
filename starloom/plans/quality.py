"""Reports on the source data: repeats, orphans, late rows, anomalies and order timing.

They read the source snapshot directly and size the problems that the
warehouse build works around (repeated rows, lines without orders, late
changes, gapped cost history).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.predicates import OPEN_END
from starloom.functions.text import clean_text
from starloom.operators.dedupe import key_conflicts
from starloom.operators.sets import missing_keys
from starloom.plans.dimensions import build_dim_product, customer_primary_address, online_headers
from starloom.sources.tables import SourceTables

# Age buckets of open orders: (label, lowest age in days, highest age or None).
BACKLOG_BUCKETS = [("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91+", 91, None)]

# A row is late when it was modified more than this many days after its event.
LATE_AFTER_DAYS = 14


def _day(c: str | Column) -> Column:
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def distinct_orders(headers: DataFrame, *columns: str) -> DataFrame:
    """Each order once, with the given columns only; repeated header rows are copies."""
    return headers.select("sales_order_id", *columns).distinct()


def distinct_lines(src: SourceTables, *columns: str) -> DataFrame:
    """Each order line once, with its order's id and the given columns only."""
    return src["order_detail"].select("sales_order_detail_id", "sales_order_id", *columns).distinct()


def shipped_before_ordered(src: SourceTables) -> DataFrame:
    """Online orders whose ship date is earlier than their order date."""
    early = online_headers(src["order_header"]).where(F.col("ship_date") < F.col("order_date"))
    h = distinct_orders(early, "sales_order_number", "order_date", "ship_date")
    return h.select("sales_order_id", "sales_order_number", "order_date", "ship_date",
                    F.datediff(_day("order_date"), _day("ship_date")).alias("days_early"))


def shipping_lag_stats(src: SourceTables) -> DataFrame:
    """Order-to-ship days per order month: count, mean, minimum, maximum, lower median.

    The median is exact without sorting a month's orders in one task: lags
    are whole days, so each month is first reduced to a histogram of lags,
    and the median is the first lag whose running count reaches ceil(n / 2).
    """
    online = online_headers(src["order_header"]).where(F.col("ship_date").isNotNull())
    shipped = distinct_orders(online, "order_date", "ship_date").select(
        F.trunc(_day("order_date"), "month").alias("order_month"),
        F.datediff(_day("ship_date"), _day("order_date")).alias("lag"))
    hist = shipped.groupBy("order_month", "lag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("order_month").orderBy("lag")
    running = hist.withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    stats = running.groupBy("order_month").agg(
        F.sum("n").alias("shipped_orders"),
        (F.sum(F.col("lag") * F.col("n")) / F.sum("n")).cast("double").alias("avg_lag_days"),
        F.min("lag").alias("min_lag_days"), F.max("lag").alias("max_lag_days"),
        F.collect_list(F.struct("lag", "cum")).alias("_hist"))
    median = F.expr(
        "filter(_hist, x -> x.cum >= ceil(shipped_orders / 2.0))")
    return stats.select(
        "order_month", F.col("shipped_orders").cast("long"), "avg_lag_days",
        F.col("min_lag_days").cast("int"), F.col("max_lag_days").cast("int"),
        F.array_min(F.transform(median, lambda x: x["lag"])).cast("int").alias("median_lag_days"))


def unshipped_backlog_aging(src: SourceTables) -> DataFrame:
    """Open online orders without a ship date, bucketed by age at the latest order date."""
    headers = distinct_orders(
        online_headers(src["order_header"]), "order_date", "ship_date", "sub_total")
    as_of = headers.agg(F.max(_day("order_date"))).scalar()
    open_orders = headers.where(F.col("ship_date").isNull()).withColumn(
        "age", F.datediff(as_of, _day("order_date")))
    bucket = None
    for label, lo, hi in BACKLOG_BUCKETS:
        cond = (F.col("age") >= lo) if hi is None else F.col("age").between(lo, hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return (open_orders.withColumn("age_bucket", bucket)
            .where(F.col("age_bucket").isNotNull())
            .groupBy("age_bucket")
            .agg(F.count(F.lit(1)).alias("open_orders"),
                 F.coalesce(F.sum("sub_total"), F.lit(0)).cast(T.DecimalType(38, 4))
                 .alias("open_value")))


def channel_mix_by_year(src: SourceTables) -> DataFrame:
    """Orders and stated subtotal per order year and channel, with the channel's share."""
    headers = distinct_orders(src["order_header"], "order_date", "online_order_flag", "sub_total")
    channel = (F.when(F.col("online_order_flag") == F.lit(True), F.lit("Online"))
               .when(F.col("online_order_flag") == F.lit(False), F.lit("In-Store"))
               .otherwise(F.lit("Unknown")))
    grouped = headers.groupBy(F.year("order_date").alias("order_year"),
                              channel.alias("channel")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("sub_total"), F.lit(0)).cast(T.DecimalType(38, 4)).alias("sub_total"))
    year_orders = F.sum("orders").over(Window.partitionBy("order_year"))
    return grouped.withColumn("share_of_orders",
                              (F.col("orders") / year_orders).cast("double"))


def cost_history_anomalies(src: SourceTables) -> DataFrame:
    """Overlapping and gapped consecutive cost periods of each product.

    The window holds one product's periods, a set bounded by its history.
    """
    open_end = F.lit(OPEN_END).cast("timestamp_ntz")
    w = Window.partitionBy("product_id").orderBy("start_date")
    periods = src["product_cost_history"].select("product_id", "start_date", "end_date")
    pairs = periods.select(
        "product_id",
        F.lag("start_date").over(w).alias("prev_start"),
        F.lag("end_date").over(w).alias("prev_end"),
        F.lag(F.lit(1)).over(w).alias("_has_prev"),
        F.col("start_date").alias("next_start"))
    prev_end = F.coalesce(F.col("prev_end"), open_end)
    kind = (F.when(F.col("next_start") <= prev_end, F.lit("overlap"))
            .when(F.col("next_start") > prev_end + F.expr("INTERVAL 1 DAY"), F.lit("gap")))
    return (pairs.where(F.col("_has_prev").isNotNull())
            .withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("product_id", "kind", "prev_start", "prev_end", "next_start",
                    F.datediff(_day("next_start"), _day(prev_end)).alias("days")))


def customers_without_geography(src: SourceTables, dim_customer: DataFrame) -> DataFrame:
    """Customers whose geography key is NULL, with the first reason that applies."""
    rows = customer_primary_address(src)
    missing = dim_customer.where(F.col("geography_key").isNull()).select(
        F.col("customer_key").alias("customer_id"))
    states = src["state_province"].select(
        "state_province_id", F.lit(True).alias("_state_known"))
    detail = (rows.join(missing, "customer_id", "left_semi")
              .join(states, "state_province_id", "left"))
    reason = (F.when(F.col("person_id").isNull(), F.lit("no person"))
              .when(F.col("address_type_id").isNull(), F.lit("no address"))
              .when(clean_text("city") == F.lit(""), F.lit("blank city"))
              .when(F.col("_state_known").isNull(), F.lit("unknown state"))
              .otherwise(F.lit("no match")))
    return detail.select(F.col("customer_id").alias("customer_key"), reason.alias("reason"))


def geography_ambiguity_report(dim_geography: DataFrame) -> DataFrame:
    """(city, country) lookup keys shared by several geography members.

    The customer lookup picks the largest key; the others are listed. A group
    holds the members of one city name in one country, a set bounded by the
    country's states.
    """
    keyed = dim_geography.select(
        F.lower("city_name").alias("city_key_text"),
        F.lower("country_code").alias("country_code"), "geography_key")
    grouped = keyed.groupBy("city_key_text", "country_code").agg(
        F.count(F.lit(1)).alias("members"),
        F.max("geography_key").alias("chosen_key"),
        F.sort_array(F.collect_list("geography_key")).alias("_keys"))
    others = F.array_join(
        F.transform(F.filter("_keys", lambda k: k != F.col("chosen_key")),
                    lambda k: k.cast("string")), ",")
    return grouped.where(F.col("members") >= 2).select(
        "city_key_text", "country_code", "members", "chosen_key", others.alias("other_keys"))


def dedupe_counts(df: DataFrame, table: str, key_cols: list[str]) -> DataFrame:
    """rows_in, rows_out (distinct rows), repeats removed and key conflicts of a table."""
    distinct_rows = df.distinct()
    conflicts = key_conflicts(distinct_rows, key_cols)
    parts = [
        df.agg(F.count(F.lit(1)).alias("v")).select(F.lit("in").alias("k"), "v"),
        distinct_rows.agg(F.count(F.lit(1)).alias("v")).select(F.lit("out").alias("k"), "v"),
        conflicts.agg(F.count(F.lit(1)).alias("v")).select(F.lit("conflicts").alias("k"), "v"),
    ]
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    pivot = both.groupBy().pivot("k", ["in", "out", "conflicts"]).agg(F.first("v"))
    return pivot.select(
        F.lit(table).alias("table_name"), F.col("in").alias("rows_in"),
        F.col("out").alias("rows_out"), (F.col("in") - F.col("out")).alias("repeats_removed"),
        F.col("conflicts").alias("key_conflicts"))


def dedupe_order_source(src: SourceTables, out_folder: str | None = None) -> DataFrame:
    """Remove exact repeats from order headers and lines, optionally writing clean copies.

    Clean copies replace whatever ``out_folder`` held (``overwrite``), so a
    rerun never appends.
    """
    keys = {"order_header": ["sales_order_id"], "order_detail": ["sales_order_detail_id"]}
    frames = []
    for table, key in keys.items():
        if out_folder:
            src[table].distinct().write.mode("overwrite").parquet(f"{out_folder}/{table}")
        frames.append(dedupe_counts(src[table], table, key))
    return frames[0].unionByName(frames[1])


def orphan_order_lines(src: SourceTables) -> DataFrame:
    """Distinct order lines whose order, else whose product, does not exist."""
    lines = src["order_detail"].select(
        "sales_order_detail_id", "sales_order_id", "product_id").distinct()
    orders = src["order_header"].select("sales_order_id").distinct().withColumn("_o", F.lit(True))
    products = src["product"].select("product_id").distinct().withColumn("_p", F.lit(True))
    joined = lines.join(orders, "sales_order_id", "left").join(products, "product_id", "left")
    reason = (F.when(F.col("_o").isNull(), F.lit("no order"))
              .when(F.col("_p").isNull(), F.lit("no product")))
    return joined.select("sales_order_detail_id", "sales_order_id", "product_id",
                         reason.alias("reason")).where(F.col("reason").isNotNull())


def subtotal_mismatch_orders(src: SourceTables) -> DataFrame:
    """Orders whose stated subtotal differs from the exact sum of their distinct lines."""
    headers = src["order_header"].select("sales_order_id", "sub_total").distinct()
    line_sums = distinct_lines(src, "line_total").groupBy("sales_order_id").agg(
        F.sum(F.coalesce("line_total", F.lit(0))).cast(T.DecimalType(38, 6)).alias("line_sum"))
    joined = headers.join(line_sums, "sales_order_id", "inner")
    differs = F.round("sub_total", 4) != F.round("line_sum", 4)
    return joined.where(differs).select(
        "sales_order_id", "sub_total", "line_sum",
        (F.col("sub_total") - F.col("line_sum")).cast(T.DecimalType(38, 6)).alias("difference"))


def late_row_report(src: SourceTables) -> DataFrame:
    """Late header and line counts per order month, next to all rows of the month."""
    late = F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    headers = distinct_orders(src["order_header"], "order_date", "ship_date", "modified_date")
    h = headers.select(
        F.trunc(_day("order_date"), "month").alias("order_month"),
        (F.col("modified_date") > F.coalesce("ship_date", "order_date") + late).alias("late"))
    order_dates = distinct_orders(src["order_header"], "order_date")
    lines = distinct_lines(src, "modified_date").select("sales_order_id", "modified_date")
    l = lines.join(order_dates, "sales_order_id", "inner").select(
        F.trunc(_day("order_date"), "month").alias("order_month"),
        (F.col("modified_date") > F.col("order_date") + late).alias("late"))
    hc = h.groupBy("order_month").agg(F.count_if("late").alias("late_headers"),
                                      F.count(F.lit(1)).alias("headers"))
    lc = l.groupBy("order_month").agg(F.count_if("late").alias("late_lines"),
                                      F.count(F.lit(1)).alias("lines"))
    both = hc.join(lc, "order_month", "full")
    return both.select(
        "order_month",
        F.coalesce("late_headers", F.lit(0)).cast("long").alias("late_headers"),
        F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines"),
        F.coalesce("headers", F.lit(0)).cast("long").alias("headers"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


def missing_product_keys(src: SourceTables, k: int = 10) -> DataFrame:
    """The ``k`` smallest product ids used by the source but absent from dim_product."""
    product_ids = src["product"].select("product_id")
    line_ids = src["order_detail"].select("product_id")
    used = product_ids.unionByName(line_ids)
    dim = build_dim_product(src).select(F.col("product_key").cast("long").alias("product_id"))
    missing = missing_keys(used, dim, "product_id").orderBy("product_id").limit(k)
    counts = src["order_detail"].groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))
    return missing.join(counts, "product_id", "left").select(
        "product_id", F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
    ).orderBy("product_id")


def distinct_online_lines(src: SourceTables) -> DataFrame:
    """Distinct order lines of online orders (exact repeats once on both sides)."""
    headers = online_headers(src["order_header"]).select("sales_order_id")
    return distinct_lines(src).join(headers, "sales_order_id", "left_semi")


__all__ = [
    "channel_mix_by_year", "cost_history_anomalies", "customers_without_geography",
    "dedupe_order_source", "distinct_online_lines", "geography_ambiguity_report",
    "late_row_report", "missing_product_keys", "orphan_order_lines", "shipped_before_ordered",
    "shipping_lag_stats", "subtotal_mismatch_orders", "unshipped_backlog_aging",
]
