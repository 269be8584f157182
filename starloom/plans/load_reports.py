"""Reports on the fact load: what it set aside, and whether its money agrees with the source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import key_to_date
from starloom.plans.extracts import online_headers
from starloom.plans.reports import REVENUE, line_revenue
from starloom.sources.tables import SourceTables

MONEY = "money"
AMOUNT = T.DecimalType(38, 6)
FREIGHT = T.DecimalType(38, 4)


def fact_quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Every order with lines set aside, per reason, beside the reason's totals.

    A reason is the fact column whose value has no dimension row, or ``money`` for a
    price measure too large for its column. A line with several faults counts under
    each. The counts per order are settled once, as both they and the totals need them.
    """
    fault = F.explode(F.array_distinct(F.transform(
        F.split("quarantine_reason", ", "),
        lambda r: F.when(r.startswith("unknown "), F.substring_index(r, " ", -1))
        .when(r == "overflow order_line_number", F.lit("order_line_number"))
        .otherwise(F.lit(MONEY)))))
    orders = (quarantine.select(fault.alias("reason"), "order_key")
              .groupBy("reason", "order_key").agg(F.count(F.lit(1)).alias("line_count"))
              .checkpoint())
    totals = orders.groupBy("reason").agg(F.sum("line_count").alias("reason_lines"),
                                          F.count(F.lit(1)).alias("reason_orders"))
    return orders.join(totals, "reason").select(
        "reason", "order_key", "line_count", "reason_lines", "reason_orders")


def reconcile_amounts(src: SourceTables, candidates: DataFrame) -> DataFrame:
    """Revenue and delivery cost of the fact against line totals and freight, per order month.

    ``candidates`` are all fact lines before quarantine. Orders without lines still count
    with their freight, so a month's difference shows money that no line carries.
    """
    headers = online_headers(src["order_header"]).select(
        "sales_order_id", "order_date", "freight").dropDuplicates(["sales_order_id"])
    freight = headers.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.coalesce(F.sum("freight"), F.lit(0)).cast(FREIGHT).alias("source_freight"))

    loaded = F.col("quarantine_reason").isNull()

    def total(value, dtype):
        return F.coalesce(F.sum(value), F.lit(0)).cast(dtype)

    lines = candidates.groupBy(
        F.trunc(key_to_date("order_date_key"), "month").alias("order_month")).agg(
        total(F.col("line_total"), AMOUNT).alias("source_amount"),
        total(F.when(~loaded, F.col("line_total")), AMOUNT).alias("quarantined_amount"),
        total(F.when(loaded, line_revenue()), REVENUE).alias("fact_revenue"),
        total(F.when(loaded, F.col("delivery_cost")), REVENUE).alias("fact_delivery_cost"))
    months = freight.join(lines, "order_month", "left").na.fill(0)
    return months.select(
        "order_month", "source_amount", "quarantined_amount", "fact_revenue",
        (F.col("fact_revenue") - (F.col("source_amount") - F.col("quarantined_amount")))
        .cast(AMOUNT).alias("amount_difference"),
        "source_freight", "fact_delivery_cost",
        (F.col("fact_delivery_cost") - F.col("source_freight")).cast(FREIGHT)
        .alias("delivery_difference"))


def dimension_reload_impact(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """Keys that a reload removes or changes, and the rows of dependent tables that use them.

    ``old`` holds the nine tables as they are, ``new`` the reloaded dimensions. Rows are
    first counted per key and then matched with the changed keys, so a very common key is
    one row of the join.
    """
    from starloom.plans.warehouse import DIMENSIONS, FACT
    from starloom.schemas import FACT_FOREIGN_KEYS, WAREHOUSE_KEYS

    foreign = {dim: fk for fk, (dim, _) in FACT_FOREIGN_KEYS.items() if fk != "ship_date_key"}
    fact = old[FACT].select(*FACT_FOREIGN_KEYS).checkpoint()
    customers = old["dim_customer"].select("customer_key", "geography_key")

    def hits(rows: DataFrame, columns: list[str], changed: DataFrame) -> DataFrame:
        counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
        found = F.lit(False)
        for i, column in enumerate(columns):
            keys = changed.select(F.col("_key").alias(f"_k{i}"))
            counted = counted.join(keys, counted[column] == keys[f"_k{i}"], "left")
            found = found | F.col(f"_k{i}").isNotNull()
        return counted.where(found).agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("dependent_rows"))

    out = None
    for dim in DIMENSIONS:
        key = WAREHOUSE_KEYS[dim][0]
        changed = old[dim].subtract(new[dim]).select(F.col(key).alias("_key")).distinct()
        if dim == "dim_geography":
            per_customer = fact.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_lines"))
            placed = per_customer.join(customers, "customer_key").join(
                changed, F.col("geography_key") == F.col("_key"), "left_semi")
            lines = placed.agg(F.coalesce(F.sum("_lines"), F.lit(0)).cast("long")
                               .alias("dependent_rows"))
            dependent = {FACT: lines, "dim_customer": hits(customers, ["geography_key"], changed)}
        elif dim == "dim_date":
            dependent = {FACT: hits(fact, ["order_date_key", "ship_date_key"], changed)}
        else:
            dependent = {FACT: hits(fact, [foreign[dim]], changed)}
        number = changed.agg(F.count(F.lit(1)).alias("changed_keys"))
        for table, rows in dependent.items():
            # Both sides are single-row totals.
            row = rows.select(F.lit(dim).alias("dimension_name"), F.lit(table).alias("dependent_table"),
                              number.scalar().alias("changed_keys"), "dependent_rows")
            out = row if out is None else out.unionByName(row)
    return out
