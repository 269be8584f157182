"""Builder of the online sales fact, with quarantine of lines that cannot be loaded."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.money import fits_short, round_money, round_whole, rounds_into, zero_if_null
from starloom.operators.allocation import proportional_share
from starloom.operators.joins import default_member_lookup, spread_lookup
from starloom.plans.dimensions import conform
from starloom.plans.extracts import online_order_headers, online_order_lines
from starloom.schemas import FACT_FOREIGN_KEYS, SET_ASIDE_SCHEMA, WAREHOUSE_SCHEMAS
from starloom.sources.tables import SourceTables

FACT_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["fact_online_sales"].fields]

# Money columns and the decimal (precision, scale) they must fit after rounding.
MONEY_LIMITS = {
    "catalog_price": (7, 2),
    "discount_amount": (7, 2),
    "transaction_price": (7, 2),
    "delivery_cost": (7, 2),
    "product_cost": (8, 2),
}

# Foreign keys checked per order header (they come from the header) and per line.
HEADER_KEYS = ("customer_key", "sales_territory_key", "delivery_method_key",
               "order_date_key", "ship_date_key", "payment_method_key")
LINE_KEYS = ("product_key", "channel_key")
#: The order in which the reasons of a line name its unknown keys.
KEYS = (*HEADER_KEYS[:-1], *LINE_KEYS, HEADER_KEYS[-1])


@dataclass(frozen=True)
class FactBuild:
    """The three outputs of a fact build.

    ``candidates`` are all fact lines before quarantine, with wide values and
    a ``quarantine_reason`` (NULL for loadable lines); ``fact`` is the
    loadable lines conformed to the fact schema; ``quarantine`` the rest.
    """

    candidates: DataFrame
    fact: DataFrame
    quarantine: DataFrame


def _known(df: DataFrame, column: str, dim_keys: DataFrame, flag: str) -> DataFrame:
    """Left-join a 'key exists in its dimension' flag; NULL keys count as known.

    Payment methods are few and each has many orders, so those of one method are dealt to
    several tasks. Order channels are at most two, so they are sent to the rows instead.
    """
    keys = dim_keys.distinct().select(F.col(dim_keys.columns[0]).alias(f"_{flag}_key"),
                                      F.lit(True).alias(f"_{flag}_hit"))
    if column == "channel_key":
        joined = df.join(F.broadcast(keys), df[column] == keys[f"_{flag}_key"], "left")
    elif column == "payment_method_key":
        joined = spread_lookup(df, keys, column, f"_{flag}_key", "order_date")
    else:
        joined = df.join(keys, df[column] == keys[f"_{flag}_key"], "left")
    return joined.withColumn(
        flag, F.col(column).isNull() | F.col(f"_{flag}_hit").isNotNull()
    ).drop(f"_{flag}_key", f"_{flag}_hit")


def _dim_keys(dims: dict[str, DataFrame], fk: str) -> DataFrame:
    dim, key = FACT_FOREIGN_KEYS[fk]
    return dims[dim].select(key)


def fact_candidates(src: SourceTables, dims: dict[str, DataFrame]) -> DataFrame:
    """All online order lines as fact rows with wide values and a quarantine reason.

    Header-level keys (customer, territory, delivery and payment method, both
    dates) are found and checked on the headers before they meet the lines, which
    are several times more numerous; product keys and money are checked per
    line. Line numbers and order totals are computed before quarantine.
    """
    headers = online_order_headers(src).select(
        "*",
        F.col("customer_id").alias("customer_key"),
        F.col("territory_id").alias("sales_territory_key"),
        F.col("ship_method_id").alias("delivery_method_key"),
        date_key("order_date").alias("order_date_key"),
        date_key("ship_date").alias("ship_date_key"),
    )
    headers = default_member_lookup(
        headers, dims["dim_payment_method"], "card_type", "payment_method_name",
        "payment_method_key", "payment_method_key", spread_by="order_date")
    for fk in HEADER_KEYS:
        headers = _known(headers, fk, _dim_keys(dims, fk), f"ok_{fk}")

    lines = online_order_lines(src, headers)
    lines = lines.withColumn("product_key", F.col("product_id")).withColumn(
        "channel_key", F.lit(1).cast("long"))
    for fk in LINE_KEYS:
        lines = _known(lines, fk, _dim_keys(dims, fk), f"ok_{fk}")

    p = zero_if_null("unit_price")
    d = zero_if_null("unit_price_discount")
    freight = zero_if_null("freight")
    weight = zero_if_null("line_total")
    total = F.col("order_total").cast("double")
    amounts = {
        "catalog_price": p,
        "discount_amount": p * d,
        "transaction_price": p * (F.lit(1.0) - d),
        "delivery_cost": proportional_share(freight, weight, total),
        "product_cost": zero_if_null("product_cost"),
    }
    percent = round_whole(d * F.lit(100.0))

    known = {f"unknown {fk}": F.col(f"ok_{fk}") for fk in KEYS}
    fits = {f"overflow {c}": rounds_into(amounts[c], *limits) for c, limits in MONEY_LIMITS.items()}
    fits |= {"overflow discount_pctg": fits_short(percent),
             "overflow order_line_number": fits_short("order_line_number"),
             "overflow quantity": fits_short("order_qty")}
    # Functions over arrays keep the checks and the rounding out of the joins' generated code, which
    # would otherwise grow too long for the JVM to compile and run many times slower.
    loads = F.forall(F.array(*known.values()), lambda ok: ok) & reduce(and_, fits.values())
    failed = F.filter(F.array(*[F.when(~ok, F.lit(why)) for why, ok in (known | fits).items()]),
                      lambda why: why.isNotNull())
    reason = F.when(~loads, F.array_join(failed, ", "))
    made = {
        "order_key": F.col("sales_order_number"),
        "quantity": F.col("order_qty"),
        "discount_pctg": percent,
        **{c: round_money(amount) for c, amount in amounts.items()},
    }
    return lines.select(
        "sales_order_id", "sales_order_detail_id", "line_total",
        *[made.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS],
        reason.alias("quarantine_reason"),
    )


def build_fact_online_sales(
    src: SourceTables, dims: dict[str, DataFrame] | None = None
) -> FactBuild:
    """One fact row per loadable online order line, plus the quarantined lines.

    ``dims`` are the dimensions of the same run; missing ones are built from
    ``src``. Lines whose non-NULL key has no dimension row, or whose money
    does not fit its column, are quarantined instead of loaded.
    """
    from starloom.plans.warehouse import build_dimensions

    dims = build_dimensions(src, dims)
    candidates = fact_candidates(src, dims)
    fact = conform(candidates.where(F.col("quarantine_reason").isNull()), "fact_online_sales")
    quarantine = candidates.where(F.col("quarantine_reason").isNotNull())
    return FactBuild(candidates=candidates, fact=fact, quarantine=quarantine)


#: Column of a written fact that tells loadable lines from those set aside.
LOADS = "loads"


def split_rows(build: FactBuild) -> DataFrame:
    """All candidates as one table, so that both outputs come from one computation.

    Where ``loads`` is true, the row is a fact row; otherwise its fact columns are NULL and
    ``set_aside`` holds the line with its wide values and the reason.
    """
    loads = F.col("quarantine_reason").isNull()
    aside = SET_ASIDE_SCHEMA["set_aside"].dataType
    return build.candidates.select(
        loads.alias(LOADS),
        *[F.when(loads, F.col(f.name)).cast(f.dataType).alias(f.name)
          for f in WAREHOUSE_SCHEMAS["fact_online_sales"].fields],
        F.when(~loads, F.struct(*aside.names)).cast(aside).alias("set_aside"))
