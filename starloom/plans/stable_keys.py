"""Reloading numbered dimensions so that known members keep their keys.

Payment methods and geographies have no key of their own in the source; a plain build
numbers them in order, and one new member can move the keys of all after it. Facts and
customers loaded before would then point to other members. Here the assigned keys are
kept in the store beside the dimensions, and only new members get new keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import clean_text
from starloom.operators.keys import surrogate_key
from starloom.plans import dimensions as D
from starloom.plans.warehouse import WarehouseCheckError, warehouse_gate_for
from starloom.schemas import WAREHOUSE_SCHEMAS
from starloom.sources.store import WarehouseStore, new_run_id
from starloom.sources.tables import SourceTables

KEYS = "member_keys"
KEYS_SCHEMA = ("table_name string, member_key long, member_name string, "
               "state_province_id long, is_new boolean")
PAYMENT, GEOGRAPHY = "dim_payment_method", "dim_geography"


def _number_payment(members: DataFrame) -> DataFrame:
    return surrogate_key(members, ["member_name"], "member_key")


def _number_geography(members: DataFrame) -> DataFrame:
    return D.number_geography(members.withColumnRenamed("member_name", "city")).select(
        F.col("city").alias("member_name"), "state_province_id",
        F.col("geography_key").alias("member_key"))


def _with_new_members(table: str, members: DataFrame, known: DataFrame, number) -> DataFrame:
    """The known keys of a table, and new members numbered after the highest of them."""
    known = known.where(F.col("table_name") == table)
    old = known.select(F.col("member_name").alias("_name"), F.col("state_province_id").alias("_state"))
    if table == PAYMENT:  # the member for orders without a card isn't a card type
        old = old.where(known["member_key"] != D.DEFAULT_PAYMENT_KEY)
    new = members.join(old, members["member_name"].eqNullSafe(old["_name"])
                       & members["state_province_id"].eqNullSafe(old["_state"]), "left_anti")
    highest = known.agg(F.coalesce(F.max("member_key"), F.lit(0))).scalar()
    return known.withColumn("is_new", F.lit(False)).unionByName(number(new).select(
        F.lit(table).alias("table_name"), (F.col("member_key") + highest).alias("member_key"),
        "member_name", "state_province_id", F.lit(True).alias("is_new")))


def reload_with_stable_keys(
    src: SourceTables, store: WarehouseStore, run_id: str | None = None
) -> DataFrame:
    """Rebuild both dimensions, keep every key given before, and publish them with their keys.

    Returns one row per member: its table, key, name as stored, state (geographies only)
    and whether this reload found it first. Members that left the source keep their keys;
    a geography whose state or country is gone has no row in the dimension until it is back.
    """
    spark = src.spark
    run_id = run_id or new_run_id()
    known = store.read(KEYS)
    if known is None:
        known = spark.createDataFrame(
            [(PAYMENT, D.DEFAULT_PAYMENT_KEY, D.DEFAULT_PAYMENT_NAME, None, False)], KEYS_SCHEMA)
    types = src["credit_card"].select(
        F.col("card_type").alias("member_name"),
        F.lit(None).cast("long").alias("state_province_id")).distinct()
    places = D.geography_members(src).select(
        F.col("city").alias("member_name"), "state_province_id", "country_region_code",
    ).dropDuplicates(["member_name", "state_province_id"])
    keys = _with_new_members(PAYMENT, types, known, _number_payment).unionByName(
        _with_new_members(GEOGRAPHY, places, known, _number_geography))
    store.stage(run_id, KEYS, keys)
    keys = store.read_staged(run_id, KEYS)

    payment = keys.where(F.col("table_name") == PAYMENT).select(
        F.col("member_key").alias("payment_method_key"),
        clean_text("member_name").alias("payment_method_name"))
    pairs = keys.where(F.col("table_name") == GEOGRAPHY).select(
        F.col("member_name").alias("city"), "state_province_id",
        F.col("member_key").alias("geography_key"))
    built = {PAYMENT: D.conform(payment, PAYMENT),
             GEOGRAPHY: D.geography_dimension(D.geography_members(src, pairs))}
    for table, rows in built.items():
        store.stage(run_id, table, rows)
        built[table] = store.read_staged(run_id, table, WAREHOUSE_SCHEMAS[table])
    problems = warehouse_gate_for(built, list(built)).collect()
    if problems:
        raise WarehouseCheckError(problems)
    store.publish(run_id, [KEYS, *built])
    return keys
