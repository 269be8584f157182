"""The fact's lookups and rounding stay small and exact as catalog and lines grow."""

import math

from pyspark.sql import functions as F

from starloom.functions import round_money, rounds_into
from starloom.operators import deal_by_key, default_member_lookup, effective_dated_join
from starloom.plans.extracts import online_order_lines
from sources import D, T0, snapshot


def test_product_lookups_hold_each_product_once(spark):
    src = snapshot(
        spark,
        order_header=[dict(sales_order_id=1, online_order_flag=True, order_date=T0)],
        order_detail=[dict(sales_order_id=1, sales_order_detail_id=n, product_id=p, order_qty=1)
                      for n, p in ((1, 7), (2, 8), (3, 9))],
        product=[dict(product_id=7, standard_cost=D("1")), dict(product_id=8, standard_cost=D("2"))],
        product_cost_history=[dict(product_id=7, start_date=T0, standard_cost=D("5"))])
    lines = online_order_lines(src)
    assert {r.product_id: r.product_cost for r in lines.collect()} == {7: D("5"), 8: D("2"), 9: D("0")}
    assert "Generate explode" not in lines._jdf.queryExecution().executedPlan().toString()


def test_adaptive_execution_splits_a_common_product(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    rows = spark.range(0, 40000, 1, 8).select(
        "id", F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id") % 50).alias("product"),
        F.lit(T0).cast("timestamp_ntz").alias("at"))
    costs = spark.createDataFrame([(n, T0, None, float(n)) for n in range(50)],
                                  "product_id long, s timestamp_ntz, e timestamp_ntz, v double")
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        out = effective_dated_join(rows.withColumnRenamed("product", "product_id"), costs, "product_id",
                                   "at", "s", "e", "v", "cost")
        assert len([r for r in out.collect() if r.cost == r.product_id]) == 40000
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in conf:
            spark.conf.unset(key)
    assert "skew=true" in plan


def test_rows_of_a_common_name_are_dealt_to_several_tasks(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    rows = spark.range(1000).select("id", F.when(F.col("id") % 10 > 0, "Vantage").alias("card"))
    names = spark.createDataFrame([(0, "None"), (3, "Vantage")], "k int, name string")
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        out = default_member_lookup(rows, names, "card", "name", "k", "pk", spread_by="id")
        found = out.withColumn("part", F.spark_partition_id()).groupBy("card", "pk").agg(
            F.count("*").alias("n"), F.count_distinct("part").alias("parts"))
        got = {r.card: (r.pk, r.n, r.parts > 1) for r in found.collect()}
    finally:
        for key in conf:
            spark.conf.unset(key)
    assert got == {"Vantage": (3, 900, True), None: (0, 100, True)}


def test_large_tables_get_partitions_by_their_rows(spark, scratch):
    spark.range(4000).select("id", (F.col("id") % 500).alias("order")).write.parquet(f"{scratch}/a b/run=1")
    rows = spark.read.parquet(f"{scratch}/a b/run=1")
    dealt = deal_by_key(rows, ["order"], most=100).withColumn("part", F.spark_partition_id())
    parts = dealt.groupBy("order").agg(F.count_distinct("part").alias("n"), F.min("part").alias("part")).collect()
    assert {r.n for r in parts} == {1} and len(parts) == 500 and len({r.part for r in parts}) > 30
    assert deal_by_key(rows, ["order"]) is rows


def test_values_next_to_a_tie_round_as_their_binary_value(spark):
    ties = [n / 1000 for n in range(5, 40000, 10)] + [9999999.995, 10000000.005, 123456789.125]
    values = [w for v in ties for w in (v, -v, math.nextafter(v, 0), math.nextafter(v, math.inf))]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [float(r[0]) for r in df.select(round_money("x")).collect()]
    assert got == [round(v, 2) for v in values]


def test_an_amount_fits_when_its_rounded_value_does(spark):
    edge = 99999.995
    values = [0.0, 99999.99, math.nextafter(edge, 0), edge, math.nextafter(edge, math.inf), 1e5, 1e12]
    df = spark.createDataFrame([(s * v,) for v in values for s in (1, -1)], "x double")
    rows = df.select("x", rounds_into("x", 7, 2).alias("fits")).collect()
    assert [r.fits for r in rows] == [abs(round(r.x, 2)) < 1e5 for r in rows]
