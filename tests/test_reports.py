"""Star reports on made-up fact rows, checked against brute force."""

import collections
import itertools

from pyspark.sql import functions as F

from starloom.plans.reports import basket_product_pairs

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_basket_pairs_with_one_hot_order_match_brute_force(spark):
    # One order holds 1,500 of the products and most of the lines; the rest are small.
    hot = spark.range(3000).select(F.lit("HOT").alias("order_key"),
                                   (F.col("id") % 1500).cast("int").alias("product_key"))
    cold = spark.range(4000).select(
        F.concat(F.lit("O"), (F.col("id") % 2000).cast("string")).alias("order_key"),
        (F.col("id") % 7).cast("int").alias("product_key"))
    fact = hot.unionByName(cold)
    for key, value in SKEW_CONF.items():
        spark.conf.set(key, value)
    try:
        out = basket_product_pairs({"fact_online_sales": fact}, top=10)
        got = [(r["product_a"], r["product_b"], r["orders"]) for r in out.collect()]
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in SKEW_CONF:
            spark.conf.unset(key)
    counts = collections.Counter()
    for _, group in fact.distinct().toPandas().groupby("order_key"):
        for a, b in itertools.combinations(sorted(set(group["product_key"])), 2):
            counts[(a, b)] += 1
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert got == [(a, b, n) for (a, b), n in best]
    assert "skew=true" in plan
