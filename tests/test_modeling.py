"""Segments, recommendations, forecasts and estimates on made-up sales with known answers."""

import math

import pytest
from starloom.plans.reports import (
    approx_distinct_customers_by_month, approx_line_revenue_quantiles, approx_top_products)

FACT = ("order_key string, customer_key long, product_key int, order_date_key int, quantity short, "
        "transaction_price decimal(7,2)")


def star(spark, lines, categories=None):
    """A fact of (customer, product, day, quantity, price) lines and its products."""
    from decimal import Decimal

    rows = [(f"O{i}", c, p, day, n, Decimal(price)) for i, (c, p, day, n, price) in enumerate(lines)]
    products = sorted({line[1] for line in lines})
    categories = categories or {}
    return {"fact_online_sales": spark.createDataFrame(rows, FACT),
            "dim_product": spark.createDataFrame(
                [(p, categories.get(p, "all")) for p in products], "product_key int, category_name string")}


def test_estimates_stay_near_the_exact_values(spark):
    lines = [(i % 3000, 1 if i % 4 else 2 + i % 400, 20220101 + 100 * (i % 2), 1, i % 1000)
             for i in range(12000)]
    tables = star(spark, lines)
    for r in approx_distinct_customers_by_month(tables).collect():
        assert r.lines == 6000 and r.customers == pytest.approx(1500, rel=0.05)
    q = approx_line_revenue_quantiles(tables).first()
    ordered = sorted(line[4] for line in lines)
    for value, share in [(q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)]:
        assert abs(float(value) - ordered[math.ceil(share * len(ordered)) - 1]) <= 2
    top = approx_top_products(tables, min_share=0.2).collect()
    assert [(r.product_key, r.lines, r.share) for r in top] == [(1, 9000, 0.75)]
