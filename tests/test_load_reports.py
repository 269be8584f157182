"""Column profiles and the impact of a dimension reload, on made-up rows."""

from starloom.plans.load_reports import dimension_reload_impact
from starloom.plans.profiling import profile_columns
from starloom.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES


def test_profile_counts_blank_padded_and_distinct_values(spark):
    rows = [(1, " a\t"), (2, "A"), (2, ""), (None, " "), (10, None), (9, "A")]
    tables = {"t": spark.createDataFrame(rows, "n int, s string"),
              "none": spark.createDataFrame([], "s string")}
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile_columns(tables).collect()}
    assert found == {
        ("t", "n"): (6, 1, 4, None, None, None, "1", "10"),
        ("t", "s"): (6, 1, 4, 2, 2, 3, "", " "),
        ("none", "s"): (0, 0, 0, 0, 0, None, None, None)}


def tables_with(spark, **rows):
    """All nine warehouse tables; columns that are not given are NULL."""
    return {t: spark.createDataFrame(
        [tuple(r.get(n) for n in WAREHOUSE_SCHEMAS[t].names) for r in rows.get(t, [])],
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in WAREHOUSE_SCHEMAS[t]))
        for t in WAREHOUSE_TABLES}


def test_reload_impact_counts_rows_at_changed_keys(spark):
    old = tables_with(
        spark,
        dim_date=[dict(date_key=1), dict(date_key=2), dict(date_key=3)],
        dim_geography=[dict(geography_key=5, city_name="A"), dict(geography_key=6, city_name="B")],
        dim_customer=[dict(customer_key=1, geography_key=5), dict(customer_key=2, geography_key=6),
                      dict(customer_key=3)],
        dim_product=[dict(product_key=7, product_name="old"), dict(product_key=8)],
        fact_online_sales=[
            dict(customer_key=1, product_key=7, order_date_key=1, ship_date_key=1),
            dict(customer_key=1, product_key=7, order_date_key=3, ship_date_key=1),
            dict(customer_key=2, product_key=8, order_date_key=2, ship_date_key=None),
            dict(customer_key=None, product_key=7, order_date_key=2, ship_date_key=3)])
    new = tables_with(
        spark,
        dim_date=[dict(date_key=2), dict(date_key=3), dict(date_key=4)],
        dim_geography=[dict(geography_key=5, city_name="Z"), dict(geography_key=6, city_name="B")],
        dim_customer=[dict(customer_key=1, geography_key=5), dict(customer_key=2, geography_key=6),
                      dict(customer_key=3)],
        dim_product=[dict(product_key=7, product_name="new"), dict(product_key=8)])
    found = {(r.dimension_name, r.dependent_table): (r.changed_keys, r.dependent_rows)
             for r in dimension_reload_impact(old, new).collect()}
    assert len(found) == 9
    assert {k: v for k, v in found.items() if v != (0, 0)} == {
        ("dim_date", "fact_online_sales"): (1, 2), ("dim_product", "fact_online_sales"): (1, 3),
        ("dim_geography", "fact_online_sales"): (1, 2), ("dim_geography", "dim_customer"): (1, 1)}
