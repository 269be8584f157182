"""Each check finds its planted fault (the faulty rows are made up for the test)."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from starloom.plans.checks import (
    _gate_entries, check_domains, check_primary_key, check_required_columns, foreign_key_orphans,
    key_cardinality, warehouse_gate,
)
from starloom.plans.warehouse import build_warehouse
from starloom.schemas import (
    FACT_FOREIGN_KEYS, SOURCE_KEYS, WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES,
)
from starloom.sources.tables import SourceTables


def test_primary_key_and_cardinality_find_repeats_and_nulls(spark):
    header = spark.createDataFrame([(1,), (1,), (2,), (None,)], "sales_order_id long")
    tables = {"order_header": header}
    keys = {"order_header": SOURCE_KEYS["order_header"]}
    got = sorted(tuple(r) for r in check_primary_key(tables, keys).collect())
    assert got == [("order_header", "", 1), ("order_header", "1", 2)]
    card = key_cardinality(tables, keys).first()
    assert (card.row_count, card.distinct_keys, card.null_keys) == (4, 2, 1)


def test_domain_and_required_checks(spark):
    product = spark.createDataFrame(
        [(1, "A" * 13, "n" * 41, None, None, None, None), (2, "  ", "ok", 1, "s", 1, "c")],
        "product_key long, product_code string, product_name string, subcategory_key long, "
        "subcategory_name string, category_key long, category_name string")
    fact = spark.createDataFrame(
        [("SO1", 1, 1, 1, 1, 1, 0, 1, 20200101, None, 1, D("100000.00"), D("0"), 0, D("1"),
          D("1"), D("1"))],
        "order_key string, order_line_number long, customer_key long, product_key long, "
        "sales_territory_key long, channel_key long, payment_method_key long, "
        "delivery_method_key long, order_date_key int, ship_date_key int, quantity long, "
        "catalog_price decimal(38,2), discount_amount decimal(38,2), discount_pctg long, "
        "transaction_price decimal(38,2), delivery_cost decimal(38,2), "
        "product_cost decimal(38,2)")
    domains = {(r.table_name, r.column_name): r.violations
               for r in check_domains({"dim_product": product, "fact_online_sales": fact})
               .collect()}
    assert domains == {("dim_product", "product_code"): 1, ("dim_product", "product_name"): 1,
                       ("fact_online_sales", "catalog_price"): 1}
    req = {(r.column_name, r.rule): r.violations
           for r in check_required_columns({"dim_product": product}).collect()}
    assert req[("product_code", "not_blank")] == 1
    assert req[("product_key", "not_null")] == 0


def test_foreign_key_orphans(spark):
    fact = spark.createDataFrame([("SO1", 1, 5, 7), ("SO1", 2, 6, None), ("SO2", 1, 6, 8)],
                                 "order_key string, order_line_number int, customer_key long, "
                                 "product_key int")
    dims = {"dim_customer": spark.createDataFrame([(5,)], "customer_key long"),
            "dim_product": spark.createDataFrame([(7,)], "product_key int")}
    keys = {"customer_key": ("dim_customer", "customer_key"),
            "product_key": ("dim_product", "product_key")}
    orphans = sorted(tuple(r) for r in foreign_key_orphans(fact, dims, keys).collect())
    assert orphans == [("customer_key", 6, 2), ("product_key", 8, 1)]


def test_gate_reports_repeated_key_and_empty_table(spark):
    dup = spark.createDataFrame([(1, "a"), (1, "b")],
                                "delivery_method_key short, delivery_method_name string")
    empty = spark.createDataFrame([], "order_channel_key short, channel_name string")
    problems = {(r.table_name, r.problem) for r in warehouse_gate(
        {"dim_delivery_method": dup, "dim_order_channel": empty}).collect()}
    assert problems == {("dim_delivery_method", "null or repeated key"),
                        ("dim_order_channel", "empty table")}


def test_gate_finds_what_the_single_checks_find_in_one_read(spark, data_dir, scratch):
    built = build_warehouse(SourceTables.from_parquet(spark, f"{data_dir}/sf0.001"))
    tables = {}
    for name in WAREHOUSE_TABLES:
        built[name].write.parquet(f"{scratch}/{name}")
        tables[name] = spark.read.parquet(f"{scratch}/{name}")
    assert warehouse_gate(tables).collect() == []

    # Faults made up for the test: repeated rows, lost members, NULL keys and columns.
    fact = tables["fact_online_sales"]
    broken = {**tables, "fact_online_sales": fact.withColumns({
        "order_line_number": F.expr("nullif(order_line_number, 3)"),
        "quantity": F.expr("nullif(quantity, 2)")}).unionByName(fact.limit(40)).unionByName(fact.limit(20)),
        "dim_customer": tables["dim_customer"].where("customer_key % 3 > 0"),
        "dim_date": tables["dim_date"].where("calendar_year != 2021").unionByName(tables["dim_date"].limit(2))}
    gate = warehouse_gate(broken)
    found = {(r.table_name, r.problem): r.violations for r in gate.collect()}
    expected = {}
    for r in check_primary_key(broken, WAREHOUSE_KEYS).collect():
        place = r.table_name, "null or repeated key"
        expected[place] = expected.get(place, 0) + 1
    for r in check_required_columns(broken).where("violations > 0 and rule = 'not_null'").collect():
        expected[r.table_name, f"required {r.column_name}"] = r.violations
    for r in foreign_key_orphans(broken["fact_online_sales"], broken).collect():
        place = "fact_online_sales", f"orphan {r.fk_column}"
        expected[place] = expected.get(place, 0) + r.line_count
    assert found == expected and len(found) >= 6
    plan = warehouse_gate(tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == len(tables)
    counts = plan.split("HashAggregate(keys=[place")[1].split("output=")[0].split("functions=[")[1].splitlines()[0]
    assert counts.count("count(") <= 3  # each fact row is a group of its own, so groups must stay small


def test_sound_fact_rows_make_no_groups_of_their_own(spark):
    fact = spark.range(300).select(*[
        (F.concat(F.lit("SO"), F.col("id").cast("string")) if f.name == "order_key" else F.lit(1)).cast(
            f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMAS["fact_online_sales"]])
    entries = _gate_entries(fact.unionByName(fact.limit(1)), "fact_online_sales")
    groups = entries.where("use = 0").groupBy("place", "number", "text").count().collect()
    assert sorted(r["count"] for r in groups) == [2, 299]
    assert entries.where("use > 0").count() == 301 * len(FACT_FOREIGN_KEYS)
