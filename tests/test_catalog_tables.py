"""Warehouse tables in the catalog, stable member keys and the folded order database (made-up rows)."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from sources import T0, snapshot

from starloom import queries as q
from starloom.plans.dimensions import build_dim_payment_method
from starloom.plans.serving import create_tables, describe_tables, load_table
from starloom.plans.stable_keys import reload_with_stable_keys
from starloom.schemas import OPTIONAL_COLUMNS, WAREHOUSE_SCHEMAS
from starloom.sources.order_database import DATABASE_TABLES, fold_order_database
from starloom.sources.store import WarehouseStore


def test_tables_fill_defaults_and_refuse_null(spark, scratch):
    create_tables(spark, scratch, "made_")
    create_tables(spark, scratch, "made_")  # present tables stay as they are
    row = dict(order_key="A", order_line_number=1, product_key=1, order_date_key=20220101, quantity=1,
               catalog_price=1, transaction_price=1)
    one = spark.createDataFrame([tuple(row.values())], list(row)).drop("channel_key")
    load_table(one, "made_fact_online_sales")
    load_table(one, "made_fact_online_sales")
    found = spark.table("made_fact_online_sales").collect()
    assert [(r.channel_key, r.discount_amount, r.discount_pctg) for r in found] == [(1, 0, 0)]

    with pytest.raises(PySparkException, match="quantity is required"):
        load_table(one.selectExpr(*[c if c != "quantity" else "cast(null as smallint) quantity"
                                    for c in one.columns]), "made_fact_online_sales")
    with pytest.raises(ValueError, match="quantity is required"):
        load_table(one.drop("quantity"), "made_fact_online_sales")
    assert spark.table("made_fact_online_sales").count() == 1

    columns = {(r.table_name, r.column_name): r for r in describe_tables(spark, "made_").collect()}
    assert len(columns) == sum(len(s) for s in WAREHOUSE_SCHEMAS.values())
    assert {k for k, r in columns.items() if not r.is_required} == {
        (t, c) for t, cols in OPTIONAL_COLUMNS.items() for c in cols}
    assert {k[1]: r.column_default for k, r in columns.items() if r.column_default} == {
        "channel_key": "1", "discount_amount": "0", "discount_pctg": "0"}
    cost = columns["fact_online_sales", "product_cost"]
    assert (cost.column_position, cost.data_type, cost.row_count, cost.null_count) == (17, "decimal(8,2)", 1, 1)


def test_filled_tables_equal_the_built_ones(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = {(r.table_name, r.column_name): r for r in q.create_warehouse_tables(spark, folder).collect()}
    built = q.build_fact_online_sales_table(spark, folder)
    assert rows["fact_online_sales", "ship_date_key"].row_count == built.count() > 0
    assert rows["fact_online_sales", "ship_date_key"].null_count == built.where("ship_date_key is null").count()
    assert all(r.null_count == 0 for r in rows.values() if r.is_required)


def card(number, kind):
    return dict(credit_card_id=number, card_type=kind, modified_date=T0)


def place(number, city, state):
    return dict(address_id=number, city=city, state_province_id=state, modified_date=T0)


def test_known_members_keep_their_keys(spark, scratch):
    world = dict(
        state_province=[dict(state_province_id=1, country_region_code="B"),
                        dict(state_province_id=2, country_region_code="A")],
        country_region=[dict(country_region_code="A", name="Aland"),
                        dict(country_region_code="B", name="Bland")])
    first = snapshot(spark, credit_card=[card(1, "M"), card(2, "None")],
                     address=[place(1, "X", 1), place(2, "Y", 1)], **world)
    later = snapshot(spark, credit_card=[card(1, "M"), card(2, "A"), card(3, None), card(4, " M")],
                     address=[place(1, "X", 1), place(2, "Y", 1), place(3, "X", 2), place(4, "Z", 9)], **world)
    store = WarehouseStore(spark, scratch)

    def keys(src):
        return {tuple(r)[0][4:] + f" {r.member_key}": (r.member_name, r.state_province_id, r.is_new)
                for r in reload_with_stable_keys(src, store).collect()}

    assert keys(first) == {
        "payment_method 0": ("None", None, False), "payment_method 1": ("M", None, True),
        "payment_method 2": ("None", None, True), "geography 1": ("X", 1, True), "geography 2": ("Y", 1, True)}
    expected = {
        "payment_method 0": ("None", None, False), "payment_method 1": ("M", None, False),
        "payment_method 2": ("None", None, False), "payment_method 3": (None, None, True),
        "payment_method 4": (" M", None, True), "payment_method 5": ("A", None, True),
        "geography 1": ("X", 1, False), "geography 2": ("Y", 1, False), "geography 3": ("X", 2, True)}
    assert keys(later) == expected
    assert keys(later) == {k: (n, s, False) for k, (n, s, _) in expected.items()}
    cities = {r.geography_key: (r.city_name, r.country_code) for r in store.read("dim_geography").collect()}
    assert cities == {1: ("X", "B"), 2: ("Y", "B"), 3: ("X", "A")}


def test_stable_keys_start_as_the_plain_build(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = q.stable_dimension_keys(spark, folder, dt.datetime(9999, 1, 1))
    plain = build_dim_payment_method(q.source(spark, folder))
    assert (sorted(r[0] for r in found.where("table_name = 'dim_payment_method'").select("member_key").collect())
            == sorted(r[0] for r in plain.select("payment_method_key").collect()))


def test_order_database_is_folded(spark):
    """Only the columns that matter are filled; the others are NULL."""
    from starloom.schemas import SOURCE_SCHEMAS
    from starloom.sources.order_database import MAIN_TABLES, OTHER_NAMES

    tables = {db: spark.createDataFrame([], ", ".join(
        f"`{OTHER_NAMES.get((t, f.name), f.name.replace('_', ''))}` {f.dataType.simpleString()}"
        for f in SOURCE_SCHEMAS[t])) for t, db in MAIN_TABLES.items()}
    day = "timestamp_ntz'2022-01-0{}'"
    tables["Sales.Customer"] = spark.sql(
        f"select * from values (1, 7, {day.format(1)}), (2, null, {day.format(1)}) t(CustomerID, PersonID, ModifiedDate)"
    ).selectExpr("*", "1 StoreID", "1 TerritoryID", "'n' AccountNumber")
    tables["Person.Person"] = spark.sql(
        f"select 7 BusinessEntityID, 'Dr' Title, 'Ann' FirstName, null MiddleName, 'Made-up' LastName, "
        f"1 EmailPromotion, {day.format(2)} ModifiedDate")
    tables["Production.ProductSubcategory"] = spark.sql(
        f"select 3 ProductSubcategoryID, 4 ProductCategoryID, 'sub' Name, {day.format(3)} ModifiedDate")
    tables["Production.ProductCategory"] = spark.sql(
        f"select 4 ProductCategoryID, 'cat' Name, {day.format(1)} ModifiedDate")
    tables["Person.BusinessEntityAddress"] = spark.sql(
        f"select * from values (7, 5, 2), (8, 5, 2) t(BusinessEntityID, AddressID, AddressTypeID)"
    ).selectExpr("*", f"{day.format(1)} ModifiedDate")
    tables["Person.Address"] = spark.sql(
        f"select 5 AddressID, 'l' AddressLine1, null AddressLine2, 'Town' City, 1 StateProvinceID, "
        f"'p' PostalCode, {day.format(1)} ModifiedDate")
    assert set(tables) == set(DATABASE_TABLES)
    src = fold_order_database(tables)
    assert [tuple(r) for r in src["sales_customer"].select(
        "customer_id", "last_name", "email_promotion", "modified_date").orderBy("customer_id").collect()] == [
        (1, "Made-up", 1, dt.datetime(2022, 1, 2)), (2, None, 0, dt.datetime(2022, 1, 1))]
    assert [r.business_entity_id for r in src["address"].where("city = 'Town'").orderBy(
        "business_entity_id").collect()] == [7, 8]
    sub = src["product_subcategory"].first()
    assert (sub.name, sub.category_name, sub.modified_date) == ("sub", "cat", dt.datetime(2022, 1, 3))
