"""The order-entry database's fifteen tables, folded into the twelve source tables.

The database writes its column names as one word (``SalesOrderID``), the source tables
with underscores (``sales_order_id``). Names are compared without regard to case, so a
source column is found by leaving out its underscores; the exceptions are named here.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import SOURCE_SCHEMAS
from starloom.sources.jdbc import jdbc_table
from starloom.sources.tables import SourceTables

#: Source table -> the database table whose rows it has.
MAIN_TABLES = {
    "order_header": "Sales.SalesOrderHeader",
    "order_detail": "Sales.SalesOrderDetail",
    "product": "Production.Product",
    "product_cost_history": "Production.ProductCostHistory",
    "product_subcategory": "Production.ProductSubcategory",
    "credit_card": "Sales.CreditCard",
    "sales_customer": "Sales.Customer",
    "address": "Person.BusinessEntityAddress",
    "state_province": "Person.StateProvince",
    "country_region": "Person.CountryRegion",
    "sales_territory": "Sales.SalesTerritory",
    "ship_method": "Purchasing.ShipMethod",
}
CATEGORY, PERSON, ADDRESS = "Production.ProductCategory", "Person.Person", "Person.Address"
DATABASE_TABLES = (*MAIN_TABLES.values(), CATEGORY, PERSON, ADDRESS)

#: Key columns by which large tables are read in ranges.
RANGE_KEYS = {
    "Sales.SalesOrderHeader": "SalesOrderID", "Sales.SalesOrderDetail": "SalesOrderID",
    "Sales.CreditCard": "CreditCardID", "Sales.Customer": "CustomerID",
    "Person.Person": "BusinessEntityID", "Person.Address": "AddressID",
    "Person.BusinessEntityAddress": "BusinessEntityID",
}

#: Source columns that have another name in the database.
OTHER_NAMES = {("sales_territory", "group_name"): "Group"}


def _source_columns(df: DataFrame, table: str) -> DataFrame:
    """The columns of a source table, in its order and types."""
    return df.select(*[
        F.col(f"`{OTHER_NAMES.get((table, f.name), f.name.replace('_', ''))}`")
        .cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[table]])


def _folded(main: DataFrame, other: DataFrame, key: str, other_key: str) -> DataFrame:
    """Rows of ``main`` with the other table's further columns, modified when the later one was."""
    own = {c.lower() for c in main.columns}
    more = [F.col(c) for c in other.columns if c.lower() not in own]
    details = other.select(F.col(other_key).alias("_key"), F.col("ModifiedDate").alias("_modified"), *more)
    return main.join(details, main[key] == details["_key"], "left").withColumn(
        "ModifiedDate", F.greatest("ModifiedDate", "_modified"))


def fold_order_database(tables: Mapping[str, DataFrame]) -> SourceTables:
    """The twelve source tables from the database's fifteen, given under their own names.

    Subcategories get the name of their category, customers the names of their person, and
    addresses one row for each person or company that uses them. Rows without a match stay,
    with NULL in the columns from the other table (no e-mail promotion: 0). Further columns are left out.
    """
    found = {name: tables[db_name] for name, db_name in MAIN_TABLES.items()}
    category = tables[CATEGORY].select(
        "ProductCategoryID", F.col("Name").alias("CategoryName"), "ModifiedDate")
    found["product_subcategory"] = _folded(
        found["product_subcategory"], category, "ProductCategoryID", "ProductCategoryID")
    found["sales_customer"] = _folded(
        found["sales_customer"], tables[PERSON], "PersonID", "BusinessEntityID"
    ).na.fill(0, ["EmailPromotion"])
    found["address"] = _folded(found["address"], tables[ADDRESS], "AddressID", "AddressID")
    return SourceTables({name: _source_columns(df, name) for name, df in found.items()})


def read_order_database(
    spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
) -> SourceTables:
    """The twelve source tables straight from the database over JDBC."""
    return fold_order_database({
        name: jdbc_table(spark, url, name, RANGE_KEYS.get(name), properties)
        for name in DATABASE_TABLES})
