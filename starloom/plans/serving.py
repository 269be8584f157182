"""Serving the warehouse: typed catalog tables, set-based loads, ad-hoc SQL and exports."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans.fact import build_fact_online_sales
from starloom.plans.sql_guard import ensure_read_only
from starloom.plans.warehouse import FACT, build_dimension
from starloom.schemas import WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES, required_columns
from starloom.sources.csv_export import export_csv, read_csv_export
from starloom.sources.tables import SourceTables


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


#: What a column of a warehouse table holds where an insert leaves it out.
COLUMN_DEFAULTS = {"fact_online_sales": {"channel_key": 1, "discount_amount": 0, "discount_pctg": 0}}
REQUIRED = "required"  #: comment of the columns that a load refuses to fill with NULL


def create_tables(spark: SparkSession, location: str, prefix: str = "") -> list[str]:
    """Create the nine typed warehouse tables if absent, as Parquet tables at ``location``.

    Returns the catalog names. Strings are declared as STRING; declared
    lengths are checked by the domain checks rather than by the catalog.
    Spark doesn't keep NOT NULL for Parquet tables, so required columns are
    marked by a comment, and ``load_table`` refuses NULL in them.
    """
    names = []
    for table in WAREHOUSE_TABLES:
        name = f"{prefix}{table}"
        defaults, required = COLUMN_DEFAULTS.get(table, {}), required_columns(table)
        cols = ", ".join(
            f"{f.name} {f.dataType.simpleString()}"
            + (f" DEFAULT {defaults[f.name]}" if f.name in defaults else "")
            + (f" COMMENT '{REQUIRED}'" if f.name in required else "")
            for f in WAREHOUSE_SCHEMAS[table].fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                  f"LOCATION '{location.rstrip('/')}/{table}'")
        names.append(name)
    return names


def _is_required(field: T.StructField) -> bool:
    return field.metadata.get("comment") == REQUIRED


def load_table(rows: DataFrame, target: str) -> None:
    """Replace the rows of a table made by ``create_tables``.

    Columns that ``rows`` lacks get their default. A NULL in a required column,
    or a required column that is missing without a default, stops the load, and
    the table keeps its rows.
    """
    spark = rows.sparkSession
    fields = {f.name: f for f in spark.table(target).schema}
    for f in fields.values():
        if _is_required(f) and f.name not in rows.columns and "CURRENT_DEFAULT" not in f.metadata:
            raise ValueError(f"{target}.{f.name} is required")
    checked = rows.select(*[
        F.coalesce(c, F.raise_error(F.lit(f"{target}.{c} is required"))).alias(c)
        if _is_required(fields[c]) else F.col(c) for c in rows.columns])
    checked = checked.checkpoint()  # an overwrite deletes the old rows before it computes new ones
    spark.sql(f"INSERT OVERWRITE TABLE {target} ({', '.join(rows.columns)}) SELECT * FROM {{rows}}",
              rows=checked)


def fill_tables(src: SourceTables, prefix: str = "") -> None:
    """Replace the rows of all nine tables from the source.

    Later tables look up the members just loaded. The fact's channel is the
    default of its column. Tables are replaced one after the other, so a load
    that fails leaves the later ones as they were; run it again, or publish
    through the store where all must change together.
    """
    spark, dims = src.spark, {}
    for name in WAREHOUSE_TABLES[:-1]:
        load_table(build_dimension(name, src, dims), f"{prefix}{name}")
        dims[name] = spark.table(f"{prefix}{name}")
    load_table(build_fact_online_sales(src, dims).fact.drop("channel_key"), f"{prefix}{FACT}")


def describe_tables(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Each column of the nine tables as the catalog has it, with the table's rows and its NULLs."""
    out = None
    for table in WAREHOUSE_TABLES:
        df = spark.table(f"{prefix}{table}")
        counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        columns = F.array(*[F.struct(
            F.lit(f.name).alias("column_name"), F.lit(position).alias("column_position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(_is_required(f)).alias("is_required"),
            F.lit(f.metadata.get("CURRENT_DEFAULT")).cast("string").alias("column_default"),
            F.col("row_count"), F.col(f.name).alias("null_count"),
        ) for position, f in enumerate(df.schema, 1)])
        rows = counts.select(F.lit(table).alias("table_name"), F.inline(columns))
        out = rows if out is None else out.unionByName(rows)
    return out


# One statement that empties and refills the product dimension. SQL TRIM
# removes spaces (U+0020) only; NULL stays NULL.
INSERT_SELECT_PRODUCT = """
INSERT OVERWRITE TABLE {target}
SELECT CAST(p.product_id AS INT) AS product_key,
       TRIM(p.product_number) AS product_code,
       TRIM(p.name) AS product_name,
       CAST(s.product_subcategory_id AS SMALLINT) AS subcategory_key,
       s.name AS subcategory_name,
       CAST(s.product_category_id AS SMALLINT) AS category_key,
       s.category_name AS category_name
FROM product p
LEFT JOIN product_subcategory s ON p.product_subcategory_id = s.product_subcategory_id
"""


def insert_select_product(spark: SparkSession, target: str) -> DataFrame:
    """Refill the existing typed product table with one insert-from-select.

    Expects views ``product`` and ``product_subcategory``.
    """
    spark.sql(INSERT_SELECT_PRODUCT.format(target=target))
    return spark.table(target)


def sql_to_json(spark: SparkSession, sql: str) -> DataFrame:
    """Run a read-only query over registered views; one JSON object per result row.

    Keys follow the result's column order, NULL fields are kept as null,
    timestamps are ISO text and decimals keep their scale. The rows keep
    the query's order. Failures raise; nothing runs for a refused statement.
    """
    ensure_read_only(spark, sql)
    result = spark.sql(sql)
    options = {"ignoreNullFields": "false",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    places = [f"_{i}" for i in range(len(result.columns))]  # two columns may share a name
    named = [F.col(p).alias(c) for p, c in zip(places, result.columns)]
    return result.toDF(*places).select(F.to_json(F.struct(*named), options).alias("json"))


#: Dimensions whose members the business bounds; each is exported as one file.
SMALL_TABLES = ("dim_date", "dim_order_channel", "dim_sales_territory", "dim_delivery_method",
                "dim_payment_method", "dim_geography")


def export_tables_csv(
    tables: Mapping[str, DataFrame], folder: str, only: str | None = None,
    single_files: Collection[str] = SMALL_TABLES,
) -> DataFrame:
    """Export each warehouse table (or the named one) to ``<folder>/<table>.csv``.

    The tables in ``single_files`` become one file each. The others are written by many tasks
    as key-ordered part files under that path; in name order they concatenate to
    the table's CSV file, header first.

    Returns one row per table with the number of data lines read back from
    the export in the same dialect, and the name under ``folder``.
    """
    spark = next(iter(tables.values())).sparkSession
    names = [only] if only else list(WAREHOUSE_TABLES)
    for name in names:
        if name not in WAREHOUSE_TABLES:
            raise ValueError(f"unknown warehouse table: {name!r}")
    rows = []
    for name in names:
        path = f"{folder.rstrip('/')}/{name}.csv"
        export_csv(tables[name], path, list(WAREHOUSE_KEYS[name]), name in single_files)
        count = read_csv_export(spark, path, WAREHOUSE_SCHEMAS[name]).count()
        rows.append((name, count, f"{name}.csv"))
    return spark.createDataFrame(rows, "table_name string, row_count long, file_name string")
