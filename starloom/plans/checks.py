"""Data checks that stand in for database constraints and load guards.

Every check returns a DataFrame of violations or counts; the warehouse
refresh publishes only when the gating checks find nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.money import fits_decimal, fits_short
from starloom.functions.text import null_or_blank
from starloom.operators.partitions import deal_by_key
from starloom.schemas import (
    FACT_FOREIGN_KEYS, SOURCE_KEYS, STRING_LENGTHS, WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS,
    WAREHOUSE_TABLES, required_columns,
)
from starloom.plans.fact import MONEY_LIMITS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_text(df: DataFrame, cols) -> Column:
    """A key as text: integers in decimal, timestamps with microseconds, '|' between
    parts and NULL as ''."""
    parts = []
    types = dict(df.dtypes)
    for c in cols:
        if types[c].startswith("timestamp"):
            part = F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            part = F.col(c).cast("string")
        parts.append(F.coalesce(part, F.lit("")))
    return F.concat_ws("|", *parts)


def any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def primary_key_violations(df: DataFrame, table: str, key_cols) -> DataFrame:
    """Key values that are NULL in any part or held by more than one row."""
    counts = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where((F.col("row_count") > 1) | any_null(key_cols))
    return bad.select(
        F.lit(table).alias("table_name"), key_text(df, key_cols).alias("key_text"),
        "row_count")


def check_primary_key(tables: Mapping[str, DataFrame], keys=SOURCE_KEYS) -> DataFrame:
    """NULL or repeated key values of each table, per its declared key."""
    return _union([primary_key_violations(tables[t], t, k) for t, k in keys.items()])


def key_cardinality(tables: Mapping[str, DataFrame], keys=SOURCE_KEYS) -> DataFrame:
    """Per table: all rows, exact distinct non-NULL keys and rows with a NULL key part."""
    rows = []
    for table, cols in keys.items():
        rows.append(tables[table].agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(*[F.col(c) for c in cols]).alias("distinct_keys"),
            F.count_if(any_null(cols)).alias("null_keys"),
        ))
    return _union(rows)


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count and whether it may be published."""
    rows = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
            for name, df in tables.items()]
    return _union(rows).withColumn("passed", F.col("row_count") > 0)


def check_required_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of required columns, and blank product codes and names.

    One aggregate pass per table; zero counts are listed too.
    """
    frames = []
    for table in WAREHOUSE_TABLES:
        if table not in tables:
            continue
        df = tables[table]
        checks = [(c, "not_null", F.col(c).isNull()) for c in required_columns(table)]
        if table == "dim_product":
            checks += [(c, "not_blank", null_or_blank(c))
                       for c in ("product_code", "product_name")]
        agg = df.agg(*[F.count_if(cond).alias(f"_v{i}") for i, (_, _, cond) in enumerate(checks)])
        stack = ", ".join(
            f"'{c}', '{rule}', _v{i}" for i, (c, rule, _) in enumerate(checks))
        frames.append(agg.select(
            F.lit(table).alias("table_name"),
            F.expr(f"stack({len(checks)}, {stack}) AS (column_name, rule, violations)"),
        ))
    return _union(frames).select(
        "table_name", "column_name", "rule", F.col("violations").cast("long"))


def _domain_rules(table: str) -> list[tuple[str, Column]]:
    """(column, condition that is true for a non-fitting value) for a warehouse table."""
    rules = []
    for column, limit in STRING_LENGTHS.get(table, {}).items():
        rules.append((column, F.length(F.col(column)) > limit))
    for field in WAREHOUSE_SCHEMAS[table].fields:
        if isinstance(field.dataType, T.ShortType):
            rules.append((field.name, ~fits_short(field.name)))
    if table == "fact_online_sales":
        for column, (precision, scale) in MONEY_LIMITS.items():
            rules.append((column, ~fits_decimal(column, precision, scale)))
    return rules


def check_domains(wide_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Counts of values that don't fit declared lengths, short widths or decimals.

    Takes tables built with wide values (``wide=True``); NULL never violates.
    One row per table and column with at least one violation.
    """
    frames = []
    for table in WAREHOUSE_TABLES:
        if table not in wide_tables:
            continue
        rules = _domain_rules(table)
        agg = wide_tables[table].agg(
            *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_v{i}")
              for i, (_, cond) in enumerate(rules)])
        stack = ", ".join(f"'{c}', _v{i}" for i, (c, _) in enumerate(rules))
        frames.append(agg.select(
            F.lit(table).alias("table_name"),
            F.expr(f"stack({len(rules)}, {stack}) AS (column_name, violations)"),
        ))
    out = _union(frames).select("table_name", "column_name",
                                F.col("violations").cast("long"))
    return out.where(F.col("violations") > 0)


def foreign_key_orphans(
    fact: DataFrame, dims: Mapping[str, DataFrame], keys=FACT_FOREIGN_KEYS
) -> DataFrame:
    """Non-NULL fact key values with no row in their dimension, with the lines carrying them.

    One pass over the fact: each line yields one (column, value) pair per
    key, and a single map-side combined aggregate reduces them to distinct
    values with their line counts, so the anti join against the dimension
    keys sees one row per value and the fact is computed once, not per key.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(fk).alias("fk_column"), F.col(fk).cast("long").alias("key_value"))
        for fk in keys]))
    values = (fact.select(pairs.alias("_fk")).select("_fk.*")
              .where(F.col("key_value").isNotNull())
              .groupBy("fk_column", "key_value")
              .agg(F.count(F.lit(1)).alias("line_count")))
    known = _union([
        dims[dim].select(F.lit(fk).alias("fk_column"),
                         F.col(dim_key).cast("long").alias("key_value"))
        for fk, (dim, dim_key) in keys.items()])
    return values.join(known, ["fk_column", "key_value"], "left_anti").select(
        "fk_column", "key_value", "line_count")


#: The fact columns that use the keys of each dimension.
KEY_USES = {dim: [fk for fk, (used, _) in FACT_FOREIGN_KEYS.items() if used == dim]
            for dim, _ in FACT_FOREIGN_KEYS.values()}
FACT = "fact_online_sales"
GATE_TABLES = list(WAREHOUSE_KEYS)
#: The number under which the gate counts all fact rows that have a key of their own.
SOUND_FACT_ROWS = len(GATE_TABLES) + 1


def _place(table: str, gap: bool = False) -> int:
    """The number by which the gate groups entries of a table; negative for required columns left NULL."""
    place = GATE_TABLES.index(table) + 1
    return -place if gap else place


def _gate_entries(df: DataFrame, table: str) -> DataFrame:
    """What a table's rows say to the gate: the keys they have, the keys they use and the
    required columns they leave NULL.

    ``use`` is 0 for what a table says of itself, and otherwise tells which of the dimension's ``KEY_USES`` it is.
    The fact's rows are compared by key here, in partitions that don't grow with it, so that
    only repeated and NULL keys make groups of their own later.
    """
    key = WAREHOUSE_KEYS[table]
    used = FACT_FOREIGN_KEYS if table == FACT else {}

    def entry(place: int, use: int, number: Column | None = None, text: Column | None = None) -> Column:
        return F.struct(F.lit(place).alias("place"), F.lit(use).alias("use"),
                        (F.lit(None) if number is None else number).cast("long").alias("number"),
                        (F.lit(None) if text is None else text).cast("string").alias("text"))
    own = entry(_place(table), 0, F.col(key[-1]), F.col(key[0]) if len(key) > 1 else F.lit(""))
    if table == FACT:
        needed = dict.fromkeys([*key, *used, *required_columns(table)])
        df = deal_by_key(df.select(*needed), key).withColumn(
            "_holders", F.count(F.lit(1)).over(Window.partitionBy(*key)))
        own = F.when((F.col("_holders") > 1) | any_null(key), own).otherwise(
            entry(SOUND_FACT_ROWS, 0, F.lit(0), F.lit("")))
    entries = [F.when(F.col(fk).isNotNull(),
                      entry(_place(dim), KEY_USES[dim].index(fk) + 1, F.col(fk), F.lit("")))
               for fk, (dim, _) in used.items()]
    entries += [F.when(F.col(c).isNull(), entry(_place(table, gap=True), 0, text=F.lit(c)))
                for c in required_columns(table)]
    rows = df.select(F.explode(F.array(own, *entries)).alias("entry"))
    return rows.where(F.col("entry").isNotNull()).select("entry.*")


def warehouse_gate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All reasons not to publish a set of warehouse tables, one row each.

    Empty tables, NULL or repeated keys, NULL required columns and fact keys
    without a dimension row. An empty result means the tables may be published.

    Each table is read once. Its rows turn into small entries that are counted by table
    and value; a dimension's keys and the fact's uses of them meet in the same group, so no join
    is needed, and counting starts before the shuffle. Groups are as many as the dimensions' keys; each
    holds numbers in place of names and no more counts than a dimension has uses.
    """
    spark = next(iter(tables.values())).sparkSession
    entries = _union([_gate_entries(df, t) for t, df in tables.items()])
    uses = range(1, max(map(len, KEY_USES.values())) + 1)
    values = entries.groupBy("place", "number", "text").agg(
        F.count_if(F.col("use") == 0).alias("held"),
        *[F.count_if(F.col("use") == n).alias(f"used_{n}") for n in uses])

    def problem(applies: Column, table: Column, name: Column | str, violations: Column) -> Column:
        return F.when(applies, F.struct(
            table.alias("table_name"), (F.lit(name) if isinstance(name, str) else name).alias("problem"),
            violations.cast("long").alias("violations")))
    own = F.element_at(F.array(*map(F.lit, [*GATE_TABLES, FACT])), F.abs("place"))
    fact, one, gap = F.lit(FACT), F.lit(1), F.col("place") < 0
    has_key = ~gap & (F.col("held") > 0)
    bad_key = (F.col("place") != SOUND_FACT_ROWS) & ((F.col("held") > 1) | any_null(("number", "text")))
    found = values.select(F.explode(F.array(
        problem(gap, own, F.concat(F.lit("required "), "text"), F.col("held")),
        problem(has_key, own, "rows", F.col("held")),
        problem(has_key & bad_key, own, "null or repeated key", one),
        *[problem((F.col("place") == _place(dim)) & (F.col("held") == 0) & (F.col(f"used_{n}") > 0),
                  fact, f"orphan {fk}", F.col(f"used_{n}"))
          for dim, fks in KEY_USES.items() for n, fk in enumerate(fks, 1)],
    )).alias("found")).where(F.col("found").isNotNull()).select("found.*")
    expected = spark.createDataFrame([(t, "rows", 0) for t in tables], found.schema)
    empty = F.col("problem") == "rows"
    return found.unionByName(expected).groupBy("table_name", "problem").agg(
        F.sum("violations").alias("violations")).where(
        F.when(empty, F.col("violations") == 0).otherwise(True)).select(
        "table_name", F.when(empty, "empty table").otherwise(F.col("problem")).alias("problem"),
        F.when(empty, 1).otherwise(F.col("violations")).cast("long").alias("violations"))


def _counts_side_by_side(label_col: str, label: str, counts: dict[str, DataFrame]) -> DataFrame:
    """One row holding the row count of each DataFrame in ``counts`` as its own column.

    Each count is a one-row aggregate; they are combined by a union and a
    group on the label, never by a join.
    """
    names = list(counts)
    parts = []
    for name, df in counts.items():
        parts.append(df.agg(
            F.lit(label).alias(label_col),
            *[(F.count(F.lit(1)) if n == name else F.lit(0).cast("long")).alias(n)
              for n in names]))
    return _union(parts).groupBy(label_col).agg(
        *[F.sum(n).cast("long").alias(n) for n in names])


def reconcile_counts(
    source_counts: Mapping[str, DataFrame], target_counts: Mapping[str, DataFrame]
) -> DataFrame:
    """Source against target row counts per named check; difference = target - source."""
    rows = []
    for name in source_counts:
        both = _counts_side_by_side("check_name", name, {
            "source_count": source_counts[name], "target_count": target_counts[name]})
        rows.append(both.withColumn(
            "difference", F.col("target_count") - F.col("source_count")))
    return _union(rows)


def schema_problems(
    spark: SparkSession,
    objects: Mapping[str, DataFrame | None],
    expected: Mapping[str, T.StructType],
    exact: set[str] = frozenset(),
) -> DataFrame:
    """Missing tables, missing columns, wrongly typed columns and (for ``exact``
    objects) unexpected columns, comparing names exactly.

    Only schemas are compared, so no data is read.
    """
    rows = []
    for name, schema in expected.items():
        df = objects.get(name)
        if df is None:
            rows.append((name, "", "missing table"))
            continue
        actual = {f.name: f.dataType for f in df.schema.fields}
        for f in schema.fields:
            if f.name not in actual:
                rows.append((name, f.name, "missing column"))
            elif actual[f.name] != f.dataType:
                rows.append((name, f.name, "wrong type"))
        if name in exact:
            declared = {f.name for f in schema.fields}
            rows.extend((name, c, "unexpected column") for c in actual if c not in declared)
    return spark.createDataFrame(rows, "object_name string, column_name string, problem string")


def check_schema(
    spark: SparkSession,
    sources: Mapping[str, DataFrame | None],
    warehouse: Mapping[str, DataFrame | None],
    extracts: Mapping[str, DataFrame | None],
) -> DataFrame:
    """Schema problems of the source tables, warehouse tables and the product extract.

    Sources and warehouse tables may carry extra columns; the product extract
    must have exactly its seven columns.
    """
    from starloom.plans.extracts import PRODUCT_EXTRACT_SCHEMA
    from starloom.schemas import SOURCE_SCHEMAS

    # Tables that were not built, because a source is missing, are no problem of their own.
    expected = {**SOURCE_SCHEMAS, **(WAREHOUSE_SCHEMAS if warehouse else {}),
                **({"extract_product_rows": PRODUCT_EXTRACT_SCHEMA} if extracts else {})}
    objects = {**sources, **warehouse, **extracts}
    return schema_problems(spark, objects, expected, exact={"extract_product_rows"})


def new_row_sync(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the rebuilt table missing from the previous build (multiset difference)."""
    return after.exceptAll(before)
