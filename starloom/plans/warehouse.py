"""The warehouse as a whole: building, checking and publishing the nine tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans import dimensions as D
from starloom.plans.checks import warehouse_gate
from starloom.plans.fact import LOADS, build_fact_online_sales, split_rows
from starloom.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from starloom.sources.store import WarehouseStore, new_run_id
from starloom.sources.tables import SourceTables

DIMENSION_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    "dim_date": D.build_dim_date,
    "dim_order_channel": D.build_dim_order_channel,
    "dim_sales_territory": D.build_dim_sales_territory,
    "dim_delivery_method": D.build_dim_delivery_method,
    "dim_payment_method": D.build_dim_payment_method,
    "dim_geography": D.build_dim_geography,
    "dim_product": D.build_dim_product,
}


def build_dimensions(
    src: SourceTables, dims: dict[str, DataFrame] | None = None, wide: bool = False
) -> dict[str, DataFrame]:
    """All eight dimensions from one snapshot; given ones are kept as they are.

    Customer is built after geography and looks up the geography of this run.
    """
    out = dict(dims or {})
    for name, builder in DIMENSION_BUILDERS.items():
        if name not in out:
            out[name] = builder(src, wide=wide)
    if "dim_customer" not in out:
        out["dim_customer"] = D.build_dim_customer(src, out["dim_geography"], wide=wide)
    return out


def build_warehouse(src: SourceTables) -> dict[str, DataFrame]:
    """The nine warehouse tables as lazy DataFrames, plus ``fact_quarantine``."""
    dims = build_dimensions(src)
    fact = build_fact_online_sales(src, dims)
    return {**dims, "fact_online_sales": fact.fact, "fact_quarantine": fact.quarantine}


# ---------------------------------------------------------------------------------------
# Publication jobs
# ---------------------------------------------------------------------------------------

DIMENSIONS = WAREHOUSE_TABLES[:-1]
FACT = "fact_online_sales"
QUARANTINE = "fact_quarantine"

# Dimensions the fact refers to (all but geography, which only customer uses).
FACT_DIMENSIONS = ("dim_date", "dim_order_channel", "dim_sales_territory",
                   "dim_delivery_method", "dim_payment_method", "dim_product",
                   "dim_customer")


class WarehouseCheckError(RuntimeError):
    """Raised when staged tables fail the publication checks; nothing is published."""

    def __init__(self, problems: list):
        self.problems = problems
        super().__init__("warehouse checks failed: " + "; ".join(
            f"{p.table_name}: {p.problem} ({p.violations})" for p in problems))


def dependants(table: str) -> list[str]:
    """The table and every table rebuilt because of it, in build order."""
    if table not in WAREHOUSE_TABLES:
        raise ValueError(f"unknown warehouse table: {table!r}")
    chosen = {table}
    if "dim_geography" in chosen:
        chosen.add("dim_customer")
    if chosen & set(FACT_DIMENSIONS):
        chosen.add(FACT)
    return [t for t in WAREHOUSE_TABLES if t in chosen]


def build_dimension(name: str, src: SourceTables, dims: dict[str, DataFrame]) -> DataFrame:
    """One dimension; customer looks up the geography in ``dims``."""
    if name == "dim_customer":
        return D.build_dim_customer(src, dims["dim_geography"])
    return DIMENSION_BUILDERS[name](src)


def stage_fact(store: WarehouseStore, run_id: str, rows: DataFrame) -> None:
    """Stage the fact and the lines set aside (see :func:`split_rows`), computed and written once."""
    # Sorting files by the order date lets Parquet min/max statistics skip files.
    store.stage_split(run_id, rows, LOADS, {FACT: True, QUARANTINE: False},
                      sort_within=("order_date_key",))


def rebuild_tables(
    src: SourceTables,
    store: WarehouseStore,
    tables: list[str],
    run_id: str | None = None,
) -> DataFrame:
    """Build, stage, check and publish ``tables`` together; return their row counts.

    Tables not rebuilt are looked up in their published version, or built
    from ``src`` in memory when never published. Each staged table is read
    back from its files before later tables use it, so every lookup sees the
    exact rows that are published and the lineage stays short. A run
    restarted with the same ``run_id`` skips tables it already staged.
    """
    spark = src.spark
    run_id = run_id or new_run_id()
    published = store.current()
    dims: dict[str, DataFrame] = {}
    for name in DIMENSIONS:
        if name in tables:
            store.stage(run_id, name, build_dimension(name, src, dims))
            dims[name] = store.read_staged(run_id, name, WAREHOUSE_SCHEMAS[name])
        elif name in published:
            dims[name] = store.read(name, WAREHOUSE_SCHEMAS[name])
        else:
            dims[name] = build_dimension(name, src, dims)
    written = [t for t in tables if t != FACT]
    if FACT in tables:
        stage_fact(store, run_id, split_rows(build_fact_online_sales(src, dims)))
        written += [FACT, QUARANTINE]

    staged = {t: store.read_staged(run_id, t, WAREHOUSE_SCHEMAS[t]) for t in tables}
    problems = warehouse_gate_for({**dims, **staged}, tables).collect()
    if problems:
        raise WarehouseCheckError(problems)
    store.publish(run_id, written)
    counts = store.staged(run_id)
    return spark.createDataFrame(
        [(t, counts[t][1]) for t in tables], "table_name string, row_count long")


def warehouse_gate_for(tables: dict[str, DataFrame], rebuilt: list[str]) -> DataFrame:
    """The publication checks restricted to the rebuilt tables."""
    problems = warehouse_gate(tables)
    return problems.where(F.col("table_name").isin(list(rebuilt)))


def warehouse_refresh(
    src: SourceTables,
    store: WarehouseStore,
    run_id: str | None = None,
) -> DataFrame:
    """Full reload of all nine tables from one snapshot, published together or not at all."""
    return rebuild_tables(src, store, list(WAREHOUSE_TABLES), run_id)


def refresh_single_table(
    src: SourceTables, store: WarehouseStore, table: str, run_id: str | None = None
) -> DataFrame:
    """Rebuild one named table and the tables that depend on it.

    The name must match a warehouse table exactly; otherwise ``ValueError``
    is raised before anything is written.
    """
    return rebuild_tables(src, store, dependants(table), run_id)


def cascade_reload(
    src: SourceTables, store: WarehouseStore, dimension: str, run_id: str | None = None
) -> DataFrame:
    """Replace one dimension and empty the fact if it references that dimension.

    Mirrors a truncate-cascade reload: the fact keeps its schema but loses
    its rows. Geography is referenced by no fact key, so it empties nothing.
    """
    if dimension not in DIMENSIONS:
        raise ValueError(f"unknown dimension: {dimension!r}")
    spark = src.spark
    run_id = run_id or new_run_id()
    dims = build_dimensions(src) if dimension == "dim_customer" else {}
    store.stage(run_id, dimension, build_dimension(dimension, src, dims))
    changed = [dimension]
    if dimension in FACT_DIMENSIONS:
        empty = spark.createDataFrame([], WAREHOUSE_SCHEMAS[FACT])
        store.stage(run_id, FACT, empty)
        changed.append(FACT)
    built = {dimension: store.read_staged(run_id, dimension, WAREHOUSE_SCHEMAS[dimension])}
    problems = warehouse_gate_for(built, [dimension]).collect()
    if problems:
        raise WarehouseCheckError(problems)
    store.publish(run_id, changed)
    counts = store.staged(run_id)
    return spark.createDataFrame(
        [(t, counts[t][1]) for t in changed], "table_name string, row_count long")


def warehouse_status_counts(store: WarehouseStore) -> DataFrame:
    """Row count of each of the nine tables as last published; 0 if never published."""
    current = store.current()
    rows = [(t, current[t][1] if t in current else 0) for t in WAREHOUSE_TABLES]
    return store.spark.createDataFrame(rows, "table_name string, row_count long")
