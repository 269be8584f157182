"""Orders and the fact kept up to date from a feed of changes, without a new extract.

A change carries the whole row of an order or an order line. Of the changes of one row
only that with the highest change id counts, so batches can come in any order, overlap or
be repeated. The store keeps the changed tables with the change that each row comes from;
a deleted row stays as a marker, so that an older change that comes late doesn't bring it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans.fact import build_fact_online_sales, split_rows
from starloom.plans.warehouse import (
    FACT, QUARANTINE, WarehouseCheckError, build_dimensions, stage_fact, warehouse_gate_for)
from starloom.schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from starloom.sources.store import WarehouseStore, new_run_id
from starloom.sources.tables import SourceTables

#: Tables that changes come for, with the key by which their rows match.
CHANGED_TABLES = {"order_header": "sales_order_id", "order_detail": "sales_order_detail_id"}
OPERATIONS = ("insert", "update", "delete")
#: What the store keeps of a row besides its columns: the change it comes from (NULL for the
#: extract), and whether that change deleted it.
STATE = [T.StructField("change_id", T.LongType()), T.StructField("deleted", T.BooleanType())]


def state_schema(table: str) -> T.StructType:
    return T.StructType([*SOURCE_SCHEMAS[table], *STATE])


def last_changes(changes: DataFrame, table: str) -> DataFrame:
    """The change that counts for each row, in the form that the store keeps."""
    row = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[table]],
                   "change_id", (F.col("operation") == "delete").alias("deleted"))
    known = changes.where(F.col("operation").isin(*OPERATIONS))
    return known.groupBy(CHANGED_TABLES[table]).agg(
        F.max_by(row, "change_id").alias("row")).select("row.*")


def merge_changes(state: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """``state`` with the changes that are newer than what it holds.

    A change replaces all copies of its row. The batch is the small side of both joins, so
    Spark can send it to the rows; the table itself is shuffled only for large batches.
    """
    key = CHANGED_TABLES[table]
    last = last_changes(changes, table)
    held = (state.where(F.col("change_id").isNotNull())
            .select(F.col(key).alias("_key"), F.col("change_id").alias("_held")).distinct())
    newer = last.join(held, (last[key] == held["_key"]) & (last["change_id"] <= held["_held"]), "left_anti")
    return state.join(newer.select(key), key, "left_anti").select(*state.columns).unionByName(newer)


def with_changes(src: SourceTables, changes: dict[str, DataFrame]) -> SourceTables:
    """``src`` with a batch of changes applied to its orders, without a store."""
    live = {}
    for table, batch in changes.items():
        state = src[table].withColumns({f.name: F.lit(None).cast(f.dataType) for f in STATE})
        live[table] = _live(merge_changes(state, batch, table))
    return src.replace(**live)


def _live(state: DataFrame) -> DataFrame:
    return state.where("deleted is null or not deleted").drop("change_id", "deleted")


def apply_order_changes(
    src: SourceTables,
    changes: dict[str, DataFrame],
    store: WarehouseStore,
    run_id: str | None = None,
) -> DataFrame:
    """Apply a batch of changes and return the fact as a full build would give it afterwards.

    ``changes`` maps ``order_header`` and ``order_detail`` to their changes: ``change_id``,
    ``operation`` and the table's columns. Orders come from the store, and at its first batch from
    ``src``; all other tables always from ``src``. Rows with another operation than insert, update or
    delete are ignored. The changed tables, the fact and the lines set aside are published
    together once the checks pass; after a failure, apply the same batch again.
    """
    run_id = run_id or new_run_id()
    live = {}
    for table in CHANGED_TABLES:
        state = store.read(f"current_{table}", state_schema(table))
        if state is None:
            state = src[table].withColumns({f.name: F.lit(None).cast(f.dataType) for f in STATE})
        if table in changes:
            state = merge_changes(state, changes[table], table)
        store.stage(run_id, f"current_{table}", state)
        live[table] = _live(store.read_staged(run_id, f"current_{table}", state_schema(table)))
    changed = src.replace(**live)
    dims = {name: df.checkpoint() for name, df in build_dimensions(changed).items()}
    stage_fact(store, run_id, split_rows(build_fact_online_sales(changed, dims)))
    fact = store.read_staged(run_id, FACT, WAREHOUSE_SCHEMAS[FACT])
    problems = warehouse_gate_for({**dims, FACT: fact}, [FACT]).collect()
    if problems:
        raise WarehouseCheckError(problems)
    store.publish(run_id, [*(f"current_{table}" for table in CHANGED_TABLES), FACT, QUARANTINE])
    return fact
