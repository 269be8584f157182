"""Join operators: decode maps, top-1 and effective-dated lookups, key lookups.

All of them keep the left side's row count: each builds a right side that
is unique on the join key before a left join, so no left row is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import normalize_key


def decode_map(
    df: DataFrame,
    code_col: str,
    mapping: Sequence[tuple],
    code_type: str,
    key_col: str,
    label_col: str,
) -> DataFrame:
    """Map a code to a (key, label) pair; rows with unmapped codes are dropped.

    The map is a literal of fixed size, so broadcasting it is always safe.
    """
    spark = df.sparkSession
    lookup = spark.createDataFrame(
        list(mapping), f"_code {code_type}, {key_col} long, {label_col} string"
    )
    return df.join(F.broadcast(lookup), df[code_col] == lookup["_code"], "inner").drop("_code")


def top1_per_key(
    df: DataFrame, key_col: str, order_cols: Sequence[str], payload_cols: Sequence[str]
) -> DataFrame:
    """For each key, the row with the smallest ``order_cols`` (NULLs first).

    Written as ``min(struct(order..., payload...))`` per key instead of a
    ``row_number`` window: the aggregate combines map-side, so a key that
    holds a large share of all rows never lands whole in one task.
    """
    fields = list(dict.fromkeys([*order_cols, *payload_cols]))
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(key_col).agg(best).select(
        key_col, *[F.col(f"_best.{c}").alias(c) for c in fields]
    )


def top1_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    order_cols: Sequence[str],
    payload_cols: Sequence[str],
) -> DataFrame:
    """``OUTER APPLY (SELECT TOP 1 ... ORDER BY order_cols)``: the best right row or NULLs."""
    best = top1_per_key(right, right_key, order_cols, payload_cols)
    if right_key == left_key:
        return left.join(best, left_key, "left")
    return left.join(best, left[left_key] == best[right_key], "left").drop(best[right_key])


def effective_intervals(
    history: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    value_col: str,
) -> DataFrame:
    """The value in effect per key as disjoint intervals ``[_iv_from, _iv_until)``.

    A history row is valid when the instant lies in [start, end], both ends
    inclusive, a NULL end being open; among valid rows the latest start wins,
    then the higher value. Times that no row covers are left out;
    ``_iv_until`` is NULL for an open interval.

    The periods of a key are swept once in the order of their starts. Only those that can still
    win are remembered, so the work grows with the history and not with its square.
    """
    periods = history.select(
        F.col(key_col).alias("_iv_key"), F.col(start_col).alias("_iv_from"),
        (F.col(end_col) + F.expr("INTERVAL 1 MICROSECOND")).alias("_iv_until"),
        F.col(value_col).alias("_iv_value"),
    ).where(F.col("_iv_key").isNotNull() & F.col("_iv_from").isNotNull()
            & (F.col("_iv_until").isNull() | (F.col("_iv_until") > F.col("_iv_from"))))
    ordered = periods.repartition("_iv_key").sortWithinPartitions(
        "_iv_key", "_iv_from", F.col("_iv_value").asc_nulls_first())
    return ordered.mapInArrow(_sweep, periods.schema)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Disjoint intervals from periods sorted by key, start and value, in batches of like size."""
    key, at = None, 0
    open_periods: list[tuple[float, object]] = []  # (until, value); the last one wins, earlier ones last longer

    def pass_to(time: float) -> Iterator[tuple]:
        """The intervals between the last event and ``time``."""
        nonlocal at
        while open_periods and at < time:
            until, value = open_periods[-1]
            end = min(until, time)
            yield key, at, None if end == inf else end, value
            at = end
            if until <= time:
                open_periods.pop()
        at = time

    def batch_of(rows: list[tuple], like: pa.Schema) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(like)
        times = {"_iv_from", "_iv_until"}
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()).cast(f.type) if f.name in times else pa.array(c, f.type)
             for c, f in zip(columns, like)], schema=like)

    schema = None
    for batch in batches:
        schema, found = batch.schema, []
        starts, ends = (batch.column(i).cast(pa.int64()).to_pylist() for i in (1, 2))
        for new_key, start, until, value in zip(
                batch.column(0).to_pylist(), starts, ends, batch.column(3).to_pylist()):
            if new_key != key:
                found.extend(pass_to(inf))
                open_periods.clear()
                key, at = new_key, start
            found.extend(pass_to(start))
            until = inf if until is None else until
            while open_periods and open_periods[-1][0] <= until:
                open_periods.pop()  # ends first and started earlier, so it can't win again
            open_periods.append((until, value))
        yield batch_of(found, schema)
    if schema is not None:
        yield batch_of(list(pass_to(inf)), schema)


def _in_interval(instant: Column, intervals: DataFrame) -> Column:
    return (instant >= intervals["_iv_from"]) & (
        intervals["_iv_until"].isNull() | (instant < intervals["_iv_until"]))


def effective_value(
    probes: DataFrame,
    history: DataFrame,
    key_col: str,
    instant_col: str,
    start_col: str,
    end_col: str,
    value_col: str,
    out_col: str,
) -> DataFrame:
    """The history value valid at each distinct (key, instant) probe, or NULL.

    The rule is that of :func:`effective_intervals`. Each probe meets at most
    one interval of its key, so the join neither repeats nor drops probes.
    The join keeps key equality, so it plans as a hash or sort-merge join on
    the key with the range as a filter, never a nested loop.
    """
    pairs = probes.select(key_col, instant_col).distinct()
    iv = effective_intervals(history, key_col, start_col, end_col, value_col)
    cond = (pairs[key_col] == iv["_iv_key"]) & _in_interval(pairs[instant_col], iv)
    return pairs.join(iv, cond, "left").select(
        key_col, instant_col, F.col("_iv_value").alias(out_col))


SPREAD = 16  #: parts into which the rows of one lookup key are dealt


def spread_lookup(rows: DataFrame, lookup: DataFrame, key_col: str, lookup_key: str, by: str) -> DataFrame:
    """Left-join a small table on a key that a few values may dominate.

    Rows of one key are dealt into ``SPREAD`` parts by a hash of ``by``, and the lookup
    has each of its rows once per part. So where the join shuffles, the rows of a
    very common key go to many tasks; whether it shuffles is up to Spark's own
    size estimate. The copies take memory wherever the lookup is sent, so use this for
    lookups of few keys, not for those that grow with the data.
    """
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    # As an int, the part and a short or int key fit into one long, which makes for a much smaller hash table.
    cond = (rows[key_col] == copies[lookup_key]) & (
        F.pmod(F.xxhash64(rows[by]), F.lit(SPREAD)).cast("int") == copies["_part"])
    return rows.join(copies, cond, "left").drop("_part")


def effective_dated_join(
    rows: DataFrame,
    history: DataFrame,
    key_col: str,
    instant_col: str,
    start_col: str,
    end_col: str,
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Attach to each row the history value valid at its instant, or NULL.

    Same rule as :func:`effective_value`. A row meets at most one interval,
    so rows are neither repeated nor dropped and no window is needed to pick
    a winner. Each interval is held once: the history grows with its keys. Where the join
    shuffles, adaptive execution splits the rows of a very common key.
    """
    iv = effective_intervals(history, key_col, start_col, end_col, value_col)
    within = (rows[instant_col] >= F.col("_iv_from")) & (
        F.col("_iv_until").isNull() | (rows[instant_col] < F.col("_iv_until")))
    return (rows.join(iv, (rows[key_col] == iv["_iv_key"]) & within, "left")
            .withColumnRenamed("_iv_value", out_col)
            .drop("_iv_key", "_iv_from", "_iv_until"))


def normalized_lookup(
    rows: DataFrame,
    dim: DataFrame,
    probe_cols: Sequence[str],
    dim_cols: Sequence[str],
    dim_key: str,
    out_col: str,
) -> DataFrame:
    """Find a dimension key by names compared stripped and lower-cased.

    A probe with a blank or NULL part finds nothing. Where several dimension
    rows share the normalized names, the largest key wins. The lookup holds
    one row per distinct name combination, so the left join keeps row counts.
    """
    names = [f"_lk{i}" for i in range(len(dim_cols))]
    lookup = dim.groupBy(
        *[normalize_key(c).alias(n) for c, n in zip(dim_cols, names)]
    ).agg(F.max(dim_key).alias(out_col))
    probes = [normalize_key(c) for c in probe_cols]
    usable = None
    for c, p in zip(probe_cols, probes):
        ok = F.col(c).isNotNull() & (p != F.lit(""))
        usable = ok if usable is None else usable & ok
    keyed = rows.select(
        "*", *[F.when(usable, p).alias(f"_pk{i}") for i, p in enumerate(probes)]
    )
    cond = [keyed[f"_pk{i}"] == lookup[n] for i, n in enumerate(names)]
    return keyed.join(lookup, cond, "left").drop(*names, *[f"_pk{i}" for i in range(len(names))])


def default_member_lookup(
    rows: DataFrame,
    dim: DataFrame,
    probe_col: str,
    dim_name_col: str,
    dim_key_col: str,
    out_col: str,
    default_name: str = "None",
    spread_by: str | None = None,
) -> DataFrame:
    """Find a key by exact name; a NULL or empty probe uses the default member.

    An unknown name gives NULL. Where names repeat, the highest key wins. Where names are
    few and each has many rows, ``spread_by`` deals those of one name to several tasks
    (see :func:`spread_lookup`).
    """
    lookup = dim.groupBy(F.col(dim_name_col).alias("_lk_name")).agg(
        F.max(dim_key_col).alias(out_col)
    )
    probe = F.coalesce(F.nullif(F.col(probe_col), F.lit("")), F.lit(default_name))
    keyed = rows.withColumn("_probe", probe)
    if spread_by:
        joined = spread_lookup(keyed, lookup, "_probe", "_lk_name", spread_by)
    else:
        joined = keyed.join(lookup, keyed["_probe"] == lookup["_lk_name"], "left")
    return joined.drop("_probe", "_lk_name")
