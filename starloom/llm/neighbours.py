"""Nearest vectors by inner product, found with cross-polytope hashing.

A pseudo-random rotation (three rounds of sign flips and a Hadamard transform) turns each
unit vector, and the signed axis nearest to it is its bucket. Each of several tables has
a rotation of its own. A query looks into the buckets of its nearest axes in every table,
and what it meets there is ranked by the exact inner product of the original vectors.
Where lengths differ, vectors are split into bands of similar length, each with buckets of
its own. A longer vector has a large inner product even at a wider angle, so a query looks
into more buckets of the longer bands and fewer of the shorter ones.

Equal vectors are one row with their smallest ids, as many as an answer can use. Buckets
are cut into blocks of bounded size, so neither a common vector nor a full bucket lands in
one task. A query that finds too few candidates is compared with all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import run_folder, settle

TABLES = 4         #: independent rotations
PROBED = 0.25      #: share of a table's buckets that a query looks into, by the vectors in their bands
BANDS = 12         #: bands of length at most; the last one has all shorter vectors
BAND = 1.5         #: longest to shortest length in a band
REACH = 2.4        #: how far vectors lie from their bucket's axis, in typical coordinates of a unit vector
BLOCK = 20_000     #: vectors of a bucket compared in one task
SEED = 7

FOUND = "query long, score double, ids array<long>"


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; its length is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        rows = rows.reshape(n, width)
        step *= 2
    return rows / np.sqrt(width)


def axis_scores(rows: np.ndarray, table: int) -> np.ndarray:
    """Nearness of each row to every signed axis after the table's rotation."""
    random = np.random.default_rng([SEED, table])
    for _ in range(3):
        rows = hadamard(rows * random.choice([-1.0, 1.0], rows.shape[1]))
    return np.concatenate([rows, -rows], axis=1)


def matrix(column: pa.ListArray) -> np.ndarray:
    """Equally long lists as the rows of a float64 matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1, filled up with zeros to a width that is a power of two."""
    padded = np.zeros((len(rows), 1 << int(np.ceil(np.log2(rows.shape[1])))))
    padded[:, :rows.shape[1]] = rows / np.linalg.norm(rows, axis=1)[:, None]
    return padded


def own_buckets(rows: np.ndarray, bands: np.ndarray, tables: int) -> list[np.ndarray]:
    """The bucket of each vector in every table."""
    unit = _unit(rows)
    axes = 2 * unit.shape[1]
    nearest = [axis_scores(unit, table).argmax(axis=1) for table in range(tables)]
    return list(np.stack([(table * BANDS + bands) * axes + axis for table, axis in enumerate(nearest)], axis=1))


def probed_buckets(rows: np.ndarray, shares: dict[int, float], tables: int, probed: float) -> list[np.ndarray]:
    """The buckets that each query looks into; ``shares`` has each band's share of the vectors.

    Buckets come by the inner product that their best vectors can have, until their bands'
    shares add up to ``probed``.
    """
    unit = _unit(rows)
    axes = 2 * unit.shape[1]
    bands = np.array(sorted(shares))
    lengths = BAND ** -bands.astype(float)
    weights = np.repeat([shares[band] / axes for band in bands], axes)
    names = (bands[:, None] * axes + np.arange(axes)).ravel()
    found: list[np.ndarray] = []
    for at in range(0, len(unit), 256):
        parts = []
        for table in range(tables):
            scores = axis_scores(unit[at:at + 256], table) + REACH / np.sqrt(unit.shape[1])
            order = np.argsort(-(lengths[:, None] * scores[:, None, :]).reshape(len(scores), -1), axis=1)
            before = np.cumsum(weights[order], axis=1) - weights[order]
            chosen = before < probed - 1e-9
            chosen[:, 0] = True
            parts.append([table * BANDS * axes + names[o[c]] for o, c in zip(order, chosen)])
        found += [np.concatenate(lists) for lists in zip(*parts)]
    return found


def _with_buckets(batches: Iterator[pa.RecordBatch],
                  find: Callable[[pa.RecordBatch], list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Adds to each row the list of buckets that ``find`` gives for it."""
    for b in batches:
        if b.num_rows:
            lists = find(b)
            ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
            buckets = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lists), pa.int32()))
            yield pa.RecordBatch.from_arrays([*b.columns, buckets], names=[*b.schema.names, "buckets"])


def compare(most: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """The best candidates of each query of a block, by exact inner products."""
    out: list[tuple] = []
    if queries.num_rows and candidates.num_rows:
        left = matrix(queries.column("vector").combine_chunks())
        right = matrix(candidates.column("vector").combine_chunks())
        names, ids = queries.column("query").to_pylist(), candidates.column("ids")
        kept = min(most, len(right))
        for at in range(0, len(left), 256):
            part = left[at:at + 256]
            best = np.argpartition(-(part @ right.T), kept - 1, axis=1)[:, :kept]
            exact = (part[:, None, :] * right[best]).sum(axis=2)
            owner = np.repeat(np.arange(at, at + len(part)), kept)
            out.append((owner, exact.ravel(), ids.take(pa.array(best.ravel())).combine_chunks()))
        owner = np.concatenate([o for o, _, _ in out])
        return pa.table({"query": pa.array(np.array(names, np.int64)[owner]),
                         "score": np.concatenate([s for _, s, _ in out]),
                         "ids": pa.chunked_array([i for _, _, i in out])})
    return pa.table({"query": pa.array([], pa.int64()), "score": pa.array([], pa.float64()),
                     "ids": pa.array([], pa.list_(pa.int64()))})


def _blocks(rows: DataFrame, name: str, size: int) -> DataFrame:
    """Per bucket, into how many blocks its rows are cut; as many rows as there are buckets."""
    return rows.groupBy("bucket").agg(F.ceil(F.count("*") / size).cast("int").alias(name))


def _search(queries: DataFrame, candidates: DataFrame, most: int, block: int) -> DataFrame:
    """Compare queries and candidates that share a ``bucket``, block by block."""
    counts = _blocks(queries, "parts", block).join(_blocks(candidates, "blocks", block), "bucket")
    counts = F.broadcast(counts)
    asked = (queries.join(counts, "bucket")
             .withColumn("part", F.pmod(F.xxhash64("query"), F.col("parts")).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    there = (candidates.join(counts, "bucket")
             .withColumn("block", F.pmod(F.xxhash64("ids"), F.col("blocks")).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    key = ["bucket", "block", "part"]
    return (asked.select(*key, "query", "vector").groupBy(*key)
            .cogroup(there.select(*key, "ids", "vector").groupBy(*key))
            .applyInArrow(lambda left, right: compare(most, left, right), FOUND))


def _best(found: DataFrame, most: int) -> DataFrame:
    """Each query's best rows, one per vector found; a vector met in several tables counts once."""
    by_rank = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.select("query", "score", F.explode("ids").alias("id"))
            .groupBy("query", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= most))


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, tables: int = TABLES,
            probed: float = PROBED, block: int = BLOCK) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product for each query but itself.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties by the smaller ``vec_id``. Vectors that are null or zero, hold
    a null or non-finite component or haven't the commonest length take no part, nor do rows
    without an id; a repeated row counts once. With fewer candidates, all are returned.
    """
    folder = run_folder(vectors.sparkSession, "neighbours")
    most = neighbours + 1  # a query may find itself
    sound = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(_is_sound())
    common = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = common.n if common else 0
    smallest = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    index = settle(
        sound.where(F.size("vector") == size).withColumn("place", smallest).where(F.col("place") <= most)
        .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), f"{folder}/vectors")
    asked = (queries.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
             .where(_is_sound() & (F.size("vector") == size)).distinct())
    named = settle(asked.groupBy("vector").agg(F.min("vec_id").alias("query")), f"{folder}/queries")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    longest = index.agg(F.max(length)).first()[0] or 1.0
    steps = F.floor((F.log(F.lit(longest)) - F.log(length)) / math.log(BAND))
    banded = index.withColumn("band", F.least(steps, F.lit(BANDS - 1)).cast("int"))
    counts = {r.band: r["count"] for r in banded.groupBy("band").count().collect()}  # BANDS rows at most
    shares = {band: n / sum(counts.values()) for band, n in counts.items()} or {0: 1.0}
    there = banded.mapInArrow(
        lambda batches: _with_buckets(batches, lambda b: own_buckets(
            matrix(b.column("vector")), b.column("band").to_numpy(), tables)),
        "vector array<double>, ids array<long>, band int, buckets array<int>")
    looking = named.mapInArrow(
        lambda batches: _with_buckets(batches, lambda b: probed_buckets(
            matrix(b.column("vector")), shares, tables, probed)),
        "vector array<double>, query long, buckets array<int>")
    in_bucket = F.explode("buckets").alias("bucket")
    found = settle(_best(_search(looking.select("query", "vector", in_bucket),
                                 there.select("ids", "vector", in_bucket), most, block), most),
                   f"{folder}/found")
    full = found.groupBy("query").count().where(F.col("count") >= most).select("query")
    everywhere = F.lit(0).alias("bucket")
    rest = _best(_search(named.join(full, "query", "left_anti").select("query", "vector", everywhere),
                         index.select("ids", "vector", everywhere), most, block), most)
    answers = found.join(full, "query").unionByName(rest)
    own = asked.join(named, "vector").select(F.col("vec_id").alias("query_id"), "query")
    by_rank = Window.partitionBy("query_id").orderBy("rank")
    return (own.join(answers, "query").where("query_id != id")
            .withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def _is_sound():
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
