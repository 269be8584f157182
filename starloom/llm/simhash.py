"""Near-duplicate groups by SimHash, linked by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most 2h bits have a third one between them, at
most h bits from each. So every distinct fingerprint emits all variants within h
bits, and fingerprints that share a variant are linked. An odd distance 2h+1 takes a
second pass: the bits are cut into 2h+1 blocks, and without one of them, in which
they differ, the two are at most 2h bits apart. Every fingerprint emits the variants
of what is left without each block; pairs that meet there are checked bit by bit.

Copies share a fingerprint and are one row throughout. The fingerprints that share a
variant of the first pass are at most as many as a ball holds, and they are linked to
the smallest among them, never in pairs. The second pass compares only fingerprints
that are not yet in one group, so a dense group makes no pairs there either.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.tables import run_folder, settle, texts

BITS = 64
SHINGLE = 3
DISTANCE = 3
SEED = 42


def fingerprint(text: str, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()  # in bytes, only A-Z has two cases
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, rows), repeat(seed)), np.uint64)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, *more: str) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a 64-bit integer) of each whole text, with further long columns."""
    names = ["doc_id", "fingerprint", *more]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = [fingerprint(t.as_py(), shingle) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(values, pa.int64()), *b.columns[2:]],
                                             names=names)

    return texts(docs, *more).mapInArrow(hashed, ", ".join(f"{name} long" for name in names))


def signed(value: int) -> int:
    """Unsigned 64 bits as the signed integer that Spark's long has for them."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def flips(bits: Iterable[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of the given bits."""
    return [signed(sum(1 << b for b in chosen)) for n in range(most + 1)
            for chosen in combinations(bits, n)]


def variants(value: Column, masks: list[int]) -> Column:
    return F.explode(F.transform(F.lit(masks).cast("array<long>"), lambda m: value.bitwiseXOR(m)))


def _without_block(number: int, block: set[int], most: int) -> Column:
    """Keys of a fingerprint's variants when one block of bits is left out."""
    rest = [b for b in range(BITS) if b not in block]
    kept = F.lit(signed(sum(1 << b for b in rest)))
    return F.transform(F.lit(flips(rest, most)).cast("array<long>"), lambda m: F.struct(
        F.lit(number).alias("block"),
        F.col("fingerprint").bitwiseXOR(m).bitwiseAND(kept).alias("variant")))


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Groups of fingerprints linked at up to ``distance`` differing bits.

    ``prints`` has distinct values in ``fingerprint``. Returns ``node`` and ``component``
    (the smallest fingerprint reachable) for those that have a link.
    """
    folder = run_folder(prints.sparkSession, "simhash")
    half = distance // 2
    # Few bytes hold many fingerprints, and each becomes over a hundred rows: deal them to many tasks first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = prints.repartition(tasks, "fingerprint").select(F.col("fingerprint").alias("node"),
                         variants(F.col("fingerprint"), flips(range(BITS), half)).alias("variant"))
    first = F.min("node").over(Window.partitionBy("variant"))
    links = (near.withColumn("other", first).where("node != other")
             .select("node", "other").distinct())
    groups = connected_components(links, f"{folder}/near")
    if distance % 2 == 0:
        return groups
    labelled = settle(
        prints.join(groups, prints.fingerprint == groups.node, "left")
        .select("fingerprint", F.coalesce("component", "fingerprint").alias("component")),
        f"{folder}/labelled")
    blocks = np.array_split(np.arange(BITS), max(2, distance))
    keys = [_without_block(number, set(block.tolist()), half) for number, block in enumerate(blocks)]
    met = labelled.repartition(tasks, "fingerprint").select("*", F.explode(F.concat(*keys)).alias("key"))
    here = Window.partitionBy("key")
    mixed = settle(
        met.withColumn("least", F.min("component").over(here))
        .withColumn("most", F.max("component").over(here))
        .where("least != most").select("key", "fingerprint", "component"), f"{folder}/mixed")
    a, b = mixed.alias("a"), mixed.alias("b")
    far = a.join(b, (F.col("a.key") == F.col("b.key"))
                 & (F.col("a.component") > F.col("b.component"))
                 & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
                    <= distance))
    between = far.select(F.col("a.component").alias("node"), F.col("b.component").alias("other"))
    merged = connected_components(between.distinct(), f"{folder}/far")
    return (labelled.join(merged, labelled.component == merged.node, "left")
            .select(F.col("fingerprint").alias("node"),
                    F.coalesce(merged.component, labelled.component).alias("component")))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE,
                          distance: int = DISTANCE) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` of its group.

    Texts without words have fingerprint 0 and are linked like any other. Rows are kept
    as often as they occur; a null ``doc_id`` belongs to a group but never names it,
    unless the group has no other.
    """
    folder = run_folder(docs.sparkSession, "fingerprints")
    prints = settle(fingerprints(docs, shingle), f"{folder}/documents")
    groups = link_fingerprints(prints.select("fingerprint").distinct(), distance)
    return name_groups(prints, groups, folder)


def first_of_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, that with the smallest ``doc_id``.

    Rows that share a ``doc_id`` but not a group are answered apart. Rows without a
    ``doc_id`` link others but are left out.
    """
    folder = run_folder(docs.sparkSession, "firsts")
    keyed = docs.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    prints = settle(fingerprints(keyed, shingle, "text_key"), f"{folder}/documents")
    groups = link_fingerprints(prints.select("fingerprint").distinct(), distance)
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))
    smallest = prints.groupBy("fingerprint").agg(F.min(named).alias("first"))
    first = (smallest.join(groups, smallest.fingerprint == groups.node, "left")
             .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first"))
             .select("first.*"))
    return (keyed.join(first, ["doc_id", "text_key"], "left_semi")
            .dropDuplicates(["doc_id", "text_key"]).select(*docs.columns))


def name_groups(prints: DataFrame, groups: DataFrame, folder: str) -> DataFrame:
    """Name each group of fingerprints after its smallest document."""
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    by_print = settle(
        smallest.join(groups, smallest.fingerprint == groups.node, "left")
        .select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")),
        f"{folder}/groups")
    names = by_print.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = by_print.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
