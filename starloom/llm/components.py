"""Connected components of a large graph by alternating stars.

Each round hangs the larger neighbours of every node on its smallest neighbour, then
the smaller ones; after a few rounds, about the logarithm of the longest path, every
component is a star around its smallest node. A node's smallest neighbour is found
by an aggregate that combines before the shuffle and is joined back, so a node with
very many neighbours never has to fit into one task. Each round is written to the
shared folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import settle


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    ``links`` has two columns of equal type, ``node`` and ``other``; links of a node
    to itself and repeated ones do no harm, and rows with a null are left out.
    """
    edges = settle(
        links.where("node != other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct(), f"{folder}/round-0")
    state = _state(edges)
    for number in range(1, 1000):
        if not state[0]:
            break
        edges = settle(_small_star(_large_star(edges)), f"{folder}/round-{number}")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum that changes with any of them."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    hung = (edges.join(least, "node").where("other != least")
            .select(F.col("other").alias("node"), F.col("least").alias("other")))
    return hung.unionByName(least.withColumnRenamed("least", "other")).distinct()
