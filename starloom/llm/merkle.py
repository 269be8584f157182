"""A Merkle manifest: one digest for a data set, and a short proof for each of its rows.

Every row's digest is a leaf. The leaves of a group stand in order; runs of ``fanout``
nodes are hashed into their parent until one node, the group's subroot, is left, and the
subroots become the leaves of a last tree, whose root stands for the whole data set. A
row's path holds the siblings on its way up, so the row can be checked against the root
without any other row.

Trees are built by slot pivots: conditional aggregates spread the nodes below a common
ancestor into columns, one for each slot. Hashing neighbouring columns gives the levels
above, and leaving out a node's own column gives its siblings. One pivot covers several
levels, so a billion rows take eight shuffles rather than thirty, and no task ever holds
more than one block of nodes for a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import run_folder, settle
from starloom.operators.keys import surrogate_key

SLOTS = 16  #: nodes in one pivot, at most (with a larger fanout: one run)

PATH = "array<struct<before: string, after: string>>"


def digest(*fields: Column | str) -> Column:
    """SHA-256 of fields, each written as its length in bytes, a colon and its text; NULL is ``-``.

    The lengths keep rows apart whose fields would read alike when put together.
    """
    written = []
    for field in fields:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        written.append(F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*written), 256)


def fold(leaf: Column, path: Column | str) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column | str) -> Column:
    """All siblings on a path as one text, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _levels(fanout: int) -> int:
    """How many levels of the tree one pivot covers."""
    levels = 1
    while fanout ** (levels + 1) <= SLOTS:
        levels += 1
    return levels


def _width(level: int, fanout: int) -> Column:
    """How many nodes of a tree are left after ``level`` further levels."""
    return F.ceil(F.col("width") / F.lit(fanout ** level)).cast("long")


def _parents(nodes: Column, count: int, fanout: int) -> Column:
    """The digests of ``count`` runs of nodes; a run without nodes gives NULL."""
    def parent(number: Column) -> Column:
        run = F.array_join(F.slice(nodes, number * fanout + 1, fanout), "")
        return F.when(run != "", F.sha2(run, 256))
    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), parent)


def _pivot(nodes: DataFrame, fanout: int) -> DataFrame:
    """Blocks of nodes with all levels that lie within a block.

    ``nodes`` has ``tree``, ``position``, ``width`` (the tree's nodes on this level) and
    ``node``. A tree that has come down to one node keeps it.
    """
    levels = _levels(fanout)
    slots = fanout ** levels
    slot = F.col("position") % slots
    blocks = nodes.groupBy("tree", F.floor(F.col("position") / slots).alias("block")).agg(
        F.max("width").alias("width"),
        *[F.max(F.when(slot == s, F.col("node"))).alias(f"slot_{s}") for s in range(slots)])
    blocks = blocks.select("tree", "block", "width",
                           F.array(*[f"slot_{s}" for s in range(slots)]).alias("level_0"))
    for level in range(1, levels + 1):
        count = fanout ** (levels - level)
        below = F.col(f"level_{level - 1}")
        blocks = blocks.withColumn(f"level_{level}", F.when(
            _width(level - 1, fanout) > 1, _parents(below, count, fanout)
        ).otherwise(F.slice(below, 1, count)))
    return blocks


def _steps(position: Column, fanout: int) -> Column:
    """The siblings of a node on each level of its block, without levels that its tree lacks."""
    levels, steps = _levels(fanout), []
    for level in range(levels):
        own = F.floor(position % fanout ** levels / fanout ** level).cast("int")
        nodes, slot = F.col(f"level_{level}"), own % fanout
        steps.append(F.when(_width(level, fanout) > 1, F.struct(
            F.array_join(F.slice(nodes, own - slot + 1, slot), "").alias("before"),
            F.array_join(F.slice(nodes, own + 2, fanout - 1 - slot), "").alias("after"))))
    return F.filter(F.array(*steps), lambda step: step.isNotNull())


def _blocks(nodes: DataFrame, fanout: int, folder: str) -> list[DataFrame]:
    """The blocks of all trees from the leaves up; the last ones hold the roots."""
    slots = fanout ** _levels(fanout)
    width = nodes.agg(F.max("width")).first()[0] or 0
    passes = []
    while not passes or width > 1:
        passes.append(settle(_pivot(nodes, fanout), f"{folder}/level-{len(passes)}"))
        nodes = passes[-1].select(
            "tree", F.col("block").alias("position"), _width(_levels(fanout), fanout).alias("width"),
            F.col(f"level_{_levels(fanout)}")[0].alias("node"))
        width = -(-width // slots)
    return passes


def _roots(blocks: DataFrame, fanout: int) -> DataFrame:
    """``tree`` and ``node``, its root, from the last blocks."""
    return blocks.select("tree", F.col(f"level_{_levels(fanout)}")[0].alias("node"))


def _with_paths(children: DataFrame, passes: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """``children`` (with ``tree`` and ``position``) with their path and the columns of ``above``.

    ``above`` has a ``path`` from each tree's root on. Paths grow downwards, block by
    block, so that a join meets at most one block of rows for a key.
    """
    slots = fanout ** _levels(fanout)
    carried = [c for c in above.columns if c not in ("tree", "path")]
    path = F.concat(_steps(F.col("_position"), fanout), F.col("path"))
    blocks = passes[-1].join(above, "tree")
    for lower in [*reversed(passes[:-1]), children]:
        last = lower is children
        place = "position" if last else "block"
        kept = [c for c in lower.columns if c != "tree"]
        own = lower.select("tree", F.struct(*kept).alias("_own"), F.col(place).alias("_position"),
                           F.floor(F.col(place) / slots).alias("block"))
        blocks = own.join(blocks, ["tree", "block"]).select(
            "tree", path.alias("path"), *carried, "_own.*")
    return blocks


def manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the siblings up to the root.

    ``leaf`` holds each row's digest (see :func:`digest`). Leaves stand in the order of
    ``order`` within their ``group``, the groups in the order of their value, NULL first in
    both; rows that share a place stand in the order of their digests, so repeated rows
    don't change the root. ``path`` has one entry for each level with the siblings
    before and after the node. A group of one row is its own subroot. No rows give no rows.
    Columns of ``leaves`` named ``subroot``, ``root`` or ``path`` are replaced.
    """
    if fanout < 2:
        raise ValueError("a parent needs two children at least")
    folder = run_folder(leaves.sparkSession, "manifest")
    leaves = leaves.drop("subroot", "root", "path")
    rows = settle(leaves.select(
        F.col(group).alias("group"), F.col(leaf).alias("node"), F.col(order).alias("order"),
        F.struct(*leaves.columns).alias("row")), f"{folder}/leaves")
    placed = settle(surrogate_key(rows, ["group", "order", "node"], "place", distributed=True)
                    .drop("order"), f"{folder}/placed")
    groups = settle(placed.groupBy("group").agg(
        F.min("place").alias("tree"), F.count(F.lit(1)).alias("width")), f"{folder}/groups")
    known = groups.withColumnRenamed("group", "_group")
    nodes = placed.join(known, placed["group"].eqNullSafe(known["_group"])).select(
        "tree", (F.col("place") - F.col("tree")).alias("position"), "width", "node", "row")

    passes = _blocks(nodes.drop("row"), fanout, f"{folder}/groups-up")
    subroots = surrogate_key(_roots(passes[-1], fanout), ["tree"], "place", distributed=True)
    subroots = settle(subroots, f"{folder}/subroots")
    top = subroots.select(
        F.lit(0).cast("long").alias("tree"), (F.col("place") - 1).alias("position"),
        F.lit(subroots.count()).cast("long").alias("width"), "node", F.col("tree").alias("below"))
    top_passes = _blocks(top.drop("below"), fanout, f"{folder}/top-up")
    root = _roots(top_passes[-1], fanout).select(
        "tree", F.col("node").alias("root"), F.array().cast(PATH).alias("path"))
    above = _with_paths(top, top_passes, root, fanout).select(
        F.col("below").alias("tree"), F.col("node").alias("subroot"), "root", "path")
    above = settle(above, f"{folder}/above")
    return _with_paths(nodes.select("tree", "position", "row"), passes, above, fanout).select(
        "row.*", "subroot", "root", "path")
