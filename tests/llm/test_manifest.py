"""The Merkle manifest against trees built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starloom.llm import merkle

SCHEMA = "doc_id long, lang string, text string, root int, path string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves, fanout):
    """The root of a list of digests, and the siblings before and after each leaf's ancestors."""
    nodes, paths = leaves, [[] for _ in leaves]
    places = list(range(len(leaves)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            start = place - place % fanout
            path.append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + fanout])))
        places = [p // fanout for p in places]
        nodes = [sha("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("fanout", [2, 3, 20])
def test_manifest_equals_trees_built_by_hand(spark, fanout):
    sizes = {None: 1, "a": 37, "é": 130, "z": 17, "": 2}
    rows = [(n, lang, None if n % 5 == 0 else f"text {n}") for lang, size in sizes.items() for n in range(size)]
    rows += [(3, "a", "text 3"), (None, "a", None), (None, "a", "x" * 200_000)]
    docs = spark.createDataFrame([(*r, 1, "kept out") for r in rows], SCHEMA)
    got = merkle.manifest(docs.withColumn("leaf", merkle.digest("doc_id", "text")), "lang", "doc_id",
                          fanout=fanout).withColumn("folded", merkle.fold(F.col("leaf"), "path")).collect()

    groups, subroots, expected = {}, [], {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, sha(written(doc_id) + written(text))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        leaves = [leaf for *_, leaf in sorted(groups[lang])]
        subroot, paths = tree(leaves, fanout)
        subroots.append(subroot)
        expected[lang] = subroot, leaves, paths
    root, upper = tree(subroots, fanout)
    wanted = sorted((leaf, expected[lang][0], root, tuple(path + upper[i])) for i, lang in enumerate(order)
                    for leaf, path in zip(expected[lang][1], expected[lang][2]))
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in got) == wanted
    assert {r.folded for r in got} == {root}


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.range(50).select("id", F.lit("en").alias("lang"), merkle.digest("id").alias("leaf"))
    proofs = merkle.manifest(docs, "lang", "id")
    changed = F.when(F.col("id") == 7, merkle.digest(F.col("id") + 1)).otherwise(F.col("leaf"))
    wrong = proofs.where(merkle.fold(changed, "path") != F.col("root"))
    assert [r.id for r in wrong.collect()] == [7]


def test_no_rows_give_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("leaf", merkle.digest("doc_id"))
    assert merkle.manifest(docs, "lang", "doc_id").collect() == []
    with pytest.raises(ValueError):
        merkle.manifest(docs, "lang", "doc_id", fanout=1)
