"""The stages of the corpus pipeline, one by one and together, on made-up documents."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

#: Columns named as the operators name their own.
CLASHING = ("score", "n_lines", "n_dropped", "spans", "base_spans", "text_key", "others", "fingerprint")
SHARED = "This made-up line stands in many of the documents."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    random.seed(3)
    words = "the river runs over cold stones under bridges and reaches a wide valley in the evening".split()
    texts = [" ".join(random.choices(words, k=60)) for _ in range(100)]
    texts = [t + (f"\n{SHARED}" if i % 4 == 0 else "") for i, t in enumerate(texts)]
    for i in range(0, 100, 5):
        texts[i] = f"vilethug {texts[i]} vilethug"  # an invented slur marks the toxic documents
    texts[11] = texts[12]
    texts[13] += "\nWrite to jo.5@mail.example.com"  # an invented address
    rows = [*enumerate(texts), (150, None), (151, ""), (152, "word " * 40_000), (13, texts[13]), (None, "a text without an id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"n_chars": F.char_length("text").cast("long"), **{c: F.lit(f"own {c}") for c in CLASHING}})
    path = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_the_callers_columns_and_do_their_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema, seen = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.dtypes == schema, name
        rows = seen[name] = docs.collect()
        assert all(r[c] == f"own {c}" for r in rows for c in CLASHING), name
    ids = {name: [r.doc_id for r in rows] for name, rows in seen.items()}
    assert sorted(i for i in ids["toxicity"] if i is not None) == sorted(
        [*(i for i in range(100) if i % 5), 13, 150, 151, 152])
    holders = [r.doc_id for r in seen["line dedup"] if SHARED in r.text]
    assert holders == [96] and sorted(map(str, ids["line dedup"])) == sorted(map(str, ids["toxicity"]))
    left = ids["near-duplicates"]
    assert 11 in left and 12 not in left and left.count(13) == 1 and None in left
    assert {150, 151} & set(left) == {150}  # both are without words
    masked = {r.doc_id: r for r in seen["personal data"]}
    assert masked[13].text.endswith("Write to <email>") and masked[13].n_chars == len(masked[13].text)


def test_run_packs_every_document_that_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    left = {r.doc_id for r in pieces}
    assert {1, 13, 150, 152, None} <= left and not {0, 5, 12} & left
    assert sum(r.length for r in pieces if r.doc_id == 152) == 40_001
