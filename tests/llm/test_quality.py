"""The additive quality model on made-up texts and labels."""

import random

import numpy as np

from starloom.llm import quality


def test_measures_of_small_texts():
    found = dict(zip(quality.MEASURES, quality.measure("The cat,\nthe cat,\nThe cat, 12")))
    assert found["word_length"] == 23 / 7 and found["distinct_words"] == 4 / 7
    assert found["top_word"] == 3 / 7 and found["short_words"] == 4 / 7 and found["bare_words"] == 3 / 7
    assert found["letters"] == 18 / 23 and found["capitals"] == 2 / 18 and found["digits"] == 2 / 23
    assert quality.measure("") == [0.0] * len(quality.MEASURES)
    assert quality.measure("a " * 200_000)[quality.MEASURES.index("top_word")] == 1.0


def test_pairs_learn_what_single_measures_cannot():
    measures = np.random.default_rng(4).uniform(size=(3000, 3))
    good = ((measures[:, 0] > 0.5) ^ (measures[:, 2] > 0.4)).astype(int)  # neither measure tells alone
    model = quality.train(measures[:2000], good[:2000])
    assert ((model.score(measures[2000:]) > 0.5) == good[2000:]).mean() > 0.9


def test_scores_add_up_looked_up_values():
    measures = np.random.default_rng(5).normal(size=(400, 2))
    model = quality.train(measures, (measures[:, 0] > 0).astype(int))
    for row, score in zip(measures[:20], model.score(measures[:20])):
        total = model.bias
        for value, edges, table in zip(row, model.edges, model.tables):
            total += table[sum(edge < value for edge in edges)]
        for (a, b), table in model.pairs.items():
            total += table[sum(e < row[a] for e in model.coarse[a]), sum(e < row[b] for e in model.coarse[b])]
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


def test_scoring_documents(spark):
    random.seed(8)
    words = "river stone bridge cold over under runs the and a of light summer evening".split()
    good = [" ".join(random.choices(words, k=random.randint(20, 200))) + "." for _ in range(300)]
    bad = [" | ".join(random.choices(words, k=random.randint(20, 200))) for _ in range(200)]
    made = [(i, t, int(i < 300)) for i, t in enumerate(good + bad)]
    schema = "doc_id long, text string, score string, quality string"
    docs = spark.createDataFrame([(i, t, "s", "q") for i, t, _ in made] + [
        (900, None, "s", "q"), (901, "", "s", "q"), (None, good[0], "s", "q"), (5, good[5], "s", "q")], schema)
    labels = spark.createDataFrame([(i, q) for i, _, q in made if i % 2] + [(1, None), (None, 1), (999, 1)],
                                   "doc_id long, quality int")
    scored = quality.score_documents(docs, quality.train_on_labels(docs, labels))
    assert scored.columns == ["doc_id", "text", "quality", "score"]
    rows = scored.collect()
    assert len(rows) == 504 and all(0 <= r.score <= 1 for r in rows)
    held_out = [(r.score >= 0.5) == (r.doc_id < 300) for r in rows if r.doc_id is not None and r.doc_id < 900
                and r.doc_id % 2 == 0]
    assert np.mean(held_out) > 0.95


def test_tables_without_rows_or_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train_on_labels(docs, none)
    assert [r.score for r in quality.score_documents(docs, model).collect()] == [0.5]
    assert quality.score_documents(docs.limit(0), model).collect() == []
