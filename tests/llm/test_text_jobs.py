"""The text operators against brute-force versions, on small made-up rows with odd ones among them."""

import os
import random
import textwrap
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import (
    bpe, components, licenses, line_runs, neighbours, packing, personal_data, repeats, simhash, token_columns,
    toxicity, weighted_fingerprints)

SCHEMA = "doc_id long, text string, score string, batch string, n_lines string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows():
    random.seed(5)
    words = ["the", "river", "runs", "over", "cold", "stones", "and", "Ünder", "bridges,", "日本語", "12"]
    made = [" ".join(random.choices(words, k=random.randint(1, 120))) for _ in range(30)]
    shared = "This made-up line stands in many documents."
    made = [t + "\n" + shared * (i % 3 == 0) + "\n" + t[:40] for i, t in enumerate(made)]
    made += [made[3], made[3], "", "x" * 3000, shared + "\n  " + shared.upper()]
    return list(enumerate(made)) + [(100, None), (3, made[3]), (None, "a text without an id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "s", "b", "n") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoder_equals_the_tokenizers_library(tokenizer):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(tokenizer)
    vocabulary = bpe.Vocabulary(open(tokenizer, encoding="utf-8").read())
    texts = ["", "  ", "I'll don't WE'RE", "ΑΣΣΑΣ σ", "İstanbul", "日本語テキスト", "a\x1cb", "é é",
             "<|endoftext|>x <|startoftext|>", "12345 a1b2", "thehanding" * 60, "🙂👍🏽!?", "a\x00"]
    for text, ids in zip(texts, bpe.Encoder(vocabulary).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids, text
    word = "thingandtherqxing" * 20
    assert list(bpe.Transducer(vocabulary).encode(word.encode())) == known.encode(word, add_special_tokens=False).ids


def test_decoding_gives_what_the_library_gives(docs, empty, tokenizer):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(tokenizer)
    for r in token_columns.decode_ids(token_columns.encode_texts(docs, tokenizer), tokenizer).collect():
        assert r.text == known.decode(r.ids, skip_special_tokens=False)
    assert token_columns.encode_texts(empty, tokenizer).count() == 0


def test_packing_keeps_every_token_and_pads_nothing(docs, empty, tokenizer):
    pieces = packing.pack_documents(docs, tokenizer, window=64).collect()
    expected = {r.doc_id: r.ids + [1] for r in token_columns.encode_texts(docs, tokenizer).collect()}
    sequences, tokens = defaultdict(list), defaultdict(int)
    for p in pieces:
        assert np.frombuffer(p.ids, "<u4").tolist() == expected[p.doc_id][p.start:p.start + p.length]
        sequences[p.sequence_id].append((p.offset, p.length))
        tokens[p.doc_id] += p.length
    assert tokens == {k: len(v) * (2 if k == 3 else 1) for k, v in expected.items()}
    for parts in sequences.values():
        total = sum(n for _, n in parts)
        assert total <= 64 and total & (total - 1) == 0
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_least_squares_stays_non_negative():
    a, b = np.array([[1.0, 1.0], [0.0, 1.0]]), np.array([1.0, 2.0])
    assert np.allclose(packing.nonnegative_least_squares(a, b), [0, 1.5])


def test_repeated_lines_go_but_for_the_last_holder(docs, rows, empty):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").lower()
    holders = defaultdict(set)
    for doc, text in set(rows):
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    for r in line_runs.drop_repeated_lines(docs).where("doc_id is not null").collect():
        lines = (dict(rows)[r.doc_id] or "").split("\n")
        kept = [s for s in lines if len(key(s)) < 20 or len(holders[key(s)]) < 3 or max(holders[key(s)]) == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_runs.drop_repeated_lines(empty).count() == 0


def test_fingerprints_are_linked_up_to_the_distance(spark):
    random.seed(2)
    values = {0}
    for _ in range(40):
        base = random.getrandbits(64)
        values |= {base} | {base ^ sum(1 << b for b in random.sample(range(64), n)) for n in (1, 2, 3, 4)}
    nodes = sorted(simhash.signed(v) for v in values)
    component = {n: n for n in nodes}
    for _ in range(6):
        for a in nodes:
            for b in nodes:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                    component[a] = component[b] = min(component[a], component[b])
    found = simhash.link_fingerprints(spark.createDataFrame([(n,) for n in nodes], "fingerprint long"))
    assert {**{n: n for n in nodes}, **{r.node: r.component for r in found.collect()}} == component


def test_components_of_a_long_chain(spark, scratch):
    chain = spark.range(1, 200).select(F.col("id").alias("node"), (F.col("id") - 1).alias("other"))
    found = components.connected_components(chain, scratch).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(200)}


def test_near_duplicate_groups_take_odd_rows(docs, empty):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[30] == groups[31] == groups[3] == 3 and groups[100] == groups[32] == 32
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_one_document_of_each_group_stays(spark):
    a, b, c, d = (" ".join(f"{word}{i}" for i in range(40)) for word in ("stone", "river", "bridge", "cold"))
    rows = [(1, a), (3, a), (3, b), (5, c), (5, d), (5, d), (6, d.upper()), (None, a), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, a), (3, b), (5, c), (5, d), (None, a), (7, None)]))


def test_repeated_strings_go_where_they_start_earlier(docs, rows, empty):
    texts = {d: (t or "").encode() for d, t in rows if d is not None}
    seen, expected = {"a text without an id".encode()}, {}
    for doc in sorted(texts):
        data, gone = texts[doc], bytearray(len(texts[doc]))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        expected[doc] = bytes(c for c, g in zip(data, gone) if not g)
    for r in repeats.remove_repeats(docs).where("doc_id is not null").collect():
        assert bytes(r.kept) == expected[r.doc_id], r.doc_id
        assert r.n_bytes - sum(s.end - s.start for s in r.removed) == len(r.kept)
    assert repeats.remove_repeats(empty).count() == 0


def test_personal_data_is_found_and_masked(spark, empty):
    # Invented addresses and numbers.
    text = "Write to jo.5@mail.example.com or +1 (555) 010-4477 from 10.0.0.7, card 4539 1488 0343 6467 now 300.1.1.1"
    docs = spark.createDataFrame([(1, text, "k"), (2, None, "k"), (None, "", "k")], "doc_id long, text string, spans string")
    found = personal_data.find_personal_data(docs, None).where("doc_id = 1").first()
    assert [(s.kind, text[s.start:s.end]) for s in found.spans] == [
        ("email", "jo.5@mail.example.com"), ("ip", "10.0.0.7"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-4477")]
    masked = personal_data.mask_personal_data(docs, None).where("doc_id = 1").first()
    assert masked.text == "Write to <email> or <phone> from <ip>, card <card> now 300.1.1.1"
    field = personal_data.train([(f"reach us at {i}{i}@post.example.org today", [("email", 12, 31)]) for i in range(5, 9)])
    assert field.spans(["or at 44@post.example.org then", "only words"]) == [[("email", 6, 25)], []]


def test_toxicity_is_learned_from_positives_and_unlabelled_texts():
    random.seed(3)
    words = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    clean = [" ".join(random.choices(words, k=60)) for _ in range(300)]
    toxic = [t + " grumblefool snarlface" for t in clean[:60]]  # made-up insults
    model = toxicity.train(toxic[:40], toxic[:40] + clean[60:250], 0.17)
    assert min(map(model.score, toxic[40:])) > 0.7 > 0.5 > max(map(model.score, clean[250:]))
    assert 0 <= model.score("") <= 1 and toxicity.train([], ["a"], 0.1).score("a") < 0.01


def test_notices_and_phrases(spark, empty):
    docs = spark.createDataFrame([
        (1, "Some words\nReleased under the MIT License.\nmore"), (2, "all rights, Reserved? CC-BY cc by"),
        (3, None), (4, "the license was released under pressure")], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert [n.label for n in found[1].notices] == ["mit"]
    assert [(p.label, p.n, p["first"], p["last"]) for p in found[2].places] == [("cc-by", 2, 3, 5), ("reserved", 1, 0, 0)]
    assert found[3].n_words == 0 and not found[4].notices
    assert licenses.find_licenses(empty).count() == 0


def test_notices_wrapped_over_lines(spark):
    random.seed(6)
    filler = ["stone", "river", "bridge", "cold", "runs"]
    docs, expected = [], {}
    for label, text in licenses.TEMPLATES.items():
        for before in range(0, 60, 7):  # wherever a notice starts, as a comment of short lines
            lines = textwrap.wrap(text, 30)
            expected[len(docs)] = label
            docs.append((len(docs), "\n".join([" ".join(random.choices(filler, k=before)), *(f" * {s}" for s in lines),
                                              " ".join(random.choices(filler, k=50))])))
    found = licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(found) == len(docs)
    for r in found:
        assert {n.label: n.share for n in r.notices}.get(expected[r.doc_id]) == 1.0, docs[r.doc_id]
    apart = spark.createDataFrame([(1, "all " + "stone " * 60 + "rights " + "stone " * 60 + "reserved")], "doc_id long, text string")
    assert not licenses.find_licenses(apart).first().notices


def test_similar_licenses_are_told_apart(spark):
    expected = {
        "under the terms of the GNU General Public License as published by the Free Software Foundation": {"gpl"},
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": {"lgpl"},
        "This work is licensed under the GNU General Public License, version 2": {"gpl-2.0"},
        "all tables were reserved, and the guests knew their rights": set(),
        "The data that a group at MIT had collected was released a year later under the license of a journal": set(),
        "Licensed under CC BY-NC-SA 4.0": {"cc-by-nc-sa"},
        "Licensed under CC BY-SA 4.0": {"cc-by-sa"}}
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    for r in licenses.find_licenses(docs).collect():
        assert {n.label for n in r.notices} == list(expected.values())[r.doc_id], list(expected)[r.doc_id]


def test_all_stretches_against_all_templates(spark):
    random.seed(8)
    templates = {"a": "one two three four five", "b": "one two three four five six", "c": "seven eight one",
                 "d": "two nine three nine ten eleven twelve one four five six seven"}
    words = sorted({w for t in templates.values() for w in t.split()}) + ["stone"] * 3
    texts = [" ".join(random.choices(words, k=random.randint(0, 90))) for _ in range(300)]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), templates, {}, 0.8)
    hits = 0
    for r in found.collect():
        text, expected = texts[r.doc_id].split(), {}
        for t in licenses.prepare(templates, 0.8):
            for at in range(len(text)):
                stretch = set(text[at:at + t.span])
                if text[at] in t.words and {*t.needed} <= stretch and not any({*o} <= stretch for o in t.others):
                    expected[t.label] = max(expected.get(t.label, 0), len(stretch & {*t.words}) / len(t.words))
        expected = {label: share for label, share in expected.items() if share >= 0.8}
        assert {n.label: n.share for n in r.notices} == expected, texts[r.doc_id]
        hits += len(expected)
    assert hits > 50


def test_weighted_fingerprints(docs, rows, empty):
    found = {r.doc_id: r for r in weighted_fingerprints.compare_with_next(docs).collect()}
    assert len(found) == len({d for d, _ in rows})
    assert found[30].fingerprint == found[31].fingerprint == found[3].fingerprint and found[31].near_next == 1
    texts = {d: t or "" for d, t in rows}
    own, following = texts[20], texts[19]
    assert found[20].edited == own[:len(own) - len(own) // 3] + following[:len(own) // 3]
    assert weighted_fingerprints.compare_with_next(empty).count() == 0


def test_nearest_vectors_against_all_pairs(spark):
    random.seed(4)
    vectors = [[random.gauss(0, 1) * (1 + i % 3) for _ in range(16)] for i in range(400)]
    vectors[7] = vectors[8] = vectors[9]
    table = [*enumerate(vectors), (900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (5, vectors[5])]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(df, df.where("vec_id % 8 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    data, hits = np.array(vectors), 0
    for query in range(0, 400, 8):
        best = sorted((i for i in range(400) if i != query), key=lambda i: (-round(data[i] @ data[query], 9), i))[:10]
        assert len(found[query]) == 10
        hits += len({*best} & {*found[query]})
    assert hits >= 0.9 * 500 and set(found) == set(range(0, 400, 8))
    few = spark.createDataFrame(table[:3], df.schema)
    assert neighbours.nearest(few, few).count() == 6 and neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


@pytest.mark.parametrize("lengths", ["one long", "spread", "wide"])
def test_nearest_vectors_of_unequal_lengths(spark, lengths):
    random = np.random.default_rng(8)
    data = random.normal(size=(2000, 64))
    data /= np.linalg.norm(data, axis=1)[:, None]
    if lengths == "one long":
        data[77] *= 3
    else:
        data *= np.exp(random.normal(0, 0.3 if lengths == "spread" else 1, 2000))[:, None]
    df = spark.createDataFrame(list(enumerate(data.tolist())), "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0")).collect():
        found[r.query_id].add(r.vec_id)
    scores = data[::20] @ data.T
    scores[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    hits = sum(len(found[20 * i] & {*best}) for i, best in enumerate(np.argsort(-scores, axis=1)[:, :20].tolist()))
    assert hits >= 0.9 * 2000
