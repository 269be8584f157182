"""Ready-to-run jobs over a folder's tables: each takes a SparkSession and the folder
holding ``<table>.parquet`` and returns a DataFrame.

The jobs add digests and counts to what the operators return, so that two runs, or
a run and a check, can be compared without moving the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    licenses, line_runs, merkle, neighbours, packing, personal_data, quality, repeats, simhash, token_columns,
    toxicity, weighted_fingerprints, whitening)
from starloom.llm.tables import read_table, run_folder, settle

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(labels: Column) -> Column:
    """Distinct labels, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _of_kind(kind: str):
    return lambda span: span.kind == kind


def _written(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def pack_training_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces placed in windows of 2048 tokens, with a checksum each."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded and decoded again: token count and digests of ids and text."""
    path = tokenizer_file()
    ids = token_columns.encode_texts(read_table(spark, folder, "documents"), path)
    both = token_columns.decode_ids(ids, path)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of each document and a digest of its text without lines shared by three or more."""
    kept = line_runs.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text"), 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a third of the documents, by a hash of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = toxicity.score_documents(docs, toxicity.train_on_labels(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of each document, with the place of the first and last phrase."""
    found = licenses.find_licenses(read_table(spark, folder, "documents"))
    total = F.aggregate(F.transform("places", lambda p: p.n), F.lit(0).cast("long"), lambda a, b: a + b)
    base = F.transform("places", lambda p: p.label)
    every = F.concat(base, F.transform("notices", lambda n: n.label))
    return found.select(
        "doc_id", "n_words", total.alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        _listed(base).alias("base_labels"), _listed(every).alias("labels"),
        F.when(total > 0, 1.0).otherwise(F.coalesce(
            F.array_max(F.transform("notices", lambda n: n.share)), F.lit(0.0))).alias("score"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document as repeated passages, with a digest of the rest."""
    rest = repeats.remove_repeats(read_table(spark, folder, "documents"))
    lengths = F.transform("removed", lambda r: r.end - r.start)
    return rest.select(
        "doc_id", "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2(F.col("kept"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def fingerprints_after_edit(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted fingerprints of each document and of a copy whose last third is replaced."""
    compared = weighted_fingerprints.compare_with_next(read_table(spark, folder, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2(F.col("edited"), 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts by kind, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train_on_documents(docs))
    counts = [F.size(F.filter("base_spans", _of_kind(kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_written("base_spans"), 256).alias("base_sha256"),
                        _written("spans").alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 strongest components of all of them, one row for each component."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    fitted = whitening.fit(vectors)
    whitened = settle(whitening.whiten(vectors, fitted).drop("embedding"),
                      run_folder(spark, "whitening"))
    error = whitening.identity_error(whitened, fitted)
    rows = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained]).cast("array<double>")
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of the documents, each checked against its root.

    To show that the check tells, one document in seven is checked as if a character had been
    added to its count.
    """
    docs = read_table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0

    def leaf(n_chars: Column | str) -> Column:
        return merkle.digest("doc_id", "source", "lang", n_chars, "text")

    leaves = docs.select("doc_id", "lang", leaf("n_chars").alias("leaf"),
                         F.when(changed, leaf(F.col("n_chars") + 1)).alias("tampered"))
    proofs = merkle.manifest(leaves, "lang", "doc_id")
    folded = merkle.fold(F.coalesce("tampered", "leaf"), "path")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings("path"), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; a fifth of the documents, by a hash of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = quality.score_documents(docs, quality.train_on_labels(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))
