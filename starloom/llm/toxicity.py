"""Toxicity scores by non-negative positive-unlabelled learning.

The training rows are confirmed toxic texts and unlabelled ones, of which a known share,
the class prior, is toxic too. A linear model over the words of a text minimises the
risk that these two sets imply: prior x loss of the positives as toxic, plus the loss of
the unlabelled as clean less prior x loss of the positives as clean. The second part can't
be negative for the true classes; when a step makes it so, the model is fitting single
rows, and the step goes the other way on that part.

Training happens in numpy on a bounded sample of labelled documents; scoring is a pass
over all documents without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starloom.llm.tables import texts

TRAINING_ROWS = 6000   #: labelled documents used for training, at most
TELLING = 5.0          #: standard errors by which a word must be commoner in toxic texts
THRESHOLD = 0.7

LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> set[str]:
    """The distinct words of a text, in lower case."""
    return {*LETTERS.findall(text.lower())}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


class ToxicityModel:
    """A weight per word and a bias; a text's score depends on which words it has."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str) -> float:
        total = self.bias + sum(map(self.weights.get, words_of(text) & self.weights.keys()))
        return float(sigmoid(np.float64(total)))


def train(positive: list[str], unlabelled: list[str], prior: float,
          steps: int = 600, rate: float = 0.05, decay: float = 1e-5) -> ToxicityModel:
    """Fit the model by the non-negative risk; without positives every text scores 0.

    Words count only if toxic texts have them clearly more often than all texts do, by
    ``TELLING`` standard errors. Without that, the thousands of other words in a long
    text would add up to a verdict of their own.
    """
    if not positive or not unlabelled:
        return ToxicityModel({}, -60.0)
    sets = [words_of(t) for t in (*positive, *unlabelled)]
    there = Counter(w for s in sets[:len(positive)] for w in s)
    anywhere = Counter(w for s in sets[len(positive):] for w in s)

    def excess(word: str) -> float:
        share = max(anywhere[word], 1) / len(unlabelled)
        expected = share * len(positive)
        return (there[word] - expected) / np.sqrt(expected * max(1 - share, 1e-9) + 1)

    names = sorted(w for w in there if excess(w) >= TELLING)
    index = {w: i for i, w in enumerate(names)}
    columns = [np.array(sorted(index[w] for w in s if w in index), dtype=np.int64) for s in sets]
    row = np.repeat(np.arange(len(sets)), [len(c) for c in columns])
    column = np.concatenate(columns)
    p = len(positive)
    weights, bias = np.zeros(len(names)), np.log(prior / (1 - prior))
    first, second = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, weights[column], len(sets)) + bias
        chance = sigmoid(margin)
        clean_loss = np.logaddexp(0, margin)
        clean_risk = clean_loss[p:].mean() - prior * clean_loss[:p].mean()
        as_toxic, as_clean = np.zeros(len(sets)), np.zeros(len(sets))
        as_toxic[:p] = prior * (chance[:p] - 1) / p
        as_clean[:p] = -prior * chance[:p] / p
        as_clean[p:] = chance[p:] / (len(sets) - p)
        each = as_toxic + as_clean if clean_risk >= 0 else -as_clean
        gradient = np.append(np.bincount(column, each[row], len(names)) + decay * weights, each.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(dict(zip(names, weights.tolist())), float(bias))


def train_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on the documents of up to ``rows`` labels, taken in the order of a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; rows with 1 are the positives, and all texts
    together, their labels unseen, are the unlabelled set. The share of ones is the prior.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = (texts(docs).join(F.broadcast(chosen), "doc_id")  # at most ``rows`` rows
             .select("text", "toxic").orderBy("doc_id", "text").collect())
    positive = [r.text for r in found if r.toxic == 1]
    share = len(positive) / max(1, len(found))
    return train(positive, [r.text for r in found], min(max(share, 1e-3), 0.5))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 for each whole text; null and empty ones too."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = [model.score(t.as_py() or "") for t in b.column("text")]
            kept = [n for n in b.schema.names if n != "score"]
            yield pa.RecordBatch.from_arrays([*(b.column(n) for n in kept), pa.array(scores, pa.float64())],
                                             names=[*kept, "score"])

    plain = docs.drop("score")
    return plain.mapInArrow(scored, StructType([*plain.schema, StructField("score", DoubleType())]))
