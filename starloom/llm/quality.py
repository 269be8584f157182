"""Text quality by a generalised additive model with pairwise interactions.

The model adds up one small table for each measure of a text, and one for each of a few
pairs of measures. The tables are learnt by cyclic boosting: measures take turns, and each
turn fits a tree of few leaves on that measure alone to what the model still gets wrong.
A tree on one measure is just a step function, so all its trees add up to one table of
values by bin. Pairs are chosen and learnt in the same way afterwards. Scoring is a look-up
and an addition for each table, and the tables show what the model holds against a text.

The measures don't depend on the language: they count letters, symbols, repetitions and
lengths. They are taken from whole texts by Spark tasks; only the measures of a bounded
sample of labelled documents reach the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.tables import texts

TRAINING_ROWS = 20_000   #: labelled documents used for training, at most
THRESHOLD = 0.3
BINS, PAIR_BINS = 48, 12
PAIRS = 8
LEAST = 12               #: training texts in a leaf, at least

MEASURES = (
    "length",            # characters, as a logarithm
    "word_length",       # characters for each word
    "distinct_words",    # share of words that differ
    "top_word",          # share of the commonest word
    "short_words",       # share of words of up to three characters
    "bare_words",        # share of words of letters only
    "letters",           # share of letters among all characters but white space
    "capitals",          # share of capitals among letters
    "digits",            # share of digits
    "top_symbol",        # share of the commonest character that is no letter or digit
    "repeated_lines",    # share of lines that stood before
    "line_length",       # words for each line, as a logarithm
)


def measure(text: str) -> list[float]:
    """The measures of a text in the order of ``MEASURES``; one without words has zeros."""
    if not text.strip():
        return [0.0] * len(MEASURES)
    words, lines = Counter(), Counter()
    for line in text.split("\n"):
        words.update(line.split())
        lines[line] += 1
    characters = Counter(text)
    solid = {c: n for c, n in characters.items() if not c.isspace()}
    letters = sum(n for c, n in solid.items() if c.isalpha())
    digits = sum(n for c, n in solid.items() if c.isdigit())
    capitals = sum(n for c, n in solid.items() if c.isupper())
    symbols = max((n for c, n in solid.items() if not c.isalnum()), default=0)
    all_words, all_solid = words.total(), sum(solid.values())
    return [
        np.log1p(len(text)), all_solid / all_words, len(words) / all_words,
        max(words.values()) / all_words,
        sum(n for w, n in words.items() if len(w) <= 3) / all_words,
        sum(n for w, n in words.items() if w.isalpha()) / all_words,
        letters / all_solid, capitals / max(letters, 1), digits / all_solid, symbols / all_solid,
        1 - len(lines) / lines.total(), np.log1p(all_words / lines.total()),
    ]


class QualityModel:
    """Edges of the bins of each measure, and a table of values for measures and pairs."""

    def __init__(self, bias: float, edges: list[np.ndarray], coarse: list[np.ndarray],
                 tables: list[np.ndarray], pairs: dict[tuple[int, int], np.ndarray]):
        self.bias, self.edges, self.coarse, self.tables, self.pairs = bias, edges, coarse, tables, pairs

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of measures."""
        total = np.full(len(measures), self.bias)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], measures[:, j])]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[a], measures[:, a]),
                           np.searchsorted(self.coarse[b], measures[:, b])]
        return 1 / (1 + np.exp(-np.clip(total, -60, 60)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Edges between bins that hold about equally many values; ties never part."""
    return np.unique(np.quantile(values, np.arange(1, bins) / bins, method="lower"))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """What a leaf with these sums of gradients and curvatures takes off the loss."""
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, n: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A step function over bins with up to ``leaves`` steps, cut where the loss falls most."""
    steps = [(0, len(g))]
    while len(steps) < leaves:
        best = (1e-9, None, 0)
        for low, high in steps:
            gs, hs, ns = (np.cumsum(x[low:high]) for x in (g, h, n))
            gain = _gain(gs, hs) + _gain(gs[-1] - gs, hs[-1] - hs) - _gain(gs[-1], hs[-1])
            gain[(ns < LEAST) | (ns[-1] - ns < LEAST)] = 0
            at = int(gain.argmax())
            best = max(best, (float(gain[at]), (low, high), low + at + 1), key=lambda b: b[0])
        if best[1] is None:
            break
        low, high = best[1]
        steps[steps.index(best[1])] = (low, best[2])
        steps.append((best[2], high))
    out = np.zeros(len(g))
    for low, high in steps:
        out[low:high] = -g[low:high].sum() / (h[low:high].sum() + 1.0)
    return out


def _quadrants(g: np.ndarray, h: np.ndarray, n: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a pair's bins into four quadrants: its gain and the values."""
    def quarters(x: np.ndarray) -> np.ndarray:
        low = x.cumsum(0).cumsum(1)
        left, top, whole = low[:, -1:], low[-1:], low[-1, -1]
        return np.array([low, left - low, top - low, whole - left - top + low])
    gs, hs, ns = quarters(g), quarters(h), quarters(n)
    gain = _gain(gs, hs).sum(0) - _gain(g.sum(), h.sum())
    gain[((ns > 0) & (ns < LEAST)).any(0)] = 0
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    values = -gs[:, a, b] / (hs[:, a, b] + 1.0)
    out = np.empty(g.shape)
    out[:a + 1, :b + 1], out[:a + 1, b + 1:], out[a + 1:, :b + 1], out[a + 1:, b + 1:] = values
    return float(gain[a, b]), out


def train(measures: np.ndarray, good: np.ndarray, rounds: int = 300, rate: float = 0.1) -> QualityModel:
    """Fit the tables to labels of 0 and 1; with one kind of label, every text gets its share."""
    share = float(np.clip(good.mean() if len(good) else 0.5, 1e-3, 1 - 1e-3))
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(good)) < 2:
        return QualityModel(bias, [], [], [], {})
    width = measures.shape[1]
    edges = [_edges(measures[:, j], BINS) for j in range(width)]
    coarse = [_edges(measures[:, j], PAIR_BINS) for j in range(width)]
    fine = [np.searchsorted(edges[j], measures[:, j]) for j in range(width)]
    rough = [np.searchsorted(coarse[j], measures[:, j]) for j in range(width)]
    total = np.full(len(good), bias)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return chance - good, chance * (1 - chance)

    tables = [np.zeros(len(e) + 1) for e in edges]
    for _ in range(rounds):
        for j, table in enumerate(tables):
            sums = [np.bincount(fine[j], x, len(table)) for x in (*errors(), np.ones(len(good)))]
            step = rate * _tree(*sums)
            table += step
            total += step[fine[j]]

    def cells(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        place = rough[a] * shape[1] + rough[b]
        return _quadrants(*[np.bincount(place, x, shape[0] * shape[1]).reshape(shape)
                            for x in (*errors(), np.ones(len(good)))])

    gains = {pair: cells(*pair)[0] for pair in combinations(range(width), 2)}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    pairs = {(a, b): np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1)) for a, b in chosen}
    for _ in range(rounds // 3):
        for (a, b), table in pairs.items():
            step = rate * cells(a, b)[1]
            table += step
            total += step[rough[a], rough[b]]
    return QualityModel(bias, edges, coarse, tables, pairs)


def _measures(batch: pa.RecordBatch) -> np.ndarray:
    """The measures of each text of a batch."""
    return np.array([measure(t.as_py() or "") for t in batch.column("text")]).reshape(-1, len(MEASURES))


def train_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on the documents of up to ``rows`` labels, taken in the order of a hash of their id.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good texts. Labels without a document
    or a value take no part; of repeated labels the lower one counts.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    known = (texts(docs).join(F.broadcast(chosen), "doc_id")  # at most ``rows`` rows
             .select("doc_id", F.col("quality").cast("long").alias("quality"), "text"))

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": b.column("doc_id"), "quality": b.column("quality"),
                "measures": pa.array(_measures(b).tolist(), pa.list_(pa.float64()))})

    sample = known.mapInArrow(rows_of, "doc_id long, quality long, measures array<double>")
    found = sorted(map(tuple, sample.collect()))
    return train(np.array([m for *_, m in found]).reshape(-1, len(MEASURES)),
                 np.array([q for _, q, _ in found]))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 for each whole text; null and empty texts have
    measures of zero. A column named ``score`` is replaced."""
    plain = docs.drop("score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(model.score(_measures(b)))], names=[*b.schema.names, "score"])

    return plain.mapInArrow(scored, T.StructType([*plain.schema, T.StructField("score", T.DoubleType())]))
