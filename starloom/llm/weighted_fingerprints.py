"""Document fingerprints by consistent weighted sampling.

A text is a set of words with weights: how often a word occurs times its length, so that
long, telling words count more than short ones. For each of its positions a fingerprint holds
one sampled word with a quantised weight. Two random numbers with a gamma distribution and
one uniform number, all drawn from a hash of the word and the position, decide which word of
a text is sampled; so two texts agree in a position with a chance equal to their generalised
Jaccard similarity, the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import texts

SAMPLES = 64              #: positions of a fingerprint
REMEMBERED_WORDS = 60_000  #: words whose random numbers a worker keeps
WORDS_AT_ONCE = 4_096


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WeightedSampler:
    """Fingerprints of texts; the random numbers of common words are kept in a bounded table."""

    def __init__(self, samples: int = SAMPLES):
        self.samples = samples
        self.rows: dict[str, int] = {}
        self.hashes = np.zeros(REMEMBERED_WORDS + WORDS_AT_ONCE, np.uint64)
        #: Per word and position: the step r, log c - r, and the shift beta.
        self.draws = np.zeros((3, len(self.hashes), samples), np.float32)

    def _learn(self, words: list[str]) -> np.ndarray:
        """Rows of the table for up to ``WORDS_AT_ONCE`` words."""
        if len(self.rows) > REMEMBERED_WORDS:
            self.rows.clear()
        new = [w for w in words if w not in self.rows]
        if len(self.rows) + len(new) > len(self.hashes):
            self.rows.clear()
            new = words
        if new:
            begin = len(self.rows)
            self.rows.update(zip(new, range(begin, begin + len(new))))
            at = slice(begin, begin + len(new))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, new), np.uint64, len(new))
            self.hashes[at] = hashes
            seeds = hashes[:, None] + np.arange(1, self.samples + 1, dtype=np.uint64) * np.uint64(
                0x9E3779B97F4A7C15)
            uniform = []
            for number in range(3):
                bits = _mix(seeds + np.uint64(number * 0x632BE59BD9B4E019 % 2**64))
                uniform += [((bits >> np.uint64(s)) & np.uint64(0xFFFFFFFF)).astype(np.float32) for s in (0, 32)]
            one, two, three, four, five = ((u + np.float32(0.5)) / np.float32(2**32) for u in uniform[:5])
            step = -np.log(one * two)
            self.draws[0, at], self.draws[1, at] = step, np.log(-np.log(three * four)) - step
            self.draws[2, at] = five
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def fingerprint(self, text: str) -> np.ndarray:
        """16 bits for each position; all zero for a text without words."""
        counts = Counter(text.lower().split())
        words = sorted(counts)
        least = np.full(self.samples, np.inf, np.float32)
        chosen = np.zeros(self.samples, np.uint64)
        for begin in range(0, len(words), WORDS_AT_ONCE):
            part = words[begin:begin + WORDS_AT_ONCE]
            rows = self._learn(part)
            weight = np.log(np.array([counts[w] * len(w) for w in part], np.float32))[:, None]
            step, start, shift = self.draws[0, rows], self.draws[1, rows], self.draws[2, rows]
            level = np.floor(weight / step + shift)
            value = start - step * (level - shift)
            best = value.argmin(axis=0)
            at = np.arange(self.samples)
            sample = _mix(self.hashes[rows[best]] + level[best, at].astype(np.int64).view(np.uint64))
            better = value[best, at] < least
            least = np.where(better, value[best, at], least)
            chosen = np.where(better, sample | np.uint64(1), chosen)
        return (chosen & np.uint64(0xFFFF)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal positions, an estimate of the generalised Jaccard similarity."""
    return float((a == b).mean())


def fingerprints(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hexadecimal, four digits a position) of each whole text."""

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(samples)
        for b in batches:
            prints = [sampler.fingerprint(t.as_py()).tobytes().hex() for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints, pa.string())],
                                             names=["doc_id", "fingerprint"])

    return texts(docs).mapInArrow(sampled, "doc_id long, fingerprint string")


def in_turn(docs: DataFrame, parts: int) -> DataFrame:
    """Documents dealt out by descending ``doc_id``, each part followed by the next part's first one.

    Returns ``doc_id``, ``text`` and ``ahead``; rows with ``ahead`` only show what comes next. After
    the last part comes the first document of all. Rows lie in order within partitions. Nulls come
    last, and rows that share an id in the order of their texts. Cut points are quantiles of the
    ids, so a part holds about as many documents as any other and each text is moved once.
    """
    place = F.coalesce("doc_id", F.lit(-(2**63)))
    placed = texts(docs).withColumn("place", place)
    cuts = placed.approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    cuts = np.unique(np.array(cuts, float))

    @F.pandas_udf("int")
    def part_of(places):
        import pandas as pd
        return pd.Series(len(cuts) - np.searchsorted(cuts, places.to_numpy(float), side="left"), dtype="int32")

    dealt = placed.withColumn("part", part_of("place"))
    firsts = sorted((r.part, r.first) for r in  # one row per part
                    dealt.groupBy("part").agg(F.max("place").alias("first")).collect())
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    spark = docs.sparkSession
    shown = F.broadcast(spark.createDataFrame(before, "place long, shown_to int"))
    both = F.array(F.struct(F.col("part"), F.lit(False).alias("ahead")),
                   F.struct(F.col("shown_to").alias("part"), F.lit(True).alias("ahead")))
    return (dealt.join(shown, "place", "left")
            .select("doc_id", "text", "place", F.explode(
                F.when(F.col("shown_to").isNull(), F.slice(both, 1, 1)).otherwise(both)).alias("to"))
            .select("doc_id", "text", "place", "to.part", "to.ahead")
            .repartitionById(len(cuts) + 1, "part")
            .sortWithinPartitions("ahead", F.desc("place"), "text")
            .select("doc_id", "text", "ahead"))


def compare_with_next(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """How a fingerprint changes when the last third of a text is replaced.

    In the edited text the last third of the characters gives way to as many from the start of
    the next document in descending order of ``doc_id``. Returns ``doc_id``, ``n_chars``, ``edited``
    (the text), both fingerprints, and ``near_edited`` and ``near_next``, the likeness of the text's
    fingerprint to those of the edited text and of the next document. A null text is empty; two
    texts without words are alike. The order of nulls and repeated ids is that of ``in_turn``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(samples)
        held, done = None, False
        for b in batches:
            out = []
            for doc, text, ahead in zip(b.column(0), b.column(1), b.column(2)):
                if done:
                    break
                text = text.as_py()
                mine = sampler.fingerprint(text)
                if held:
                    last, own, own_print = held
                    cut = len(own) // 3
                    edited = own[:len(own) - cut] + text[:cut]
                    changed = sampler.fingerprint(edited)
                    out.append((last, len(own), edited, own_print.tobytes().hex(), changed.tobytes().hex(),
                                likeness(own_print, changed), likeness(own_print, mine)))
                held, done = (doc.as_py(), text, mine), ahead.as_py()
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    return in_turn(docs, parts).mapInArrow(
        compared, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")
