"""Personal data in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards (by their check digit) and
phone numbers. The random field labels words from their shapes and those of their neighbours;
it is trained on a small labelled table and finds further spans of the same kinds that the
patterns are too strict for. Only words with a digit or an @ can belong to a span, so a text
is cut into runs of such words. Every other word is outside for certain, which makes the
runs independent of each other; they are decoded by Viterbi's algorithm in numpy batches
of equal length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import texts

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCS = 4000   #: documents read for the labelled table, at most
LONGEST_RUN = 64       #: words decoded together; longer runs are cut

Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")


def emails(text: str) -> Iterator[Span]:
    """Addresses around each @, the local part as far left as it goes."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if domain and start < at:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", at + 1)


def passes_check(digits: str) -> bool:
    """The Luhn check: every second digit from the right is doubled."""
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans by the fixed patterns, by kind and start; a match that fails its check is dropped."""
    found = list(emails(text))
    if DIGITS.search(text):
        for m in IP.finditer(text):
            if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 13:
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_check(digits):
                    found.append(("card", *m.span()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 9 <= len(DIGITS.findall(m[0])) <= 15:
                    found.append(("phone", *m.span()))
    return found


# -- the random field ------------------------------------------------------------------------

LABELS = ("O", *(f"{mark}-{kind}" for kind in KINDS for mark in "BI"))
TELLTALE = re.compile(r"[0-9@]\S*")
EDGES = re.compile(r"^[^\w+(@]*|[^\w)]*$")


def runs_of_words(text: str) -> list[list[tuple[int, int]]]:
    """Start and end of the words with a digit or an @, in runs of neighbouring words."""
    runs: list[list[tuple[int, int]]] = []
    last = -2
    for m in TELLTALE.finditer(text):
        start = m.start()
        while start > last and start and not text[start - 1].isspace():
            start -= 1
        if runs and len(runs[-1]) < LONGEST_RUN and text[last:start].isspace() and start - last <= 2:
            runs[-1].append((start, m.end()))
        else:
            runs.append([(start, m.end())])
        last = m.end()
    return runs


def shape(word: str) -> str:
    """Digits as 9 and letters as a, each run shortened to three; other characters as they are."""
    plain = "".join("9" if c.isdigit() else "a" if c.isalpha() else c for c in word[:40])
    return re.sub(r"(.)\1{3,}", r"\1\1\1", plain)


def features(words: list[str]) -> list[list[str]]:
    """What the field knows of each word of a run."""
    shapes = [shape(w) for w in words]
    out = []
    for i, word in enumerate(words):
        digits = sum(c.isdigit() for c in word)
        out.append(["bias", f"shape {shapes[i]}", f"digits {min(digits, 20)}", f"marks {re.sub('[a9]+', '', shapes[i])}",
                    f"first {shapes[i][:1]}", f"before {shapes[i - 1] if i else ''}",
                    f"after {shapes[i + 1] if i + 1 < len(words) else ''}"])
    return out


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class ShapeField:
    """A linear-chain conditional random field over hashed or known word features."""

    def __init__(self, index: dict[str, int], weights: np.ndarray, steps: np.ndarray):
        self.index, self.weights, self.steps = index, weights, steps

    def scores(self, runs: list[list[list[str]]]) -> np.ndarray:
        """Label scores of each word, for runs of one length."""
        out = np.zeros((len(runs), len(runs[0]), len(LABELS)))
        for i, run in enumerate(runs):
            for j, names in enumerate(run):
                out[i, j] = self.weights[[self.index[n] for n in names if n in self.index]].sum(axis=0)
        return out

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best labels of each run, by Viterbi's algorithm over the whole batch."""
        best, back = scores[:, 0], []
        for j in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.steps
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, j]
        labels = [best.argmax(axis=1)]
        for from_ in reversed(back):
            labels.append(from_[np.arange(len(scores)), labels[-1]])
        return np.stack(labels[::-1], axis=1)

    def spans(self, batch: list[str]) -> list[list[Span]]:
        """Spans of each text."""
        by_length = defaultdict(list)
        for i, text in enumerate(batch):
            for run in runs_of_words(text):
                by_length[len(run)].append((i, run))
        found: list[list[Span]] = [[] for _ in batch]
        for runs in by_length.values():
            for begin in range(0, len(runs), 4096):
                part = runs[begin:begin + 4096]
                labels = self.decode(self.scores([features([batch[i][s:e] for s, e in run]) for i, run in part]))
                for (i, run), row in zip(part, labels):
                    if row.any():
                        found[i] += self._join(batch[i], run, row)
        return found

    @staticmethod
    def _join(text: str, run: list[tuple[int, int]], labels: np.ndarray) -> Iterator[Span]:
        at = 0
        while at < len(run):
            kind, end = LABELS[labels[at]][2:], at + 1
            if kind:
                while end < len(run) and LABELS[labels[end]] == f"I-{kind}":
                    end += 1
                start, stop = run[at][0], run[end - 1][1]
                left, right = EDGES.match(text[start:stop]), EDGES.search(text[start:stop], 1)
                if left.end() < right.start():
                    yield kind, start + left.end(), start + right.start()
            at = end


def train(labelled: Iterable[tuple[str, list[Span]]], steps: int = 150, rate: float = 0.1,
          decay: float = 1e-3) -> ShapeField | None:
    """Fit the field to texts and their spans by its likelihood; None without any span."""
    by_length = defaultdict(lambda: ([], []))
    for text, spans in labelled:
        for run in runs_of_words(text):
            row, before = [], None
            for start, end in run:
                hit = next((s for s in spans if s[1] < end and start < s[2]), None)
                row.append(0 if hit is None else LABELS.index(("I-" if hit is before else "B-") + hit[0]))
                before = hit
            rows, labels = by_length[len(run)]
            rows.append(features([text[s:e] for s, e in run]))
            labels.append(row)
    if not any(any(map(any, labels)) for _, labels in by_length.values()):
        return None
    names = sorted({n for rows, _ in by_length.values() for run in rows for word in run for n in word})
    index = {n: i for i, n in enumerate(names)}
    groups = [(np.array([[[index[n] for n in word] for word in run] for run in rows]), np.array(labels))
              for rows, labels in by_length.values()]
    total = sum(len(y) for _, y in groups)
    k = len(LABELS)
    weights, moves = np.zeros((len(names), k)), np.zeros((k, k))
    second = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(steps):
        gradient = [decay * weights, decay * moves]
        for x, y in groups:
            scores = weights[x].sum(axis=2)
            length = y.shape[1]
            ahead, behind = [scores[:, 0]], [np.zeros((len(y), k))]
            for j in range(1, length):
                ahead.append(_sum_exp(ahead[-1][:, :, None] + moves, 1) + scores[:, j])
                behind.append(_sum_exp(moves + (scores[:, length - j] + behind[-1])[:, None, :], 2))
            behind.reverse()
            norm = _sum_exp(ahead[-1], 1)
            for j in range(length):
                chance = np.exp(ahead[j] + behind[j] - norm[:, None])
                chance[np.arange(len(y)), y[:, j]] -= 1
                for f in range(x.shape[3] if x.ndim == 4 else x.shape[2]):
                    np.add.at(gradient[0], x[:, j, f], chance / total)
                if j:
                    pair = np.exp(ahead[j - 1][:, :, None] + moves + (scores[:, j] + behind[j])[:, None, :]
                                  - norm[:, None, None]).sum(axis=0)
                    np.subtract.at(pair, (y[:, j - 1], y[:, j]), 1)
                    gradient[1] += pair / total
        for value, slope, seen in zip((weights, moves), gradient, second):
            seen += slope**2
            value -= rate * slope / (np.sqrt(seen) + 1e-8)
    return ShapeField(index, weights, moves)


def train_on_documents(docs: DataFrame, rows: int = TRAINING_DOCS) -> ShapeField | None:
    """Train on up to ``rows`` documents, taken by a hash of their id, as the patterns label them."""
    chosen = (docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = texts(docs).join(F.broadcast(chosen), "doc_id").where(F.col("text").rlike("[0-9@]"))
    return train((r.text, pattern_spans(r.text)) for r in found.orderBy("doc_id", "text").collect())


def find_personal_data(docs: DataFrame, field: ShapeField | None) -> DataFrame:
    """``docs`` with ``base_spans`` (by the patterns) and ``spans`` (all) of each whole text.

    A span has ``kind``, ``start`` and ``end`` (exclusive) in code points; spans are ordered by kind,
    as in ``KINDS``, and start. The field adds a span only where no pattern found one. Null
    and empty texts have none. Columns of these two names are replaced.
    """
    order = {kind: i for i, kind in enumerate(KINDS)}
    span = "array<struct<kind: string, start: int, end: int>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def as_rows(spans: list[Span]) -> list[dict]:
        return [{"kind": k, "start": s, "end": e} for k, s, e in spans]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            batch = [t.as_py() or "" for t in b.column("text")]
            base = [pattern_spans(t) for t in batch]
            more = field.spans(batch) if field else [[] for _ in batch]
            every = [sorted(own + [s for s in new if not any(s[1] < o[2] and o[1] < s[2] for o in own)],
                            key=lambda s: (order[s[0]], s[1])) for own, new in zip(base, more)]
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(map(as_rows, base), kind), pa.array(map(as_rows, every), kind)],
                names=[*b.schema.names, "base_spans", "spans"])

    plain = docs.drop("base_spans", "spans")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    return plain.mapInArrow(found, f"{fields}, base_spans {span}, spans {span}")


def mask_personal_data(docs: DataFrame, field: ShapeField | None) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets."""
    found = find_personal_data(docs, field)
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def replaced(state, s):
        between = F.substring(F.col("text"), state["at"] + 1, F.greatest(s.start - state["at"], F.lit(0)))
        mark = F.when(s.start >= state["at"], F.concat(between, F.lit("<"), s.kind, F.lit(">"))).otherwise("")
        return F.struct(F.greatest(s.end, state["at"]).alias("at"), F.concat(state["done"], mark).alias("done"))

    masked = F.aggregate(ordered, start, replaced, lambda state: F.concat(
        state["done"], F.substring(F.col("text"), state["at"] + 1, F.char_length("text"))))
    return found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))).select(*docs.columns)
