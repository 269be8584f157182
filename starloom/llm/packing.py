"""Packing token rows into training windows by non-negative least squares.

A document longer than the window fills whole windows by itself; what is left of
each document is a piece shorter than one. Pieces are packed in blocks of bounded
size: their lengths are counted in classes of a 32nd of the window, the shallow
combinations of classes that fill a window are enumerated, and non-negative least
squares gives how often to use each so that the uses add up to the counts. The
rounded solution is carried out; the residual pieces fill the gaps, cut where
needed, and are then packed one after another. What doesn't fill a window goes on
to the next block. The last tokens of a partition form sequences whose lengths are
powers of two, which need no padding either.

No shuffle takes place: each task packs the documents it reads, and a repeated task
gives the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starloom.llm.bpe import encoder_of
from starloom.llm.tables import texts

CLASSES = 32          #: length classes of a window
DEPTH = 4             #: pieces in an enumerated combination, at most
BLOCK_PIECES = 4096   #: pieces packed together

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


@lru_cache(4)
def fillings(classes: int = CLASSES, depth: int = DEPTH) -> np.ndarray:
    """One row for each way to fill a window with up to ``depth`` pieces: pieces per class."""
    rows = []

    def extend(parts: list[int], left: int) -> None:
        if not left:
            rows.append(np.bincount(parts, minlength=classes + 1)[1:])
        elif len(parts) < depth:
            for part in range(min(left, parts[-1] if parts else classes), 0, -1):
                extend([*parts, part], left - part)

    extend([], classes)
    return np.array(rows, dtype=float)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the smallest ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], dtype=bool)
    limit = 1e-9 * max(1.0, np.abs(b).max(initial=0))
    for _ in range(3 * a.shape[1]):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gradient.max(initial=-np.inf) <= limit:
            break
        active[gradient.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if (best[active] > 0).all():
                break
            below = active & (best <= 0)
            step = (x[below] / np.maximum(x[below] - best[below], 1e-300)).min()
            x += step * (best - x)
            active &= x > 1e-12
            x[~active] = 0
        x = best
    return x


class Packer:
    """Packs one partition's token rows; sequences come out as lists of pieces.

    A piece is (document, first token in the document, token bytes, tokens of the document).
    """

    def __init__(self, window: int):
        self.window = window
        self.pieces: list[tuple] = []

    def add(self, doc: int | None, ids: bytes) -> Iterator[list[tuple]]:
        """Take a document; give the sequences that became complete."""
        total, size = len(ids) // 4, self.window * 4
        whole = len(ids) // size * size
        for at in range(0, whole, size):
            yield [(doc, at // 4, ids[at:at + size], total)]
        if whole < len(ids):
            self.pieces.append((doc, whole // 4, ids[whole:], total))
        if len(self.pieces) >= BLOCK_PIECES:
            yield from self.pack()

    def pack(self) -> Iterator[list[tuple]]:
        """Pack the pieces of a block; fewer tokens than a window stay for the next one."""
        sizes = np.array([len(p[2]) // 4 for p in self.pieces])
        classes = -(-sizes * CLASSES // self.window)
        combinations = fillings()
        repeats = nonnegative_least_squares(
            combinations.T, np.bincount(classes, minlength=CLASSES + 1)[1:].astype(float))
        stacks: list[list[tuple]] = [[] for _ in range(CLASSES + 1)]
        for piece, k in zip(self.pieces, classes):
            stacks[k].append(piece)
        windows = []
        for times, row in zip(np.rint(repeats).astype(int), combinations.astype(int)):
            for _ in range(times):
                if any(len(stacks[k + 1]) < n for k, n in enumerate(row) if n):
                    break
                windows.append([stacks[k + 1].pop() for k, n in enumerate(row) for _ in range(n)])
        rest = [p for stack in stacks for p in stack]
        while windows:
            sequence = windows.pop()
            gap = self.window - sum(len(p[2]) // 4 for p in sequence)
            while gap and (rest or windows):  # without residual pieces, another window is taken apart
                rest = rest or windows.pop()
                taken = self._take(rest, gap)
                sequence += taken
                gap -= sum(len(p[2]) // 4 for p in taken)
            if gap:
                rest = sequence
            else:
                yield sequence
        left = sum(len(p[2]) // 4 for p in rest)
        for _ in range(left // self.window):
            yield self._take(rest, self.window)
        self.pieces = rest

    def close(self) -> Iterator[list[tuple]]:
        """Pack what is left, the last tokens in sequences of a power of two."""
        if self.pieces:
            yield from self.pack()
        left = sum(len(p[2]) // 4 for p in self.pieces)
        while left:
            size = 1 << (left.bit_length() - 1)
            yield self._take(self.pieces, size)
            left -= size

    @staticmethod
    def _take(rest: list[tuple], tokens: int) -> list[tuple]:
        """Take pieces of so many tokens from the end of a list, or all; the last one is cut."""
        taken = []
        while tokens and rest:
            doc, start, ids, total = rest.pop()
            if len(ids) > tokens * 4:
                rest.append((doc, start + tokens, ids[tokens * 4:], total))
                ids = ids[:tokens * 4]
            taken.append((doc, start, ids, total))
            tokens -= len(ids) // 4
        return taken


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file that the driver can read; ``end``
    is the id put after each document. Returns one row per piece: document, first
    token in it, length, tokens of the document, sequence, place in the sequence and
    the token ids as little-endian 32-bit integers. An empty or null text is the end id alone.
    Repeated rows are packed as often as they occur; a null ``doc_id`` stays null.
    """
    with open(tokenizer, encoding="utf-8") as f:
        content = f.read()
    ending = np.array([end], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_of(content), Packer(window)
        sequence = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []

        def place(sequences):
            nonlocal sequence
            for pieces in sequences:
                offset = 0
                for doc, start, ids, total in pieces:
                    rows.append((doc, start, len(ids) // 4, total, sequence, offset, ids))
                    offset += len(ids) // 4
                sequence += 1

        def batch():
            columns = list(zip(*rows))
            rows.clear()
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for b in batches:
            ids = encoder.encode(t.as_py() for t in b.column(1))
            for doc, tokens in zip(b.column(0).to_pylist(), ids):
                place(packer.add(doc, tokens + ending))
                if len(rows) >= 2048:
                    yield batch()
        place(packer.close())
        if rows:
            yield batch()

    return texts(docs).mapInArrow(packed, PIECES)
