"""Removing passages that stand earlier in the collection, byte by byte.

A byte goes if some 100-byte string over it also starts earlier: in a smaller
document, or earlier in the same one. Sorting every suffix would take several bytes
of shuffle for each byte of text. Instead, each 100-byte string is known by an anchor
inside it, the 20-byte piece with the smallest hash, leftmost of equals. Equal strings
have equal anchors at equal places, and about forty neighbouring strings share one:

1. anchors that occur once are dropped, and with them all text that has no repeat;
2. for the others, the text around the anchor is hashed; equal surroundings are one row
   with their first place, whatever the number of copies;
3. only where an anchor has differing surroundings is their text cut out. They are gone
   through in order of their places, and each 100-byte string in them is looked up
   among those before it;
4. every document learns which of its strings start earlier, and loses their bytes.

Within the rows of one anchor, strings are compared by 64-bit hashes and surroundings by 48-bit ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import texts

LENGTH = 100   #: bytes of a repeated string
PIECE = 20     #: bytes of an anchor

#: An odd factor, its inverse modulo 2**64, and a 64-bit number for each byte.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
BYTE_CODES = np.frombuffer(b"".join(hashlib.blake2b(bytes([b]), digest_size=8).digest()
                                    for b in range(256)), np.uint64)
SEGMENT = 1 << 16  #: text positions hashed at a time


def _powers(factor: int) -> np.ndarray:
    out = np.full(SEGMENT + LENGTH, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


UP, DOWN = _powers(FACTOR), _powers(INVERSE)


def _sums(data: np.ndarray) -> np.ndarray:
    """Sums of the byte numbers before each position, weighted by place; at most a segment of data."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * UP[:len(data)], out=sums[1:])
    return sums


def _mixed(out: np.ndarray) -> np.ndarray:
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(29))


def rolling_hashes(data: np.ndarray, length: int, sums: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the bytes from each position on; ``data`` is at most a segment long."""
    sums = _sums(data) if sums is None else sums
    return _mixed((sums[length:] - sums[:-length]) * DOWN[:len(data) - length + 1])


def anchors_of(data: np.ndarray, length: int, piece: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, first string, number of strings and hash of the surroundings for each anchor of a text."""
    span = length - piece + 1
    place = np.uint64(2 * SEGMENT - 1)
    hashes, firsts, counts, around = [], [], [], []
    for at in range(0, len(data) - length + 1, SEGMENT - length):
        part = data[at:at + SEGMENT]
        if len(part) < length:
            break
        sums = _sums(part)
        full = rolling_hashes(part, piece, sums)
        least = (full & ~place) | np.arange(len(full), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            rest = span - width
            least = np.minimum(least[:-rest], least[rest:])
        least = (least & place).astype(np.int64)[:SEGMENT - length]
        starts = np.flatnonzero(np.diff(least, prepend=-1))
        hashes.append(full[least[starts]] >> np.uint64(16))  # 48 bits are enough to tell anchors apart
        firsts.append(starts + at)
        strings = np.diff(starts, append=len(least))
        counts.append(strings)
        whole = (sums[starts + strings + (length - 1)] - sums[starts]) * DOWN[starts]
        around.append(_mixed(whole + strings.astype(np.uint64)) >> np.uint64(16))  # compared within an anchor
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(c) for c in (hashes, firsts, counts, around))


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of ones."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _find_anchors(length: int, piece: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text in b.column(1):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                rows.append(anchors_of(data, length, piece))
            sizes = [len(r[0]) for r in rows]
            doc = b.column(0).take(pa.array(np.repeat(np.arange(len(rows)), sizes)))
            anchor, at, strings, around = (np.concatenate(c) for c in zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), doc, pa.array(at * length + strings - 1),
                 pa.array(around.view(np.int64))],
                names=["anchor", "doc_id", "spot", "around_hash"])
    return found


def _look_up(length: int):
    """Runs of strings in each surrounding that also start earlier.

    Rows come sorted by anchor and first place; only the strings of the anchor at hand are
    remembered from one batch to the next.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known, before = None, np.zeros(0, np.uint64), (None, None)
        for b in batches:
            # A repeated document brings its rows twice, one after the other.
            keys = list(zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
            b = b.filter(pa.array([k != p for k, p in zip(keys, [before, *keys])], pa.bool_()))
            before = keys[-1] if keys else before
            anchor = b.column(0).to_numpy()
            around = b.column(2)
            if not len(anchor):
                continue
            strings = [np.frombuffer(a.as_buffer(), np.uint8) for a in around]
            sizes = np.array([len(s) - length + 1 for s in strings])
            hashes = np.concatenate([rolling_hashes(s, length) for s in strings])
            flags = np.ones(len(hashes), bool)
            flags[np.unique(hashes, return_index=True)[1]] = False
            ends = np.cumsum(sizes)
            if last == anchor[0]:
                same = ends[np.searchsorted(anchor != last, True) - 1] if (anchor != last).any() else ends[-1]
                flags[:same] |= np.isin(hashes[:same], known)
            else:
                known = np.zeros(0, np.uint64)
            if last != anchor[-1]:
                known = np.zeros(0, np.uint64)
            last = anchor[-1]
            begin = np.flatnonzero(anchor == last)[0]
            own = slice(ends[begin] - sizes[begin], None)
            known = np.concatenate([known, hashes[own][~flags[own]]])
            row = np.repeat(np.arange(len(anchor)), sizes)
            separate = np.insert(flags, ends[:-1], False)  # so that no run spans two rows
            start, end = runs_of(separate)
            owner = np.insert(row, ends[:-1], -1)[start]
            offset = (ends - sizes)[owner] + owner
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[owner]), b.column(1).take(pa.array(owner)),
                 pa.array((start - offset).astype(np.int32)), pa.array((end - offset).astype(np.int32))],
                names=["anchor", "around_hash", "from", "to"])
    return found


def _cut_out(length: int):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, spans, rest = [], [], []
            for text, runs in zip(b.column(1), b.column(2).to_pylist()):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                gone = np.zeros(len(data) + 1, np.int32)
                for run in runs or ():
                    gone[min(run["from"], len(data))] += 1
                    gone[min(run["to"] + length - 1, len(data))] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                start, end = runs_of(gone)
                sizes.append(len(data))
                spans.append([{"start": s, "end": e} for s, e in zip(start.tolist(), end.tolist())])
                rest.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(rest, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])
    return kept


def _at(spot: Column, length: int) -> Column:
    """Where the first string of an anchor's spot starts."""
    return F.floor(spot / length).cast("int")


def _strings(spot: Column, length: int) -> Column:
    """How many strings an anchor's spot has."""
    return (spot % length + 1).cast("int")


def _pieces_at(whole: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes around each anchor of a document's ``places``."""
    data = F.col("text").cast("binary")
    return (whole.join(places, F.struct(whole.doc_id) == places.of_doc)
            .select("doc_id", F.explode(F.transform("places", lambda p: F.struct(
                p.anchor.alias("anchor"), p.spot.alias("spot"), p.around_hash.alias("around_hash"),
                F.substring(data, _at(p.spot, length) + 1, _strings(p.spot, length) + (length - 1))
                .alias("around")))).alias("p"))
            .select("doc_id", "p.*"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, piece: int = PIECE) -> DataFrame:
    """Each text, as UTF-8 bytes, without the bytes of strings that start earlier.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal runs: start, and end exclusive) and
    ``kept`` (the other bytes). Null and empty texts have no bytes. Documents are ordered by
    ``doc_id``, null first. Rows that repeat another are one document, answered alike; of rows
    that share a ``doc_id`` with different texts, each also loses what the others lose.
    """
    # A spot is an anchor's first string and its number of strings in one number, which the
    # largest shuffles carry. Documents are matched by a struct of their id: null ids are equal in it, and rows grouped
    # by it already lie where the join needs them.
    whole = texts(docs)
    anchors = whole.mapInArrow(_find_anchors(length, piece),
                               "anchor long, doc_id long, spot long, around_hash long")
    # Never null; Spark would work that out for some uses only, and then shuffle the anchors for each.
    anchors = anchors.where("anchor is not null and around_hash is not null")
    repeated = (anchors.groupBy("anchor").agg(F.count("*").alias("n"))
                .where("n > 1").select("anchor"))
    around = anchors.join(repeated, "anchor")
    place = F.struct("doc_id", "spot")
    # One column, used by all that follows, so that a single shuffle serves them.
    distinct = around.groupBy("anchor", "around_hash").agg(F.min(place).alias("first"))
    several = distinct.groupBy("anchor").agg(F.count("first").alias("n")).where("n > 1").select("anchor")
    differing = (distinct.join(several, "anchor")
                 .groupBy(F.struct("first.doc_id").alias("of_doc"))
                 .agg(F.collect_list(F.struct("anchor", "first.spot", "around_hash")).alias("places")))
    earlier = (_pieces_at(whole, differing, length)
               .select("anchor", "around_hash", "around", "doc_id", "spot")
               .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "spot")
               .mapInArrow(_look_up(length), "anchor long, around_hash long, `from` int, `to` int")
               .groupBy("anchor", "around_hash")
               .agg(F.collect_list(F.struct("from", "to")).alias("runs")))
    known = distinct.select("anchor", "around_hash", "first").join(
        earlier, ["anchor", "around_hash"], "left")
    own = (around.select("anchor", "around_hash", "doc_id", "spot")
           .join(known, ["anchor", "around_hash"]))
    all_of_it = F.array(F.struct(F.lit(0).alias("from"), _strings(F.col("spot"), length).alias("to")))
    gone = own.select("doc_id", _at(F.col("spot"), length).alias("at"), F.explode(
        F.when(place.eqNullSafe(F.col("first")), F.col("runs")).otherwise(all_of_it)).alias("run"))
    by_doc = (gone.groupBy(F.struct("doc_id").alias("of_doc"))
              .agg(F.collect_list(F.struct((F.col("at") + F.col("run.from")).alias("from"),
                                           (F.col("at") + F.col("run.to")).alias("to"))).alias("runs")))
    return (whole.join(by_doc, F.struct(whole.doc_id) == by_doc.of_doc, "left")
            .select("doc_id", "text", "runs")
            .mapInArrow(_cut_out(length), "doc_id long, n_bytes long, "
                        "removed array<struct<start: long, end: long>>, kept binary"))
