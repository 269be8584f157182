"""Byte-pair encoding as a bounded-lookahead transducer, and its incremental decoder.

A merge list turns a word into tokens by always joining the pair that comes
first in the list. A row of tokens is what the list gives for a word exactly if
every two neighbours are what it gives for their joined text. So the encoding of
each prefix of a word is the encoding of a shorter prefix plus one token, and no
token is longer than the longest in the vocabulary. That length is the sufficient
lookahead: once all prefixes ending within it go back to one common prefix, the
tokens up to there can no longer change and leave the transducer. Its memory is
that window, whatever the length of the word.

Short words, nearly all of a text, are encoded in numpy batches and remembered
in a bounded table.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex

NONE = np.int32(2**31 - 1)
LONGEST_BATCHED = 48          #: longer words go through the transducer
REMEMBERED_WORDS = 600_000    #: beyond this size, the word table keeps only words of the text at hand
BLOCK_CHARACTERS = 2_000_000  #: texts are encoded together up to this size

#: White space of the tokenizer's patterns that str.split() would cut differently.
NOT_SPACE = re.compile("[\x1c-\x1f]")
WORDS = re.compile("[^\t-\r \x85\xa0  -     　]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Merge list, symbols and word patterns of a byte-level tokenizer file with word ends."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*ids.items(), *self.special.items()]}
        self.decoder = (spec.get("decoder") or {}).get("type")
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols], dtype=np.int32)
        self.last = np.array([ids[s + self.end] for s in symbols], dtype=np.int32)
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in
                 (m if isinstance(m, list) else m.split(" ") for m in model["merges"])]
        self.base = max(self.strings) + 1
        self.merges = {(a, b): (rank, new) for rank, (a, b, new) in enumerate(pairs)}
        #: Pair keys in order, with a last one that no pair reaches, and their ranks and results.
        keys = np.array([a * self.base + b for a, b in self.merges] + [self.base**2], dtype=np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = np.array([r for r, _ in self.merges.values()] + [NONE], dtype=np.int32)[order]
        self.results = np.array([n for _, n in self.merges.values()] + [0], dtype=np.int32)[order]
        self.lengths = {i: len(s.removesuffix(self.end)) for s, i in ids.items()}
        self.lookahead = max(self.lengths.values())
        self.by_text = ids
        self.symbols = symbols
        pre = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pre["pattern"]["Regex"])
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") \
            if self.special else None


def merged(symbols: list[int], merges: dict) -> list[int]:
    """The merge list applied to a few symbols: the first pair of the list, leftmost, each time."""
    out = list(symbols)
    while len(out) > 1:
        rank, at, new = min((*(merges.get((a, b)) or (NONE, 0))[:1], i,
                             (merges.get((a, b)) or (0, 0))[1])
                            for i, (a, b) in enumerate(zip(out, out[1:])))
        if rank == NONE:
            break
        out[at:at + 2] = [new]
    return out


class Transducer:
    """Encodes one word of any length, symbol by symbol, and emits tokens once they are stable."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.stand = lru_cache(100_000)(self._stand)

    def _stand(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when the merge list sees their joined text."""
        return merged(self._bytes(left) + self._bytes(right), self.v.merges) == [left, right]

    def _bytes(self, token: int) -> list[int]:
        text = self.v.strings[token]
        ended = bool(self.v.end) and text.endswith(self.v.end)
        inner = [self.v.by_text[c] for c in text.removesuffix(self.v.end)]
        return inner[:-1] + [self.v.by_text[text.removesuffix(self.v.end)[-1] + self.v.end]] \
            if ended else inner

    def encode(self, data: Iterable[int]) -> Iterator[int]:
        """Tokens of a word given as bytes."""
        v = self.v
        #: Per prefix within the lookahead: (number of symbols, last token, prefix before it).
        window: deque = deque([(0, None, None)], maxlen=v.lookahead + 1)
        text, held, root = "", None, window[0]
        for byte in (*data, None):
            if held is not None:
                text = (text + v.symbols[held])[-v.lookahead:]
                node = self._extend(window, text, v.end if byte is None else "")
                window.append(node)
                if byte is None:
                    yield from self._back(node, root)
                elif node[0] % v.lookahead == 0:
                    common = self._common(window)
                    yield from self._back(common, root)
                    root = common
                    self._cut(window, root)
            held = byte

    def _extend(self, window: deque, text: str, end: str) -> tuple:
        at = window[-1][0] + 1
        for size in range(min(len(text), at), 0, -1):
            token = self.v.by_text.get(text[-size:] + end)
            if token is None or len(merged(self._bytes(token), self.v.merges)) > 1:
                continue
            before = window[-size]
            if before is not None and before[0] == at - size and (
                    before[1] is None or before[0] == 0 or self.stand(before[1], token)):
                return (at, token, before)
        raise ValueError("the vocabulary lacks a symbol for a byte")

    @staticmethod
    def _common(window: deque) -> tuple:
        """The longest prefix that all prefixes within the window go back to."""
        nodes = {n[0]: n for n in window}
        while len(nodes) > 1:
            longest = nodes.pop(max(nodes))
            nodes[longest[2][0]] = longest[2]
        return next(iter(nodes.values()))

    @staticmethod
    def _back(node: tuple, root: tuple) -> list[int]:
        out = []
        while node[0] > root[0]:
            out.append(node[1])
            node = node[2]
        return out[::-1]

    @staticmethod
    def _cut(window: deque, root: tuple) -> None:
        """Forget what lies before the common prefix, so that no chain grows with the word."""
        kept: dict[int, tuple] = {root[0]: (root[0], root[1], None)}

        def copy(node):
            chain = []
            while node[0] not in kept:
                chain.append(node)
                node = node[2]
            for n in reversed(chain):
                kept[n[0]] = (n[0], n[1], kept[n[2][0]])
            return kept[chain[0][0]] if chain else kept[node[0]]

        for i, node in enumerate(window):
            if node[0] >= root[0]:
                window[i] = copy(node)


class Encoder:
    """Texts to token ids, as little-endian 32-bit integers in bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.transducer = Transducer(vocabulary)
        self.words: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of each text, special tokens in the text included."""
        block: list[str] = []
        size = 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK_CHARACTERS:
                yield from self._block(block)
                block, size = [], 0
        yield from self._block(block)

    def _block(self, texts: list[str]) -> list[bytes]:
        special = self.v.specials
        parts = [special.split(t) if special and special.search(t) else [t] for t in texts]
        words = [[WORDS.findall(p) if NOT_SPACE.search(p) else p.split() for p in own[::2]]
                 for own in parts]
        self.learn(set().union(*(w for own in words for w in own)))
        ids = self.words.__getitem__
        out = []
        for own, plain in zip(parts, words):
            tokens = [b"".join(map(ids, w)) for w in plain]
            for i, name in enumerate(own[1::2]):
                tokens[i] += np.array([self.v.special[name]], "<u4").tobytes()
            out.append(b"".join(tokens))
        return out

    def learn(self, words: set[str]) -> None:
        """Encode the words that the table lacks."""
        new = list(words - self.words.keys())
        if len(self.words) + len(new) > REMEMBERED_WORDS:  # keep what the text at hand uses
            self.words = {w: self.words[w] for w in words & self.words.keys()}
        plain = unicodedata.normalize("NFC", "\n".join(new))
        plain = plain.lower() if "Σ" not in plain else "".join(c.lower() for c in plain)
        pieces: list[str] = []
        owner: list[int] = []
        for i, word in enumerate(plain.split("\n") if new else ()):
            if word.isalpha():
                pieces.append(word)
                owner.append(i)
            elif word[:-1].isalpha() and not word[-1].isalnum():  # letters and one mark after them
                pieces += word[:-1], word[-1]
                owner += i, i
            else:
                found = self.v.pieces.findall(word)
                pieces += found
                owner += [i] * len(found)
        ids = [b""] * len(new)
        for i, tokens in zip(owner, self._pieces("\n".join(pieces).encode().split(b"\n"))):
            ids[i] += tokens
        self.words.update(zip(new, ids))

    def _pieces(self, pieces: list[bytes]) -> list[bytes]:
        out = [b""] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        for i in np.flatnonzero(sizes > LONGEST_BATCHED):
            out[i] = np.fromiter(self.transducer.encode(pieces[i]), "<u4").tobytes()
        for low in range(0, LONGEST_BATCHED, 4):  # a batch of words of similar length
            group = np.flatnonzero((low < sizes) & (sizes <= low + 4)).tolist()
            if group:
                for i, tokens in zip(group, self._batch([pieces[i] for i in group], low + 4)):
                    out[i] = tokens
        return out

    def _rank(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = a.astype(np.int64) * self.v.base + b
        key[(a < 0) | (b < 0)] = -1
        at = np.searchsorted(self.v.keys, key)
        there = self.v.keys[at] == key
        return np.where(there, self.v.ranks[at], NONE), self.v.results[at]

    def _batch(self, words: list[bytes], width: int) -> list[bytes]:
        """The merge list on many short words at once; each round joins one pair of each word."""
        n = len(words)
        sizes = np.fromiter(map(len, words), np.int64, n)
        data = np.array(words, f"S{width}").view(np.uint8).reshape(n, width)
        tokens = self.v.inner[data]
        row = np.arange(n)
        tokens[row, sizes - 1] = self.v.last[data[row, sizes - 1]]
        tokens[np.arange(width) >= sizes[:, None]] = -1
        done = np.full((n, width), -1, dtype=np.int32)
        ranks, results = self._rank(tokens[:, :-1], tokens[:, 1:])
        while len(row):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(row), np.int64)
            k = np.arange(len(row))
            ended = ranks[k, at] == NONE if ranks.shape[1] else np.ones(len(row), bool)
            if ended.any():
                done[row[ended], :tokens.shape[1]] = tokens[ended]
                go = ~ended
                row, tokens, ranks, results, at = row[go], tokens[go], ranks[go], results[go], at[go]
                if not len(row):
                    break
                k = np.arange(len(row))
            tokens[k, at] = results[k, at]
            column = np.arange(tokens.shape[1] - 1)
            tokens = np.take_along_axis(tokens, column + (column > at[:, None]), axis=1)
            column = column[:-1]
            moved = column + (column > at[:, None])
            ranks = np.take_along_axis(ranks, moved, axis=1)
            results = np.take_along_axis(results, moved, axis=1)
            for place in (at - 1, at):  # only the pairs beside the new token change
                ok = (place >= 0) & (place < ranks.shape[1])
                r, p = k[ok], place[ok]
                ranks[r, p], results[r, p] = self._rank(tokens[r, p], tokens[r, p + 1])
        kept = done >= 0
        flat = done[kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


class Decoder:
    """Token ids to text, piece by piece.

    A file without a decoder joins the tokens' own strings by spaces. With a
    byte-level decoder the bytes go through an incremental UTF-8 state machine:
    a character that a piece leaves unfinished waits for the next one.
    """

    def __init__(self, vocabulary: Vocabulary):
        import codecs
        self.v = vocabulary
        self.bytes = {c: b for b, c in enumerate(vocabulary.symbols)}
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def push(self, ids: list[int]) -> str:
        """Text that these ids complete."""
        if self.v.decoder is None:
            text = " ".join(map(self.v.strings.__getitem__, ids))
            text, self.begun = " " * (self.begun and bool(ids)) + text, self.begun or bool(ids)
            return text
        data = bytearray()
        for i in ids:
            text = self.v.strings[i]
            data += bytes(self.bytes[c] for c in text.removesuffix(self.v.end) if c in self.bytes)
            data += b" " * bool(self.v.end and text.endswith(self.v.end))
        return self.state.decode(bytes(data))

    def close(self) -> str:
        """What an unfinished character at the end leaves, and a fresh start."""
        text = self.state.decode(b"", True)
        self.state.reset()
        self.begun = False
        return text


@lru_cache(2)
def encoder_of(content: str) -> Encoder:
    """One encoder, with its word table, for each worker process and tokenizer file."""
    return Encoder(Vocabulary(content))
