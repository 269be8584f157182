"""Encoding and decoding text columns with a byte-pair tokenizer file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.bpe import Decoder, encoder_of
from starloom.llm.tables import texts

PIECE = 65_536  #: tokens decoded at a time
ROWS = 500      #: documents that a worker holds in both forms


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for b in batches:
        for at in range(0, b.num_rows, ROWS):
            yield b.slice(at, ROWS)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text; no ids for an empty or null one."""
    with open(tokenizer, encoding="utf-8") as f:
        content = f.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(content)
        for b in few_rows(batches):
            tokens = list(encoder.encode(t.as_py() for t in b.column(1)))
            ends = np.cumsum([0, *(len(t) // 4 for t in tokens)]).astype(np.int32)
            flat = np.frombuffer(b"".join(tokens), "<i4")
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                names=["doc_id", "ids"])

    return texts(docs).mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_ids(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for, special tokens included."""
    with open(tokenizer, encoding="utf-8") as f:
        content = f.read()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(encoder_of(content).v)
        for b in few_rows(batches):
            out = []
            for ids in b.column(1):
                values = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
                parts = [decoder.push(values[at:at + PIECE].tolist())
                         for at in range(0, len(values), PIECE)]
                out.append("".join(parts) + decoder.close())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(out, pa.string())],
                names=["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(
        decoded, "doc_id long, ids array<int>, text string")
