"""Byte-level BPE: encode documents to token ids and decode them again.

The merge ranks of a published vocabulary are serialised as a sentencepiece BPE
model: every byte becomes one character, a token's score is its negative rank, and
the text is not normalised.  Merging the best-scored pair first is then the same as
merging the lowest rank first.  Text is split into pre-tokens before the encoding.
"""

from __future__ import annotations

import base64
import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from clickmart.llm.word_cache import ChunkCache

# About 160 bytes each, in every Python worker.
CACHED_CHUNKS = 150_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte b is written as this character plus b, which keeps clear of white space and of
# the characters that have a meaning to sentencepiece.
_FIRST_CHARACTER = 0x100
_AS_CHARACTERS = {b: chr(_FIRST_CHARACTER + b) for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in order of rank; the ranks must be 0, 1, 2, ..."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines))))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} have gaps or repeats")
    return [token for _, token in ranked]


def _characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_AS_CHARACTERS)


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    out, rest = bytearray([number << 3 | (2 if isinstance(value, bytes) else 0)]), len(value) if isinstance(value, bytes) else value
    while rest > 127:
        out.append(rest & 127 | 128)
        rest >>= 7
    out.append(rest)
    return bytes(out) + (value if isinstance(value, bytes) else b"")


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece model whose piece ids are the ranks, followed by the unknown piece."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _field(1, _characters(t).encode()) + _field(2, float(-rank)) + _field(3, normal)) for rank, t in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces))
    # No dummy prefix, no removed or escaped blanks.
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normaliser)


class ByteBpe:
    """Encodes texts with a serialised model, one pre-token at a time."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Rank vocabularies and sentencepiece agree on what white space is only by this property.
        self._split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self._uneven = regex.compile(r"\p{White_Space} |\ \p{White_Space}|^\ |\ $")
        self._cache = ChunkCache(self._encode_chunks, CACHED_CHUNKS)
        # A pre-token that is itself in the vocabulary is that token, even where no merges lead to it.
        size = self._pieces.get_piece_size() - 1
        whole = [self._pieces.id_to_piece(i) for i in range(size)]
        self._whole = {p: [i] for i, (p, ids) in enumerate(zip(whole, self._pieces.encode(whole))) if ids != [i]}

    def _encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        split = [[_characters(t.encode()) for t in self._split.findall(c)] for c in chunks]
        flat = [t for tokens in split for t in tokens]
        ids = iter([self._whole.get(t, found) for t, found in zip(flat, self._pieces.encode(flat, num_threads=1))])
        for tokens in split:
            yield np.array([i for _ in tokens for i in next(ids)], dtype="<i4").tobytes()

    def _chunks(self, text: str) -> list[str]:
        """Parts that the pattern splits alike on their own: it always splits before a single blank."""
        if self._uneven.search(text):
            return self._split.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + part for part in rest]]

    def encode(self, texts: list[str]) -> list[bytes]:
        return self._cache(self._chunks(t) for t in texts)


@functools.lru_cache(maxsize=2)
def _coder(model: bytes) -> ByteBpe:
    return ByteBpe(model)


def _offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``ids`` of batches with ``doc_id`` and ``text``."""
    coder = _coder(model)
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            coded = coder.encode([t or "" for t in part.column("text").to_pylist()])
            lengths = np.array([len(c) // 4 for c in coded], dtype=np.int64)
            ids = pa.ListArray.from_arrays(_offsets(lengths), pa.array(np.frombuffer(b"".join(coded), dtype="<i4")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], table: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Batches with ``doc_id`` and ``ids``, and the bytes ``decoded`` from these."""
    tokens = pa.array(table, type=pa.binary())
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            ids = part.column("ids")
            lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            spelled = pa.ListArray.from_arrays(_offsets(lengths), tokens.take(ids.flatten()))
            joined = pc.if_else(ids.is_valid(), pc.binary_join(spelled, b""), None)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, joined], ["doc_id", "ids", "decoded"])


def encode(documents: DataFrame, ranks_path: str | None = None, with_decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text, without special tokens.

    ``with_decoded`` adds what ``decode`` returns, from the same Python workers: a plan
    with both functions keeps twice as many of them.  ``ranks_path`` defaults to the 50k
    vocabulary in the folder TOKENIZER_DIR.  The model is built once on the driver and
    sent to the executors; its size is the vocabulary's.  A null or empty text has no ids;
    repeated rows are encoded one by one; an empty table gives an empty table.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    shared = documents.sparkSession.sparkContext.broadcast((serialise_model(ranks), ranks if with_decoded else None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = shared.value
        coded = _encoded(batches, model)
        return _decoded(coded, table) if with_decoded else coded

    kind = documents.schema["doc_id"].dataType.simpleString()
    decoded = ", decoded binary" if with_decoded else ""
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>{decoded}")


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``, the bytes of each document's tokens in a row.

    Null ``ids`` decode to null.
    """
    table = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(batches, table.value), f"doc_id {kind}, ids array<int>, decoded binary"
    )
