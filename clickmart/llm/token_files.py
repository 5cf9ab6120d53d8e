"""Token ids of documents in seekable zstandard files.

Each document is one independent frame holding its ids as little-endian unsigned
32-bit integers.  Behind the frames of a file come a skippable frame with the
documents' ids and the seek table: compressed size, size and checksum of every frame.
A reader finds a document in these tables and decompresses its frame alone; counting
tokens takes the tables alone.  The layout is the public seekable format, so common
zstandard tools read the files too.

Documents are in ascending ``doc_id`` order within a file and from file to file.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.word_cache import ChunkCache

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
CACHED_CHUNKS = 1_000_000  # about 200 MB in each Python worker
FILE_BYTES = 8 << 20
DIRECTORY_MAGIC, TABLE_MAGIC, CLOSING_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CLOSING_BYTES = 9
_HAS_CHECKSUMS = 0x80
_LONE_MARK = re.compile(r"[.,](?<=[^\W_].)(?=[ \n]|\Z)")


@functools.lru_cache(maxsize=2)
def _coder(tokenizer_json: str, special_as_text: bool) -> Callable[[Iterable[str]], list[bytes]]:
    """Turns texts into their ids as bytes.

    Only a tokenizer that marks the ends of words lets no token reach across a blank, so
    only for such a one are texts cut into chunks that are looked up when they recur.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = special_as_text

    def encode(chunks: list[str]) -> Iterator[bytes]:
        for found in tokenizer.encode_batch_fast(chunks, add_special_tokens=False):
            yield np.array(found.ids, dtype="<u4").tobytes()

    if json.loads(tokenizer_json)["model"].get("end_of_word_suffix"):
        cached = ChunkCache(encode, CACHED_CHUNKS)
        return lambda texts: cached(map(_chunks, texts))
    return lambda texts: [ids for text in texts for ids in encode([text])]


def _chunks(text: str) -> list[str]:
    """Parts that can be encoded on their own: the tokenizer drops blanks, and no token reaches across one.

    A stop or comma between a letter or digit and a blank is a token of its own, too.
    """
    return _LONE_MARK.sub(r" \g<0>", text).replace("\n", " ").split(" ")


def checksum(content: bytes) -> int:
    """Checksum of a frame's content in the seek table: the low half of its xxHash64."""
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def build_file(frames: list[tuple[int, bytes, int, int]]) -> bytes:
    """A whole file of (doc_id, frame, content size, checksum)."""
    directory = _skippable(DIRECTORY_MAGIC, np.array([f[0] for f in frames], dtype="<i8").tobytes())
    entries = [(len(frame), size, check) for _, frame, size, check in frames] + [(len(directory), 0, 0)]
    table = np.array(entries, dtype="<u4").tobytes() + struct.pack("<IBI", len(entries), _HAS_CHECKSUMS, CLOSING_MAGIC)
    return b"".join([*[f[1] for f in frames], directory, _skippable(TABLE_MAGIC, table)])


def _tail_bytes(ending: bytes) -> int:
    """Length of the seek table and the documents' ids behind the frames, from the last ``CLOSING_BYTES`` of a file."""
    count, flags, magic = struct.unpack("<IBI", ending)
    if magic != CLOSING_MAGIC or flags != _HAS_CHECKSUMS:
        raise ValueError("not a file of token frames, or its end is missing")
    return CLOSING_BYTES + 12 * count + 8 + 8 * (count - 1)


def _seek_table(tail: bytes) -> tuple[list[int], np.ndarray]:
    """The documents' ids, and for each the compressed size, size and checksum of its frame."""
    count = struct.unpack("<I", tail[-CLOSING_BYTES:-5])[0]
    entries = np.frombuffer(tail[-CLOSING_BYTES - 12 * count : -CLOSING_BYTES], dtype="<u4").reshape(count, 3)
    return np.frombuffer(tail[: 8 * (count - 1)], dtype="<i8").tolist(), entries[:-1].astype(np.int64)


def read_file(content: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """(doc_id, ids before it in the file, its ids as bytes); only ``wanted`` documents are decompressed.

    Raises ValueError if the file is damaged.
    """
    doc_ids, entries = _seek_table(content[-_tail_bytes(content[-CLOSING_BYTES:]) :])
    before, end, unpack = 0, 0, zstandard.ZstdDecompressor()
    for doc_id, (packed, size, check) in zip(doc_ids, entries.tolist()):
        end += packed
        if wanted is None or doc_id in wanted:
            ids = unpack.decompress(content[end - packed : end])
            if len(ids) != size or checksum(ids) != check:
                raise ValueError(f"the frame of document {doc_id} is damaged")
            yield doc_id, before, ids
        before += size // 4


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int | None = END_ID,
    file_bytes: int = FILE_BYTES,
    special_as_text: bool = False,
) -> None:
    """Encode every whole text, append ``end_id`` unless it is None, and write the ids to ``folder``.

    ``tokenizer_path`` defaults to the word-level BPE in the folder TOKENIZER_DIR.  With
    ``special_as_text``, a special token's spelling inside a text is ordinary text.
    Documents are encoded and compressed where they are read; only frames are shuffled,
    by ranges of ``doc_id`` found beforehand.  A null or empty text has no ids but the end id.
    Repeated rows are written one by one; rows without a ``doc_id`` have no place in the
    order and are left out; an empty table writes no documents.
    """
    spark = documents.sparkSession
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    rows = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    bounds = np.array((steps and rows.agg(F.percentile_approx("doc_id", steps, 20 * ranges)).first()[0]) or [], dtype=np.int64)
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, packer = _coder(tokenizer.value, special_as_text), zstandard.ZstdCompressor(level=3, write_checksum=True)
        for batch in batches:
            contents = [ids + end for ids in coder(t or "" for t in batch["text"])]
            yield pd.DataFrame(
                {
                    "part": np.searchsorted(bounds, batch["doc_id"].to_numpy()).astype(np.int32),
                    "doc_id": batch["doc_id"],
                    "size": [len(c) for c in contents],
                    "checksum": [checksum(c) for c in contents],
                    "frame": [packer.compress(c) for c in contents],
                }
            )

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames, held = [], 0
        for batch in batches:
            for doc_id, frame, size, check in zip(batch["doc_id"], batch["frame"], batch["size"], batch["checksum"]):
                frames.append((doc_id, frame, size, check))
                held += len(frame)
                if held >= file_bytes:
                    yield pd.DataFrame({"file": [build_file(frames)]})
                    frames, held = [], 0
        if frames:
            yield pd.DataFrame({"file": [build_file(frames)]})

    # The text writer puts a separator behind every row.  Here that is the closing magic,
    # so each row becomes a file of exactly these bytes, on any storage that Spark writes to.
    closing = struct.pack("<I", CLOSING_MAGIC)
    (
        rows.mapInPandas(pack, "part int, doc_id long, size long, checksum long, frame binary")
        .repartitionById(ranges, "part")
        .sortWithinPartitions("doc_id")
        .select("doc_id", "size", "checksum", "frame")
        .mapInPandas(assemble, "file binary")
        .select(F.expr(f"substring(file, 1, octet_length(file) - {len(closing)})").cast("string").alias("value"))
        .write.option("maxRecordsPerFile", 1)
        .option("encoding", "ISO-8859-1")
        .option("lineSep", closing.decode("latin-1"))
        .text(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``file``, ``offset`` (ids before it in the file) and ``ids`` (bytes, four for each id)."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = list(read_file(content))
                yield pd.DataFrame(rows, columns=["doc_id", "offset", "ids"]).assign(file=path)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInPandas(unpack, "doc_id long, file string, offset long, ids binary")


def read_seek_tables(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``file``, ``offset`` (ids before it in the file) and ``n_tokens`` of every stored document.

    Only the end of each file is read, so the cost grows with the documents, not with their tokens.
    """

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                storage, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
                with storage.open_input_file(name) as file:
                    tail = _tail_bytes(file.read_at(CLOSING_BYTES, file.size() - CLOSING_BYTES))
                    doc_ids, entries = _seek_table(file.read_at(tail, file.size() - tail))
                n_tokens = entries[:, 1] // 4
                yield pd.DataFrame({"doc_id": doc_ids, "file": path, "offset": np.cumsum(n_tokens) - n_tokens, "n_tokens": n_tokens})

    files = spark.read.format("binaryFile").load(folder).where(F.col("length") > 0).select("path")
    return files.mapInPandas(unpack, "doc_id long, file string, offset long, n_tokens long")


def count_tokens(documents: DataFrame, folder: str, by: list[str]) -> DataFrame:
    """``tokens`` stored in ``folder`` for each combination of the columns ``by`` in ``documents``, from the seek tables.

    Null is a value of its own, and a combination without stored tokens has 0.  The files
    tell documents apart by ``doc_id`` alone: if rows share one, all that is stored under
    it counts once for each combination among them.
    """
    held = read_seek_tables(documents.sparkSession, folder).groupBy("doc_id").agg(F.sum("n_tokens").alias("tokens"))
    labels = documents.select("doc_id", F.struct(*by).alias("labels")).distinct()
    return (
        labels.join(held, "doc_id", "left")
        .groupBy("labels")
        .agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
        .select("labels.*", "tokens")
    )
