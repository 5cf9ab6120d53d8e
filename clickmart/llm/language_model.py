"""Score documents with a bigram model smoothed by deleted interpolation.

The probability of a word after another mixes the share of the pair among the pairs of
the first word, the share of the word among all, and one equal share for every word.
The weights of the mix depend on how often the first word occurs.  They are learned by
expectation maximisation on held-out counts: every training token in turn is taken out
of the counts that predict it.

Counts of all pairs do not fit any one machine.  Documents are therefore packed into
blocks; each block asks for the counts of its distinct words and pairs, sorted by hash,
and tasks that own a range of hashes add up the blocks' counts and answer.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.sources.tables import stored

BLOCK_TOKENS = 1_000_000
RANGE_KEYS = 2_000_000
ROUNDS = 60
# Shares enter the histogram for the weights in steps of a quarter of a power of two.
_STEPS, _BINS = 4, 256
_END = np.uint64(0x5851F42D4C957F2C)


@functools.lru_cache(maxsize=300_000)
def _word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) & ~1


def tokens_of(text: str | None) -> np.ndarray:
    """Hashes of the words, A-Z in lower case, and of the end; all even."""
    words = (text or "").encode().lower().split()  # both only know the ASCII letters and blanks
    return np.append(np.fromiter(map(_word_hash, words), dtype=np.uint64, count=len(words)), _END)


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """Odd hashes of each token with the one before it; a document follows the end of another."""
    x = np.concatenate([[_END], tokens[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + tokens
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> np.uint64(27)) | np.uint64(1)


def _packed(values: np.ndarray) -> bytes:
    """Compressed integers; like bytes stand together, which makes small numbers cheap."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def _unpacked(content: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(content), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(content: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(content, np.uint64), dtype=np.uint64)


def _read_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack documents: their ids and sizes, the distinct words, and every token as a number among these."""
    number, ids, held_out, tokens = TaskContext.get().partitionId() << 32, [], [], []

    def block() -> pd.DataFrame:
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        return pd.DataFrame(
            {
                "block": [number], "doc_ids": [ids], "held_out": [held_out], "sizes": [[len(t) for t in tokens]],
                "train_tokens": [sum(len(t) for t, h in zip(tokens, held_out) if not h)],
                "words": [_packed_keys(words)], "places": [_packed(places.astype(np.int32))],
            }
        )

    held = 0
    for batch in batches:
        for doc_id, text, out in batch.itertuples(index=False):
            tokens.append(tokens_of(text))
            ids.append(doc_id)
            held_out.append(bool(out))
            held += len(tokens[-1])
            if held >= BLOCK_TOKENS:
                yield block()
                number, ids, held_out, tokens, held = number + 1, [], [], [], 0
    if tokens:
        yield block()


def _tokens(row) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of a block and whether each belongs to a training document."""
    tokens = _unpacked_keys(row.words)[_unpacked(row.places, np.int32)]
    return tokens, np.repeat(~np.array(row.held_out, dtype=bool), row.sizes)


def _ask(range_bits: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each range of hashes, the block's distinct words and pairs there and their training counts."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            tokens, training = _tokens(row)
            keys, places = np.unique(np.concatenate([tokens, pairs_of(tokens)]), return_inverse=True)
            counts = np.bincount(places, weights=np.tile(training, 2), minlength=len(keys)).astype(np.uint32)
            ranges = keys >> np.uint64(64 - range_bits) if range_bits else np.zeros(len(keys), dtype=np.uint64)
            at = np.flatnonzero(np.diff(ranges, prepend=ranges[0] + np.uint64(1)))
            ends = np.append(at[1:], len(keys))
            yield pd.DataFrame(
                {
                    "range": ranges[at].astype(np.int64), "block": row.block,
                    "keys": [_packed_keys(keys[a:b]) for a, b in zip(at, ends)],
                    "counts": [_packed(counts[a:b]) for a, b in zip(at, ends)],
                }
            )


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """The counts of all blocks together, for each block in the order it asked; and the words known here."""
    keys = [_unpacked_keys(k) for k in asked["keys"]]
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(places, weights=np.concatenate([_unpacked(c, np.uint32) for c in asked["counts"]])).astype(np.int64)
    words = int(((distinct & np.uint64(1) == 0) & (counts > 0)).sum())
    answers = np.split(counts[places], np.cumsum([len(k) for k in keys])[:-1])
    return pd.DataFrame(
        {"range": asked["range"], "block": asked["block"], "totals": [_packed(a) for a in answers], "words_known": [words] + [0] * (len(asked) - 1)}
    )


def _look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every token of a block, the training counts of its word and of its pair."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            tokens, _ = _tokens(row)
            totals = np.concatenate([_unpacked(a["totals"], np.int64) for a in sorted(row.answers, key=lambda a: a["range"])])
            _, places = np.unique(np.concatenate([tokens, pairs_of(tokens)]), return_inverse=True)
            found = totals[places]
            yield pd.DataFrame(
                {
                    "doc_ids": [row.doc_ids], "held_out": [row.held_out], "sizes": [row.sizes],
                    "word_counts": [_packed(found[: len(tokens)])], "pair_counts": [_packed(found[len(tokens) :])],
                }
            )


def _counts(row, ends: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each token's pair, of the word before it and of the word; ``ends`` are the training documents."""
    words = _unpacked(row.word_counts, np.int64)
    return _unpacked(row.pair_counts, np.int64), np.concatenate([[ends], words[:-1]]), words


def _bucket(before: np.ndarray) -> np.ndarray:
    """Contexts by the power of two of their frequency; 0 for those never seen."""
    return np.frexp(before.astype(np.float64))[1]


def fit_weights(bucket: np.ndarray, pair: np.ndarray, word: np.ndarray, even: float, n: np.ndarray) -> np.ndarray:
    """Mixture weights (bucket by pair, word, even share) from ``n`` tokens with these shares each."""
    shares = np.stack([pair, word, np.full(len(pair), even)], axis=1)
    weights = np.tile([0.0, 0.9, 0.1], (65, 1))
    weights[1:] = [0.4, 0.5, 0.1]
    for _ in range(ROUNDS):
        part = weights[bucket] * shares
        part *= (n / part.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, part[:, i], minlength=65) for i in range(3)], axis=1)
        seen = sums.sum(axis=1) > 0
        sums += [0, 1, 1]  # no context rules out a word that it has not met
        weights[seen] = sums[seen] / sums[seen].sum(axis=1, keepdims=True)
    return weights


def score(documents: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Learns from the documents where ``held_out`` is not true and scores all, whole.
    ``score`` is the log10 probability of the text, its end included, by the mixed model;
    ``base_score`` that of single words with one added to each count.

    A null or empty text is the end alone.  Repeated rows count and are scored one by one.
    Rows without a ``doc_id`` are left out.  Without training documents only the even
    share is left.  An empty table gives an empty table.
    """
    spark = documents.sparkSession
    rows = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    common = "doc_ids array<long>, held_out array<boolean>, sizes array<int>"
    blocks = stored(rows.mapInPandas(_read_blocks, f"block long, {common}, train_tokens long, words binary, places binary"), "token-blocks")
    sizes = blocks.select("train_tokens", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("tokens"), F.size(F.filter("held_out", lambda h: ~h)).alias("ends"))
    n, tokens, ends = (int(x or 0) for x in sizes.agg(F.sum("train_tokens"), F.sum("tokens"), F.sum("ends")).first())
    ranges = max(2 * tokens // RANGE_KEYS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    answers = stored(
        blocks.mapInPandas(functools.partial(_ask, (ranges - 1).bit_length()), "range long, block long, keys binary, counts binary")
        .groupBy("range")
        .applyInPandas(_answer, "range long, block long, totals binary, words_known long"),
        "ngram-counts",
    )
    v = int(answers.agg(F.sum("words_known")).first()[0] or 0)
    even = 1.0 / (v + 1)
    counted = stored(
        blocks.join(answers.groupBy("block").agg(F.collect_list(F.struct("range", "totals")).alias("answers")), "block")
        .mapInPandas(_look_up, f"{common}, word_counts binary, pair_counts binary"),
        "token-counts",
    )

    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How many training tokens have which shares once they are left out themselves."""
        for batch in batches:
            for row in batch.itertuples(index=False):
                training = np.repeat(~np.array(row.held_out, dtype=bool), row.sizes)
                pair, before, word = (c[training] - 1 for c in _counts(row, ends))
                shares = [pair / np.maximum(before, 1), word / max(n - 1, 1)]
                bins = [np.where(s > 0, np.minimum(1 + np.round(-_STEPS * np.log2(np.maximum(s, 1e-300))), _BINS - 1), 0) for s in shares]
                code, times = np.unique((_bucket(before) * _BINS + bins[0]) * _BINS + bins[1], return_counts=True)
                yield pd.DataFrame({"code": code.astype(np.int64), "n": times})

    seen = counted.mapInPandas(histogram, "code long, n long").groupBy("code").agg(F.sum("n")).toPandas().to_numpy(dtype=np.int64).reshape(-1, 2)
    code = seen[:, 0]
    pair, word = (np.where(b > 0, 2.0 ** (-(b - 1) / _STEPS), 0.0) for b in (code // _BINS % _BINS, code % _BINS))
    weights = fit_weights(code // _BINS**2, pair, word, even, seen[:, 1])
    if not n:
        weights[:] = [0.0, 0.0, 1.0]

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                pair, before, word = _counts(row, ends)
                w = weights[_bucket(before)]
                p = w[:, 0] * pair / np.maximum(before, 1) + w[:, 1] * word / max(n, 1) + w[:, 2] * even
                starts = np.concatenate([[0], np.cumsum(row.sizes)[:-1]])
                yield pd.DataFrame(
                    {
                        "doc_id": row.doc_ids, "held_out": row.held_out, "n_tokens": row.sizes,
                        "n_known": np.add.reduceat((word > 0).astype(np.int64), starts), "train_tokens": n,
                        "base_score": np.add.reduceat(np.log10((word + 1) / (n + v + 1)), starts),
                        "score": np.add.reduceat(np.log10(p), starts),
                    }
                )

    return counted.mapInPandas(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
