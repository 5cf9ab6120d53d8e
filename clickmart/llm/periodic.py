"""Find periodic runs: stretches of words that repeat at least four times in a row.

A document is cut into tiles, one set for each scale of periods, each tile several times
as long as its longest period and overlapping the next.  Within a tile, periods are taken
an octave at a time.  Boundaries stand as far apart as the octave's shortest period, so a
run contains a boundary and a stretch behind it that occurs again one period later.
Hashes of stretches find those boundaries, and Z-functions to both sides of a boundary
tell how far the period reaches.  What the tiles find of one run is joined per document
and period.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.words import count_words, merged_intervals, one_spaced, row_key, without_words

MIN_REPEATS, MIN_WORDS = 4, 6
# Periods below this are sought in the first, smallest tiles; each further scale doubles it.
FIRST_SCALE = 1024
TEXTS_AT_ONCE = 500
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(27)


def word_numbers(text: str) -> np.ndarray:
    """For each word, the position at which it first occurs: equal words have equal numbers."""
    return np.fromiter(map({}.setdefault, text.encode("utf-8", "surrogatepass").split(), itertools.count()), dtype=np.int32)


def z_function(s: list[int]) -> list[int]:
    """For each position, how far the text from there agrees with the text from the start."""
    n, left, right = len(s), 0, 0
    z = [n] + [0] * (n - 1) if n else []
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _at_boundary(words: np.ndarray, at: int, octave: int, periods: list[int]) -> Iterator[tuple[int, int, int]]:
    """``period, start, end`` around the boundary ``at``, as far as a few periods to both sides."""
    ahead = z_function(words[at : at + 4 * octave].tolist())
    # Where a shorter period spans the stretch and its repeat, the run is that of the shorter one.
    spanned = max((q + ahead[q] for q in range(1, min(octave, len(ahead)))), default=0)
    periods = [p for p in periods if ahead[p] >= octave and spanned < p + octave]
    if not periods:
        return
    low, high = max(0, at - 2 * octave), at + periods[-1]
    back = words[low:at][::-1].tolist()
    behind = z_function([*back, -1, *words[low:high][::-1].tolist()])
    for p in periods:
        yield p, at - behind[len(back) + 1 + high - at - p], at + p + ahead[p]


def runs_in_tile(words: np.ndarray, shortest: int, longest: int) -> list[tuple[int, int, int]]:
    """``period, start, end`` of stretches with a period from ``shortest`` (a power of two) up to below ``longest``.

    Together they cover every run that has at least four periods in the tile, as far as the tile goes.
    """
    found: list[tuple[int, int, int]] = []
    hashes, octave = _mixed((words.astype(np.uint64) + np.uint64(1)) * _ODD), 1
    while octave < longest and MIN_REPEATS * octave <= len(words):
        if octave >= shortest:
            # Row i has the stretches that start one to two octaves behind boundary i.
            rows = len(hashes) // octave - 1
            later = hashes[octave : octave + rows * octave].reshape(rows, octave)
            at, offset = np.nonzero(later == hashes[: rows * octave : octave, None])
            open_runs: dict[int, tuple[int, int]] = {}
            for boundary, group in itertools.groupby(zip((at * octave).tolist(), (offset + octave).tolist()), key=lambda hit: hit[0]):
                for p, start, end in _at_boundary(words, boundary, octave, [p for _, p in group]):
                    before = open_runs.get(p)
                    if before and start + p <= before[1]:
                        start, end = min(start, before[0]), max(end, before[1])
                    elif before:
                        found.append((p, *before))
                    open_runs[p] = (start, end)
            found += [(p, *run) for p, run in open_runs.items()]
        hashes = _mixed(hashes[:-octave] * _ODD + hashes[octave:])
        octave *= 2
    return found


def _tiles(n: int, first_scale: int) -> Iterator[tuple[int, int, int]]:
    """``offset``, ``shortest``, ``longest`` of the tiles of a document with ``n`` words.

    Tiles are eight times as long as the longest period of their scale, and each lies half
    in the next one.  So a run of four periods or more shows at least four of them in some
    tile, up to its end.
    """
    shortest, longest = 1, first_scale
    while shortest == 1 or MIN_REPEATS * shortest <= n:
        yield from ((offset, shortest, longest) for offset in range(0, max(n - 4 * longest, 1), 4 * longest))
        shortest, longest = longest, 2 * longest


def _columns(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def find_runs(documents: DataFrame, first_scale: int = FIRST_SCALE) -> DataFrame:
    """``row`` (see ``row_key``), ``start``, ``end`` and ``period`` of every run, in words.

    A run repeats its smallest period at least four times, has six words or more, and
    cannot be extended.
    """
    tile = pa.schema([("row", pa.string()), *[(c, pa.int32()) for c in ("offset", "shortest", "longest")], ("words", pa.list_(pa.int32()))])
    part = pa.schema([("row", pa.string()), *[(c, pa.int32()) for c in ("period", "start", "end")]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, TEXTS_AT_ONCE) for i in range(0, batch.num_rows, TEXTS_AT_ONCE)):
                numbered = zip(some.column("row").to_pylist(), (word_numbers(t.as_py() or "") for t in some.column("text")))
                rows = [
                    (row, offset, shortest, longest, words[offset : offset + 8 * longest])
                    for row, words in numbered if len(words) >= MIN_WORDS
                    for offset, shortest, longest in _tiles(len(words), first_scale)
                ]
                if rows:
                    yield _columns(rows, tile)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = zip(*(batch.column(c).to_pylist() for c in ("row", "offset", "shortest", "longest")), batch.column("words"))
            rows = [
                (row, period, offset + start, offset + end)
                for row, offset, shortest, longest, words in bounds
                for period, start, end in runs_in_tile(words.values.to_numpy(), shortest, longest)
            ]
            if rows:
                yield _columns(rows, part)

    tiles = documents.select(row_key().alias("row"), "text").mapInArrow(cut, "row string, offset int, shortest int, longest int, words array<int>")
    parts = tiles.mapInArrow(solve, "row string, period int, start int, end int")
    length = F.col("end") - F.col("start")
    return merged_intervals(parts, ["row", "period"], F.col("period")).where((length >= MIN_REPEATS * F.col("period")) & (length >= MIN_WORDS))


def collapse_runs(documents: DataFrame, first_scale: int = FIRST_SCALE) -> DataFrame:
    """One row per input row: ``doc_id``, ``kept_text``, ``n_words``, ``runs``, ``document``.

    ``runs`` lists ``start``, ``period``, ``length`` of every run in order.  A word goes if
    some run has it after its first period; the others are joined by one space.
    ``document`` is the input row as a struct, so further columns of any name pass through.

    A null or empty text has no words and no runs.  Repeated rows each get their result, also
    those without a ``doc_id``.  An empty table gives an empty table.
    """
    runs = find_runs(documents, first_scale)
    listed = runs.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", (F.col("end") - F.col("start")).alias("length")))).alias("runs")
    )
    repeats = runs.select("row", (F.col("start") + F.col("period")).alias("start"), "end")
    cuts = merged_intervals(repeats, ["row"]).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    return (
        documents.select(F.struct("*").alias("document"), row_key().alias("row"))
        .join(listed.join(cuts, "row"), "row", "left")
        .withColumn("spaced", one_spaced(F.coalesce("document.text", F.lit(""))))
        .select(
            F.col("document.doc_id").alias("doc_id"),
            F.when(F.col("cuts").isNull(), F.col("spaced")).otherwise(without_words(F.col("spaced"), F.col("cuts"))).alias("kept_text"),
            count_words(F.col("spaced")).cast("long").alias("n_words"),
            F.coalesce("runs", F.array()).alias("runs"),
            "document",
        )
    )
