"""Find email addresses, IP addresses, card numbers and phone numbers in texts.

Exact patterns give the base spans.  A semi-Markov conditional random field adds spans
that miss a pattern by a detail, such as a phone number without its plus sign.  It scores
whole candidate segments by features of their full extent, and dynamic programming over
segments of bounded length chooses boundaries and types together.

The field learns from the base spans of a bounded sample of the corpus, also in altered
spellings, against everything else there that holds digits or an at sign.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SAMPLE_ROWS, SAMPLE_ISLANDS = 5000, 1500
MAX_TOKENS = 16
CACHED_LENGTH, BLOCK_TOKENS = 200, 500
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match cannot begin inside a run of digits: one from the start of the run is further left.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_REST = re.compile(r"\S*(?: \S*[0-9@]\S*)*")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4}")
_TOKEN = re.compile(r"[^\W_]+|[\W_]")

Span = tuple[int, int, int]  # number of the kind, start, end


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_card(digits: str) -> bool:
    """16 to 19 digits with a valid Luhn check digit."""
    if not 16 <= len(digits) <= 19:
        return False
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def base_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind's pattern that pass its check, by kind and start."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((0, start, m.end()))
            free = m.end()
    found += [(1, *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if _is_card(_digits(m[0]))]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def islands(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of blank-separated words that each hold a digit or an at sign."""
    end = 0
    while mark := _MARK.search(text, end):
        start = max(text.rfind(blank, end, mark.start()) for blank in " \n\t") + 1
        start, end = max(start, end), _REST.match(text, mark.start()).end()
        yield start, end


def _features(text: str, start: int, end: int) -> list[float]:
    """What a whole segment looks like, and whether it breaks off inside a longer one."""
    span = text[start:end]
    digits, letters = _digits(span), sum(map(str.isalpha, span))
    groups = len(re.findall(r"[0-9]+", span))
    n, before, after = len(digits), text[start - 1 : start], text[end : end + 1]
    dotted = groups == 4 and not letters and span.count(".") == 3 and n + 3 == len(span)
    at = span.count("@") == 1
    name, _, host = span.partition("@")
    return [
        1.0,
        at, at and bool(name.strip()) and "." in host.strip() and " " not in host.strip(), at and host.endswith("."),
        letters > 0, letters > 0 and not at,
        n < 8, 8 <= n <= 15, 10 <= n <= 12, n >= 16, _is_card(digits) and not letters,
        dotted, dotted and _is_ip(span), groups == 1 and not letters, groups >= 3 and not letters,
        span[0] == "+", "(" in span and ")" in span, "-" in span and not letters, "." in span and not letters,
        span[0] in ".-) ", span[-1] in ".-( ", span.count("(") != span.count(")"),
        bool(before) and before in "+(-.@", before.isalnum(), bool(after) and after in "-@(", after.isalnum(), " " in span and at,
        bool(_DATE.fullmatch(span)),
    ]


N_FEATURES = len(_features("0", 0, 1))


def _edges(text: str) -> list[int]:
    """Token boundaries of an island."""
    return [m.start() for m in _TOKEN.finditer(text)] + [len(text)]


def _candidates(text: str, edges: list[int], first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Segments that end at the boundaries from ``first`` to before ``last``, in this order, and their features."""
    spans = [
        (a, b)
        for b in range(first, last)
        for a in range(max(0, b - MAX_TOKENS), b)
        if not text[edges[a]].isspace() and not text[edges[b] - 1].isspace() and _MARK.search(text, edges[a], edges[b])
    ]
    features = np.array([_features(text, edges[a], edges[b]) for a, b in spans], dtype=np.float64).reshape(-1, N_FEATURES)
    return np.array(spans, dtype=np.int64).reshape(-1, 2), features


@functools.lru_cache(maxsize=20_000)
def _segments(text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Token boundaries of a short island, all its candidate segments and their features."""
    edges = _edges(text)
    return edges, *_candidates(text, edges, 1, len(edges))


@dataclass
class SpanField:
    """Weights of the segment features for every kind; a token outside all segments scores 0."""

    weights: np.ndarray

    def decode(self, text: str) -> list[Span]:
        """The best choice of segments and kinds in an island.

        A long island, such as a table of numbers, has its segments scored in blocks, so
        that only the best choice up to each boundary is held for the whole of it.
        """
        if len(text) <= CACHED_LENGTH:
            edges, *whole = _segments(text)
            blocks = [whole]
        else:
            edges = _edges(text)
            blocks = (_candidates(text, edges, b, min(b + BLOCK_TOKENS, len(edges))) for b in range(1, len(edges), BLOCK_TOKENS))
        best, back = [0.0], [None] * len(edges)
        for spans, features in blocks:
            scores = features @ self.weights.T
            for (a, b), kind, score in zip(spans.tolist(), scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()):
                best += [best[-1]] * (b + 1 - len(best))
                if best[a] + score > best[b]:
                    best[b], back[b] = best[a] + score, (a, kind)
        found, b = [], len(edges) - 1
        while b > 0:
            if back[b] is None:
                b -= 1
            else:
                a, kind = back[b]
                found.append((kind, edges[a], edges[b]))
                b = a
        return found[::-1]

    def gradient(self, text: str, labels: list[Span]) -> np.ndarray:
        """Of the log probability of ``labels``: features seen less features expected."""
        edges, spans, features = _segments(text)
        scores = features @ self.weights.T
        forward, backward = np.full(len(edges), -np.inf), np.full(len(edges), -np.inf)
        forward[0] = backward[-1] = 0.0
        total = np.logaddexp.reduce(scores, axis=1)
        ends, starts = [[] for _ in edges], [[] for _ in edges]
        for i, (a, b) in enumerate(spans.tolist()):
            ends[b].append((a, total[i]))
            starts[a].append((b, total[i]))
        for b in range(1, len(edges)):
            forward[b] = np.logaddexp.reduce([forward[b - 1], *[forward[a] + t for a, t in ends[b]]])
        for a in range(len(edges) - 2, -1, -1):
            backward[a] = np.logaddexp.reduce([backward[a + 1], *[backward[b] + t for b, t in starts[a]]])
        expected = np.exp(forward[spans[:, :1]] + scores + backward[spans[:, 1:]] - forward[-1])
        places = {(edges[a], edges[b]): i for i, (a, b) in enumerate(spans.tolist())}
        for kind, start, end in labels:
            if (start, end) in places:
                expected[places[start, end], kind] -= 1
        return -(expected.T @ features)


def _respelled(text: str, labels: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """The island as it is; one that is a single span also with a detail changed, and a phone's digits as a date."""
    yield text, labels
    if len(labels) == 1:
        kind, start, end = labels[0]
        span = text[start:end]
        other = {0: span.replace("@", " @ "), 2: ".".join(re.findall("....?", _digits(span))), 3: span[1:]}.get(kind)
        if other:
            yield text[:start] + other + text[end:], [(kind, start, start + len(other))]
        if kind == 3:
            year, month, day = (_digits(span)[i:j] for i, j in ((0, 4), (4, 6), (6, 8)))
            yield f"{year}-{month}-{day}", []


def train(documents: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_islands: int = SAMPLE_ISLANDS, epochs: int = 6) -> SpanField:
    """Fit the field on at most ``sample_islands`` islands of about ``sample_rows`` documents, chosen by hash."""

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"island": [t[a:b] for t in batch["text"] for a, b in islands(t) if b - a <= CACHED_LENGTH]}, dtype=object)

    texts = documents.select("text").where(F.col("text").isNotNull())
    share = sample_rows / max(texts.count(), 1)
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    found = texts.where(draw < share).mapInPandas(labelled, "island string").distinct()
    sample = [r[0] for r in found.orderBy(F.xxhash64("island"), "island").limit(sample_islands).collect()]
    examples = [e for text in sample for e in _respelled(text, base_spans(text))]
    field = SpanField(np.zeros((len(KINDS), N_FEATURES)))
    field.weights[:, 0] = -4.0  # without examples, nothing is added
    squares, order = np.full_like(field.weights, 1e-2), np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            step = field.gradient(*examples[i]) - 1e-4 * field.weights
            squares += step * step
            field.weights += 0.5 * step / np.sqrt(squares)
    return field


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Base spans, and these with the field's spans that overlap none of them."""
    base = base_spans(text)
    taken = sorted((start, end) for _, start, end in base)
    added, at = [], 0
    for offset, stop in islands(text):
        for kind, start, end in field.decode(text[offset:stop]):
            while at < len(taken) and taken[at][1] <= offset + start:
                at += 1
            if at == len(taken) or taken[at][0] >= offset + end:
                added.append((kind, offset + start, offset + end))
    return base, sorted(base + added)


def find(documents: DataFrame, field: SpanField) -> DataFrame:
    """``doc_id``, ``base`` and ``spans``: arrays of ``kind:start:end`` by kind and start.

    Positions count code points from 0, the end is exclusive, and whole texts are
    searched.  ``spans`` holds the base spans and the added ones.  A null or empty text
    has none; repeated rows are searched one by one; an empty table gives an empty table.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)

    def search(texts: pd.Series) -> pd.DataFrame:
        rows = [all_spans(t or "", shared.value) for t in texts]
        written = [[[f"{KINDS[k]}:{a}:{b}" for k, a, b in spans] for spans in row] for row in rows]
        return pd.DataFrame({"base": [w[0] for w in written], "spans": [w[1] for w in written]})

    found = F.pandas_udf(search, "base array<string>, spans array<string>")
    return documents.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")
