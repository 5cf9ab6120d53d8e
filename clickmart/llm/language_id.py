"""Language identification by logistic regression on TF-IDF weighted character n-grams.

Document frequencies are counted over all labelled training documents.  The sparse
multinomial model is fitted on a bounded sample of them with the
follow-the-regularised-leader rule and an elastic net (the l1 part keeps most weights
at zero), and a temperature fitted on sampled documents that the model has not seen
makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 15
ORDERS = (1, 2, 3)
SAMPLE_ROWS = 2000
UNDETERMINED = "und"
_MIX = np.uint32(2_654_435_761)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of the whole text in lower case: their numbers and damped counts."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    hashes, state = [], np.zeros(len(points), dtype=np.uint32)
    for order in ORDERS:
        if len(points) < order:
            break
        state = (state[: len(points) - order + 1] + points[order - 1 :] + np.uint32(order)) * _MIX
        hashes.append((state ^ state >> np.uint32(15)) % np.uint32(FEATURES))
    if not hashes:
        return np.empty(0, dtype=np.int32), np.empty(0, dtype=np.float32)
    counts = np.bincount(np.concatenate(hashes), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found.astype(np.int32), (1 + np.log(counts[found])).astype(np.float32)


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, one weight per n-gram and language, and the temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = counts * self.idf[found]
        return x / max(float(np.sqrt(x @ x)), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; undetermined for a text without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        found, counts = ngram_counts(text)
        p = _softmax(self.vector(found, counts) @ self.weights[found] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    n_classes: int,
    epochs: int = 5,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> np.ndarray:
    """Weights (n-gram by class) from examples of n-gram numbers, their values and the class."""
    z, n = np.zeros((FEATURES, n_classes)), np.zeros((FEATURES, n_classes))

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            found, x, label = examples[i]
            zs, ns = z[found], n[found]
            w = leader(zs, ns)
            error = _softmax(x @ w)
            error[label] -= 1
            g = np.outer(x, error)
            z[found] = zs + g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / alpha * w
            n[found] = ns + g * g
    return leader(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the given labels likeliest."""

    def loss(t: float) -> float:
        return -float(np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-300).sum())

    return min(np.geomspace(0.02, 5, 120).tolist(), key=loss) if len(labels) else 1.0


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``labelled``; rows where either is null are passed over.

    The document frequencies come from all rows.  The classifier is fitted on about
    ``sample_rows`` rows in all, an equal share for each language, chosen by a hash of
    the text; every fifth of them only sets the temperature.
    """
    rows = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES, 0)))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                seen[ngram_counts(text.as_py())[0]] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(seen[found])], ["ngram", "documents"])

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, counts = zip(*map(ngram_counts, batch["text"]))
            yield pd.DataFrame({"lang": batch["lang"], "found": found, "counts": counts})

    counted = rows.select("text").mapInArrow(frequencies, "ngram int, documents long").groupBy("ngram").sum("documents")
    idf = np.full(FEATURES, 1 + np.log1p(sum(sizes.values())))
    for ngram, documents in counted.collect():  # at most FEATURES rows
        idf[ngram] -= np.log1p(documents)
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    share = F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(sample_rows / len(sizes) / n))])
    sample = (
        rows.where(draw < share[F.col("lang")])
        .dropDuplicates()  # copies of a text are drawn together
        .mapInPandas(features, "lang string, found array<int>, counts array<float>")
        .collect()
    )
    model = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))))
    examples = []
    for r in sorted(sample, key=lambda r: (r["lang"], r["found"])):
        found, counts = np.array(r["found"], dtype=np.int32), np.array(r["counts"])
        examples.append((found, model.vector(found, counts), languages.index(r["lang"])))
    model.weights = fit_ftrl([e for i, e in enumerate(examples) if i % 5 != 4], len(languages))
    unseen = examples[4::5]
    if unseen:
        scores = np.array([x @ model.weights[found] for found, x, _ in unseen])
        model.temperature = fit_temperature(scores, np.array([label for _, _, label in unseen]))
    return model


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per input row: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``document``.

    Only the text is looked at, all of it.  A text that is null or has no letter gets
    ``und`` and 0, as does every text if nothing was learned.  ``document`` is the input
    row as a struct, so further columns of any name pass through.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
        for texts in batches:
            yield pa.array([shared.value.predict(t.as_py()) for t in texts], kind)

    return documents.select("doc_id", predict("text").alias("found"), F.struct("*").alias("document")).select(
        "doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), "document"
    )
