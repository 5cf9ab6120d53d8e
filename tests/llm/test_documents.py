"""Document operations against plain re-computations, on small rows made up here."""

from __future__ import annotations

import base64
import collections
import math
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from clickmart.llm import byte_bpe, language_id, language_model, line_dedup, mixing, near_dedup, personal_data

SCHEMA = "doc_id long, text string, lang string, source string, kept_text string"
WORDS = "the river runs past old mills where people once ground their corn and sold warm bread to boats".split()


def _prose(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3)) % len(WORDS)] + str((seed * i) % 13) for i in range(n))


# Invented texts: a null, an empty one, blanks, copies, near copies, odd white space, a very long one.
LONG = _prose(1, 60)
TEXTS = [
    None, "", " \t\n", LONG, LONG, LONG.replace("river", "brook", 1), _prose(2, 80) + "\nA shared closing line", "first\n  a SHARED closing line\t\n\nlast",
    "a  b\n\n c \x1c\x85d　 e's <|endoftext|> ÉtÉ 你好 12345", "word " * 30_000, _prose(3, 4), "42",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if t else None, ["b", "a", None][i % 3], "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_dedup_keeps_the_first_holder(docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = collections.defaultdict(set)
    for i, t in enumerate(TEXTS):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    for r in line_dedup.drop_repeated_lines(docs).collect():
        lines = (TEXTS[r.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == r.doc_id]
        assert (r.kept_text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert r.document.kept_text == "clash"


def test_mixing_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(TEXTS)}
    taken, targets = collections.Counter(), {}
    for r in rows:
        assert r.size == sizes[r.doc_id] and 0 <= r.taken <= 3 * r.size
        taken[r.doc_id % 3] += r.taken
        targets[r.doc_id % 3] = r.target
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - t) <= 0.5 for s, t in targets.items())
    assert sorted(rows) == sorted(mixing.mix_sources(docs).collect())


def test_documents_without_any_language_label_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()}
    assert kept == {i for i, t in enumerate(TEXTS) if any(map(str.isalpha, t or ""))}


def test_rows_that_share_an_id_are_compared_one_by_one(spark):
    other = _prose(2, 80)
    rows = [(2, other), (1, LONG), (1, LONG), (1, other), (None, LONG), (3, _prose(5, 70))]
    docs = spark.createDataFrame([(i, t, "en", "a", None) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(1, LONG), (1, other), (3, _prose(5, 70))])


def test_mix_keeps_documents_without_an_id(spark):
    rows = [(None if i % 2 else i, _prose(i, 50), "en", "a", None) for i in range(10)]  # one source: all are taken once
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.text for r in mixed.collect()) == sorted(r[1] for r in rows)


def test_byte_bpe_equals_the_rank_encoder_and_decodes(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs)).collect():
        assert list(r.ids) == own.encode_ordinary(TEXTS[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (TEXTS[r.doc_id] or "")
    assert sorted(byte_bpe.encode(docs, with_decoded=True).collect()) == sorted(byte_bpe.decode(byte_bpe.encode(docs)).collect())


def test_near_duplicates_equal_brute_force(docs):
    def shingles(t):
        w = (t or "").lower().split()
        n = min(5, len(w))
        return collections.Counter(tuple(w[i : i + n]) for i in range(len(w) - n + 1)) if w else collections.Counter([()])

    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if (a & b).total() >= 0.8 * (a | b).total():
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.group_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: (g, g == i) for i, g in enumerate(group)}
    assert group[5] == 3 and group[2] == 0


def test_signature_agreement_estimates_similarity():
    a, b = (near_dedup.shingle_units(" ".join(f"w{i}" for i in range(start, start + 400))) for start in (0, 40))
    same = (near_dedup.signature(a, 2000) == near_dedup.signature(b, 2000)).mean()
    assert same == pytest.approx(near_dedup.similarity(a, b), abs=0.05)


def test_language_model_counts_and_probabilities(docs):
    from pyspark.sql import functions as F

    tokens = {i: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [None] for i, t in enumerate(TEXTS)}
    counts = collections.Counter(t for i, ts in tokens.items() if i % 4 != 3 for t in ts)
    n, v = counts.total(), len(counts)
    for r in language_model.score(docs, F.col("doc_id") % 4 == 3).collect():
        ts = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ts), sum(counts[t] > 0 for t in ts), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in ts))
        assert -math.inf < r.score < 0


def test_language_is_learned_and_held_out_rows_are_told(spark):
    # Two invented languages with letters of their own.
    texts = [(i, " ".join(("kalo mira tevu" if i % 2 else "sprock drung whelf").split()[(i + j) % 3] for j in range(20)), "ab"[i % 2]) for i in range(200)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language_id.train(rows.where("doc_id < 150"))
    found = {r.doc_id: r for r in language_id.identify(rows, model).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in texts)
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)


def test_personal_data_spans():
    # Numbers and addresses made up for the test.
    text = "a.b@c.d@e.fr, 1.2.3.4.5 300.1.1.1 x4111 1111 1111 1111 +1 (555) 010-9999 é u@v +12"
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.base_spans(text)]
    assert found == [("email", "a.b@c.d"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_personal_data_field_adds_spans(spark):
    rows = [(i, f"call +1 ({200 + i}) 555-{1000 + i} or see version {i}.") for i in range(300)] + [(300, "call (212) 555-7713 soon"), (301, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find(docs, personal_data.train(docs)).collect()}
    assert found[300].base == [] and found[300].spans == ["phone:5:19"]
    assert found[301].spans == [] and found[7].base == found[7].spans


def _all_choices(n: int):
    """Every way to place segments with kinds over the boundaries from 0 to n."""
    if n == 0:
        yield []
        return
    for choice in _all_choices(n - 1):
        yield choice
    for a in range(n):
        for choice in _all_choices(a):
            yield from ([*choice, (kind, a, n)] for kind in range(len(personal_data.KINDS)))


def test_span_field_equals_all_segmentations():
    rng = np.random.default_rng(5)
    for text in ("12-3 4", "a@b.c", "+1 (2)"):  # made up, with at most six tokens
        field = personal_data.SpanField(rng.standard_normal((len(personal_data.KINDS), personal_data.N_FEATURES)))
        edges, spans, features = personal_data._segments(text)
        places = {tuple(s): f for s, f in zip(spans.tolist(), features)}
        scored = [
            (sum(float(field.weights[k] @ places[a, b]) for k, a, b in choice), choice)
            for choice in _all_choices(len(edges) - 1) if all((a, b) in places for _, a, b in choice)
        ]
        best = max(scored)[1]
        labels = [(k, edges[a], edges[b]) for k, a, b in best]
        assert field.decode(text) == labels
        # The gradient: features of the labels less those expected under all segmentations.
        chances = np.exp(np.array([s for s, _ in scored]))
        expected = np.zeros_like(field.weights)
        for share, (_, choice) in zip(chances / chances.sum(), scored):
            for k, a, b in choice:
                expected[k] -= share * places[a, b]
        for k, a, b in best:
            expected[k] += places[a, b]
        assert np.allclose(field.gradient(text, labels), expected)


def test_long_tables_of_numbers_are_decoded_in_blocks(monkeypatch):
    rng = np.random.default_rng(6)
    text = " ".join(str(i * i * 7919) for i in range(3000))  # an invented table of numbers
    field = personal_data.SpanField(rng.standard_normal((len(personal_data.KINDS), personal_data.N_FEATURES)))
    in_blocks = field.decode(text)
    monkeypatch.setattr(personal_data, "CACHED_LENGTH", len(text))
    assert in_blocks == field.decode(text) and len(in_blocks) > 100


def test_empty_tables(nothing):
    assert line_dedup.drop_repeated_lines(nothing).count() == 0
    assert mixing.mix_sources(nothing).count() == 0
    assert byte_bpe.decode(byte_bpe.encode(nothing)).count() == 0
    assert near_dedup.near_duplicates(nothing).count() == 0
    assert language_model.score(nothing, F.lit(False)).count() == 0
    assert language_id.identify(nothing, language_id.train(nothing)).count() == 0
    assert personal_data.find(nothing, personal_data.train(nothing)).count() == 0


def test_mixing_fills_buckets_evenly_whatever_the_weights(spark):
    for good in (0.0, 0.5, 1.0):
        weight = F.when(F.col("id") % 100 < 100 * good, 1.0).otherwise(mixing.LOW_QUALITY)
        keys = spark.range(20_000).select((-F.log(1 - F.rand(1)) / weight).alias("key"))
        held = keys.groupBy(F.floor(10 * mixing.share_below(F.col("key"), F.lit(good))).alias("bucket")).count().collect()
        assert sorted(r.bucket for r in held) == list(range(10)) and all(1800 < r["count"] < 2200 for r in held)


def test_scripts_without_spaces_are_running_text(spark):
    texts = spark.createDataFrame([("春眠不觉晓处处闻啼鸟夜来风雨声",), ("some running text",), ("1 2 3 4",), ("x" * 50,)], "text string")
    judged = texts.select(mixing.is_running_text(F.col("text"), F.regexp_count("text", F.lit(mixing.WORD)))).collect()
    assert [r[0] for r in judged] == [True, True, False, False]


def test_copies_of_a_text_are_sampled_once(spark):
    # One invented text that makes up most of the table.
    rows = [(i, "kalo mira tevu", "a") for i in range(6000)] + [(i, f"sprock drung {i}", "b") for i in range(50)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=20000)
    assert model.predict("kalo mira")[0] == "a" and model.predict("drung sprock")[0] == "b"
