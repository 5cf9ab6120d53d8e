"""Repeated passages, periodic runs and spelling variants against plain re-computations, on small rows made up here."""

from __future__ import annotations

import itertools
import os
import random
import re

from clickmart.llm import periodic, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept_text string, row string"


def _documents(spark, texts):
    """``texts`` numbered in order, with columns whose names clash with those of the results."""
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts], SCHEMA)


def _without_repeats(texts, length):
    first = {}
    words = [(i, WORD.findall(t or "")) for i, t in texts]
    for i, w in words:
        for a in range(len(w) - length + 1):
            key = tuple(w[a : a + length])
            first[key] = min(i, first.get(key, i))
    kept = []
    for i, w in words:
        gone = {a + j for a in range(len(w) - length + 1) if first[tuple(w[a : a + length])] < i for j in range(length)}
        kept.append((i, " ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    return sorted(kept)


def _plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((s, q, n) for (s, n), q in found.items())


def test_runs_across_tiles(spark):
    draw = random.Random(5)
    texts = [(0, None), (1, ""), (2, "a"), (3, "a " * 700), (None, "a b " * 4), (None, "a b " * 4)]
    for i in range(4, 60):
        parts = [[draw.choice("abc") for _ in range(draw.choice([1, 2, 3, 7, 20, 45]))] * draw.choice([1, 3, 4, 5, 9]) for _ in range(5)]
        texts.append((i, " ".join(itertools.chain(*parts))))
    for first_scale in (2, periodic.FIRST_SCALE):  # tiles of 16 words and up, then one tile for each text
        for r in periodic.collapse_runs(_documents(spark, texts), first_scale).collect():
            words = (r.document.text or "").split()
            runs = _plain_runs(words)
            gone = {i for s, q, n in runs for i in range(s + q, s + n)}
            assert [tuple(x) for x in r.runs] == runs
            assert (r.kept_text, r.n_words) == (" ".join(w for i, w in enumerate(words) if i not in gone), len(words))


def test_spelling_variants(spark):
    # Counts made up for the test: near words of equal count, a chain of forms, doubled letters, a rare word.
    counts = {"color": 40, "colour": 90, "colours": 10, "colouurs": 5, "collour": 5, "aaaaa": 3, "aaaaaa": 7, "other": 3, "ether": 3, "rarer": 2, "tiny": 50}
    words = spark.createDataFrame([(w, "clash") for w, n in counts.items() for _ in range(n)] + [(None, "x")] * 5, "word string, n string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(words).collect()}
    assert found == {
        "color": ("colour", "colour", 40, 1, 90), "colour": (None, "colour", 90, 3, None), "colours": ("colour", "colour", 10, 2, 90),
        "colouurs": ("colours", "colour", 5, 1, 10), "collour": ("colour", "colour", 5, 1, 90), "aaaaa": ("aaaaaa", "aaaaaa", 3, 1, 7),
        "aaaaaa": (None, "aaaaaa", 7, 1, None), "other": (None, "other", 3, 1, None), "ether": (None, "ether", 3, 1, None),
    }
    letters = spelling.letter_runs(_documents(spark, [(1, "Été, l'ÉTÉ x9y"), (2, None), (3, "")])).collect()
    assert [r.word for r in letters] == ["Été", "l", "ÉtÉ", "x", "y"]
