"""Vector operations against brute force, and token files read back."""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmart.llm import token_files, vector_dedup, vector_search
from clickmart.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((400, 32))
    base[300:380] = base[0] + 0.05 * rng.standard_normal((80, 32))  # a group of near copies
    rows = [(i, [float(x) for x in v], i % 2 if i < 300 else 0) for i, v in enumerate(base)]
    odd = [(400, None, 0), (401, [0.0] * 32, 0), (402, [float("nan")] * 32, 0), (403, [None] * 32, 0), (404, rows[0][1], None), (405, rows[0][1], 0), (406, [1.0], 0)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def _usable(vectors):
    rows = [r for r in vectors.collect() if r.embedding and len(r.embedding) == 32 and r.embedding[0] is not None]
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=np.float64)
    good = np.isfinite(x).all(axis=1) & x.any(axis=1)
    return ids[good], x[good], [r.label for r, g in zip(rows, good) if g]


def test_search_recall_and_scores(vectors):
    ids, x, _ = _usable(vectors)
    found = {}
    for r in vector_search.nearest(vectors, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for i in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:20]
        got = [found[ids[i]][k][0] for k in range(1, 21)]
        hits += len(set(got) & set(ids[best].tolist()))
        assert found[ids[i]][1][1] == pytest.approx(scores[best[0]])
    assert hits >= 0.9 * 20 * len(found) and set(found) == set(ids[ids % 20 == 0].tolist())


def test_search_finds_long_vectors_at_wide_angles(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((vector_search.BLOCK_ROWS + 2000, 64)) * np.exp(0.5 * rng.standard_normal((vector_search.BLOCK_ROWS + 2000, 1)))
    x[7] *= 50  # one far longer than all others
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label int")
    found = {(r.query_id, r.vec_id) for r in vector_search.nearest(rows, F.col("vec_id") % 100 == 0).collect()}
    queries = range(0, len(x), 100)
    best = {(i, int(j)) for i in queries for j in [j for j in np.argsort(-(x @ x[i])) if j != i][:20]}
    assert len(found & best) >= 0.95 * len(best)


def test_links_equal_brute_force(vectors):
    ids, x, labels = _usable(vectors)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.98) & same & ~np.eye(len(ids), dtype=bool)
    root = ids.copy()
    for _ in ids:
        root = np.minimum(root, np.where(linked, root, 10**9).min(axis=1))
    expected = {i: (int(n), int(r)) for i, n, r in zip(ids.tolist(), linked.sum(axis=1), root)}
    rows = vector_dedup.link_vectors(vectors).collect()
    assert len(rows) == vectors.count() and linked.any()
    for r in rows:
        assert (r.n_links, r.component_id) == expected.get(r.vec_id, (0, r.vec_id))
        assert r.kept == (r.vec_id == r.component_id)


def test_one_truncated_vector_leaves_the_others_in(spark, vectors):
    rows = spark.createDataFrame([(-1, [1.0, 2.0], 0)], SCHEMA).union(vectors)  # cut short for the test
    assert vector_search.nearest(rows, F.col("vec_id") == 0).count() == 20
    assert vector_dedup.link_vectors(rows).where("n_links > 0").count() > 80


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 200)] + [(1000 + i, 1000) for i in range(300)] + [(5, 5), (None, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 201)} | {1000 + i: 1000 for i in range(1, 300)}


def test_token_files_round_trip(spark, tmp_path):
    texts = [None, "", "Hello, wörld's 42\n\nnew\x1cline 　 x", "word " * 5000, "again"]
    docs = spark.createDataFrame([(10 * i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, file int")
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(docs, folder, file_bytes=50)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    found = {r.doc_id: np.frombuffer(r.ids, dtype="<u4").tolist() for r in token_files.read_token_files(spark, folder).collect()}
    assert found == {10 * i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_tokens_are_counted_from_seek_tables(spark, tmp_path):
    # Invented texts; one spells a special token.
    texts = [None, "", "  Hello,  wörld's 42\n\n", "a <|endoftext|> b", "word " * 5000, "again", "and again"]
    labels = [("a", None), ("b", "en"), ("a", None), ("a", "en"), (None, "en"), ("a", "en"), (None, None)]
    docs = spark.createDataFrame([(i, t, *l, 5) for i, (t, l) in enumerate(zip(texts, labels))], "doc_id long, text string, source string, lang string, tokens int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = dict.fromkeys(labels, 0)
    for t, label in zip(texts, labels):
        expected[label] += len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    for file_bytes in (50, 1 << 20):
        folder = str(tmp_path / f"files of {file_bytes}")
        token_files.write_token_files(docs, folder, path, end_id=None, file_bytes=file_bytes, special_as_text=True)
        counted = token_files.count_tokens(docs, folder, ["source", "lang"]).collect()
        assert {(r.source, r.lang): r.tokens for r in counted} == expected and len(counted) == len(expected)
        places = {r.doc_id: (r.offset, r.n_tokens) for r in token_files.read_seek_tables(spark, folder).collect()}
        assert places == {r.doc_id: (r.offset, len(r.ids) // 4) for r in token_files.read_token_files(spark, folder).collect()}
    nothing, folder = docs.limit(0), str(tmp_path / "nothing")
    token_files.write_token_files(nothing, folder, path, end_id=None)
    assert token_files.count_tokens(nothing, folder, ["source"]).count() == 0


def test_token_file_reads_wanted_documents_and_finds_damage():
    import zstandard

    contents = {3: struct.pack("<3I", 7, 8, 2), 9: struct.pack("<I", 2)}
    frames = [(i, zstandard.compress(c), len(c), token_files.checksum(c)) for i, c in contents.items()]
    file = token_files.build_file(frames)
    assert list(token_files.read_file(file, {9})) == [(9, 3, contents[9])]
    assert zstandard.ZstdDecompressor().decompressobj(read_across_frames=True).decompress(file).startswith(contents[3])
    with pytest.raises(ValueError):
        list(token_files.read_file(file[:-4]))


def test_empty_vector_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert vector_search.nearest(nothing, F.lit(True)).count() == 0
    assert vector_dedup.link_vectors(nothing).count() == 0
