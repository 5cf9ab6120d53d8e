"""The operations applied to the tables of a source folder: ``documents`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.llm import byte_bpe, language_id, language_model, line_dedup, mixing, near_dedup, personal_data, token_files, vector_dedup, vector_search
from clickmart.sources.tables import stored
from clickmart.session import scratch_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of each document's byte-level BPE ids and of the text decoded from them."""
    coded = byte_bpe.decode(byte_bpe.encode(_table(spark, source_dir, "documents")))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def store_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to seekable files, and list where each document stands in them."""
    folder = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, source_dir, "documents"), folder)
    found = stored(
        token_files.read_token_files(spark, folder).select(
            "doc_id", "file", "offset", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
        ),
        "token-index",
    )
    # One row for each file: its documents follow those of all files with smaller doc_ids.
    earlier = Window.orderBy("first", "last", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        found.groupBy("file")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("n_tokens").alias("held"))
        .select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    )
    return found.join(files, "file").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def count_corpus_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level BPE tokens of each source and language, counted from the seek tables of the stored files."""
    documents, folder = _table(spark, source_dir, "documents"), scratch_path(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(documents, folder, vocabulary, end_id=None, special_as_text=True)
    return token_files.count_tokens(documents, folder, ["source", "lang"])


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted in turn, takes from each document."""
    return mixing.mix_sources(_table(spark, source_dir, "documents"))


def drop_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped from each document because an earlier one has them, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled documents."""
    documents = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(documents.where(~held_out))
    return language_id.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def search_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return vector_search.nearest(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def link_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate vectors of each label: links, component, and which one stays."""
    return vector_dedup.link_vectors(_table(spark, source_dir, "embeddings"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near-duplicates of each document, named by its smallest member, which stays."""
    return near_dedup.near_duplicates(_table(spark, source_dir, "documents"))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of each document under a bigram model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score(_table(spark, source_dir, "documents"), held_out)


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers of each document: counts, and where they are."""
    documents = _table(spark, source_dir, "documents")
    found = personal_data.find(documents, personal_data.train(documents))
    kinds = F.transform("base", lambda span: F.split_part(span, F.lit(":"), F.lit(1)))
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS
    ]
    base = F.sha2(F.array_join("base", ","), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, F.array_join("spans", ",").alias("spans"))
