"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage is a function of the session, the documents that its predecessor kept and the
source folder, and returns documents again; the last one returns their token ids.
``run`` writes what each stage returns and reads it for the next, so a stage that fails
is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import byte_bpe, language_id, line_dedup, mixing, near_dedup
from clickmart.sources.tables import stored

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose language the model cannot tell.

    If no document has a language label, nothing can be learned, and only those without a letter go.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model)
    told = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return found.where(told).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take lines that an earlier document has out of the later ones."""
    document = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.char_length("kept_text").cast(docs.schema["n_chars"].dataType))
    return line_dedup.drop_repeated_lines(docs).select(document.alias("document")).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, that with the smallest ``doc_id``.

    Rows that share a ``doc_id``, or have none, are compared as documents of their own.
    They need new numbers in the order of ``doc_id``, which takes a sort of the corpus,
    so unique ids are used as they are.
    """
    if docs.groupBy("doc_id").count().where((F.col("count") > 1) | F.col("doc_id").isNull()).isEmpty():
        dropped = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    in_order = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    numbered = stored(
        in_order.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("document")), "numbered-documents"
    )
    found = near_dedup.near_duplicates(numbered.select(F.col("number").alias("doc_id"), "document.text"))
    kept = found.where("kept").select(F.col("doc_id").alias("number"))
    return numbered.join(kept, "number", "left_semi").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat each document as often as the mix takes it; documents that it leaves out go."""
    mixed = mixing.mix_sources(docs, with_document=True).where(F.col("copies") > 0)
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def encode_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and a digest of the text decoded from them."""
    return byte_bpe.encode(docs, with_decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
