"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, scaled by its quality weight
(Efraimidis-Spirakis); the smallest keys come first.  A source whose target exceeds
its size is taken in complete epochs, and the rest of its budget is filled in key
order.  The running word counts behind that are summed in two levels, buckets of
keys and documents within a bucket, so that a source of any size spreads over the
cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.sources.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3
BUCKET_ROWS = 1000
SEED = 20_19
# Weight of a document that is not running text; running text weighs 1.
LOW_QUALITY = 0.25


def is_running_text(text: Column, words: Column) -> Column:
    """Whether the mean word has 3 to 10 characters.

    Text whose characters mostly take three bytes is not judged: many such scripts write no spaces.
    """
    characters = F.char_length(text)
    mean_length = (characters - words + 1) / F.greatest(words, F.lit(1))
    return mean_length.between(3, 10) | (F.octet_length(text) > 2.5 * characters)


def share_below(key: Column, good_share: Column) -> Column:
    """The share of a source's keys that are expected to be smaller than ``key``.

    Buckets cut by it are equally full, whatever share of the source is running text.
    """
    return 1 - good_share * F.exp(-key) - (1 - good_share) * F.exp(-LOW_QUALITY * key)


def source_targets(sized: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """``source``, its number, size and target: all words shared by weight, capped, the excess reshared.

    With the sources in order of cap by weight, the capped ones come first, and the
    words for one unit of weight are the largest of the shares left after each.
    The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, after = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"), F.avg(F.col("running_text").cast("int")).alias("good_share"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.get(cycle, (F.col("source_no") - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("left_over", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("unit", F.max(F.col("left_over") / F.sum("weight").over(after)).over(Window.partitionBy()))
        .select(
            "source", "source_no", "source_size", "source_rows", "good_share",
            F.least("cap", F.col("unit") * F.col("weight")).alias("target"),
        )
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    with_document: bool = False,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

    Sources in code-point order, null last, carry ``weights`` in turn.  ``size`` counts
    words; ``taken`` is the number of words that the mix takes, repeats counted, so that a
    source's sum meets its target; ``copies`` rounds that to whole documents.  No document
    is taken more than ``max_epochs`` times.  Keys come from ``seed`` and ``doc_id``, or the
    text where that is null: a rerun takes the same words.  ``with_document`` adds the input
    row as a struct, ``document``.

    A null or empty text has size 0 and is never taken.  Repeated rows are taken one by
    one.  An empty table gives an empty table.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(WORD)).cast("long")
    document = [F.struct("*").alias("document")] if with_document else []
    passed = ["document"] if with_document else []
    sized = stored(
        documents.select(
            "doc_id", "source", words.alias("size"), is_running_text(text, words).alias("running_text"),
            F.xxhash64(text).alias("version"), *document,
        ),
        "mixing-sizes",
    )
    drawn_by = F.coalesce("doc_id", "version")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), drawn_by), 11) + 0.5) / float(1 << 53)
    targets = stored(source_targets(sized, weights, max_epochs), "mixing-targets")
    drawn = (
        sized.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .withColumn("key", -F.log(uniform) / F.when(F.col("running_text"), 1.0).otherwise(LOW_QUALITY))
        .withColumn("buckets", F.ceil(F.col("source_rows") / BUCKET_ROWS))
        .withColumn("bucket", F.greatest(F.least(F.floor(share_below(F.col("key"), F.col("good_share")) * F.col("buckets")), F.col("buckets") - 1), F.lit(0)))
        .select("doc_id", "size", "source_no", "source_size", "target", "key", "bucket", "version", *passed)
    )
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        drawn.groupBy("source_no", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .select("source_no", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("start"))
    )
    within = (
        Window.partitionBy("source_no", "bucket")
        .orderBy("key", "doc_id", "size", "version")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    size, epochs = F.col("size"), F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_epochs))
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    taken = F.when(size == 0, 0).otherwise(
        epochs * size + F.greatest(F.lit(0), F.least(size, rest - (F.col("start") + F.col("running") - size)))
    )
    return (
        drawn.withColumn("running", F.sum("size").over(within))
        .join(starts, ["source_no", "bucket"])
        .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), *passed)
        .withColumn("copies", F.when(size == 0, 0).otherwise(F.round(F.col("taken") / size)).cast("int"))
    )
