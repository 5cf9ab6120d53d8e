"""Words of documents as the operations on long repeats see them: text between ASCII white space."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def row_key() -> Column:
    """128 bits that tell documents apart, also where they share a ``doc_id``, have none, or have no text."""
    return F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def one_spaced(text: Column) -> Column:
    """The words of ``text`` joined by one space."""
    return F.regexp_replace(F.btrim(text, F.lit(BLANKS)), r"[\x20\x09-\x0D]+", " ")


def count_words(spaced: Column) -> Column:
    """Number of words in a text that ``one_spaced`` returned."""
    return F.when(spaced == "", 0).otherwise(F.char_length(spaced) - F.char_length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1)


def without_words(spaced: Column, cuts: Column) -> Column:
    """A text that ``one_spaced`` returned, less the words in ``cuts``, in time linear in both.

    ``cuts`` is an array of structs ``start``, ``end`` (exclusive), sorted and apart.  The
    one-element array binds the split text and the cuts once for all slices.
    """
    return F.transform(
        F.array(F.struct(F.split(spaced, " ").alias("words"), cuts.alias("cuts"))),
        lambda b: F.array_join(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size(b["cuts"])),
                    lambda i: _between(b["words"], F.coalesce(F.get(b["cuts"], i - 1)["end"], F.lit(0)), F.get(b["cuts"], i)["start"]),
                )
            ),
            " ",
        ),
    )[0]


def _between(words: Column, start: Column, end: Column) -> Column:
    return F.slice(words, start + 1, F.coalesce(end, F.size(words)) - start)


def merged_intervals(intervals: DataFrame, keys: list[str], overlap: Column | int = 0) -> DataFrame:
    """``keys``, ``start``, ``end`` with the intervals of each key joined where they share ``overlap`` or more.

    The windows hold the intervals of one key.
    """
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") + overlap <= reached, 0).otherwise(1)
    return (
        intervals.select(*keys, "start", "end", apart.alias("apart"))
        .withColumn("piece", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "piece")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("piece")
    )
