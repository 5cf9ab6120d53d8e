"""Drop lines that repeat across documents, keeping each in one document.

Lines are exploded and hashed, documents are counted per hash, and every document
is put together again from the lines that stay, in their order.  Only hashes and
positions are shuffled for the counting; a very common line is reduced on the map
side first, and the join that finds its occurrences can be split at will.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 10
_BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z in lower case, other letters as they are."""
    bare = F.btrim(line, F.lit(_BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    )


def _without(text: Column, cuts: Column) -> Column:
    """``text`` without the lines at the sorted positions ``cuts``, in time linear in both.

    The one-element array binds the split text and the edges once for all slices.
    """
    lines = F.split(text, "\n")
    edges = F.concat(F.array(F.lit(-1)), cuts, F.array(F.size(lines)))
    return F.transform(
        F.array(F.struct(lines.alias("lines"), edges.alias("edges"))),
        lambda b: F.array_join(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size(b["edges"]) - 2),
                    lambda i: F.slice(
                        b["lines"],
                        F.get(b["edges"], i) + 2,
                        F.get(b["edges"], i + 1) - F.get(b["edges"], i) - 1,
                    ),
                )
            ),
            "\n",
        ),
    )[0]


def drop_repeated_lines(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """One row per input row: ``doc_id``, ``kept_text``, ``n_lines``, ``n_dropped``, ``document``.

    A line whose key has at least ``min_length`` code points and occurs in two or
    more documents stays only in the smallest ``doc_id`` that holds it, with all its
    occurrences there.  ``document`` is the input row as a struct, so further columns
    of any name pass through.

    A null or empty text is one empty line.  Rows that share a ``doc_id`` count as one
    document.  Rows without a ``doc_id`` are kept whole and make no line repeated.  An
    empty table gives an empty table.
    """
    rows = documents.select(
        F.struct("*").alias("document"),
        F.col("doc_id").alias("_id"),
        F.coalesce("text", F.lit("")).alias("_text"),
    ).withColumn("_version", F.xxhash64("_text"))
    keyed = (
        rows.where(F.col("_id").isNotNull())
        .select("_id", "_version", F.posexplode(F.split("_text", "\n")).alias("pos", "line"))
        .select("_id", "_version", "pos", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_length)
        # Two hashes with different seeds: 128 bits tell all lines of any corpus apart.
        .select("_id", "_version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    mixed = F.col("h1").bitwiseXOR(F.col("h2")).alias("mixed")
    repeated = (
        keyed.groupBy("h1", "h2")
        .agg(F.min("_id").alias("keeper"), F.max("_id").alias("last"))
        .where(F.col("keeper") < F.col("last"))
        .select("h1", mixed, "keeper")
    )
    # Joining on other columns than the counting grouped by gives both sides their own
    # exchange, which lets adaptive execution split a very common line.
    cuts = (
        keyed.select("_id", "_version", "pos", "h1", mixed)
        .join(repeated, ["h1", "mixed"])
        .where(F.col("_id") > F.col("keeper"))
        .groupBy("_id", "_version")
        .agg(F.sort_array(F.collect_set("pos")).alias("cuts"))
    )
    n_lines = F.size(F.split("_text", "\n"))
    return rows.join(cuts, ["_id", "_version"], "left").select(
        F.col("_id").alias("doc_id"),
        F.when(F.col("cuts").isNull(), F.col("_text"))
        .otherwise(_without(F.col("_text"), F.col("cuts")))
        .alias("kept_text"),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("cuts"), F.lit(0)).cast("long").alias("n_dropped"),
        "document",
    )
