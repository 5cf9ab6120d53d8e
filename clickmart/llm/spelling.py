"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Every word gets an end mark and is turned through all its rotations.  A rotation puts the
character at some position last, so that words which differ only there share everything
before it; and a word that lacks the character is that shared part itself.  Sorted by the
shared part, near words stand together.  Such a group holds at most one word for each
letter of the alphabet and the one without: its size does not grow with the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.words import ascii_lower
from clickmart.sources.tables import stored

LETTERS = r"[a-zÀ-ÿ]+"
END = "\x00"
MIN_LENGTH, MIN_COUNT, MIN_RATIO = 5, 3, 2


def letter_runs(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in ``text``, with A-Z in lower case.

    A null or empty text has none.
    """
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word"))


def _neighbours(counted: DataFrame) -> DataFrame:
    """For each word and group of rotations: ``word``, how many near words are there, and the ``best`` of them.

    ``best`` is a struct of the negative count and the word, so the smallest is the most frequent.
    """
    word, turn = F.col("word"), F.col("turn")
    tail, head = F.expr("substring(word, turn + 1)"), F.expr("left(word, turn)")
    last, before = F.expr("substring(word, turn, 1)"), F.expr("if(turn > 1, substring(word, turn - 1, 1), '')")
    turned = counted.withColumn("turn", F.explode(F.sequence(F.lit(0), F.char_length(word))))
    entry = F.struct((-F.col("n")).alias("less"), word.alias("word"))
    # In a row of equal characters only the first is taken as inserted, so a pair meets once.
    whole = turned.select(F.concat(tail, F.lit(END), head).alias("shared"), entry.alias("entry"), F.lit(True).alias("whole"), F.lit(True).alias("first"))
    skipped = turned.where(turn > 0).select(
        F.concat(tail, F.lit(END), F.expr("left(word, turn - 1)")).alias("shared"), entry.alias("entry"), F.lit(False).alias("whole"), (last != before).alias("first")
    )
    groups = (
        whole.union(skipped)
        .groupBy("shared")
        .agg(
            F.sort_array(F.collect_list(F.when(~F.col("whole"), F.struct("entry", "first")))).alias("longer"),
            F.max(F.when(F.col("whole"), F.col("entry"))).alias("shorter"),
        )
        .where(F.size("longer") + F.col("shorter").isNotNull().cast("int") > 1)
    )
    inserted = F.filter("longer", lambda m: m["first"])
    to_longer = groups.select("shorter", inserted.alias("near")).where(F.col("shorter").isNotNull() & (F.size("near") > 0)).select(
        "shorter.word", F.size("near").alias("near"), F.get("near", F.lit(0))["entry"].alias("best")
    )
    leaders = F.slice("longer", 1, 2).alias("leaders")
    member = groups.select("shorter", leaders, F.size("longer").alias("size"), F.explode("longer").alias("m"))
    other = F.when(F.get("leaders", F.lit(0))["entry"]["word"] == F.col("m.entry.word"), F.get("leaders", F.lit(1))["entry"]).otherwise(
        F.get("leaders", F.lit(0))["entry"]
    )
    shorter = F.when(F.col("m.first"), F.col("shorter"))
    to_others = member.select(
        F.col("m.entry.word").alias("word"), (F.col("size") - 1 + shorter.isNotNull().cast("int")).alias("near"), F.least(other, shorter).alias("best")
    )
    return to_longer.union(to_others.where(F.col("near") > 0))


def _with_roots(formed: DataFrame) -> DataFrame:
    """``formed`` with ``root``, the last word reached by following ``form``.

    Each round doubles the steps taken.  Counts at least double along a step, so a few rounds do.
    """
    now = stored(formed.withColumn("root", F.coalesce("form", "word")), "word-roots")
    while True:
        further = now.where(F.col("form").isNotNull()).select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = now.join(further, "root", "left")
        if ahead.where(F.col("further").isNotNull()).isEmpty():
            return now
        now = stored(ahead.withColumn("root", F.coalesce("further", "root")).select(now.columns), "word-roots")


def group_variants(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, min_ratio: float = MIN_RATIO
) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n`` for each distinct ``word`` of ``words``.

    Words of at least ``min_length`` characters that occur ``min_count`` times or more take
    part; ``n`` counts a word's rows and ``n_near`` the words near it.  ``form`` is the most
    frequent near word (of equals the first in code-point order), if it has at least
    ``min_ratio`` times as many rows; ``root`` is where following the forms ends, the word
    itself if it has none.  ``min_ratio`` is above 1.

    Null words and further columns are passed over.  An empty table gives an empty table.
    """
    counted = stored(
        words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count),
        "word-counts",
    )
    near = _neighbours(counted).groupBy("word").agg(F.sum("near").cast("long").alias("n_near"), F.min("best").alias("best"))
    enough = -F.col("best.less") >= min_ratio * F.col("n")
    formed = counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.word")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n"),
    )
    return _with_roots(formed).select("word", "form", "root", "n", "n_near", "form_n")
