"""Groups words with their likely misspellings, through sorted permuterm rotations.

A word gets a terminator and is written down in all its rotations, so that any
of its letters comes last in one of them.  Sorted, the rotations that agree in
all but the last letter lie in one range: their words differ by replacing that
letter.  A word whose whole rotation equals that range lacks the letter: an
insertion or deletion.  All words of a range are near each other, and there are
at most as many as the alphabet has letters, so each range is scanned once
without forming pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.tables import staged

LETTERS = r"[A-Za-zÀ-ÿ]+"
TERMINATOR = "$"


def word_counts(df: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and its number ``n`` of occurrences in all texts; only A-Z are lower-cased, null texts have no words."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate(df[text_col], capitals, capitals.lower()), F.lit(LETTERS), F.lit(0))
    return (df.select(F.explode(words).alias("word")).where(F.char_length("word") >= least_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _ranges(counts: DataFrame) -> DataFrame:
    """Every rotation of every ``word`` as the ``range`` it belongs to: whole, and ``skips`` its last letter.

    A letter can be deleted anywhere in a row of equal ones with the same result;
    ``leads`` marks the first of them.
    """
    at = F.col("at")
    rotated = (counts.withColumn("at", F.explode(F.sequence(F.lit(0), F.char_length("word"))))
               .withColumn("front", F.col("word").substr(at + 1, F.char_length("word"))))
    letter = lambda place: F.col("word").substr(place, F.lit(1))
    row = lambda text, skips, leads: F.struct(text.alias("range"), F.lit(skips).alias("skips"), leads.alias("leads"))
    whole = row(F.concat("front", F.lit(TERMINATOR), F.col("word").substr(F.lit(1), at)), False, F.lit(False))
    skipping = row(F.concat("front", F.lit(TERMINATOR), F.col("word").substr(F.lit(1), at - 1)), True,
                   (at == 1) | (letter(at) != letter(at - 1)))
    return rotated.select("word", "n", F.explode(F.when(at > 0, F.array(whole, skipping)).otherwise(F.array(whole))).alias("r")
                          ).select("word", "n", "r.*")


def near_words(counts: DataFrame) -> DataFrame:
    """For each ``word`` with near words: their number ``n_near`` and the commonest of them, ``near`` with ``near_n``."""
    one_range = Window.partitionBy("range")
    sorted_ = one_range.orderBy(F.desc("n"), "word")
    number = lambda which: F.count(F.when(which, 1)).over(one_range)
    me = F.struct(-F.col("n"), F.col("word"))
    scanned = _ranges(counts).select(
        "word", number(F.lit(True)).alias("members"),
        # A missing letter is counted in one range only, replaced letters have just one.
        F.when(F.col("skips"), number(F.col("skips")) - 1 + F.when(F.col("leads"), number(~F.col("skips"))).otherwise(0))
        .otherwise(number(F.col("leads"))).alias("n_near"),
        F.when(F.row_number().over(sorted_) == 1, F.lead(me).over(sorted_)).otherwise(F.first(me).over(sorted_)).alias("best"))
    return (scanned.where("members > 1").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", F.col("best")["word"].alias("near"), (-F.col("best")["col1"]).alias("near_n")))


def group_variants(counts: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near``, its ``form`` with ``form_n``, and the ``root`` that following forms leads to.

    ``counts`` has distinct words of letters with their numbers ``n``; other
    columns are ignored.  Words are near when one inserted, deleted or replaced
    letter turns one into the other.  The form of a word is the commonest near
    word (of equals, the first in code-point order), if it is at least twice as
    common; words without one are their own root.  An empty table gives no rows.
    """
    counts = staged(counts.select("word", "n"), "word-counts")
    found = counts.join(near_words(counts), "word", "left")
    twice = F.col("near_n") >= 2 * F.col("n")
    forms = staged(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(twice, F.col("near")).alias("form"), F.when(twice, F.col("near_n")).alias("form_n")),
                   "forms")
    # Numbers double along a chain of forms, so a few rounds of doubled steps reach every root.
    steps = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    open_ = True
    while open_:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = staged(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "roots")
        open_, steps = not steps.where("moved").isEmpty(), steps.drop("moved")
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                    "form_n")
