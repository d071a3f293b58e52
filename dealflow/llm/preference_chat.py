"""Chat text for preference training, from a preferred and a rejected conversation.

The turns that both share at their start are rendered once as the prompt; each
side's remaining turns become its completion, with a mask that marks what the
assistant wrote.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def _segments(turns: Column) -> Column:
    """Each turn as two segments: its header, and its text with the end mark, which an assistant's turn trains."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(START), t["role"], F.lit("\n")).alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat(t["text"], F.lit(END)).alias("text"), (t["role"] == "assistant").alias("train")))))


def _completion(segments: Column) -> Column:
    """The joined text, and the code-point ranges (end exclusive) that count in the loss."""
    ends = F.aggregate(segments, F.array(F.lit(0)), lambda a, s: F.concat(
        a, F.array(F.element_at(a, -1) + F.length(s["text"]))))
    spans = F.transform(segments, lambda s, i: F.struct(
        F.get(ends, i).alias("start"), F.get(ends, i + 1).alias("end"), s["train"].alias("train")))
    return F.struct(F.array_join(F.transform(segments, lambda s: s["text"]), "").alias("text"),
                    F.transform(F.filter(spans, lambda s: s["train"]), lambda s: F.struct(
                        s["start"].alias("start"), s["end"].alias("end"))).alias("train"))


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per id found in both tables of turns (``id_col``, turn, role, text).

    Returns ``id_col``, ``prompt_turns``, ``prompt`` and, for both sides, a
    struct of the completion's ``text`` and the ranges to ``train`` on.
    Turns are ordered by number, then role and text; null roles read ``user``,
    null texts are empty.  A control mark inside a text gets a space after its
    first character, so a text cannot open or close a turn.  Equal
    conversations give two empty completions.
    """
    def turns(df: DataFrame, side: int) -> DataFrame:
        safe = F.replace(F.coalesce(df["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
        role = F.coalesce(df["role"], F.lit("user"))
        return df.select(df[id_col].alias("id"), F.lit(side).alias("side"), df["turn"].alias("turn"),
                         role.alias("role"), safe.alias("text"))

    def of(side: int) -> Column:
        return F.filter("turns", lambda t: t["side"] == side)

    both = (turns(chosen, 0).unionByName(turns(rejected, 1)).groupBy("id")
            .agg(F.array_sort(F.collect_list(F.struct("side", "turn", "role", "text"))).alias("turns"))
            .select("id", of(0).alias("yes"), of(1).alias("no")).where("size(yes) > 0 AND size(no) > 0"))
    same = F.zip_with("yes", "no", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    split = both.withColumn("prompt_turns", F.array_position(F.concat(same, F.array(F.lit(False))), False).cast("int") - 1)
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.size(c))
    return split.select(
        F.col("id").alias(id_col), "prompt_turns",
        F.array_join(F.transform(_segments(F.slice("yes", F.lit(1), F.col("prompt_turns"))), lambda s: s["text"]), "").alias("prompt"),
        _completion(_segments(rest("yes"))).alias("chosen"), _completion(_segments(rest("no"))).alias("rejected"))
