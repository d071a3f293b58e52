"""Readers for crawled event files.

An event file holds one ``fund_time,company_name,sector,round_rank,location,
fund_amount,investors,link`` record per line, written unquoted, with a header
line per crawl run.  Two readers exist because two consumers need them:

* :func:`strict_events` (the graph job) drops headers, comments and every line
  that does not split into exactly eight fields once trailing commas are gone;
* :func:`lenient_events` (the table loader) keeps any line with at least eight
  fields, folds surplus commas into the first field and flags it as overflow.

Input is a DataFrame ``(line_id, file_name, line_no, line)`` - for example the
output of ``sources.text_files.read_text_lines`` over raw files.  All parsing is column
expressions, so it runs inside whole-stage codegen and scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.text import EVENT_FIELDS, EVENT_HEADER, is_blank, strip_bom, trim_ascii


def _flags(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    return lines.select(
        "*",
        (strip_bom(line) == F.lit(EVENT_HEADER)).alias("_is_header"),
        is_blank(line).alias("_is_blank"),
        trim_ascii(line).startswith("#").alias("_is_comment"),
        F.split(F.regexp_replace(line, r",+\z", ""), ",", -1).alias("_fields"),
    )


def strict_events(lines: DataFrame) -> DataFrame:
    """Lines with exactly eight comma fields after trailing commas are removed."""
    flagged = _flags(lines)
    kept = flagged.where(~F.col("_is_header") & ~F.col("_is_comment") & ~F.col("_is_blank")
                         & (F.size("_fields") == 8))
    return kept.select("line_id", *[F.get("_fields", i).alias(name) for i, name in enumerate(EVENT_FIELDS)])


def event_line_quarantine(lines: DataFrame) -> DataFrame:
    """Every line the strict reader rejects, with the first reason that applies."""
    flagged = _flags(lines)
    reason = (F.when(F.col("_is_header"), "header")
              .when(F.col("_is_blank"), "blank")
              .when(F.col("_is_comment"), "comment")
              .when(F.size("_fields") != 8, "arity"))
    return (flagged.select("line_id", "file_name", "line_no", reason.alias("reason"),
                           F.size("_fields").cast("int").alias("fields"), "line")
            .where(F.col("reason").isNotNull()))


def lenient_events(lines: DataFrame) -> DataFrame:
    """At least eight fields; surplus commas stay in ``fund_time``; ``overflow`` flags them."""
    line = F.col("line")
    parts = F.split(line, ",", -1)
    staged = lines.where(strip_bom(line) != F.lit(EVENT_HEADER)).select("line_id", parts.alias("_p"))
    staged = staged.where(F.size("_p") >= 8)
    n = F.size("_p")
    tail = [F.try_element_at("_p", F.lit(-7 + i)).alias(name) for i, name in enumerate(EVENT_FIELDS[1:])]
    return staged.select(
        "line_id",
        F.array_join(F.slice("_p", F.lit(1), n - 7), ",").alias("fund_time"),
        *tail,
        (n > 8).alias("overflow"),
    )
