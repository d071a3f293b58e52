"""The agency count file: ``name<sep>count`` per line, the last line per name winning."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.text import strip_bom, trim_ascii

# Separators allowed between a name and its count: comma, tab or space.
TALLY_SEPARATORS = ",\t "


def tally_pattern(separators: str = TALLY_SEPARATORS) -> str:
    """A name, one separator character and a trailing run of ASCII digits."""
    return "(?s)^(.*)[" + re.escape(separators) + "]([0-9]+)\\z"


def parse_tally_lines(lines: DataFrame, separators: str = TALLY_SEPARATORS) -> DataFrame:
    """``(line_no, line)`` -> qualifying ``(agency_name, invest_count, line_no)`` rows."""
    pattern = tally_pattern(separators)
    text = strip_bom(F.col("line"))
    staged = lines.select("line_no", text.alias("_t")).where(F.col("_t").rlike(pattern))
    return (staged.select(
        trim_ascii(F.regexp_extract("_t", pattern, 1)).alias("agency_name"),
        F.regexp_extract("_t", pattern, 2).try_cast("long").alias("invest_count"),
        "line_no")
        .where(F.col("agency_name") != F.lit("")))


def agency_tally(lines: DataFrame, separators: str = TALLY_SEPARATORS) -> DataFrame:
    """One count per agency name; the line with the largest ``line_no`` wins."""
    parsed = parse_tally_lines(lines, separators)
    return (parsed.groupBy("agency_name")
            .agg(F.max_by("invest_count", "line_no").alias("invest_count"),
                 F.max("line_no").alias("line_no")))
