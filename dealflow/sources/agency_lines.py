"""Reader for crawled agency files.

A record is ``name;fund_count;inf_from;telephone;address;logo_url;invest_area;
website;round_rank;agency_des`` with no header.  The description is free
text that may contain ``;`` and may be wrapped in double quotes, so a line is
split at its first nine ``;`` only.  Missing values are the text ``N/A``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.text import count_char, is_blank

AGENCY_LINE_FIELDS = ("name", "fund_count_text", "inf_from", "telephone", "address", "logo_url",
                      "invest_area", "website", "round_rank", "agency_des")


def _unquote(c):
    """Drop a leading ``"`` and, if present, one final ``"``."""
    return F.when(c.startswith('"'), F.regexp_replace(c, r'(?s)^"(.*?)"?\z', "$1")).otherwise(c)


def parse_agency_lines(lines: DataFrame) -> DataFrame:
    """Lines with at least nine ``;`` -> the ten positional fields (raw, untrimmed)."""
    staged = (lines.select("line_id", "line", count_char(F.col("line"), ";").alias("_seps"))
              .where(F.col("_seps") >= 9)
              .select("line_id", F.split("line", ";", 10).alias("_f")))
    fields = {name: F.col("_f")[i] for i, name in enumerate(AGENCY_LINE_FIELDS)}
    count_text = fields["fund_count_text"]
    fund_count = F.when(count_text.rlike(r"^[0-9]+\z"), count_text.try_cast("int"))
    return staged.select(
        "line_id", fields["name"].alias("name"), fund_count.alias("fund_count"),
        count_text.alias("fund_count_text"),
        *[fields[n].alias(n) for n in AGENCY_LINE_FIELDS[2:9]],
        _unquote(fields["agency_des"]).alias("agency_des"))


def agency_line_quarantine(lines: DataFrame) -> DataFrame:
    """Lines the reader drops (fewer than nine ``;``), with the reason."""
    seps = count_char(F.col("line"), ";")
    return (lines.select("line_id", "file_name", "line_no",
                         F.when(is_blank("line"), "blank").otherwise("too_few_fields").alias("reason"),
                         seps.alias("separators"), "line", )
            .where(F.col("separators") < 9))
