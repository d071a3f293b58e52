"""Text helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the crawl tools treat as white space when trimming.
ASCII_SPACE = "".join(chr(code) for code in range(0x21))

# Header line of an event file, in field order.
EVENT_HEADER = "fund_time,company_name,sector,round_rank,location,fund_amount,investors,link"
EVENT_FIELDS = EVENT_HEADER.split(",")

# The "investor undisclosed" placeholder that appears as an agency name.
PLACEHOLDER_AGENCY = "投资方未透露"

BOM = "\ufeff"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(c) -> Column:
    """Trim U+0000..U+0020 at both ends; U+3000 and other spaces stay."""
    return F.btrim(col_of(c), F.lit(ASCII_SPACE))


def is_blank(c) -> Column:
    """True when nothing is left after :func:`trim_ascii`."""
    return trim_ascii(c) == F.lit("")


def strip_bom(c) -> Column:
    """Remove one leading byte-order mark."""
    c = col_of(c)
    return F.when(c.startswith(BOM), F.substring(c, 2, 1 << 30)).otherwise(c)


def char_count(c) -> Column:
    """Length in characters (code points)."""
    return F.char_length(col_of(c))


def count_char(c, ch: str) -> Column:
    """Number of occurrences of one character."""
    c = col_of(c)
    return (F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))).cast("int")
