"""Column -> Column helpers built only from Spark's built-in functions."""

from dealflow.functions.text import (
    ASCII_SPACE, EVENT_HEADER, PLACEHOLDER_AGENCY, char_count, is_blank, strip_bom, trim_ascii,
)
from dealflow.functions.scoring import activity_score, deal_score, era_score, round_score
from dealflow.functions.dates import parse_event_date, sheet_date

__all__ = [
    "ASCII_SPACE", "EVENT_HEADER", "PLACEHOLDER_AGENCY", "char_count", "is_blank", "strip_bom",
    "trim_ascii", "activity_score", "deal_score", "era_score", "round_score", "parse_event_date",
    "sheet_date",
]
