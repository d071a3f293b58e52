"""Date parsing for crawled text and spreadsheet cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.text import col_of

# Day zero of spreadsheet day serials.
SHEET_EPOCH = "1899-12-30"


def parse_event_date(text) -> Column:
    """Crawled deal date -> date.

    ``2016.7.9``, ``2016/7/9`` and ``2016-07-09`` all read as year-month-day
    with one- or two-digit month and day; anything else (``2016.7``, empty,
    an impossible day) is null.
    """
    norm = F.translate(col_of(text), "./", "--")
    shaped = norm.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    return F.when(shaped, F.try_to_date(norm, "y-M-d"))


def iso_date(text) -> Column:
    """A strict ``yyyy-MM-dd`` value -> date, else null."""
    text = col_of(text)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def sheet_date(cell) -> Column:
    """Workbook founding date: a day serial or an ISO date; anything else is null."""
    cell = col_of(cell)
    serial = F.when(cell.rlike(r"^[0-9]+\z"), cell.try_cast("int"))
    return F.when(serial.isNotNull(), F.date_add(F.lit(SHEET_EPOCH).cast("date"), serial)).otherwise(iso_date(cell))
