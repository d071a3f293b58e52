"""Company workbook rows.

Workbooks arrive as rows ``(row_id, workbook, sheet, row_no, cells)``: one row
per spreadsheet row with its cells by position.  Row 1 of ``Sheet1`` is the
header; cells are name, field_type, address, found_time, register_capital,
stockholder, team and round_rank, and trailing empty cells may be omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.dates import iso_date, sheet_date

COMPANY_CELLS = ("name", "field_type", "address", "found_time", "register_capital", "stockholder",
                 "team", "round_rank")

# Character limits of the company table's text columns, in column order.
COMPANY_LIMITS = (("name", 100), ("field_type", 50), ("address", 150), ("register_capital", 100),
                  ("stockholder", 200), ("team", 400), ("round_rank", 150))


def company_rows(sheet_rows: DataFrame, sheet: str = "Sheet1") -> DataFrame:
    """Data rows of ``sheet`` (header skipped) with cells mapped by position; missing cells null."""
    rows = sheet_rows.where((F.col("sheet") == sheet) & (F.col("row_no") > 1))
    return rows.select("row_id", "workbook", "row_no",
                       *[F.get("cells", i).alias(name) for i, name in enumerate(COMPANY_CELLS)])


def company_violations(rows: DataFrame) -> "F.Column":
    """Violations in order: name_required, too_long:COLUMN..., bad_date."""
    name = F.col("name")
    checks = [F.when(name.isNull() | (name == F.lit("")), F.lit("name_required"))]
    checks += [F.when(F.char_length(c) > n, F.lit(f"too_long:{c}")) for c, n in COMPANY_LIMITS]
    found = F.col("found_time")
    bad_date = found.isNotNull() & ~found.rlike(r"^[0-9]+\z") & iso_date(found).isNull()
    checks.append(F.when(bad_date, F.lit("bad_date")))
    return F.array_compact(F.array(*checks))


def converted_company_rows(rows: DataFrame) -> DataFrame:
    """Company rows with ``found_time`` as a date (day serial or ISO date)."""
    return rows.withColumn("found_time", sheet_date("found_time"))


def _blocked() -> "F.Column":
    """Whether a row breaks a rule that keeps it out of the table; an unreadable date does not."""
    return F.exists("violations", lambda v: (v == F.lit("name_required")) | v.startswith("too_long:"))


def accepted_company_rows(rows: DataFrame) -> DataFrame:
    """Rows without a name or length violation, founding dates converted."""
    checked = rows.withColumn("violations", company_violations(rows))
    return converted_company_rows(checked.where(~_blocked()).drop("violations"))


def rejected_company_rows(rows: DataFrame) -> DataFrame:
    """Rows with a name or length violation, and all their ``violations``."""
    return rows.withColumn("violations", company_violations(rows)).where(_blocked())
