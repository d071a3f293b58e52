"""The eight relational tables of the funding store and fitting rows to them.

Each table is a list of columns ``(name, type, max_chars, required, default)``
after its ``id`` key.  :func:`conform` casts a DataFrame's matching columns
with ``try_cast``, fills absent columns with their defaults and adds a
``violations`` array (``required:COL``, ``too_long:COL``, ``bad_value:COL``),
so a loader can keep the good rows and quarantine the rest in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column specs per table: (column, Spark type, max characters or None, required, default).
TABLES = {
    "agency_invest": [
        ("name", "string", 100, True, None), ("telephone", "string", 20, False, None),
        ("address", "string", 150, False, None), ("website", "string", 100, False, None),
        ("agency_des", "string", 500, False, None), ("inf_from", "string", 100, False, None),
        ("fund_count", "int", None, False, 0), ("round_rank", "string", 150, False, None),
        ("invest_area", "string", 200, False, None), ("register_capital", "string", 100, False, None),
        ("create_time", "date", None, False, None), ("register_place", "string", 100, False, None),
        ("manager", "string", 150, False, None), ("stockholder", "string", 200, False, None),
    ],
    "company": [
        ("name", "string", 100, True, None), ("field_type", "string", 50, False, None),
        ("address", "string", 150, False, None), ("found_time", "date", None, False, None),
        ("register_capital", "string", 100, False, None), ("stockholder", "string", 200, False, None),
        ("team", "string", 400, False, None), ("round_rank", "string", 150, False, None),
    ],
    "fund_inf": [
        ("agency_name", "string", 100, False, None), ("leaderorfollow", "int", None, False, 2),
        ("company_name", "string", 100, False, None), ("fund_amount", "string", None, False, "0.0"),
        ("round_rank", "string", 50, False, None), ("fund_time", "date", None, False, None),
        ("inf_from", "string", 100, False, None), ("project", "string", 200, False, None),
    ],
    "investor": [
        ("agency_name", "string", 100, False, None), ("education_back", "string", 50, False, None),
        ("sex", "tinyint", None, False, None), ("age", "int", None, False, None),
        ("work_experience", "string", 400, False, None), ("position", "string", 80, False, None),
        ("invest_experience", "string", 300, False, None),
    ],
    "entrepreneur": [
        ("company_name", "string", 100, False, None), ("education_back", "string", 50, False, None),
        ("sex", "tinyint", None, False, None), ("age", "int", None, False, None),
        ("work_experience", "string", 400, False, None), ("family_back", "string", 150, False, None),
        ("venture_experience", "string", 300, False, None),
    ],
    "score": [
        ("agency_id", "int", None, True, None), ("company_id", "int", None, True, None),
        ("score", "double", None, False, 0.0),
    ],
    "agencyinvestcount": [
        ("count_invest", "int", None, False, None), ("name_agency", "string", 100, True, None),
    ],
    "recommresult": [
        ("company_id", "int", None, False, None), ("agency_id", "int", None, False, None),
        ("score", "double", None, False, 0.0),
    ],
}


def conform(df: DataFrame, table: str, keep: tuple = ()) -> DataFrame:
    """Fit ``df`` to ``table``: typed columns in table order, defaults, and ``violations``.

    ``keep`` names extra columns (row keys) carried through unchanged.
    """
    present = set(df.columns)
    cols, checks = [], []
    for name, dtype, limit, required, default in TABLES[table]:
        if name in present:
            raw = F.col(name)
            typed = raw if dtype == "string" else raw.try_cast(dtype)
            if default is not None:
                typed = F.coalesce(typed, F.lit(default).cast(dtype))
            if dtype != "string":
                checks.append(F.when(raw.isNotNull() & raw.try_cast(dtype).isNull(), F.lit(f"bad_value:{name}")))
        else:
            typed = F.lit(default).cast(dtype)
        cols.append(typed.alias(name))
        if required:
            empty = typed.isNull() | ((typed == F.lit("")) if dtype == "string" else F.lit(False))
            checks.append(F.when(empty, F.lit(f"required:{name}")))
        if limit is not None:
            checks.append(F.when(F.char_length(typed) > limit, F.lit(f"too_long:{name}")))
    return df.select(*keep, *cols, F.array_compact(F.array(*checks)).alias("violations"))


def accepted(conformed: DataFrame) -> DataFrame:
    """Rows without violations, ``violations`` dropped."""
    return conformed.where(F.size("violations") == 0).drop("violations")


def rejected(conformed: DataFrame) -> DataFrame:
    """Rows with at least one violation."""
    return conformed.where(F.size("violations") > 0)
