"""Turning parsed records into table rows: funding rows, agencies and companies.

Row ids are dense and gap-free in input order (``operators.keys``), so a
load gives the same ids however the input is partitioned.  Upserts keep one
current record per name with ``max_by`` aggregates (partial aggregation
absorbs names that repeat very often) instead of windows partitioned by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.dates import parse_event_date
from dealflow.functions.text import char_count, trim_ascii
from dealflow.operators.keys import dense_index, running_total

FUNDING_TABLE_COLUMNS = ("funding_id", "agency_name", "leaderorfollow", "company_name", "fund_amount",
                         "round_rank", "fund_time", "inf_from", "project", "line_id", "token_pos")


def expand_investors(records: DataFrame, keys: tuple = ("line_id",)) -> DataFrame:
    """One row per ``;`` piece of ``investors`` (empty pieces kept, untrimmed).

    A null ``investors`` gives no rows.
    """
    return (records.where(F.col("investors").isNotNull())
            .select(*keys, *[c for c in records.columns if c not in keys and c != "investors"],
                    F.posexplode(F.split("investors", ";", -1)).alias("token_pos", "agency_name"))
            .withColumn("token_pos", F.col("token_pos").cast("int")))


def funding_rows(lenient: DataFrame) -> DataFrame:
    """Leniently parsed event records -> funding table rows with ``funding_id``."""
    pieces = F.when(F.col("investors").isNotNull(), F.size(F.split("investors", ";", -1))).otherwise(0)
    expanded = expand_investors(running_total(lenient, "line_id", pieces, "earlier_rows"))
    return expanded.select(
        (F.col("earlier_rows") + F.col("token_pos") + 1).alias("funding_id"), "agency_name",
        F.lit(2).alias("leaderorfollow"), "company_name", "fund_amount", "round_rank",
        parse_event_date(F.col("fund_time")).alias("fund_time"), F.col("link").alias("inf_from"),
        F.col("sector").alias("project"), "line_id", "token_pos")


# Character limits of the agency table's text columns.
AGENCY_LIMITS = (("name", 100), ("telephone", 20), ("address", 150), ("website", 100), ("agency_des", 500),
                 ("inf_from", 100), ("round_rank", 150), ("invest_area", 200))

AGENCY_TABLE_COLUMNS = ("name", "telephone", "address", "website", "agency_des", "inf_from", "fund_count",
                        "round_rank", "invest_area")


def agency_violations() -> "F.Column":
    checks = [F.when(trim_ascii("name") == F.lit(""), F.lit("name_required"))]
    checks += [F.when(char_count(c) > n, F.lit(f"too_long:{c}")) for c, n in AGENCY_LIMITS]
    return F.array_compact(F.array(*checks))


def agency_table_rows(parsed: DataFrame) -> DataFrame:
    """Parsed agency lines fitted to the agency table, with their violations."""
    return parsed.select("line_id", *[F.coalesce("fund_count", F.lit(0)).alias(c) if c == "fund_count" else c
                                      for c in AGENCY_TABLE_COLUMNS],
                         agency_violations().alias("violations"))


def accepted_agencies(rows: DataFrame, number: str = "agency_id") -> DataFrame:
    """Rows without violations, numbered 1, 2, ... in line order."""
    ok = rows.where(F.size("violations") == 0).drop("violations")
    return dense_index(ok, ["line_id"], number, as_int=True).select(number, "line_id", *AGENCY_TABLE_COLUMNS)


AGENCY_UPSERT_FIELDS = ("line_id", "fund_count", "inf_from", "telephone", "address", "invest_area", "website",
                        "round_rank", "agency_des")


def latest_agencies(parsed: DataFrame) -> DataFrame:
    """One current record per trimmed agency name: the latest line wins; ``listings`` counts lines."""
    rows = (parsed.withColumn("name", trim_ascii("name")).where(F.col("name") != F.lit(""))
            .withColumn("fund_count", F.coalesce("fund_count", F.lit(0))))
    latest = F.max_by(F.struct(*AGENCY_UPSERT_FIELDS), "line_id")
    return (rows.groupBy("name").agg(latest.alias("r"), F.count(F.lit(1)).alias("listings"))
            .select("name", *[F.col(f"r.{f}").alias(f) for f in AGENCY_UPSERT_FIELDS], "listings"))


def merge_agencies(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two agency tables by name: the record with the larger ``line_id`` wins, listings add up."""
    both = current.unionByName(incoming)
    latest = F.max_by(F.struct(*AGENCY_UPSERT_FIELDS), "line_id")
    return (both.groupBy("name").agg(latest.alias("r"), F.sum("listings").alias("listings"))
            .select("name", *[F.col(f"r.{f}").alias(f) for f in AGENCY_UPSERT_FIELDS], "listings"))


COMPANY_DETAIL_FIELDS = ("field_type", "address", "found_time", "register_capital", "round_rank")


def merge_companies(dimension: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Upsert workbook details into the funding-derived company table by trimmed name.

    Matched names keep their ``company_id`` and take details from their last
    workbook row; names found only in workbooks get the next ids in order of
    their first workbook row.
    """
    dim = (dimension.select(trim_ascii("name").alias("name"), "company_id")
           .groupBy("name").agg(F.min("company_id").alias("company_id")))
    rows = workbook_rows.withColumn("name", trim_ascii("name"))
    order = F.struct("workbook", "row_no", "row_id")
    details = rows.groupBy("name").agg(
        F.max_by(F.struct(*COMPANY_DETAIL_FIELDS), order).alias("d"),
        F.min(order).alias("first_row"))
    merged = dim.join(details, "name", "full_outer")
    known = merged.where(F.col("company_id").isNotNull())
    new = merged.where(F.col("company_id").isNull()).drop("company_id")
    top = dimension.agg(F.coalesce(F.max("company_id"), F.lit(0))).scalar()
    numbered = dense_index(new, [F.col("first_row")], "_n").withColumn("company_id", (top + F.col("_n")).cast("int"))
    out = (known.withColumn("in_funding", F.lit(True))
           .unionByName(numbered.drop("_n").withColumn("in_funding", F.lit(False))))
    return out.select("company_id", "name", *[F.col(f"d.{f}").alias(f) for f in COMPANY_DETAIL_FIELDS],
                      "in_funding")
