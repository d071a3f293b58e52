"""Jobs on stored tables: appending to, filling and cleaning them.

Each public query takes ``(spark, data_dir)`` and returns the table as
written under a fresh folder of the shared checkpoint directory.  The
``run_*`` functions take a table folder and may be called again with further
input, also several at once: each load becomes visible as a whole, and ids
continue after the largest one stored (``sources.load_log``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.text import ASCII_SPACE
from dealflow.operators.keys import dense_index
from dealflow.operators.skew import lookup_join
from dealflow.operators.tables import TABLES, accepted, conform, rejected
from dealflow.plans.load_queries import EVENT_FILE_LOAD_SQL, event_rows
from dealflow.session import page_store, read_table, scratch_path
from dealflow.sources import load_log
from dealflow.sources import pages as P
from dealflow.sources import sheets as S
from dealflow.sources.workbooks import decode_workbooks

FUNDING_VALUES = tuple(name for name, *_ in TABLES["fund_inf"])

# -- event files into a table that holds rows ----------------------------------------


def run_funding_append(lines: DataFrame, table: str) -> dict:
    """Add the funding rows of event ``lines`` to the part ``funding`` of the stored table, marked as added."""
    rows = event_rows(lines).select(F.col("funding_id").alias(load_log.PLACE), *FUNDING_VALUES, F.lit(True).alias("added"))
    return load_log.append(lines.sparkSession, table, {"funding": rows}, numbered="funding")


def funding_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funding table after crawled event files were added to the rows it already held."""
    table = scratch_path(spark, "funding-append")
    # In a table's first load, places are ids.
    stored = read_table(spark, data_dir, "fund_rows").select(F.col("id").alias(load_log.PLACE), *FUNDING_VALUES,
                                                            F.lit(False).alias("added"))
    load_log.append(spark, table, {"funding": stored}, numbered="funding")
    run_funding_append(read_table(spark, data_dir, "event_lines", spread=True), table)
    return load_log.read_part(spark, table, "funding", "id")


FUNDING_TABLE_APPEND_SQL = f"""
SELECT id, {', '.join(FUNDING_VALUES)}, false AS added FROM fund_rows
UNION ALL
SELECT (SELECT COALESCE(max(id), 0) FROM fund_rows) + funding_id, {', '.join(FUNDING_VALUES)}, true
FROM ({EVENT_FILE_LOAD_SQL})
"""

# -- one spelling per agency, copies collapsed -----------------------------------------

# Besides the crawl tools' white space, the no-break and the ideographic space.
NAME_SPACE = ASCII_SPACE + "\u00a0\u3000"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def agency_spellings(rows: DataFrame) -> DataFrame:
    """``(spelling, agency_name, rows)``: each spelling with the most frequent trimmed one of its agency.

    Spellings that differ only by white space or ASCII case are one agency;
    ties go to the first name in code-point order.
    """
    counted = (rows.groupBy(F.col("agency_name").alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("_key", F.translate("spelling", _UPPER + NAME_SPACE, _UPPER.lower()))
               .withColumn("_name", F.btrim("spelling", F.lit(NAME_SPACE))))
    best = (counted.groupBy("_key", "_name").agg(F.sum("rows").alias("n")).groupBy("_key")
            .agg(F.min(F.struct(-F.col("n"), F.col("_name").alias("name")))["name"].alias("agency_name")))
    return counted.join(best, "_key").select("spelling", "agency_name", "rows")


def run_funding_cleanup(funding: DataFrame, table_dir: str) -> dict:
    """Write the cleaned funding table, its agency spellings and the rows without a usable name."""
    spark = funding.sparkSession
    paths = {name: f"{table_dir}/{name}" for name in ("funding", "spellings", "quarantine")}
    named = F.lit(True)
    for c in ("agency_name", "company_name"):
        named = named & F.coalesce(F.btrim(c, F.lit(NAME_SPACE)) != "", F.lit(False))
    funding.where(~named).write.parquet(paths["quarantine"])
    usable = funding.where(named).withColumn("company_name", F.btrim("company_name", F.lit(NAME_SPACE)))
    agency_spellings(usable).write.parquet(paths["spellings"])
    names = spark.read.parquet(paths["spellings"]).select("spelling", F.col("agency_name").alias("_name"))
    # Copies with one spelling collapse before the join, copies with several after it.
    some = usable.groupBy(*FUNDING_VALUES).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    clean = lookup_join(some, names, "agency_name", "spelling", "inner").withColumn("agency_name", F.col("_name"))
    (clean.groupBy(*FUNDING_VALUES).agg(F.min("id").alias("id"), F.sum("copies").alias("copies"))
     .select("id", *FUNDING_VALUES, "copies").write.parquet(paths["funding"]))
    return paths


def funding_table_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding rows with one spelling per agency and repeated loads collapsed, for analysis."""
    paths = run_funding_cleanup(read_table(spark, data_dir, "fund_rows"), scratch_path(spark, "funding-cleanup"))
    return spark.read.parquet(paths["funding"])


def _trimmed(column: str) -> str:
    space = "[\\x00-\\x20\\x{A0}\\x{3000}]"
    return f"regexp_replace({column}, '^{space}+|{space}+$', '', 'g')"


FUNDING_TABLE_CLEANUP_SQL = f"""
WITH usable AS (
  SELECT * REPLACE ({_trimmed('company_name')} AS company_name, {_trimmed('agency_name')} AS agency_name),
         translate(regexp_replace(agency_name, '[\\x00-\\x20\\x{{A0}}\\x{{3000}}]', '', 'g'),
                   '{_UPPER}', '{_UPPER.lower()}') AS agency
  FROM fund_rows WHERE {_trimmed('agency_name')} <> '' AND {_trimmed('company_name')} <> ''
),
spelt AS (SELECT agency, agency_name, count(*) AS n FROM usable GROUP BY ALL),
named AS (SELECT agency, first(agency_name ORDER BY n DESC, agency_name) AS name FROM spelt GROUP BY agency)
SELECT min(id) AS id, name AS agency_name, {', '.join(FUNDING_VALUES[1:])}, count(*) AS copies
FROM usable JOIN named USING (agency) GROUP BY {', '.join(FUNDING_VALUES[1:])}, name
"""

# -- investors from crawled profiles -----------------------------------------------------


def listed_investors(pages: DataFrame) -> DataFrame:
    """Investors with a stored profile as investor table columns, with ``profile_url`` and where each is ``first`` listed."""
    first = (P.extract_person_listings(pages, page_store(pages.sparkSession)).groupBy("profile_url")
             .agg(F.min(F.struct("page_id", "item_pos")).alias("first")))
    profiles = P.latest_per_url(P.extract_person_profiles(pages, page_store(pages.sparkSession)))
    text = lambda c: F.coalesce(c, F.lit(P.MISSING))
    return first.join(profiles, first["profile_url"] == profiles["url"]).select(
        "profile_url", "first", text("agency_name").alias("agency_name"), text("education").alias("education_back"),
        text("work_experience").alias("work_experience"), text("title").alias("position"),
        text("portfolio").alias("invest_experience"))


def run_investor_load(pages: DataFrame, table: str) -> dict:
    """Add the listed investors of ``pages`` to the part ``investor``; those with too long texts go to ``quarantine``."""
    spark = pages.sparkSession
    staged = scratch_path(spark, "investors")
    conform(listed_investors(pages), "investor", keep=("profile_url", "first")).write.parquet(staged)
    rows = spark.read.parquet(staged)
    numbered = dense_index(accepted(rows), ["first"], load_log.PLACE).drop("first")
    return load_log.append(spark, table, {
        "investor": numbered.select(load_log.PLACE, *[c for c in numbered.columns if c != load_log.PLACE]),
        "quarantine": rejected(rows).drop("first")}, numbered="investor")


def investor_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The investor table, filled from crawled investor listings and profile pages."""
    table = scratch_path(spark, "investor-load")
    run_investor_load(read_table(spark, data_dir, "recrawl_pages"), table)
    return load_log.read_part(spark, table, "investor", "investor_id")


# -- uploaded workbooks --------------------------------------------------------------------


def run_workbook_import(files: DataFrame, table: str) -> dict:
    """Add ``Sheet1`` of every readable workbook to the part ``company``.

    Bad rows go to ``company_quarantine``, unreadable files to ``workbook_quarantine``.
    """
    spark = files.sparkSession
    staged = scratch_path(spark, "workbook-rows")
    decode_workbooks(files, "Sheet1").write.parquet(staged)
    decoded = spark.read.parquet(staged)
    rows = S.company_rows(decoded.withColumnRenamed("workbook_id", "row_id"))
    numbered = dense_index(S.accepted_company_rows(rows), ["row_id", "row_no"], load_log.PLACE).select(
        load_log.PLACE, F.col("row_id").alias("workbook_id"), "workbook", "row_no", *S.COMPANY_CELLS)
    return load_log.append(spark, table, {
        "company": numbered, "company_quarantine": S.rejected_company_rows(rows).withColumnRenamed("row_id", "workbook_id"),
        "workbook_quarantine": decoded.where("problem IS NOT NULL").select("workbook_id", "workbook", "problem")},
        numbered="company")


def workbook_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies of the uploaded workbooks, as added to the company table."""
    table = scratch_path(spark, "workbook-import")
    run_workbook_import(read_table(spark, data_dir, "company_workbooks"), table)
    return load_log.read_part(spark, table, "company", "company_row_id")
