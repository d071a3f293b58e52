"""Loading crawled files and workbooks into tables, with quarantine of bad input.

Each public function takes ``(spark, data_dir)``; ``data_dir`` holds the
``event_lines``, ``agency_lines``, ``company_sheet_rows`` and ``fund_rows``
Parquet tables.  Loads that append to a table write it under a fresh folder
of the shared checkpoint directory and return the table as written.  The
``*_SQL`` constants state the returned rows in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators import funding as FO
from dealflow.operators import loading as L
from dealflow.operators.keys import dense_index
from dealflow.plans.sqlparts import trim_sql
from dealflow.session import read_table, scratch_path
from dealflow.sources import agency_lines as A
from dealflow.sources import event_lines as E
from dealflow.sources import load_log
from dealflow.sources import sheets as S

_HEADER = "'fund_time,company_name,sector,round_rank,location,fund_amount,investors,link'"

# -- agency files -------------------------------------------------------------


def _agency_lines(spark, data_dir):
    return read_table(spark, data_dir, "agency_lines")


def agency_lines_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency lines split into their ten positional fields."""
    return A.parse_agency_lines(_agency_lines(spark, data_dir))


_AGENCY_PARSED_CTE = """
agency_parsed AS (
  SELECT line_id, r.name, CASE WHEN regexp_matches(r.fc, '^[0-9]+$') THEN TRY_CAST(r.fc AS INTEGER) END AS fund_count,
         r.fc AS fund_count_text, r.inf_from, r.telephone, r.address, r.logo_url, r.invest_area, r.website,
         r.round_rank,
         CASE WHEN starts_with(r.des, '"') THEN regexp_replace(r.des, '(?s)^"(.*?)"?$', '\\1') ELSE r.des END
           AS agency_des
  FROM (SELECT line_id, regexp_extract(line,
          '(?s)^([^;]*);([^;]*);([^;]*);([^;]*);([^;]*);([^;]*);([^;]*);([^;]*);([^;]*);(.*)$',
          ['name', 'fc', 'inf_from', 'telephone', 'address', 'logo_url', 'invest_area', 'website',
           'round_rank', 'des']) AS r
        FROM agency_lines WHERE length(line) - length(replace(line, ';', '')) >= 9)
)"""

AGENCY_LINES_PARSED_SQL = f"WITH {_AGENCY_PARSED_CTE} SELECT * FROM agency_parsed"


def agency_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency lines the reader cannot split, with the reason."""
    return A.agency_line_quarantine(_agency_lines(spark, data_dir))


AGENCY_LINE_QUARANTINE_SQL = f"""
SELECT line_id, file_name, line_no,
       CASE WHEN {trim_sql('line')} = '' THEN 'blank' ELSE 'too_few_fields' END AS reason,
       CAST(length(line) - length(replace(line, ';', '')) AS INTEGER) AS separators, line
FROM agency_lines WHERE length(line) - length(replace(line, ';', '')) < 9
"""


def run_agency_file_load(lines: DataFrame, table: str) -> dict:
    """Load agency lines into the parts ``agency`` and, with the reasons, ``quarantine`` of the stored table ``table``."""
    rows = L.agency_table_rows(A.parse_agency_lines(lines))
    refused = rows.where(F.size("violations") > 0).unionByName(A.agency_line_quarantine(lines).select(
        "line_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in L.AGENCY_TABLE_COLUMNS],
        F.array(F.col("reason")).alias("violations")))
    return load_log.append(lines.sparkSession, table, {
        "agency": L.accepted_agencies(rows, load_log.PLACE), "quarantine": refused}, numbered="agency")


def agency_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency files loaded into the agency table; returns the accepted rows as written."""
    table = scratch_path(spark, "agency-load")
    run_agency_file_load(_agency_lines(spark, data_dir), table)
    return load_log.read_part(spark, table, "agency", "agency_id")


AGENCY_FILE_LOAD_SQL = f"""
WITH {_AGENCY_PARSED_CTE},
ok AS (
  SELECT * FROM agency_parsed
  WHERE {trim_sql('name')} <> '' AND length(name) <= 100 AND length(telephone) <= 20
    AND length(address) <= 150 AND length(website) <= 100 AND length(agency_des) <= 500
    AND length(inf_from) <= 100 AND length(round_rank) <= 150 AND length(invest_area) <= 200
)
SELECT CAST(row_number() OVER (ORDER BY line_id) AS INTEGER) AS agency_id, line_id, name, telephone, address,
       website, agency_des, inf_from, COALESCE(fund_count, 0) AS fund_count, round_rank, invest_area
FROM ok
"""


def run_agency_upsert(lines: DataFrame, target: str, stored: DataFrame | None = None) -> DataFrame:
    """Merge agency lines by name into the ``stored`` table; the result is written to the new folder ``target``."""
    incoming = L.latest_agencies(A.parse_agency_lines(lines))
    merged = L.merge_agencies(stored, incoming) if stored is not None else incoming
    merged.write.mode("errorifexists").parquet(target)
    return lines.sparkSession.read.parquet(target)


def agency_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per agency name across repeated crawls, each crawl's half merged into the table."""
    lines, table = _agency_lines(spark, data_dir), scratch_path(spark, "agency-table")
    later = F.pmod(F.xxhash64("file_name"), F.lit(2)) == 1
    stored = run_agency_upsert(lines.where(~later), f"{table}/version=1")
    return run_agency_upsert(lines.where(later), f"{table}/version=2", stored)


AGENCY_TABLE_UPSERT_SQL = f"""
WITH {_AGENCY_PARSED_CTE},
named AS (SELECT *, {trim_sql('name')} AS tname FROM agency_parsed)
SELECT tname AS name, max(line_id) AS line_id,
       arg_max(COALESCE(fund_count, 0), line_id) AS fund_count, arg_max(inf_from, line_id) AS inf_from,
       arg_max(telephone, line_id) AS telephone, arg_max(address, line_id) AS address,
       arg_max(invest_area, line_id) AS invest_area, arg_max(website, line_id) AS website,
       arg_max(round_rank, line_id) AS round_rank, arg_max(agency_des, line_id) AS agency_des,
       CAST(count(*) AS BIGINT) AS listings
FROM named WHERE tname <> '' GROUP BY tname
"""

# -- workbooks ----------------------------------------------------------------------


def _company_rows(spark, data_dir):
    return S.company_rows(read_table(spark, data_dir, "company_sheet_rows"))


def company_sheet_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook company rows that break the company table's schema."""
    rows = _company_rows(spark, data_dir)
    return (rows.select("row_id", "workbook", "row_no", S.company_violations(rows).alias("violations"))
            .where(F.size("violations") > 0))


_SHEET_CTE = f"""
sheet AS (
  SELECT row_id, workbook, row_no, cells[1] AS name, cells[2] AS field_type, cells[3] AS address,
         cells[4] AS found_time, cells[5] AS register_capital, cells[6] AS stockholder, cells[7] AS team,
         cells[8] AS round_rank
  FROM company_sheet_rows WHERE sheet = 'Sheet1' AND row_no > 1
),
checked AS (
  SELECT *, list_filter([
    CASE WHEN name IS NULL OR name = '' THEN 'name_required' END,
    CASE WHEN length(name) > 100 THEN 'too_long:name' END,
    CASE WHEN length(field_type) > 50 THEN 'too_long:field_type' END,
    CASE WHEN length(address) > 150 THEN 'too_long:address' END,
    CASE WHEN length(register_capital) > 100 THEN 'too_long:register_capital' END,
    CASE WHEN length(stockholder) > 200 THEN 'too_long:stockholder' END,
    CASE WHEN length(team) > 400 THEN 'too_long:team' END,
    CASE WHEN length(round_rank) > 150 THEN 'too_long:round_rank' END,
    CASE WHEN found_time IS NOT NULL AND NOT regexp_matches(found_time, '^[0-9]+$')
          AND NOT (regexp_matches(found_time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                   AND TRY_CAST(found_time AS DATE) IS NOT NULL) THEN 'bad_date' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM sheet
),
accepted AS (
  SELECT row_id, workbook, row_no, name, field_type, address,
         CASE WHEN regexp_matches(found_time, '^[0-9]+$') THEN DATE '1899-12-30' + TRY_CAST(found_time AS INTEGER)
              WHEN regexp_matches(found_time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(found_time AS DATE)
         END AS found_time,
         register_capital, stockholder, team, round_rank
  FROM checked WHERE NOT list_contains(violations, 'name_required')
    AND len(list_filter(violations, lambda v: starts_with(v, 'too_long:'))) = 0
)"""

COMPANY_SHEET_VIOLATIONS_SQL = f"WITH {_SHEET_CTE} SELECT row_id, workbook, row_no, violations FROM checked WHERE len(violations) > 0"


def run_company_workbook_load(sheet_rows: DataFrame, table: str) -> dict:
    """Load workbook rows into the parts ``company`` and ``quarantine`` of the stored table ``table``."""
    rows = S.company_rows(sheet_rows)
    numbered = dense_index(S.accepted_company_rows(rows), ["workbook", "row_no", "row_id"], load_log.PLACE)
    return load_log.append(sheet_rows.sparkSession, table, {
        "company": numbered.select(load_log.PLACE, "workbook", "row_no", *S.COMPANY_CELLS),
        "quarantine": S.rejected_company_rows(rows)}, numbered="company")


def company_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook company rows loaded into the company table; returns the accepted rows."""
    table = scratch_path(spark, "company-load")
    run_company_workbook_load(read_table(spark, data_dir, "company_sheet_rows"), table)
    return load_log.read_part(spark, table, "company", "company_row_id")


COMPANY_WORKBOOK_LOAD_SQL = f"""
WITH {_SHEET_CTE}
SELECT CAST(row_number() OVER (ORDER BY workbook, row_no, row_id) AS BIGINT) AS company_row_id, workbook, row_no,
       name, field_type, address, found_time, register_capital, stockholder, team, round_rank
FROM accepted
"""


def company_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook details upserted into the funding-derived company table by name."""
    dim = FO.company_dimension(read_table(spark, data_dir, "fund_rows"))
    accepted = S.accepted_company_rows(_company_rows(spark, data_dir))
    table = scratch_path(spark, "company-table")
    L.merge_companies(dim, accepted).write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)


COMPANY_DIMENSION_MERGE_SQL = f"""
WITH {_SHEET_CTE},
dim AS (
  SELECT {trim_sql('name')} AS name, min(company_id) AS company_id FROM (
    SELECT CAST(row_number() OVER (ORDER BY first_funding_id) AS INTEGER) AS company_id, company_name AS name
    FROM (SELECT company_name, min(id) AS first_funding_id FROM fund_rows
          WHERE company_name IS NOT NULL GROUP BY company_name))
  GROUP BY 1
),
wb AS (SELECT *, {trim_sql('name')} AS tname FROM accepted),
detail AS (
  SELECT tname AS name,
         arg_max(struct_pack(field_type, address, found_time, register_capital, round_rank),
                 (workbook, row_no, row_id)) AS d,
         min((workbook, row_no, row_id)) AS first_row
  FROM wb GROUP BY tname
),
merged AS (
  SELECT COALESCE(d.name, w.name) AS name, d.company_id, w.d.field_type, w.d.address, w.d.found_time,
         w.d.register_capital, w.d.round_rank, w.first_row
  FROM dim d FULL OUTER JOIN detail w ON d.name = w.name
)
SELECT CAST(COALESCE(company_id, (SELECT COALESCE(max(company_id), 0) FROM dim)
         + row_number() OVER (PARTITION BY company_id IS NULL ORDER BY first_row)) AS INTEGER) AS company_id,
       name, field_type, address, found_time, register_capital, round_rank, company_id IS NOT NULL AS in_funding
FROM merged
"""

# -- event files ------------------------------------------------------------------------


def event_rows(lines: DataFrame) -> DataFrame:
    """Event lines -> funding table rows (lenient parse, one row per investor piece)."""
    return L.funding_rows(E.lenient_events(lines))


def run_event_file_load(lines: DataFrame, table: str) -> dict:
    """Load event ``lines`` into the part ``funding`` of the stored table ``table``."""
    rows = event_rows(lines).withColumnRenamed("funding_id", load_log.PLACE)
    return load_log.append(lines.sparkSession, table, {"funding": rows}, numbered="funding")


def event_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event files loaded into the funding table with consecutive row ids."""
    table = scratch_path(spark, "funding-table")
    run_event_file_load(read_table(spark, data_dir, "event_lines", spread=True), table)
    return load_log.read_part(spark, table, "funding", "funding_id")


EVENT_FILE_LOAD_SQL = f"""
WITH parts AS (
  SELECT line_id, string_split(line, ',') AS p FROM event_lines
  WHERE regexp_replace(line, '^\\x{{FEFF}}', '') <> {_HEADER}
),
lenient AS (
  SELECT line_id, array_to_string(p[1:len(p) - 7], ',') AS fund_time, p[-7] AS company_name, p[-6] AS sector,
         p[-5] AS round_rank, p[-3] AS fund_amount, string_split(p[-2], ';') AS pieces, p[-1] AS link
  FROM parts WHERE len(p) >= 8
),
expanded AS (
  SELECT *, unnest(range(1, len(pieces) + 1)) AS k FROM lenient
),
dated AS (
  SELECT *, translate(fund_time, './', '--') AS norm FROM expanded
)
SELECT CAST(row_number() OVER (ORDER BY line_id, k) AS BIGINT) AS funding_id, pieces[k] AS agency_name,
       2 AS leaderorfollow, company_name, fund_amount, round_rank,
       CASE WHEN regexp_matches(norm, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
            THEN TRY_CAST(printf('%s-%02d-%02d', split_part(norm, '-', 1), CAST(split_part(norm, '-', 2) AS INTEGER),
                                 CAST(split_part(norm, '-', 3) AS INTEGER)) AS DATE) END AS fund_time,
       link AS inf_from, sector AS project, line_id, CAST(k - 1 AS INTEGER) AS token_pos
FROM dated
"""
