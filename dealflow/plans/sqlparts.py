"""Shared fragments of the DuckDB SQL that states what each query returns.

The SQL runs on DuckDB over the raw tables registered as views
under their table names.  It is the single-node, brute-force statement of a
query's meaning, used by the tests to check the Spark plans.
"""

# Trim U+0000..U+0020 at both ends of a SQL expression.
def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


HEADER_SQL = "'fund_time,company_name,sector,round_rank,location,fund_amount,investors,link'"

# event_lines with the strict reader's flags and fields.
FLAGGED_EVENT_LINES_SQL = f"""
flagged AS (
  SELECT line_id, file_name, line_no, line,
         regexp_replace(line, '^\\x{{FEFF}}', '') = {HEADER_SQL} AS is_header,
         {trim_sql('line')} = '' AS is_blank,
         starts_with({trim_sql('line')}, '#') AS is_comment,
         string_split(regexp_replace(line, ',+$', ''), ',') AS fields
  FROM event_lines
)"""

STRICT_EVENTS_SQL = f"""
{FLAGGED_EVENT_LINES_SQL},
strict AS (
  SELECT line_id, fields[1] AS fund_time, fields[2] AS company_name, fields[3] AS sector,
         fields[4] AS round_rank, fields[5] AS location, fields[6] AS fund_amount,
         fields[7] AS investors, fields[8] AS link
  FROM flagged
  WHERE NOT is_header AND NOT is_blank AND NOT is_comment AND len(fields) = 8
)"""


def pairs_sql(min_tokens: int) -> str:
    """CTEs ``strict``, ``ev`` and ``pairs`` for events with at least ``min_tokens`` pieces."""
    return f"""
{STRICT_EVENTS_SQL},
ev AS (
  SELECT line_id, {trim_sql('company_name')} AS company_name,
         CASE WHEN regexp_replace(investors, ';+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(investors, ';+$', ''), ';') END AS pieces
  FROM strict
),
pos AS (
  SELECT line_id, company_name, pieces, unnest(range(1, len(pieces) + 1)) AS p
  FROM ev WHERE len(pieces) >= {min_tokens}
),
pairs AS (
  SELECT line_id, CAST(p - 1 AS INTEGER) AS token_pos, company_name,
         {trim_sql('pieces[p]')} AS agency_name
  FROM pos WHERE {trim_sql('pieces[p]')} <> ''
)"""


def vertices_sql(min_tokens: int) -> str:
    """CTEs through ``vertices(vertex_id, name, out_degree, in_degree)``."""
    return f"""
{pairs_sql(min_tokens)},
ends AS (
  SELECT agency_name AS name, 1 AS o, 0 AS i FROM pairs
  UNION ALL SELECT company_name, 0, 1 FROM pairs
),
vertices AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS vertex_id, name,
         CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree
  FROM ends GROUP BY name
),
edges AS (
  SELECT a.vertex_id AS src_id, c.vertex_id AS dst_id, CAST(count(*) AS BIGINT) AS multiplicity
  FROM pairs p JOIN vertices a ON p.agency_name = a.name JOIN vertices c ON p.company_name = c.name
  GROUP BY 1, 2
)"""
