"""Event-file parsing and funding-graph queries.

Each public function takes ``(spark, data_dir)`` where ``data_dir`` holds the
``event_lines`` Parquet table, and returns a DataFrame.  The ``*_SQL``
constants state the same results in DuckDB SQL over the raw table and are
used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators import graph as G
from dealflow.operators.influence import influence, partner_pairs
from dealflow.plans.sqlparts import FLAGGED_EVENT_LINES_SQL, STRICT_EVENTS_SQL, pairs_sql, trim_sql, vertices_sql
from dealflow.session import read_table, scratch_path
from dealflow.sources import event_lines as E
from dealflow.sources import sinks


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_lines", spread=True)


def _strict(spark, data_dir):
    return E.strict_events(_lines(spark, data_dir))


def _graph(spark, data_dir, min_investors=2):
    pairs = G.event_pairs(_strict(spark, data_dir), min_investors=min_investors)
    vertices = G.vertex_degrees(pairs)
    return pairs, vertices


# -- parsing -------------------------------------------------------------------

def event_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event lines as the graph job reads them: exactly eight raw fields."""
    return _strict(spark, data_dir)


EVENT_LINES_STRICT_SQL = f"WITH {STRICT_EVENTS_SQL} SELECT * FROM strict"


def event_lines_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event lines as the table loader reads them: surplus commas kept in fund_time."""
    return E.lenient_events(_lines(spark, data_dir))


EVENT_LINES_LENIENT_SQL = f"""
WITH parts AS (
  SELECT line_id, string_split(line, ',') AS p FROM event_lines
  WHERE regexp_replace(line, '^\\x{{FEFF}}', '') <> {"'fund_time,company_name,sector,round_rank,location,fund_amount,investors,link'"}
)
SELECT line_id, array_to_string(p[1:len(p) - 7], ',') AS fund_time,
       p[-7] AS company_name, p[-6] AS sector, p[-5] AS round_rank, p[-4] AS location,
       p[-3] AS fund_amount, p[-2] AS investors, p[-1] AS link, len(p) > 8 AS overflow
FROM parts WHERE len(p) >= 8
"""


def event_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event line the strict reader rejects, with its reason."""
    return E.event_line_quarantine(_lines(spark, data_dir))


EVENT_LINE_QUARANTINE_SQL = f"""
WITH {FLAGGED_EVENT_LINES_SQL}
SELECT line_id, file_name, line_no,
       CASE WHEN is_header THEN 'header' WHEN is_blank THEN 'blank'
            WHEN is_comment THEN 'comment' ELSE 'arity' END AS reason,
       CAST(len(fields) AS INTEGER) AS fields, line
FROM flagged
WHERE is_header OR is_blank OR is_comment OR len(fields) <> 8
"""


# -- pairs and events -------------------------------------------------------

def event_investor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trimmed (company, agency) pair per non-empty investor token."""
    return G.event_pairs(_strict(spark, data_dir)).select("line_id", "token_pos", "company_name", "agency_name")


EVENT_INVESTOR_PAIRS_SQL = f"WITH {pairs_sql(0)} SELECT line_id, token_pos, company_name, agency_name FROM pairs"


def syndicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict events with two or more investor tokens."""
    return G.syndicated_events(_strict(spark, data_dir))


SYNDICATED_EVENTS_SQL = f"""
WITH {pairs_sql(2)}
SELECT s.line_id, {trim_sql('s.company_name')} AS company_name, s.investors,
       CAST(len(e.pieces) AS INTEGER) AS tokens
FROM strict s JOIN ev e USING (line_id) WHERE len(e.pieces) >= 2
"""


# -- graph ----------------------------------------------------------------------

def graph_vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices of the syndicated graph with ids and degrees."""
    return _graph(spark, data_dir)[1]


GRAPH_VERTEX_DEGREES_SQL = f"WITH {vertices_sql(2)} SELECT * FROM vertices"


def graph_degrees_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex degrees when single-investor events enter the graph too."""
    return _graph(spark, data_dir, min_investors=1)[1]


GRAPH_DEGREES_ALL_EVENTS_SQL = f"WITH {vertices_sql(1)} SELECT * FROM vertices"


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed edges by vertex id with their multiplicity."""
    pairs, vertices = _graph(spark, data_dir)
    return G.graph_edges(pairs, vertices)


GRAPH_EDGES_SQL = f"WITH {vertices_sql(2)} SELECT * FROM edges"


def agencies_ranked_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every investing vertex ranked by out-degree, ties by name."""
    return G.rank_by_degree(_graph(spark, data_dir)[1], "out_degree")


AGENCIES_RANKED_BY_DEGREE_SQL = f"""
WITH {vertices_sql(2)}
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, name) AS BIGINT) AS position,
       vertex_id, name, out_degree
FROM vertices WHERE out_degree > 0
"""


def companies_ranked_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every funded vertex ranked by in-degree, ties by name."""
    return G.rank_by_degree(_graph(spark, data_dir)[1], "in_degree")


COMPANIES_RANKED_BY_DEGREE_SQL = f"""
WITH {vertices_sql(2)}
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, name) AS BIGINT) AS position,
       vertex_id, name, in_degree
FROM vertices WHERE in_degree > 0
"""


def _hub_edges(spark, data_dir, k=5):
    pairs, vertices = _graph(spark, data_dir)
    return (vertices, G.top_agency_hub_edges(vertices, pairs, k), G.top_company_hub_edges(vertices, pairs, k))


def top_agency_hub_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """All edges leaving the five highest out-degree agencies."""
    return _hub_edges(spark, data_dir)[1]


_TOP_AGENCY_SQL = """
top_agency AS (
  SELECT vertex_id AS hub_id, name AS hub_name, out_degree AS hub_out_degree
  FROM vertices WHERE out_degree > 0 ORDER BY out_degree DESC, name LIMIT 5
),
agency_hub_edges AS (
  SELECT t.hub_id, t.hub_name, t.hub_out_degree, c.vertex_id AS company_id, c.name AS company_name
  FROM pairs p JOIN top_agency t ON p.agency_name = t.hub_name JOIN vertices c ON p.company_name = c.name
)"""

_TOP_COMPANY_SQL = """
top_company AS (
  SELECT vertex_id AS source_id, name AS source_name, in_degree AS hub_in_degree
  FROM vertices WHERE in_degree > 0 ORDER BY in_degree DESC, name LIMIT 5
),
company_hub_edges AS (
  SELECT t.source_id, t.source_name, t.hub_in_degree, a.vertex_id AS target_id, a.name AS target_name
  FROM pairs p JOIN top_company t ON p.company_name = t.source_name JOIN vertices a ON p.agency_name = a.name
)"""

TOP_AGENCY_HUB_EDGES_SQL = f"WITH {vertices_sql(2)}, {_TOP_AGENCY_SQL} SELECT * FROM agency_hub_edges"


def top_company_hub_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """All edges entering the five highest in-degree companies, reversed."""
    return _hub_edges(spark, data_dir)[2]


TOP_COMPANY_HUB_EDGES_SQL = f"WITH {vertices_sql(2)}, {_TOP_COMPANY_SQL} SELECT * FROM company_hub_edges"


def hub_neighbourhood_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display nodes of both top-five hub neighbourhoods."""
    vertices, agency, company = _hub_edges(spark, data_dir)
    return G.neighbourhood_nodes(agency, company, vertices)


_NODES_SQL = """
all_nodes AS (
  SELECT 'agency' AS view, hub_id AS vertex_id, hub_name AS label, hub_out_degree AS weight FROM agency_hub_edges
  UNION ALL SELECT 'agency', company_id, company_name, 0 FROM agency_hub_edges
  UNION ALL SELECT 'company', source_id, source_name, hub_in_degree FROM company_hub_edges
  UNION ALL SELECT 'company', target_id, target_name, 0 FROM company_hub_edges
),
nodes AS (
  SELECT view, vertex_id, min(label) AS label, CAST(max(weight) AS BIGINT) AS weight,
         CAST(floor(CAST(max(weight) AS DOUBLE) / (SELECT max(out_degree) FROM vertices) * 90.0 + 10.0) AS INTEGER) AS size
  FROM all_nodes GROUP BY view, vertex_id
)"""

HUB_NEIGHBOURHOOD_NODES_SQL = (f"WITH {vertices_sql(2)}, {_TOP_AGENCY_SQL}, {_TOP_COMPANY_SQL}, {_NODES_SQL} "
                               "SELECT * FROM nodes")


def syndicated_deal_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five agencies in the most syndicated deals, and the companies they funded.

    Names are the vertex keys: out-degrees come from a partial aggregation,
    the five leaders (a bounded list) are broadcast and joined to the pairs.
    """
    pairs = G.event_pairs(_strict(spark, data_dir), min_investors=2).select("agency_name", "company_name")
    leaders = (pairs.groupBy("agency_name").agg(F.count(F.lit(1)).alias("out_degree"))
               .orderBy(F.col("out_degree").desc(), F.col("agency_name").asc()).limit(5))
    return pairs.join(F.broadcast(leaders), "agency_name").select("agency_name", "out_degree", "company_name")


SYNDICATED_DEAL_LEADERS_SQL = f"""
WITH {pairs_sql(2)},
deg AS (SELECT agency_name, CAST(count(*) AS BIGINT) AS out_degree FROM pairs GROUP BY agency_name),
leaders AS (SELECT * FROM deg ORDER BY out_degree DESC, agency_name LIMIT 5)
SELECT l.agency_name, l.out_degree, p.company_name FROM pairs p JOIN leaders l USING (agency_name)
"""


# -- exports ------------------------------------------------------------------------

EXPORT_COLUMNS = ("view", "element", "id", "label", "size", "source_id", "target_id")


def _node_rows(nodes: DataFrame) -> DataFrame:
    return nodes.select("view", F.lit("node").alias("element"), F.col("vertex_id").cast("string").alias("id"),
                        "label", "size", F.lit(None).cast("string").alias("source_id"),
                        F.lit(None).cast("string").alias("target_id"))


def _edge_rows(edges: DataFrame, view: str, src: str, dst: str) -> DataFrame:
    return edges.select(F.lit(view).alias("view"), F.lit("edge").alias("element"),
                        F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("label"),
                        F.lit(1).alias("size"), F.col(src).cast("string").alias("source_id"),
                        F.col(dst).cast("string").alias("target_id"))


def _write_graph_files(rows: DataFrame, folder: str, paths: dict, prefix: str, seed: int, trailing_comma: bool) -> None:
    """Write the nodes and the edges of ``rows`` below ``folder``, each with a write of its own; ``paths`` gets where."""
    for element, lines in (("nodes", sinks.node_json(rows.where(F.col("element") == "node"), seed)),
                           ("edges", sinks.edge_json(rows.where(F.col("element") == "edge")))):
        paths[f"{prefix}{element}"] = f"{folder}/element={element}"
        sinks.write_json_lines(lines, paths[f"{prefix}{element}"], trailing_comma)


def run_syndicate_graph_job(lines: DataFrame, out_dir: str, k: int = 5, seed: int = 0,
                            trailing_comma: bool = False) -> dict:
    """The graph job: syndicated graph, top-``k`` hubs both ways, four JSON-lines files.

    The export rows are written once as Parquet, and the four files are
    rendered from that table, so the graph is computed a single time.
    """
    spark = lines.sparkSession
    pairs = G.event_pairs(E.strict_events(lines), min_investors=2).persist()
    vertices = G.vertex_degrees(pairs).persist()
    agency = G.top_agency_hub_edges(vertices, pairs, k).persist()
    company = G.top_company_hub_edges(vertices, pairs, k).persist()
    rows = (_node_rows(G.neighbourhood_nodes(agency, company, vertices))
            .unionByName(_edge_rows(agency, "agency", "hub_id", "company_id"))
            .unionByName(_edge_rows(company, "company", "source_id", "target_id")))
    paths = {"rows": f"{out_dir}/export_rows", "json": f"{out_dir}/json"}
    try:
        rows.write.mode("errorifexists").parquet(paths["rows"])
    finally:
        for kept in (agency, company, pairs):
            kept.unpersist()
        vertices.unpersist()
    saved = spark.read.parquet(paths["rows"])
    for view in ("agency", "company"):
        _write_graph_files(saved.where(F.col("view") == view), f"{paths['json']}/view={view}", paths, f"{view}_", seed, trailing_comma)
    return paths


def syndicate_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph job end to end; returns the rows behind the four JSON files."""
    paths = run_syndicate_graph_job(_lines(spark, data_dir), scratch_path(spark, "graph-job"))
    return spark.read.parquet(paths["rows"]).select(*EXPORT_COLUMNS)


SYNDICATE_GRAPH_JOB_SQL = (f"WITH {vertices_sql(2)}, {_TOP_AGENCY_SQL}, {_TOP_COMPANY_SQL}, {_NODES_SQL} "
                           """
SELECT view, 'node' AS element, CAST(vertex_id AS VARCHAR) AS id, label, size,
       CAST(NULL AS VARCHAR) AS source_id, CAST(NULL AS VARCHAR) AS target_id FROM nodes
UNION ALL
SELECT 'agency', 'edge', NULL, NULL, 1, CAST(hub_id AS VARCHAR), CAST(company_id AS VARCHAR) FROM agency_hub_edges
UNION ALL
SELECT 'company', 'edge', NULL, NULL, 1, CAST(source_id AS VARCHAR), CAST(target_id AS VARCHAR) FROM company_hub_edges
""")


def run_full_graph_export(lines: DataFrame, out_dir: str, seed: int = 0, span: float = 120.0,
                          trailing_comma: bool = False) -> dict:
    """Whole syndicated graph as a node file (sized by out-degree) and an edge file."""
    spark = lines.sparkSession
    pairs = G.event_pairs(E.strict_events(lines), min_investors=2)
    vertices = G.vertex_degrees(pairs)
    edges = G.graph_edges(pairs, vertices)
    nodes = vertices.select(F.lit("node").alias("element"), F.col("vertex_id").cast("string").alias("id"),
                            F.col("name").alias("label"),
                            G.node_size("out_degree", G.max_out_degree(vertices), span=span).alias("size"),
                            F.lit(None).cast("string").alias("source_id"), F.lit(None).cast("string").alias("target_id"))
    edge_rows = G.expand_edges(edges).select(
        F.lit("edge").alias("element"), F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("label"),
        F.lit(1).alias("size"), F.col("src_id").cast("string").alias("source_id"),
        F.col("dst_id").cast("string").alias("target_id"))
    paths = {"rows": f"{out_dir}/export_rows", "json": f"{out_dir}/json"}
    nodes.unionByName(edge_rows).write.mode("errorifexists").parquet(paths["rows"])
    saved = spark.read.parquet(paths["rows"])
    _write_graph_files(saved, paths["json"], paths, "", seed, trailing_comma)
    return paths


def full_graph_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole syndicated graph as node and edge JSON; returns the exported rows."""
    paths = run_full_graph_export(_lines(spark, data_dir), scratch_path(spark, "full-graph"))
    return spark.read.parquet(paths["rows"])


FULL_GRAPH_JSON_EXPORT_SQL = f"""
WITH {vertices_sql(2)}
SELECT 'node' AS element, CAST(vertex_id AS VARCHAR) AS id, name AS label,
       CAST(floor(CAST(out_degree AS DOUBLE) / (SELECT max(out_degree) FROM vertices) * 120.0 + 10.0) AS INTEGER) AS size,
       CAST(NULL AS VARCHAR) AS source_id, CAST(NULL AS VARCHAR) AS target_id FROM vertices
UNION ALL
SELECT 'edge', NULL, NULL, 1, CAST(a.vertex_id AS VARCHAR), CAST(c.vertex_id AS VARCHAR)
FROM pairs p JOIN vertices a ON p.agency_name = a.name JOIN vertices c ON p.company_name = c.name
"""


def agency_syndicate_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agency's influence among those it invests with; the partner pairs are written as a table."""
    pairs = scratch_path(spark, "partner-pairs")
    partner_pairs(_strict(spark, data_dir)).write.parquet(pairs)
    return influence(spark.read.parquet(pairs))
