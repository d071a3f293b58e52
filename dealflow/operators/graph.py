"""The agency -> company funding graph.

Each investor token of an event gives one directed edge from the agency to
the company, both named by their trimmed text; parallel edges and self edges
stay.  Vertices are all names at either end in one namespace, numbered by
code-point order of name.

Scale notes:

* degrees come from one aggregation over the exploded edge ends, with
  map-side partial aggregation, so a hub holding a third of all edges is
  combined inside each scan task before it is shuffled;
* vertex ids are dense via a range exchange (see ``operators.keys``), never
  a single-partition window;
* only the top-``k`` hub list - at most ``k`` rows - is broadcast; edges are
  aggregated before they are named by id, and hub names (more than 1% of all
  edges, read exactly from the materialized degree table) are salted in the
  name -> id joins (``operators.skew``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.text import trim_ascii
from dealflow.operators.keys import dense_index
from dealflow.operators.skew import lookup_join


def _pieces(investors) -> "F.Column":
    """Investor pieces after trailing empty pieces are removed (``''`` -> no pieces)."""
    stripped = F.regexp_replace(investors, r";+\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(stripped, ";", -1))


def token_count(investors) -> "F.Column":
    """Number of investor pieces, inner empty ones included."""
    return F.size(_pieces(investors)).cast("int")


def syndicated_events(events: DataFrame, min_investors: int = 2) -> DataFrame:
    """Strict events with at least ``min_investors`` investor tokens."""
    return (events.select("line_id", trim_ascii("company_name").alias("company_name"), "investors",
                          token_count(F.col("investors")).alias("tokens"))
            .where(F.col("tokens") >= min_investors))


def event_pairs(events: DataFrame, min_investors: int = 1) -> DataFrame:
    """One ``(company, agency)`` per non-empty trimmed token of each event.

    ``token_pos`` is the token's position among all pieces, empty ones included.
    """
    staged = events.select("line_id", trim_ascii("company_name").alias("company_name"),
                           _pieces(F.col("investors")).alias("_pieces"))
    if min_investors > 1:
        staged = staged.where(F.size("_pieces") >= min_investors)
    exploded = staged.select("line_id", "company_name",
                             F.posexplode("_pieces").alias("token_pos", "_token"))
    return (exploded.select("line_id", F.col("token_pos").cast("int"), "company_name",
                            trim_ascii("_token").alias("agency_name"))
            .where(F.col("agency_name") != F.lit("")))


def partner_names(events: DataFrame, min_investors: int = 2) -> DataFrame:
    """``(line_id, names)``: the distinct trimmed agency names of each event with enough investor tokens."""
    pieces = _pieces(F.col("investors"))
    names = F.array_distinct(F.filter(F.transform(pieces, trim_ascii), lambda n: n != F.lit("")))
    return events.where(F.size(pieces) >= min_investors).select("line_id", names.alias("names"))


def named_degrees(pairs: DataFrame) -> DataFrame:
    """``(name, out_degree, in_degree)`` for every vertex, in one aggregation."""
    ends = pairs.select(F.explode(F.array(
        F.struct(F.col("agency_name").alias("name"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("company_name").alias("name"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )).alias("e"))
    return (ends.groupBy(F.col("e.name").alias("name"))
            .agg(F.sum("e.o").cast("long").alias("out_degree"), F.sum("e.i").cast("long").alias("in_degree")))


def vertex_degrees(pairs: DataFrame) -> DataFrame:
    """``(vertex_id, name, out_degree, in_degree)``; ids follow code-point order of name."""
    return dense_index(named_degrees(pairs), ["name"], "vertex_id").select(
        "vertex_id", "name", "out_degree", "in_degree")


def graph_edges(pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(src_id, dst_id, multiplicity)``: pairs aggregated first, then named by id."""
    counted = pairs.groupBy("agency_name", "company_name").agg(F.count(F.lit(1)).alias("multiplicity"))
    src = vertices.select(F.col("vertex_id").alias("src_id"), F.col("name").alias("_src"))
    dst = vertices.select(F.col("vertex_id").alias("dst_id"), F.col("name").alias("_dst"))
    named = lookup_join(counted, src, "agency_name", "_src", "inner")
    return lookup_join(named, dst, "company_name", "_dst", "inner").select("src_id", "dst_id", "multiplicity")


def rank_by_degree(vertices: DataFrame, degree: str) -> DataFrame:
    """Vertices with ``degree`` > 0 numbered by degree descending, then name."""
    ranked = vertices.where(F.col(degree) > 0).select("vertex_id", "name", degree)
    return dense_index(ranked, [F.col(degree).desc(), F.col("name").asc()], "position").select(
        "position", "vertex_id", "name", degree)


def top_vertices(vertices: DataFrame, degree: str, k: int = 5) -> DataFrame:
    """The first ``k`` vertices of :func:`rank_by_degree` (a bounded top-k)."""
    return (vertices.where(F.col(degree) > 0)
            .orderBy(F.col(degree).desc(), F.col("name").asc()).limit(k)
            .select("vertex_id", "name", degree))


def expand_edges(edges: DataFrame, chunk: int = 10000) -> DataFrame:
    """Repeat each aggregated edge ``multiplicity`` times.

    The repeats are generated in two levels (chunks of at most ``chunk``), so
    no single row ever carries an array longer than ``chunk`` even when one
    pair accounts for a large share of all edges.
    """
    m = F.col("multiplicity")
    chunks = edges.withColumn("_c", F.explode(F.sequence(F.lit(0), F.floor((m - 1) / chunk).cast("long"))))
    size = F.least(F.lit(chunk).cast("long"), m - F.col("_c") * chunk)
    return chunks.withColumn("_r", F.explode(F.array_repeat(F.lit(1), size.cast("int")))).drop("_c", "_r")


def _hub_pairs(pairs: DataFrame, hubs: DataFrame, hub_end: str, hub_name: str, vertices: DataFrame) -> DataFrame:
    """The edges at the few ``hubs``, counted, with the id of the vertex at their other end as ``_other``."""
    other_end = "company_name" if hub_end == "agency_name" else "agency_name"
    near = (pairs.join(F.broadcast(hubs), pairs[hub_end] == hubs[hub_name])
            .groupBy(*hubs.columns, F.col(other_end).alias("_name")).agg(F.count(F.lit(1)).alias("multiplicity")))
    ids = vertices.select(F.col("vertex_id").alias("_other"), F.col("name").alias("_vertex"))
    return expand_edges(near.join(ids, near["_name"] == ids["_vertex"]))


def top_agency_hub_edges(vertices: DataFrame, pairs: DataFrame, k: int = 5) -> DataFrame:
    """Every edge leaving the ``k`` highest out-degree vertices, parallel edges repeated."""
    hubs = top_vertices(vertices, "out_degree", k).select(
        F.col("vertex_id").alias("hub_id"), F.col("name").alias("hub_name"),
        F.col("out_degree").alias("hub_out_degree"))
    return _hub_pairs(pairs, hubs, "agency_name", "hub_name", vertices).select(
        "hub_id", "hub_name", "hub_out_degree", F.col("_other").alias("company_id"), F.col("_name").alias("company_name"))


def top_company_hub_edges(vertices: DataFrame, pairs: DataFrame, k: int = 5) -> DataFrame:
    """Every edge entering the ``k`` highest in-degree vertices, written company -> agency."""
    hubs = top_vertices(vertices, "in_degree", k).select(
        F.col("vertex_id").alias("source_id"), F.col("name").alias("source_name"),
        F.col("in_degree").alias("hub_in_degree"))
    return _hub_pairs(pairs, hubs, "company_name", "source_name", vertices).select(
        "source_id", "source_name", "hub_in_degree", F.col("_other").alias("target_id"), F.col("_name").alias("target_name"))


def node_size(weight, max_out, span: float = 90.0, base: float = 10.0) -> "F.Column":
    """``floor(weight / max_out * span + base)`` in double precision, in that order."""
    w = F.col(weight) if isinstance(weight, str) else weight
    return F.floor(w.cast("double") / max_out.cast("double") * F.lit(float(span)) + F.lit(float(base))).cast("int")


def max_out_degree(vertices: DataFrame) -> "F.Column":
    """The largest out-degree, as a scalar subquery (null on an empty graph)."""
    return vertices.agg(F.max("out_degree")).scalar()


def neighbourhood_nodes(agency_hub_edges: DataFrame, company_hub_edges: DataFrame,
                        vertices: DataFrame, merge_roles: bool = True) -> DataFrame:
    """Distinct vertices of both hub neighbourhoods with weights and display sizes.

    Hubs weigh their degree in the view, neighbours 0; a vertex that is both
    keeps the larger weight (``merge_roles=False`` keeps both rows).
    """
    agency = (agency_hub_edges.select(F.col("hub_id").alias("vertex_id"), F.col("hub_name").alias("label"),
                                      F.col("hub_out_degree").alias("weight"))
              .unionByName(agency_hub_edges.select(F.col("company_id").alias("vertex_id"),
                                                   F.col("company_name").alias("label"),
                                                   F.lit(0).cast("long").alias("weight")))
              .withColumn("view", F.lit("agency")))
    company = (company_hub_edges.select(F.col("source_id").alias("vertex_id"), F.col("source_name").alias("label"),
                                        F.col("hub_in_degree").alias("weight"))
               .unionByName(company_hub_edges.select(F.col("target_id").alias("vertex_id"),
                                                     F.col("target_name").alias("label"),
                                                     F.lit(0).cast("long").alias("weight")))
               .withColumn("view", F.lit("company")))
    both = agency.unionByName(company)
    if merge_roles:
        nodes = both.groupBy("view", "vertex_id").agg(F.first("label").alias("label"), F.max("weight").alias("weight"))
    else:
        nodes = both.distinct()
    return nodes.select("view", "vertex_id", "label", "weight",
                        node_size("weight", max_out_degree(vertices)).alias("size"))


def decode_ids(df: DataFrame, vertices: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Add ``name_col``: the vertex name of ``id_col``, ``''`` for an unknown id."""
    names = vertices.select(F.col("vertex_id").alias("_vid"), F.col("name").alias("_vname"))
    return (df.join(names, df[id_col] == names._vid, "left")
            .withColumn(name_col, F.coalesce("_vname", F.lit(""))).drop("_vid", "_vname"))
