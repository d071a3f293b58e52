"""Hand-worked cases for the parsers, the scoring rule and the graph."""

import math

import pytest
from pyspark.sql import functions as F

from dealflow.functions.scoring import activity_score, deal_score, era_score, round_score
from dealflow.operators import graph as G
from dealflow.operators.loading import funding_rows
from dealflow.sources import event_lines as E
from dealflow.sources.agency_lines import agency_line_quarantine, parse_agency_lines
from dealflow.sources.tally import agency_tally

HEADER = "fund_time,company_name,sector,round_rank,location,fund_amount,investors,link"


def lines_df(spark, lines):
    rows = [(i + 1, "f.txt", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


EVENT_LINES = [
    "\ufeff" + HEADER,
    "2016.7.9,Kite,Games,A轮,Wuhan,1M,Ash;Birch,u1",
    "#2016.7.9,Kite,Games,A轮,Wuhan,1M,Ash,u2",
    "2016.7.9,Kite,Games,A轮,Wuhan,1M,Ash,",
    "2016.7.9,Kite,Games,A轮,Wuhan,1M,,u4",
    "2016.7.9,Kite,Games,A轮,Wuhan,1,000,Ash,u5",
    "2016.7.9,Kite",
    "   ",
    HEADER,
    "  # note",
    "2016.7.9,Kite,Games,A轮,Wuhan,1M,Ash,u9,,,",
]


def test_strict_reader(spark):
    kept = {r.line_id: r for r in E.strict_events(lines_df(spark, EVENT_LINES)).collect()}
    assert sorted(kept) == [2, 5, 11]
    assert kept[11].link == "u9"
    reasons = {r.line_id: r.reason for r in E.event_line_quarantine(lines_df(spark, EVENT_LINES)).collect()}
    assert reasons == {1: "header", 3: "comment", 4: "arity", 6: "arity", 7: "arity", 8: "blank", 9: "header",
                       10: "comment"}


def test_lenient_reader_and_load(spark):
    lenient = {r.line_id: r for r in E.lenient_events(lines_df(spark, EVENT_LINES)).collect()}
    assert 1 not in lenient and 9 not in lenient
    assert lenient[6].company_name == "Games" and lenient[6].overflow and lenient[6].fund_time == "2016.7.9,Kite"
    assert lenient[4].link == ""
    rows = funding_rows(E.lenient_events(lines_df(spark, EVENT_LINES))).orderBy("funding_id").collect()
    assert [r.funding_id for r in rows] == list(range(1, len(rows) + 1))
    first = rows[0]
    assert (first.agency_name, first.company_name, str(first.fund_time), first.inf_from) == ("Ash", "Kite", "2016-07-09", "u1")
    by_line = {}
    for r in rows:
        by_line.setdefault(r.line_id, []).append(r)
    assert [r.agency_name for r in by_line[5]] == [""]
    assert by_line[3][0].fund_time is None


@pytest.mark.parametrize("count,round_,date,expected", [
    (None, "IPO", None, (5, 5, 5, 5.0)),
    (1, "A轮", "2016-07-09", (5, 9, 5, 6.6)),
    (2, "B轮", "2000-01-01", (6, 8, 5, 6.7)),
    (4, "C轮", "1999-12-31", (6, 7, 6, 6.4)),
    (5, "D轮", "1990-01-01", (7, 6, 6, 6.5)),
    (10, "A+轮", "1989-12-31", (7, 7, 7, 7.0)),
    (11, None, "1980-01-01", (8, 7, 7, 7.5)),
    (19, "a轮", "1979-12-31", (8, 7, 8, 7.6)),
    (20, "A轮", "1970-01-01", (9, 9, 8, 8.9)),
    (2793, "Pre-A轮", "1960-01-01", (9, 10, 9, 9.4)),
    (2794, "Pre-A轮", "1959-12-31", (10, 10, 10, 10.0)),
    (0, "IPO", "1969-12-31", (10, 5, 9, 7.9)),
])
def test_score_bands(spark, count, round_, date, expected):
    df = spark.createDataFrame([(count, round_, date)], "c long, r string, d string")
    df = df.select(F.coalesce("c", F.lit(1)).alias("c"), "r", F.col("d").cast("date").alias("d"))
    row = df.select(activity_score("c").alias("a"), round_score("r").alias("rs"), era_score("d").alias("e")).select(
        "a", "rs", "e", deal_score("a", "rs", "e").alias("s")).first()
    assert (row.a, row.rs, row.e) == expected[:3]
    assert math.isclose(row.s, expected[3], abs_tol=1e-9)


def test_graph_example(spark):
    lines = [HEADER, "d,Kite,s,r,l,a,Ash;Birch,u", "d,Kite,s,r,l,a,Ash;Cedar,u", "d,Birch,s,r,l,a,Ash;Cedar,u",
             "d,Lark,s,r,l,a,Ash,u"]
    pairs = G.event_pairs(E.strict_events(lines_df(spark, lines)), min_investors=2)
    assert pairs.count() == 6
    vertices = G.vertex_degrees(pairs)
    got = sorted(tuple(r) for r in vertices.collect())
    assert got == [(1, "Ash", 3, 0), (2, "Birch", 1, 2), (3, "Cedar", 2, 0), (4, "Kite", 0, 4)]
    edges = G.graph_edges(pairs, vertices)
    agency = G.top_agency_hub_edges(vertices, pairs, 3)
    company = G.top_company_hub_edges(vertices, pairs, 1)
    nodes = {(r.view, r.label): r.size for r in G.neighbourhood_nodes(agency, company, vertices).collect()}
    assert nodes[("agency", "Ash")] == 100 and nodes[("agency", "Cedar")] == 70
    assert nodes[("agency", "Birch")] == 40 and nodes[("agency", "Kite")] == 10
    assert nodes[("company", "Kite")] == 130
    assert company.where(F.col("source_id") == 4).count() == 4
    split = G.neighbourhood_nodes(agency, company, vertices, merge_roles=False)
    assert sorted(r.size for r in split.where((F.col("view") == "agency") & (F.col("label") == "Birch")).collect()) == [10, 40]


def test_node_size_uses_double_order(spark):
    row = spark.range(1).select(G.node_size(F.lit(26), F.lit(45)).alias("s")).first()
    assert row.s == 61


def test_agency_lines(spark):
    # Made-up agency file lines for the test: a quoted description with ';', a cut-off line, a blank line.
    lines = ['Ash;12;u1;555;Wuhan,1 Rd;logo;Games,AI;http://a;A轮,B轮;"Seed; fund"',
             "Birch;N/A;u2;N/A;N/A;N/A;N/A;N/A;N/A;plain",
             "Cedar;3;u3",
             "  "]
    df = lines_df(spark, lines)
    parsed = {r.line_id: r for r in parse_agency_lines(df).collect()}
    assert parsed[1].agency_des == "Seed; fund" and parsed[1].fund_count == 12
    assert parsed[2].fund_count is None and parsed[2].fund_count_text == "N/A"
    q = {r.line_id: (r.reason, r.separators) for r in agency_line_quarantine(df).collect()}
    assert q == {3: ("too_few_fields", 2), 4: ("blank", 0)}


def test_tally_last_line_wins(spark):
    rows = [(1, "\ufeffAsh,3"), (2, "Birch\t7"), (3, "Big Fund 2"), (4, "Ash 9"), (5, "no count"), (6, ""),
            (7, " ,4"), (8, "Cedar12")]
    df = spark.createDataFrame(rows, "line_no long, line string")
    got = {r.agency_name: (r.invest_count, r.line_no) for r in agency_tally(df).collect()}
    assert got == {"Ash": (9, 4), "Birch": (7, 2), "Big Fund": (2, 3)}


def test_decode_ids(spark):
    vertices = spark.createDataFrame([(1, "Ash", 1, 0), (2, "Kite", 0, 1)],
                                     "vertex_id long, name string, out_degree long, in_degree long")
    df = spark.createDataFrame([(1,), (2,), (7,)], "v long")
    got = {r.v: r.label for r in G.decode_ids(df, vertices, "v", "label").collect()}
    assert got == {1: "Ash", 2: "Kite", 7: ""}


def test_lookup_join_with_a_hot_key(spark):
    """The result is the plain join's, however adaptive execution carries it out."""
    from dealflow.operators.skew import lookup_join
    # Made-up rows for the test: one name holds a third of them, a few names are null.
    rows = [(i, "hot" if i % 3 == 0 else (None if i % 50 == 1 else f"n{i % 40}")) for i in range(3000)]
    big = spark.createDataFrame(rows, "id long, name string")
    known = {"hot": 1, "n1": 2, "n7": 3, "absent": 4}
    lookup = spark.createDataFrame(list(known.items()), "k string, v long")
    want = {(i, n, n if n in known else None, known.get(n)) for i, n in rows}
    for limit in ("-1", "10MB"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        try:
            assert {tuple(r) for r in lookup_join(big, lookup, "name", "k", "left").collect()} == want
            inner = {tuple(r) for r in lookup_join(big, lookup, "name", "k", "inner").collect()}
            assert inner == {r for r in want if r[3]}
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_text_ends_at_its_last_character(spark):
    """Lines made up for the test end in a carriage return or line break, which are characters like any other."""
    from dealflow.functions.dates import sheet_date
    from dealflow.sources.agency_lines import parse_agency_lines
    from dealflow.sources.event_lines import strict_events
    from dealflow.sources.tally import parse_tally_lines

    events = spark.createDataFrame([(1, "f", 1, "2016.7.9,Co,s,A,x,1,Ash,link,\r"), (2, "f", 2, "2016.7.9,Co,s,A,x,1,Ash,link,")],
                                   "line_id long, file_name string, line_no int, line string")
    assert [r.line_id for r in strict_events(events).collect()] == [2]
    tally = spark.createDataFrame([(1, "Ash,3\r"), (2, "Ash,4")], "line_no long, line string")
    assert [r.invest_count for r in parse_tally_lines(tally).collect()] == [4]
    agency = spark.createDataFrame([(1, 'Ash;12\r;u;t;a;l;i;w;r;"d"\r')], "line_id long, line string")
    row = parse_agency_lines(agency).first()
    assert row.fund_count is None and row.agency_des == 'd"\r'
    cells = spark.createDataFrame([("41275\n",), ("0000041275",), ("41275",), ("2013-01-01\n",)], "c string")
    got = [str(r[0]) for r in cells.select(sheet_date("c").cast("string")).collect()]
    assert got == ["None", "2013-01-01", "2013-01-01", "None"]


def test_a_bad_rating_fails_whatever_is_read(spark):
    import pytest

    from dealflow.operators.recommend import check_ratings
    bad = check_ratings(spark.createDataFrame([(1, 2, 5.0), (1, None, 6.0)], "company_id int, agency_id int, score double"))
    for read in (bad.count, bad.select("company_id").collect):
        with pytest.raises(Exception, match="bad rating row"):
            read()


def test_top_agencies_with_a_flat_tail(spark):
    """A thousand equally rare names still give twenty rows."""
    from dealflow.plans.recommend_queries import approx_top_agencies
    from dealflow.session import scratch_path

    folder = scratch_path(spark, "flat")
    spark.range(30000).selectExpr("concat('n', id % 10000) AS agency_name").write.parquet(f"{folder}/fund_rows.parquet")
    rows = approx_top_agencies(spark, folder).collect()
    assert [r.position for r in rows] == list(range(1, 21)) and {r.invest_count for r in rows} == {3}


def test_title_follows_the_linked_agency():
    """An agency whose name holds the separator, made up for the test."""
    from dealflow.sources.pages import person_profile

    page = '<div class="main"></div><span><a href="/investfirm/7">Ash·Birch</a> · Partner</span>'
    found = person_profile(page)
    assert "Ash·Birch" in found.values() and "Partner" in found.values()


def test_event_files_keep_outer_blanks(spark):
    from dealflow.session import scratch_path
    from dealflow.sources.sinks import write_headed_lines

    path = scratch_path(spark, "blanks")
    write_headed_lines(spark.createDataFrame([("  a b ",)], "line string"), "head", path)
    assert {r.value for r in spark.read.text(path).collect()} == {"head", "  a b "}
