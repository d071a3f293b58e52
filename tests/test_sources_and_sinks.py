"""Round trips through files: text lines, ratings CSV, workbooks, event/agency/graph/recommendation files."""

import json
import os
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from dealflow.operators.tables import accepted, conform, rejected
from dealflow.sources import event_lines as E
from dealflow.sources import sinks
from dealflow.sources.tally import agency_tally
from dealflow.sources.text_files import read_ratings_csv, read_text_lines
from dealflow.sources.workbooks import read_company_workbooks, whole_workbook, workbook_rows

# Event lines, ratings, workbooks and recommendations below are made up for the test.
HEADER = "fund_time,company_name,sector,round_rank,location,fund_amount,investors,link"


def test_text_lines_are_numbered_per_file(spark, workdir):
    folder = os.path.join(workdir, "events")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER] + [f"2016.7.{i},C{i},s,A轮,l,1M,X;Y,u{i}" for i in range(1, 2000)]) + "\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n2016.7.9,Kite,s,A轮,l,1M,Ash,u\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in lines:
        by_file.setdefault(os.path.basename(r.file_name), []).append(r)
    assert [r.line_no for r in sorted(by_file["a.txt"], key=lambda r: r.line_id)] == list(range(1, 2001))
    assert sorted(r.line_id for r in lines) == list(range(1, 2003))
    a = sorted(by_file["a.txt"], key=lambda r: r.line_no)
    assert a[5].line == "2016.7.5,C5,s,A轮,l,1M,X;Y,u5"


def test_ratings_csv_fails_on_a_bad_line(spark, workdir):
    good = os.path.join(workdir, "good.csv")
    with open(good, "w") as f:
        f.write("1,2,7.5\n3,4,9\n")
    assert read_ratings_csv(spark, good).count() == 2
    bad = os.path.join(workdir, "bad.csv")
    with open(bad, "w") as f:
        f.write("1,2,7.5\n3,x,9\n")
    with pytest.raises(Exception):
        read_ratings_csv(spark, bad).collect()


def test_tally_separator_parameter(spark):
    df = spark.createDataFrame([(1, "Acme,33"), (2, "Beta 4")], "line_no long, line string")
    got = {r.agency_name: r.invest_count for r in agency_tally(df, separators=",").collect()}
    assert got == {"Acme": 33}


def _xlsx(path, rows_by_sheet):
    """Write a minimal workbook; every cell is an inline string or a number."""
    sheets = list(rows_by_sheet)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                    + "".join(f'<sheet name="{s}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, s in enumerate(sheets))
                    + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>'
                              for i in range(len(sheets))) + "</Relationships>")
        zf.writestr("xl/sharedStrings.xml",
                    '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>公司名称</t></si></sst>')
        for i, s in enumerate(sheets):
            body = []
            for r, cells in rows_by_sheet[s]:
                cs = []
                for ref, value in cells:
                    if value == "@shared0":
                        cs.append(f'<c r="{ref}{r}" t="s"><v>0</v></c>')
                    elif isinstance(value, (int, float)):
                        cs.append(f'<c r="{ref}{r}"><v>{value}</v></c>')
                    else:
                        cs.append(f'<c r="{ref}{r}" t="inlineStr"><is><t>{value}</t></is></c>')
                body.append(f'<row r="{r}">{"".join(cs)}</row>')
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                        + "".join(body) + "</sheetData></worksheet>")


def test_workbook_round_trip(spark, workdir):
    folder = os.path.join(workdir, "uploads")
    os.makedirs(folder)
    _xlsx(os.path.join(folder, "companies-1.xlsx"), {
        "Sheet1": [(1, [("A", "@shared0"), ("B", "行业")]),
                   (2, [("A", "Kite"), ("B", "Games"), ("D", 41275)]),
                   (3, [("A", "Lark"), ("C", "Wuhan"), ("H", "A轮")])],
        "Sheet2": [(1, [("A", "notes")])]})
    direct = list(workbook_rows(open(os.path.join(folder, "companies-1.xlsx"), "rb").read()))
    assert direct[1] == ("Sheet1", 2, ["Kite", "Games", None, "41275"])
    assert direct[2][2] == ["Lark", None, "Wuhan", None, None, None, None, "A轮"]
    rows = read_company_workbooks(spark, folder).orderBy("row_id").collect()
    assert [(r.row_id, r.sheet, r.row_no) for r in rows] == [(1, "Sheet1", 1), (2, "Sheet1", 2), (3, "Sheet1", 3),
                                                            (4, "Sheet2", 1)]
    assert rows[0].cells[0] == "公司名称"


def test_long_workbooks_are_read_row_by_row(workdir):
    """Memory stays the same for ten times the rows, and a file that breaks off late gives no rows."""
    def peak(rows):
        path = os.path.join(workdir, f"{rows}.xlsx")
        _xlsx(path, {"Sheet1": [(i, [("A", "Kite"), ("D", i)]) for i in range(1, rows + 1)]})
        data = open(path, "rb").read()
        tracemalloc.start()
        assert sum(len(part) for part in whole_workbook(data, "Sheet1", 100)) == rows
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return used

    assert peak(20_000) < 1.5 * peak(2_000)
    path = os.path.join(workdir, "late.xlsx")
    _xlsx(path, {"Sheet1": [(i, [("A", "Kite")]) for i in range(1, 301)] + [("x", [("A", "Lark")])]})
    (problem,), = whole_workbook(open(path, "rb").read(), "Sheet1", 100)
    assert problem[:3] == (None, None, None) and problem[3].startswith("ValueError")


def test_event_file_round_trip(spark, workdir):
    records = spark.createDataFrame(
        [("2016.7.9", "Kite", "Games", "A轮", "Wuhan", "1M", "Ash;Birch", None),
         ("2016.7.10", "Lark", None, "B轮", "Xi'an", "2M", "", "u2")],
        "fund_time string, company_name string, sector string, round_rank string, location string, "
        "fund_amount string, investors string, link string")
    path = os.path.join(workdir, "events")
    sinks.write_event_file(records, path)
    text = spark.read.text(path)
    lines = text.select(F.monotonically_increasing_id().alias("line_id"), F.lit("f").alias("file_name"),
                        F.lit(1).alias("line_no"), F.col("value").alias("line"))
    got = sorted(tuple(r)[1:] for r in E.lenient_events(lines).collect())
    assert got == [("2016.7.10", "Lark", "", "B轮", "Xi'an", "2M", "", "u2", False),
                   ("2016.7.9", "Kite", "Games", "A轮", "Wuhan", "1M", "Ash;Birch", "None", False)]
    assert text.where(F.col("value") == HEADER).count() >= 1


def test_graph_json_lines_parse(spark):
    nodes = spark.createDataFrame([("1", "Ash", 100), ("2", 'Bi"rch', 10)], "id string, label string, size int")
    lines = [json.loads(r.value) for r in sinks.node_json(nodes, seed=3).collect()]
    assert [list(d) for d in lines] == [["color", "label", "attributes", "y", "x", "id", "size"]] * 2
    assert all(-100 <= d["x"] <= 749 and -200 <= d["y"] <= 99 and d["attributes"] == {} for d in lines)
    again = [json.loads(r.value) for r in sinks.node_json(nodes, seed=3).collect()]
    assert again == lines
    edges = spark.createDataFrame([("1", "2")], "source_id string, target_id string")
    assert json.loads(sinks.edge_json(edges).first().value) == {"sourceID": "1", "attributes": {}, "targetID": "2",
                                                                 "size": 1}


def test_recommendation_file_is_one_sorted_file(spark, workdir):
    recs = spark.createDataFrame([(2, 1, 5, 9.0), (1, 2, 7, 8.0), (1, 1, 3, 9.5), (10, 1, 1, 7.0)],
                                 "company_id int, rank int, agency_id int, score double").repartition(3)
    path = os.path.join(workdir, "recs")
    sinks.write_recommendation_file(recs, path)
    with open(path) as f:
        assert f.read().split() == ["1,3,9.5", "1,7,8.0", "2,5,9.0", "10,1,7.0"]
    with pytest.raises(FileExistsError):
        sinks.write_recommendation_file(recs, path)


def test_recommendations_are_sorted_by_several_tasks(spark, workdir):
    """Sorted in parallel, the parts still follow each other in order in the one file."""
    recs = spark.range(3000).selectExpr("cast(id % 1000 AS int) AS company_id", "cast(id DIV 1000 AS int) AS rank",
                                        "cast(id AS int) AS agency_id", "0.5D AS score").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_recommendation_file(recs, os.path.join(workdir, "recs"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    with open(os.path.join(workdir, "recs")) as f:
        assert f.read().splitlines() == [f"{c},{c + 1000 * r},0.5" for c in range(1000) for r in range(3)]


def test_conform_to_tables(spark):
    df = spark.createDataFrame([(1, "Ash", "12", "2016-01-02"), (2, "", "x", None), (3, "B" * 101, None, "bad")],
                               "k long, name string, fund_count string, create_time string")
    out = conform(df, "agency_invest", keep=("k",))
    got = {r.k: r for r in out.collect()}
    assert got[1].fund_count == 12 and str(got[1].create_time) == "2016-01-02" and got[1].violations == []
    assert got[2].violations == ["required:name", "bad_value:fund_count"] and got[2].fund_count == 0
    assert got[3].violations == ["too_long:name", "bad_value:create_time"]
    assert [r.k for r in accepted(out).collect()] == [1]
    assert rejected(out).count() == 2
    assert out.columns[1:4] == ["name", "telephone", "address"]


def test_graph_job_writes_four_json_files(spark, data_root, workdir):
    from dealflow.plans.graph_queries import run_syndicate_graph_job
    from dealflow.session import read_table
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "event_lines")
    paths = run_syndicate_graph_job(lines, os.path.join(workdir, "graph"), trailing_comma=True)
    rows = spark.read.parquet(paths["rows"])
    for view in ("agency", "company"):
        nodes = [json.loads(r.value.rstrip(",")) for r in spark.read.text(paths[f"{view}_nodes"]).collect()]
        edges = [json.loads(r.value.rstrip(",")) for r in spark.read.text(paths[f"{view}_edges"]).collect()]
        mine = rows.where(F.col("view") == view)
        assert len(nodes) == mine.where(F.col("element") == "node").count() > 0
        assert len(edges) == mine.where(F.col("element") == "edge").count() > 0
        assert all(set(n) == {"color", "label", "attributes", "y", "x", "id", "size"} for n in nodes)
        ids = {n["id"] for n in nodes}
        assert all(e["sourceID"] in ids and e["targetID"] in ids for e in edges)
    assert all(r.value.endswith(",") for r in spark.read.text(paths["agency_nodes"]).collect())
