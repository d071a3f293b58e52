"""Jobs on stored tables: repeated appends, cleaning, investor and workbook loads, influence, model choice."""

import io
import os
import zipfile

import numpy as np
from pyspark.sql import functions as F

from dealflow.operators.graph import event_pairs
from dealflow.operators.influence import influence, numbered_links, partner_pairs
from dealflow.plans import graph_queries, recommend_queries, table_queries as T
from dealflow.session import read_table
from dealflow.sources.event_lines import strict_events

# All names, deals and workbooks below are made up for the test.
FUNDING = ("id long, agency_name string, leaderorfollow int, company_name string, fund_amount string, round_rank string, "
           "fund_time date, inf_from string, project string")


def _lines(spark, *lines):
    return spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines, 1)],
                                 "line_id long, file_name string, line_no int, line string")


def test_cleanup_by_hand(spark, workdir):
    def row(key, agency, company="Kite", amount=None):
        return key, agency, 2, company, amount, "A轮", None, "u", "Games"

    rows = [row(1, " Ash Fund"), row(2, "ash　fund"), row(3, "ash　fund\x00"), row(4, "Ash Fund", "Kite "),
            row(5, "Ash Fund", "Kite", "1M"), row(6, "　"), row(7, None), row(8, "Birch", " "), row(9, "B"), row(10, "b")]
    paths = T.run_funding_cleanup(spark.createDataFrame(rows, FUNDING), os.path.join(workdir, "clean"))
    got = sorted((r.id, r.agency_name, r.company_name, r.copies) for r in spark.read.parquet(paths["funding"]).collect())
    assert got == [(1, "Ash Fund", "Kite", 4), (5, "Ash Fund", "Kite", 1), (9, "B", "Kite", 2)]
    assert sorted(r.id for r in spark.read.parquet(paths["quarantine"]).collect()) == [6, 7, 8]
    names = {r.spelling: r.agency_name for r in spark.read.parquet(paths["spellings"]).collect()}
    assert names[" Ash Fund"] == names["ash　fund\x00"] == "Ash Fund" and names["b"] == "B"


def _workbook(sheets: dict) -> bytes:
    """A workbook from the XML of each sheet's rows, with two shared strings, one in formatted pieces."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{office}"><sheets>' + "".join(
            f'<sheet name="{s}" r:id="r{i}"/>' for i, s in enumerate(sheets)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
            f'<Relationship Id="r{i}" Target="/xl/worksheets/s{i}.xml"/>' for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f"<sst {main}><si><t> Kite </t></si><si><r><t>La</t></r><r><t>rk</t></r>"
                                           "<rPh><t>reading aid</t></rPh></si></sst>")
        for i, rows in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {main}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def test_influence_equals_the_linear_system(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    events = strict_events(read_table(spark, data_dir, "event_lines"))
    by_event = {}
    for r in event_pairs(events, min_investors=2).collect():
        by_event.setdefault(r.line_id, set()).add(r.agency_name)
    names = sorted({a for group in by_event.values() if len(group) > 1 for a in group})
    place, w = {a: i for i, a in enumerate(names)}, np.zeros((len(names), len(names)))
    for group in by_event.values():
        for a in group:
            for b in group - {a}:
                w[place[a], place[b]] += 1
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * w / w.sum(axis=0), np.full(len(names), 0.15 / len(names)))
    got = {r.agency_name: r for r in graph_queries.agency_syndicate_influence(spark, data_dir).collect()}
    assert set(got) == set(names)
    for a, i in place.items():
        assert got[a].partners == (w[i] > 0).sum() and got[a].joint_deals == w[i].sum()
        assert abs(got[a].influence / exact[i] - 1) < 0.005
    assert influence(partner_pairs(events.limit(0))).count() == 0


def test_model_choice(spark, data_root):
    ratings = read_table(spark, os.path.join(data_root, "sf0.01"), "score_export")
    rows = recommend_queries.compare_models(ratings, ((6, 0.01), (3, 0.1))).collect()
    assert len({(r.training_rows, r.test_rows, r.unscored_rows, r.mean_rmse) for r in rows}) == 1
    first = rows[0]
    assert first.training_rows + first.test_rows + first.unscored_rows == ratings.count() and first.test_rows
    assert [r.test_rmse for r in rows if r.chosen] == [min(r.test_rmse for r in rows)]
    pairs = ratings.withColumn("held", F.pmod(F.xxhash64("company_id", "agency_id"), F.lit(5)) == 0)
    assert 0.1 < pairs.where("held").count() / ratings.count() < 0.3


def test_influence_moves_links_once_and_solves_the_equations(spark):
    """Two partners far from all others settle slowest; every agency's links lie in one partition."""
    deals = [("a", "b", 9), ("a", "c", 1), ("b", "d", 2), ("d", "e", 5), ("y", "z", 1)]
    pairs = spark.createDataFrame(deals + [(b, a, n) for a, b, n in deals], "agency_name string, partner string, events long")
    names = sorted({a for a, _, _ in deals} | {b for _, b, _ in deals})
    shared = np.zeros((len(names), len(names)))
    for a, b, n in deals:
        shared[names.index(a), names.index(b)] = shared[names.index(b), names.index(a)] = n
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * shared / shared.sum(axis=0), np.full(len(names), 0.15 / len(names)))
    got = {r.agency_name: r.influence for r in influence(pairs).collect()}
    assert np.allclose([got[n] for n in names], want, rtol=0.002) and abs(sum(got.values()) - 1) < 1e-9
    agencies = spark.createDataFrame([(n, k) for k, n in enumerate(names)], "agency_name string, _id long")
    links = numbered_links(pairs, agencies).withColumn("place", F.spark_partition_id())
    places = links.groupBy("_from").agg(F.countDistinct("place").alias("n"), F.sum("events").alias("w"))
    assert sorted((r["_from"], r.n, r.w) for r in places.collect()) == [(k, 1, shared[k].sum()) for k in range(len(names))]


def test_graph_files_are_written_without_sorting(spark, workdir, monkeypatch):
    """A write dealt into folders by value sorts all rows of a task first; each file gets a write of its own instead."""
    def sorts(*_):
        raise AssertionError("partitionBy sorts")

    monkeypatch.setattr(type(spark.range(1).write), "partitionBy", sorts)
    lines = spark.createDataFrame([(1, "f", 1, "2016.1.2,Kite,AI,A,Wuhan,1M,Ash;Birch,u1")], "line_id long, file_name string, line_no int, line string")
    paths = graph_queries.run_full_graph_export(lines, f"{workdir}/full")
    assert [spark.read.json(paths[k]).count() for k in ("nodes", "edges")] == [3, 2]
    paths = graph_queries.run_syndicate_graph_job(lines, f"{workdir}/hubs")
    assert [spark.read.json(paths[f"{v}_{k}"]).count() for v in ("agency", "company") for k in ("nodes", "edges")] == [3, 2, 3, 2]
