"""Rendered page templates give back the rows they were rendered from."""

# All markup below - names, phone numbers, addresses and sites - is made up for the test.

import glob
import os
from datetime import datetime

import pyarrow as pa
from pyspark.sql.types import StructType

from dealflow.plans import page_queries
from dealflow.sources import pages as P
from dealflow.sources import sinks

EVENT_PAGE = """<html><body><ul class="list-main-eventset"><li>column titles</li></ul>
<ul class="list-main-eventset"><li>
  <i>2016.7.9</i><i><a href="u1"></a></i>
  <i><p>Kite</p><p><span>Games</span><span>Wuhan</span></p></i>
  <i>A轮</i><i>1M</i><i><span class="c-gray">Birch</span><a href="f1">Ash</a></i>
</li><li>
  <i>2015.1.2</i><i></i>
  <i><p>Lark &amp; Co</p><p><span>AI</span></p></i>
  <i>B轮</i><i>2M<br></i><i><span class="c-gray">投资方未透露</span><span class="c-gray"> </span></i>
</li></ul></body></html>"""

AGENCY_LISTING = """<div><i class="cell pic"> <a href="https://example.com/investfirm/1"></a></i>
<p class="title"><a href="https://example.com/investfirm/1"><span>Ash</span></a></p>
<p class="des"><span>Seed fund</span></p><i class="cell fina">12次</i></div>
<div><p class="title"><a href="https://example.com/investfirm/2"><span>Birch</span></a></p>
<i class="cell fina">次</i></div>"""

AGENCY_DETAIL = """<ul><li><i class="fa fa-phone"></i> <span>555-0100</span></li></ul>
<strong>Wuhan</strong><br> <span class="c-gray t-small">1 Lake Rd</span><br>
<div class="pic "><img src="https://example.com/ash.jpg"></div>
<a href="https://example.com/investfirm?invst_scope=1"><b class="tag">Games</b></a>
<a href="https://example.com/investfirm?invst_state=2"><b class="tag">A轮</b></a>
<a href="https://example.com/investfirm?invst_state=3"><b class="tag">B轮</b></a>
<a>网址：http://ash.example.com/</a>"""

PERSON_LISTING = """<a target="_blank" href="https://example.com/investor/7" class="name">Person 7</a></br>
<a href="https://example.com/investor/8" class="name big">Not listed</a>"""

PERSON_PROFILE = """<span><a href="https://example.com/investfirm/1">Ash</a> · Partner </span>
<p><a href="https://example.com/investor?prov=1">Wuhan</a> · Hongshan </p>
<div class="main">
  <div class="pad block">投资阶段 <b>A轮</b> 投资领域 <b>Games</b> <b>AI</b></div>
  <div class="pad block">Introduction</div><div class="right">Kite</div><div class="right">Lark</div>
  <div class="wp100 ofa hscroll">Analyst</div><div class="wp100 ofa hscroll"></div>
</div>"""


def test_event_items():
    items = P.event_items(EVENT_PAGE)
    assert len(items) == 2
    first = items[0]
    assert (first["fund_time"], first["link"], first["company_name"], first["sector"], first["location"],
            first["round_rank"], first["fund_amount"]) == ("2016.7.9", "u1", "Kite", "Games", "Wuhan", "A轮", "1M")
    assert first["investor_names"] == ["Ash", "Birch"] and first["investor_linked"] == [True, False]
    second = items[1]
    assert second["link"] is None and second["company_name"] == "Lark & Co" and second["location"] is None
    assert second["investor_names"] == ["投资方未透露", ""]


def test_event_page_without_second_list():
    assert P.event_items("<ul class='list-main-eventset'><li>x</li></ul>") == []


def test_agency_listing():
    got = P.agency_listing(AGENCY_LISTING)
    assert got["items"][0] == {"item_pos": 0, "link": "https://example.com/investfirm/1", "name": "Ash",
                               "description": "Seed fund", "fund_count": 12}
    assert got["items"][1]["description"] == "N/A" and got["items"][1]["fund_count"] == 0
    assert (got["titles"], got["descriptions"], got["counts"]) == (2, 1, 2)


def test_agency_detail():
    got = P.agency_detail(AGENCY_DETAIL)
    assert got == {"telephone": "555-0100", "address": "Wuhan,1 Lake Rd", "logo_url": "https://example.com/ash.jpg",
                   "website": "http://ash.example.com", "invest_area": "Games", "round_rank": "A轮,B轮"}
    assert set(P.agency_detail("<p>nothing</p>").values()) == {"N/A"}


def test_person_pages():
    assert P.person_listing(PERSON_LISTING) == [
        {"item_pos": 0, "profile_url": "https://example.com/investor/7", "investor_name": "Person 7"}]
    got = P.person_profile(PERSON_PROFILE)
    assert (got["agency_name"], got["title"], got["city"], got["district"]) == ("Ash", "Partner", "Wuhan", "Hongshan")
    assert (got["stages"], got["sectors"], got["portfolio"]) == ("A轮", "Games,AI", "Kite,Lark")
    assert got["introduction"] == "Introduction" and got["work_experience"] == "Analyst"
    assert got["education"] == P.NOT_RECORDED


def test_extraction_on_spark(spark):
    rows = [(1, "https://example.com/investevents?page=1", 200, EVENT_PAGE),
            (2, "https://example.com/investevents?page=2", 503, None),
            (3, "https://example.com/investfirm/1", 200, AGENCY_DETAIL)]
    pages = spark.createDataFrame(rows, "page_id long, url string, http_status int, html string").selectExpr(
        "*", "timestamp'2016-06-01 00:00:00' as fetched_at")
    items = P.extract_event_items(pages).collect()
    assert [(r.page_id, r.item_pos) for r in sorted(items)] == [(1, 0), (1, 1)]
    details = P.extract_agency_details(pages).collect()
    assert details[0].telephone == "555-0100"


def test_markup_seen_before_is_not_parsed_again(spark, workdir):
    """Pages fetched again unchanged, also under another id, take their records from the store."""
    schema = "page_id long, url string, fetched_at timestamp, http_status int, html string"
    when = datetime(2016, 6, 1)
    rows = [(i, f"https://example.com/investevents?page={i}", when, 200, html)
            for i, html in enumerate([EVENT_PAGE, EVENT_PAGE, "<p>empty</p>", "", None])]
    first = spark.createDataFrame(rows, schema)
    changed = EVENT_PAGE.replace("Kite", "Wren")
    later = first.unionByName(spark.createDataFrame([(9, rows[0][1], when, 200, changed)], schema))

    def stored():
        loads = glob.glob(f"{workdir}/*/event_items/records/load=*")
        return [spark.read.parquet(load).count() for load in sorted(loads, key=os.path.getmtime)]

    for pages, parsed in ((first, [3]), (first, [3]), (later, [3, 1]), (later, [3, 1])):
        found = P.extract_event_items(pages, workdir)
        assert sorted(map(str, found.collect())) == sorted(map(str, P.extract_event_items(pages).collect()))
        assert stored() == parsed
    assert P.extract_event_items(first.limit(0), workdir).count() == 0


def test_address_follows_its_bold_city():
    """Bold text that no street follows directly is passed over."""
    street = '<span class="c-gray t-small big">9 Hill St</span>'
    other = '<strong>Certified</strong> text <br><span class="c-gray t-small">no</span><strong>Ad</strong><br><b></b>'
    address = lambda html: P.agency_detail(html)["address"]
    assert address(f"{other}<p><strong>Wuhan</strong> \n<br/>\n {street}</p>") == "Wuhan,9 Hill St"
    assert address(other) == address(f"<strong>Wuhan</strong>{street}") == "N/A"


def test_records_combine_listings_with_the_latest_page(spark, workdir):
    """A refetched detail page counts with its last good fetch; listed names without one get N/A."""
    site = "https://example.com"
    rows = [(1, f"{site}/investfirm?page=1", 1, 200, AGENCY_LISTING),
            (2, f"{site}/investfirm/1", 1, 200, AGENCY_DETAIL),
            (3, f"{site}/investfirm/1", 2, 200, AGENCY_DETAIL.replace("555-0100", "555-0101")),
            (4, f"{site}/investfirm/1", 3, 503, "<p>busy</p>"),
            (5, f"{site}/investor?page=1", 1, 200, PERSON_LISTING + '<a class="name" href="gone">Person 9</a>'),
            (6, f"{site}/investor/7", 2, 200, PERSON_PROFILE),
            (7, f"{site}/investor/7", 1, 200, PERSON_PROFILE.replace("Partner", "Trainee"))]
    pages = spark.createDataFrame([(i, url, datetime(2016, 6, day), status, html) for i, url, day, status, html in rows],
                                  "page_id long, url string, fetched_at timestamp, http_status int, html string")
    agencies = page_queries.agency_records(pages).orderBy("item_pos")
    assert [tuple(r)[2:] for r in agencies.collect()] == [
        ("Ash", 12, f"{site}/investfirm/1", "555-0101", "Wuhan,1 Lake Rd", f"{site}/ash.jpg", "Games",
         "http://ash.example.com", "A轮,B轮", "Seed fund"),
        ("Birch", 0, f"{site}/investfirm/2", *["N/A"] * 7)]
    people = page_queries.person_records(pages).orderBy("item_pos")
    assert [tuple(r)[2:] for r in people.collect()] == [
        ("Person 7", "Ash", "Partner", "Wuhan", "Hongshan", "A轮", "Games,AI", "Analyst", P.NOT_RECORDED, "Kite,Lark",
         "Introduction"),
        ("Person 9", *["N/A"] * 10)]
    sinks.write_agency_file(agencies, f"{workdir}/agencies")
    sinks.write_person_file(people, f"{workdir}/people")
    agency_lines = [r.value for r in spark.read.text(f"{workdir}/agencies").collect()]
    assert sum("555-0101" in line for line in agency_lines) == 1 and sum("Birch" in line for line in agency_lines) == 1
    written = spark.read.option("header", True).csv(f"{workdir}/people")
    assert sorted(r[0] for r in written.collect()) == ["Person 7", "Person 9"] and len(written.columns) == 11


def test_records_leave_in_portions():
    """However many pages a task gets at once, only the records of a few are held."""
    class Pages:
        schema = StructType.fromDDL("page_id long, html string")

        def mapInArrow(self, parse_batches, _):
            return parse_batches

    batch = pa.record_batch({"page_id": range(1050), "html": [EVENT_PAGE] * 1050})
    found = list(P.parse_markup(Pages(), P.EVENT_ITEMS)(iter([batch])))
    assert max(b.num_rows for b in found) == P.PAGES_AT_ONCE
    assert [k for b in found for k in b.column("page_id").to_pylist()] == list(range(1050))
    assert all(len(r) == 2 for b in found for r in b.column("records").to_pylist())
