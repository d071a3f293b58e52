"""Extraction of events, agencies and people from stored pages of the deals site.

Pages are rows ``(page_id, url, fetched_at, http_status, html)``.  Selecting
the pages of one kind is a column filter on the URL and status (pushed to the
Parquet scan); each selected page is then parsed once inside ``mapInArrow`` and
its records are flattened with ``inline``.  With a ``store`` folder, markup that
any earlier job parsed is looked up there instead.  The per-page functions
(``event_items`` ...) are plain Python and easy to test.
"""

from __future__ import annotations

import hashlib
import inspect
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from dealflow.session import ship_package, spread_rows
from dealflow.sources import html_tree, load_log
from dealflow.sources.html_tree import Element, parse_html

# URL markers of the page kinds.
EVENT_LISTING = "/investevents?page="
AGENCY_LISTING = "/investfirm?page="
PERSON_LISTING = "/investor?page="
AGENCY_DETAIL = r"/investfirm/[0-9]+\z"
PERSON_PROFILE = r"/investor/[0-9]+\z"

MISSING = "N/A"
# "No information recorded": the value of an empty person field.
NOT_RECORDED = "未收录相关信息"
# "Website:" label (full-width colon) that precedes an agency's website.
WEBSITE_LABEL = "网址："
# "Investment stage" and "investment sector" markers on a person profile.
STAGE_MARKER = "投资阶段"
SECTOR_MARKER = "投资领域"


def stored_pages(pages: DataFrame, contains: str | None = None, pattern: str | None = None) -> DataFrame:
    """Fetched pages (status 200, markup present) whose URL contains ``contains`` or matches ``pattern``.

    Parsing a page is Python work, so a selection that scans in fewer splits
    than there are cores is dealt round-robin over the cores first.
    """
    ship_package(pages.sparkSession)
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    if contains is not None:
        ok = ok.where(F.col("url").contains(contains))
    if pattern is not None:
        ok = ok.where(F.col("url").rlike(pattern))
    return spread_rows(ok)


# -- per-page extraction --------------------------------------------------------

def _text_or_none(el: Element | None):
    return None if el is None else el.text()


def event_items(html: str) -> list[dict]:
    """Items of the second ``ul.list-main-eventset``, with their investor names."""
    doc = parse_html(html)
    lists = doc.find_all("ul", ("list-main-eventset",))
    if len(lists) < 2:
        return []
    items = []
    for pos, li in enumerate(lists[1].child_elements("li")):
        cells = li.child_elements("i")
        cell = (lambda k: cells[k] if k < len(cells) else None)
        anchor = cell(1).find("a") if cell(1) is not None else None
        company = sector = location = None
        if cell(2) is not None:
            paras = cell(2).find_all("p")
            company = _text_or_none(paras[0]) if paras else None
            if len(paras) > 1:
                spans = paras[1].find_all("span")
                sector = _text_or_none(spans[0]) if spans else None
                location = _text_or_none(spans[1]) if len(spans) > 1 else None
        names, linked = [], []
        if cell(5) is not None:
            for a in cell(5).find_all("a"):
                names.append(a.text())
                linked.append(True)
            for s in cell(5).find_all("span", ("c-gray",)):
                names.append(s.text())
                linked.append(False)
        items.append({
            "item_pos": pos, "fund_time": _text_or_none(cell(0)), "company_name": company, "sector": sector,
            "round_rank": _text_or_none(cell(3)), "location": location, "fund_amount": _text_or_none(cell(4)),
            "link": anchor.get("href") if anchor is not None else None,
            "investor_names": names, "investor_linked": linked,
        })
    return items


def _leading_digits(text: str) -> int:
    m = re.match(r"[0-9]+", text or "")
    return int(m.group(0)) if m else 0


def agency_listing(html: str) -> dict:
    """Title anchors with their description and deal count, plus the three list lengths."""
    doc = parse_html(html)
    elements = list(doc.elements())
    titles = [e for e in elements if e.tag == "a" and e.has_ancestor("p", ("title",)) is not None]
    des = [e for e in elements if e.tag == "p" and e.has_classes("des")]
    counts = [e for e in elements if e.tag == "i" and e.has_classes("cell", "fina")]
    items = []
    for pos, a in enumerate(titles):
        end = titles[pos + 1].order if pos + 1 < len(titles) else float("inf")
        d = next((e for e in des if a.order < e.order < end), None)
        c = next((e for e in counts if a.order < e.order < end), None)
        items.append({"item_pos": pos, "link": a.get("href"), "name": a.text(),
                      "description": d.text() if d is not None else MISSING,
                      "fund_count": _leading_digits(c.text()) if c is not None else 0})
    return {"items": items, "titles": len(titles), "descriptions": len(des), "counts": len(counts)}


def agency_detail(html: str) -> dict:
    """Phone, address, logo, website and tag lists of an agency detail page; absent values are N/A."""
    doc = parse_html(html)
    elements = list(doc.elements())
    phone = MISSING
    icon = next((e for e in elements if e.tag == "i" and e.has_classes("fa-phone")), None)
    if icon is not None:
        li = icon.has_ancestor("li")
        if li is not None:
            span = next((e for e in li.elements() if e.tag == "span" and e.order > icon.order), None)
            if span is not None:
                phone = span.text()
    address = MISSING
    for strong in (e for e in elements if e.tag == "strong"):
        after = strong.following(2)
        if [e.tag for e in after] == ["br", "span"] and after[1].has_classes("c-gray", "t-small"):
            address = f"{strong.text()},{after[1].text()}"
            break
    logo = MISSING
    img = next((e for e in elements if e.tag == "img" and e.has_ancestor("div", ("pic",)) is not None), None)
    if img is not None and img.get("src") is not None:
        logo = img.get("src")
    website = MISSING
    site = next((e for e in elements if e.tag == "a" and e.text().startswith(WEBSITE_LABEL)), None)
    if site is not None:
        rest = site.text()[len(WEBSITE_LABEL):]
        if rest.endswith("/"):
            website = rest[:-1]
    scope = [e.text() for e in elements if e.tag == "a" and "invst_scope=" in (e.get("href") or "")]
    state = [e.text() for e in elements if e.tag == "a" and "invst_state=" in (e.get("href") or "")]
    return {"telephone": phone, "address": address, "logo_url": logo, "website": website,
            "invest_area": ",".join(scope) if scope else MISSING,
            "round_rank": ",".join(state) if state else MISSING}


def person_listing(html: str) -> list[dict]:
    """Anchors whose class attribute is exactly ``name``: profile link and name."""
    doc = parse_html(html)
    anchors = [e for e in doc.elements() if e.tag == "a" and e.get("class") == "name"]
    return [{"item_pos": i, "profile_url": a.get("href"), "investor_name": a.text()} for i, a in enumerate(anchors)]


def _pair(el: Element | None) -> tuple[str, str]:
    """``<a>first</a> · second`` -> (first, second); N/A when absent."""
    if el is None:
        return MISSING, MISSING
    anchor = el.find("a")
    head = anchor.text() if anchor is not None else MISSING
    text = el.text()
    # Only a separator after the link counts: the linked name may hold one itself.
    rest = text[text.find(head) + len(head):] if anchor is not None and head in text else text
    tail = rest.split("·", 1)[1].strip() if "·" in rest else MISSING
    return head or MISSING, tail or MISSING


def person_profile(html: str) -> dict:
    """Agency, title, city, district, stages, sectors, introduction, portfolio, work and education."""
    doc = parse_html(html)
    elements = list(doc.elements())
    header = next((e for e in elements if e.tag == "span" and any(
        a.tag == "a" and re.search(r"/investfirm/[0-9]+", a.get("href") or "") for a in e.elements())), None)
    place = next((e for e in elements if e.tag == "p" and any(
        a.tag == "a" and "investor?prov=" in (a.get("href") or "") for a in e.elements())), None)
    agency, title = _pair(header)
    city, district = _pair(place)
    main = doc.find("div", ("main",))
    stages, sectors, intro, portfolio, work, education = [], [], "", "", "", ""
    if main is not None:
        blocks = main.find_all("div", ("pad", "block"))
        if blocks:
            target = None
            for node in blocks[0].nodes():
                if isinstance(node, str):
                    if STAGE_MARKER in node:
                        target = stages
                    if SECTOR_MARKER in node:
                        target = sectors
                elif node.tag == "b" and target is not None:
                    target.append(node.text())
        intro = blocks[1].text() if len(blocks) > 1 else ""
        portfolio = ",".join(e.text() for e in main.find_all("div", ("right",)))
        scrolls = main.find_all("div", ("wp100", "ofa", "hscroll"))
        work = scrolls[0].text() if scrolls else ""
        education = scrolls[1].text() if len(scrolls) > 1 else ""

    def filled(v):
        return v if v else NOT_RECORDED

    return {"agency_name": agency, "title": title, "city": city, "district": district,
            "stages": filled(",".join(stages)), "sectors": filled(",".join(sectors)),
            "introduction": filled(intro), "portfolio": filled(portfolio),
            "work_experience": filled(work), "education": filled(education)}


# -- Spark stages ------------------------------------------------------------------

@dataclass(frozen=True)
class PageKind:
    """Which pages are of a kind, by URL, and what ``parse`` finds in their markup: rows of the columns ``record``."""

    name: str
    parse: Callable[[str], list[dict]]
    record: str
    contains: str | None = None
    pattern: str | None = None


EVENT_ITEMS = PageKind(
    "event_items", event_items, contains=EVENT_LISTING,
    record="item_pos int, fund_time string, company_name string, sector string, round_rank string, location string, "
           "fund_amount string, link string, investor_names array<string>, investor_linked array<boolean>")
AGENCY_LISTINGS = PageKind(
    "agency_listings", lambda html: [agency_listing(html)], contains=AGENCY_LISTING,
    record="titles int, descriptions int, counts int, "
           "items array<struct<item_pos:int,link:string,name:string,description:string,fund_count:int>>")
AGENCY_DETAILS = PageKind(
    "agency_details", lambda html: [agency_detail(html)], pattern=AGENCY_DETAIL,
    record="telephone string, address string, logo_url string, website string, invest_area string, round_rank string")
PERSON_LISTINGS = PageKind(
    "person_listings", person_listing, contains=PERSON_LISTING,
    record="item_pos int, profile_url string, investor_name string")
PERSON_PROFILES = PageKind(
    "person_profiles", lambda html: [person_profile(html)], pattern=PERSON_PROFILE,
    record="agency_name string, title string, city string, district string, stages string, sectors string, "
           "introduction string, portfolio string, work_experience string, education string")


#: So many pages are parsed before their records are handed on.
PAGES_AT_ONCE = 100


def parse_markup(pages: DataFrame, kind: PageKind) -> DataFrame:
    """``pages`` with the array ``records`` in place of ``html``.

    Records leave in small portions, so the memory of a task does not depend on
    how many pages it gets.
    """
    records = ArrayType(StructType.fromDDL(kind.record))
    kept = [f for f in pages.schema.fields if f.name != "html"]
    parse, arrow_type = kind.parse, to_arrow_type(records)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, PAGES_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, PAGES_AT_ONCE)):
            found = pa.array([parse(html) for html in batch.column("html").to_pylist()], arrow_type)
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], found],
                                             [*[f.name for f in kept], "records"])

    return pages.mapInArrow(parse_batches, StructType([*kept, StructField("records", records)]))


def remembered_records(pages: DataFrame, kind: PageKind, store: str) -> DataFrame:
    """:func:`parse_markup` that parses only markup new to the folder ``store``, each text once, and keeps its records.

    Records are kept under the SHA-256 of the markup, so a page fetched again
    unchanged, or under another URL, costs a hash.  Jobs may share a store and
    run at once.  A new version of the extraction code keeps its records apart.
    """
    spark, table = pages.sparkSession, f"{store}/{_code_digest()}/{kind.name}"
    pages = pages.withColumn("_digest", F.sha2("html", 256))
    while True:
        number, new = load_log.last_entry(spark, table)["number"], pages.select("_digest", "html")
        if number:
            new = new.join(load_log.read_part(spark, table, "records"), "_digest", "left_anti")
            if new.select("_digest").isEmpty():
                break
        load = load_log.write_load(spark, table, {"records": parse_markup(new.dropDuplicates(["_digest"]), kind)})
        try:
            load_log.publish(spark, table, load, after=number)
            break
        except load_log.ChangedMeanwhile:
            continue  # another job may have stored the same pages
    return pages.drop("html").join(load_log.read_part(spark, table, "records"), "_digest").drop("_digest")


@cache
def _code_digest() -> str:
    code = "".join(inspect.getsource(m) for m in (sys.modules[__name__], html_tree))
    return hashlib.sha256(code.encode()).hexdigest()[:16]


def _extract(pages: DataFrame, kind: PageKind, keys: tuple[str, ...], store: str | None) -> DataFrame:
    """``keys`` of the stored pages of one kind with each of their records."""
    found = stored_pages(pages, kind.contains, kind.pattern).select(*keys, "html")
    parsed = remembered_records(found, kind, store) if store else parse_markup(found, kind)
    return parsed.select(*keys, F.inline("records"))


def extract_event_items(pages: DataFrame, store: str | None = None) -> DataFrame:
    """One row per event item of every stored event listing page, investors as arrays."""
    return _extract(pages, EVENT_ITEMS, ("page_id",), store)


def extract_agency_listings(pages: DataFrame, store: str | None = None) -> DataFrame:
    """One row per agency listing page: list lengths and the paired items."""
    return _extract(pages, AGENCY_LISTINGS, ("page_id", "url"), store)


def extract_agency_details(pages: DataFrame, store: str | None = None) -> DataFrame:
    """One row per stored agency detail page."""
    return _extract(pages, AGENCY_DETAILS, ("page_id", "url", "fetched_at"), store)


def extract_person_listings(pages: DataFrame, store: str | None = None) -> DataFrame:
    """One row per person anchor of every stored person listing page."""
    return _extract(pages, PERSON_LISTINGS, ("page_id",), store)


def extract_person_profiles(pages: DataFrame, store: str | None = None) -> DataFrame:
    """One row per stored person profile page."""
    return _extract(pages, PERSON_PROFILES, ("page_id", "url", "fetched_at"), store)


def latest_per_url(details: DataFrame) -> DataFrame:
    """Keep the latest fetch of every URL (then the largest page id)."""
    cols = [c for c in details.columns if c != "url"]
    latest = F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id"))
    return details.groupBy("url").agg(latest.alias("d")).select("url", *[F.col(f"d.{c}").alias(c) for c in cols])
