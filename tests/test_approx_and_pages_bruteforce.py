"""Queries without a SQL statement, checked against brute-force computations on the small tables."""

import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq

from dealflow.plans import page_queries, recommend_queries


def _table(data_root, name, scale="sf0.01"):
    return pq.read_table(os.path.join(data_root, scale, f"{name}.parquet")).to_pylist()


def test_approx_rating_summary_within_five_percent(spark, data_root):
    rows = _table(data_root, "score_export")
    got = recommend_queries.approx_rating_summary(spark, os.path.join(data_root, "sf0.01")).first()
    assert got.ratings == len(rows)
    for field, key in (("companies", "company_id"), ("agencies", "agency_id")):
        exact = len({r[key] for r in rows})
        assert abs(getattr(got, field) - exact) <= 0.05 * exact


def test_agency_count_quantiles_rank_rule(spark, data_root):
    counts = sorted(Counter(r["agency_name"] for r in _table(data_root, "fund_rows")
                            if r["agency_name"] is not None).values())
    n = len(counts)
    for row in recommend_queries.agency_count_quantiles(spark, os.path.join(data_root, "sf0.01")).collect():
        assert row.agencies == n and row.value in counts
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, v in enumerate(counts) if v == row.value]
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_top_agencies_rule(spark, data_root):
    names = [r["agency_name"] for r in _table(data_root, "fund_rows") if r["agency_name"] is not None]
    exact = Counter(names)
    n = len(names)
    got = recommend_queries.approx_top_agencies(spark, os.path.join(data_root, "sf0.01")).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, min(20, len(exact)) + 1))
    for r in got:
        assert abs(r.invest_count - exact[r.agency_name]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[19]
    listed = {r.agency_name for r in got}
    assert all(name in listed for name, c in exact.items() if c > twentieth + 0.002 * n)


def _brute_event_items(html):
    """An independent, regex-based reading of the event list for well-formed pages."""
    lists = re.findall(r'<ul class="list-main-eventset">(.*?)</ul>', html, re.S)
    if len(lists) < 2:
        return []
    out = []
    for pos, li in enumerate(re.findall(r"<li>(.*?)</li>", lists[1], re.S)):
        cells = re.findall(r"<i>(.*?)</i>\s*(?=<i>|$)", li.strip(), re.S)
        names = re.findall(r'<a href="[^"]*">([^<]*)</a>', cells[5]) if len(cells) > 5 else []
        names += re.findall(r'<span class="c-gray">([^<]*)</span>', cells[5]) if len(cells) > 5 else []
        out.append((pos, re.sub(r"<[^>]+>", "", cells[0]).strip() if cells else None, [n.strip() for n in names]))
    return out


def test_event_items_match_a_regex_reading(spark, data_root):
    pages = [p for p in _table(data_root, "web_pages", "sf0.001")
             if p["http_status"] == 200 and p["html"] and "/investevents?page=" in p["url"]]
    expected = {}
    for p in pages:
        for pos, fund_time, names in _brute_event_items(p["html"]):
            expected[(p["page_id"], pos)] = (fund_time, ";".join(names))
    got = {(r.page_id, r.item_pos): (r.fund_time, r.investors)
           for r in page_queries.event_page_extraction(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert set(got) == set(expected)
    agree = sum(1 for k in got if got[k] == expected[k])
    assert agree >= 0.9 * len(got)


def test_crawl_to_score_counts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    scored = page_queries.crawl_to_score_end_to_end(spark, data_dir)
    records = page_queries.event_page_extraction(spark, data_dir).collect()
    pieces = [(r.page_id, r.item_pos, i, a) for r in records if r.investors is not None
              for i, a in enumerate(r.investors.split(";"))]
    rows = scored.orderBy("funding_id").collect()
    assert [r.funding_id for r in rows] == list(range(1, len(pieces) + 1))
    assert [(r.page_id, r.item_pos, r.token_pos, r.agency_name) for r in rows] == sorted(pieces)
