"""Laws of the page audits and of the agency refresh, on the smallest tables."""

import os

from pyspark.sql import functions as F

from dealflow.plans import load_queries, page_queries
from dealflow.session import read_table


def test_coverage_counts_every_row_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = page_queries.crawl_coverage_by_link(spark, folder).collect()
    assert len({r.link for r in rows}) == len(rows)
    assert sum(r.file_lines for r in rows) == page_queries.lenient_events(read_table(spark, folder, "event_lines")).count()
    assert all((r.found_in == "both") == bool(r.link and r.file_lines and r.page_items) for r in rows)


def test_pages_to_fetch_are_listed_and_not_stored(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    stored = read_table(spark, folder, "web_pages").unionByName(read_table(spark, folder, "recrawl_pages"))
    good = {r.url for r in stored.where("http_status = 200 AND html IS NOT NULL").select("url").collect()}
    tries = {r.url: r["count"] for r in stored.groupBy("url").count().collect()}
    rows = page_queries.pages_to_fetch(spark, folder).collect()
    assert rows and len({(r.kind, r.url) for r in rows}) == len(rows)
    assert all(r.url not in good and r.listed > 0 and r.attempts == tries.get(r.url, 0) for r in rows)


def test_refreshing_twice_changes_nothing_more(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    stored, pages = load_queries.agency_table_upsert(spark, folder), read_table(spark, folder, "recrawl_pages")
    once = page_queries.refresh_agencies(stored, pages)
    again = page_queries.refresh_agencies(once, pages)
    key = lambda df: sorted(map(str, df.drop("change").collect()))
    assert key(once) == key(again)
    assert {r.name for r in stored.collect()} <= {r.name for r in once.collect()}
    assert once.where(F.col("change") == "kept").count() <= stored.count()
