"""Extraction queries over stored web pages, and the crawl-to-score pipeline.

Each public function takes ``(spark, data_dir)``; ``data_dir`` holds the
``web_pages`` Parquet table.  Files the crawler used to write (event, agency
and person files) are written under a fresh folder of the shared checkpoint
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.dates import parse_event_date
from dealflow.functions.text import trim_ascii
from dealflow.operators.keys import dense_index
from dealflow.operators.loading import expand_investors
from dealflow.operators.scoring import agency_investment_counts, score_rows
from dealflow.plans.load_queries import agency_table_upsert
from dealflow.session import page_store, read_table, scratch_path
from dealflow.sources import load_log
from dealflow.sources import pages as P
from dealflow.sources import sinks
from dealflow.sources.event_lines import lenient_events

EVENT_ITEM_COLUMNS = ("page_id", "item_pos", "fund_time", "company_name", "sector", "round_rank", "location",
                      "fund_amount", "link")


def _pages(spark, data_dir, name="web_pages"):
    return read_table(spark, data_dir, name)


def _all_pages(spark, data_dir):
    """The pages of both crawls."""
    return _pages(spark, data_dir).unionByName(_pages(spark, data_dir, "recrawl_pages"))


def event_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One financing event per list item of the stored event listing pages."""
    return P.extract_event_items(_pages(spark, data_dir), page_store(spark)).select(*EVENT_ITEM_COLUMNS)


def investors_of(items: DataFrame) -> DataFrame:
    """One row per investor name of each item: linked names first, then grey names."""
    return items.select("page_id", "item_pos", F.posexplode(F.arrays_zip(
        F.col("investor_names").alias("name"), F.col("investor_linked").alias("linked"))).alias("investor_pos", "z")
    ).select("page_id", "item_pos", F.col("investor_pos").cast("int"), F.col("z.name").alias("investor_name"),
             F.col("z.linked").alias("linked"))


def event_page_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every investor name of every event item, in page order."""
    return investors_of(P.extract_event_items(_pages(spark, data_dir), page_store(spark)))


def event_records(items: DataFrame) -> DataFrame:
    """Event items as eight-field records; ``investors`` joins the names with ``;``."""
    return items.select(*EVENT_ITEM_COLUMNS[:-1], F.array_join("investor_names", ";").alias("investors"), "link")


def run_event_page_extraction(pages: DataFrame, out_dir: str) -> dict:
    """Extract event records and append them to an event file (header, unquoted)."""
    paths = {"records": f"{out_dir}/event_records", "file": f"{out_dir}/events"}
    event_records(P.extract_event_items(pages)).write.mode("errorifexists").parquet(paths["records"])
    records = pages.sparkSession.read.parquet(paths["records"])
    sinks.write_event_file(records, paths["file"])
    return paths


def event_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored event pages turned into the crawler's event records and event file."""
    paths = run_event_page_extraction(_pages(spark, data_dir), scratch_path(spark, "event-pages"))
    return spark.read.parquet(paths["records"])


def agency_listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed agencies: link, name, description and deal count."""
    listings = P.extract_agency_listings(_pages(spark, data_dir), page_store(spark))
    return listings.select("page_id", F.explode("items").alias("it")).select(
        "page_id", "it.item_pos", "it.link", "it.name", "it.description", "it.fund_count")


def agency_listing_misaligned_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency listing pages whose title, description and count lists differ in length."""
    listings = P.extract_agency_listings(_pages(spark, data_dir), page_store(spark))
    return (listings.where((F.col("titles") != F.col("descriptions")) | (F.col("titles") != F.col("counts")))
            .select("page_id", "url", "titles", "descriptions", "counts"))


def agency_detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone, address, logo, website and tags of every stored agency detail page."""
    return P.extract_agency_details(_pages(spark, data_dir), page_store(spark)).drop("fetched_at")


AGENCY_RECORD_COLUMNS = ("page_id", "item_pos", "name", "fund_count", "inf_from", "telephone", "address", "logo_url",
                         "invest_area", "website", "round_rank", "agency_des")


def agency_records(pages: DataFrame) -> DataFrame:
    """Listed agencies combined with their latest detail page into ten-field records."""
    listings = P.extract_agency_listings(pages, page_store(pages.sparkSession)).select("page_id", F.explode("items").alias("it"))
    items = listings.select("page_id", "it.item_pos", "it.link", "it.name", "it.description", "it.fund_count")
    details = P.latest_per_url(P.extract_agency_details(pages, page_store(pages.sparkSession))).select(
        F.col("url").alias("_url"), "telephone", "address", "logo_url", "invest_area", "website", "round_rank")
    joined = items.join(details, items.link == details._url, "left")
    na = F.lit(P.MISSING)
    return joined.select(
        "page_id", "item_pos", "name", "fund_count", F.col("link").alias("inf_from"),
        *[F.coalesce(c, na).alias(c) for c in ("telephone", "address", "logo_url", "invest_area", "website",
                                              "round_rank")],
        F.col("description").alias("agency_des")).select(*AGENCY_RECORD_COLUMNS)


def agency_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-field agency records from listing and detail pages, also written as an agency file."""
    out = scratch_path(spark, "agency-pages")
    agency_records(_pages(spark, data_dir)).write.mode("errorifexists").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    sinks.write_agency_file(records, f"{out}/agencies")
    return records


def person_listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile links and names from the stored person listing pages."""
    return P.extract_person_listings(_pages(spark, data_dir), page_store(spark))


def person_profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency, title, place, stages, sectors, introduction, portfolio, work and education per profile."""
    return P.extract_person_profiles(_pages(spark, data_dir), page_store(spark)).drop("fetched_at")


def person_records(pages: DataFrame) -> DataFrame:
    """Listed people combined with their latest profile into eleven-field records."""
    people = P.extract_person_listings(pages, page_store(pages.sparkSession))
    profiles = P.latest_per_url(P.extract_person_profiles(pages, page_store(pages.sparkSession)))
    joined = people.join(profiles.withColumnRenamed("page_id", "_pid"), people.profile_url == profiles.url, "left")
    na = F.lit(P.MISSING)
    return joined.select(
        "page_id", "item_pos", "investor_name",
        F.coalesce("agency_name", na).alias("company_name"), F.coalesce("title", na).alias("investor_title"),
        F.coalesce("city", na).alias("investor_city"), F.coalesce("district", na).alias("investor_area"),
        F.coalesce("stages", na).alias("invest_phase"), F.coalesce("sectors", na).alias("invest_area"),
        F.coalesce("work_experience", na).alias("work_experience"),
        F.coalesce("education", na).alias("education_info"),
        F.coalesce("portfolio", na).alias("invest_company"), F.coalesce("introduction", na).alias("introduction"))


def person_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven-field person records, also written as a quoted CSV with header."""
    out = scratch_path(spark, "person-pages")
    person_records(_pages(spark, data_dir)).write.mode("errorifexists").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    sinks.write_person_file(records, f"{out}/people")
    return records


def scored_page_events(records: DataFrame) -> DataFrame:
    """Event records -> one scored funding row per investor piece, counted over themselves."""
    rows = (expand_investors(records, keys=("page_id", "item_pos"))
            .select("page_id", "item_pos", "token_pos", "agency_name", "company_name", "round_rank",
                    parse_event_date(F.col("fund_time")).alias("fund_time")))
    scored = score_rows(rows, agency_investment_counts(rows))
    numbered = dense_index(scored, ["page_id", "item_pos", "token_pos"], "funding_id")
    return numbered.select("funding_id", "page_id", "item_pos", "token_pos", "agency_name", "company_name",
                           "fund_time", "score")


def crawl_to_score_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored event pages -> event records -> funding rows -> counts -> scores, tables written."""
    out = scratch_path(spark, "crawl-to-score")
    paths = run_event_page_extraction(_pages(spark, data_dir), out)
    scored = scored_page_events(spark.read.parquet(paths["records"]))
    scored.drop("score").write.mode("errorifexists").parquet(f"{out}/funding")
    scored.write.mode("errorifexists").parquet(f"{out}/score")
    return spark.read.parquet(f"{out}/score")


def pages_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency and investor pages that listings link to but no crawl has stored: the crawler's next round."""
    pages = _all_pages(spark, data_dir)
    agencies = P.extract_agency_listings(pages, page_store(spark)).select(F.lit("agency").alias("kind"), F.explode("items.link").alias("url"))
    people = P.extract_person_listings(pages, page_store(spark)).select(F.lit("investor").alias("kind"), F.col("profile_url").alias("url"))
    listed = (agencies.unionByName(people).where("url <> ''").groupBy("kind", "url")
              .agg(F.count(F.lit(1)).alias("listed")))
    tries = pages.groupBy(F.col("url").alias("_url")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("http_status") == 200) & F.col("html").isNotNull()).alias("_stored"))
    return (listed.join(tries, listed["url"] == tries["_url"], "left").where(~F.coalesce("_stored", F.lit(False)))
            .select("kind", "url", "listed", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts")))


def crawl_coverage_by_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per link in the event files and on stored listing pages, to see what each crawl path misses."""
    files = lenient_events(read_table(spark, data_dir, "event_lines")).select("link", F.lit(1).alias("f"), F.lit(0).alias("p"))
    items = P.extract_event_items(_all_pages(spark, data_dir), page_store(spark)).select("link", F.lit(0).alias("f"), F.lit(1).alias("p"))
    known = F.when(F.col("link") != "None", F.col("link")).otherwise("")
    counts = (files.unionByName(items).groupBy(known.alias("link"))
              .agg(F.sum("f").alias("file_lines"), F.sum("p").alias("page_items")))
    found_in = (F.when(F.col("link") == "", "unmatched").when(F.col("page_items") == 0, "files")
                .when(F.col("file_lines") == 0, "pages").otherwise("both"))
    return counts.withColumn("found_in", found_in)


AGENCY_VALUES = ("fund_count", "inf_from", "telephone", "address", "invest_area", "website", "round_rank", "agency_des")


def refresh_agencies(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """``stored`` agencies with what newer ``pages`` say of them, new agencies added; ``change`` tells which.

    Of several listings of a name the one fetched last counts.  Missing values
    (null, empty, ``N/A``, a deal count of 0) leave the stored ones.
    """
    fetched = pages.select(F.col("page_id").alias("_page"), "fetched_at")
    records = agency_records(pages).withColumn("name", trim_ascii("name")).where("name <> ''")
    records = records.withColumn("fund_count", F.col("fund_count").try_cast("int"))
    last = (records.join(fetched, records["page_id"] == fetched["_page"]).groupBy("name")
            .agg(F.max_by(F.struct(*AGENCY_VALUES), F.struct("fetched_at", "page_id", "item_pos")).alias("new")))
    old = stored.select("name", F.struct(*AGENCY_VALUES).alias("old"))

    def value(c: str):
        new = F.col(f"new.{c}")
        known = (new != 0) if c == "fund_count" else ~new.isin("", P.MISSING)
        return F.when(F.col("old").isNull() | known, new).otherwise(F.col(f"old.{c}")).alias(c)

    change = F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "inserted").otherwise("updated")
    return old.join(last, "name", "full").select("name", *map(value, AGENCY_VALUES), change.alias("change"))


def run_agency_refresh(pages: DataFrame, table: str) -> dict:
    """Store the part ``agency`` of ``table`` anew, refreshed from ``pages``; earlier versions stay on disk."""
    return load_log.replace(pages.sparkSession, table, "agency", lambda stored: refresh_agencies(stored, pages))


def agency_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agency table after merging the agency pages of the second crawl."""
    table = scratch_path(spark, "agency-refresh")
    load_log.append(spark, table, {"agency": agency_table_upsert(spark, data_dir).select("name", *AGENCY_VALUES)})
    run_agency_refresh(_pages(spark, data_dir, "recrawl_pages"), table)
    return load_log.read_part(spark, table, "agency")
