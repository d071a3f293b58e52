"""Aggregates, keys and checks over the loaded funding table.

Every aggregate here is a hash aggregate keyed by a name or an event; Spark
combines map-side before the shuffle, so a key holding a third of all rows
(the placeholder agency, a popular company, an event loaded many times)
costs one partial row per scan task rather than a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.scoring import round_score
from dealflow.functions.text import PLACEHOLDER_AGENCY, char_count, trim_ascii
from dealflow.operators.keys import first_seen_ids
from dealflow.operators.skew import crowded_keys, lookup_join

FUNDING_COLUMNS = ("agency_name", "leaderorfollow", "company_name", "fund_amount", "round_rank",
                   "fund_time", "inf_from", "project")

# Declared character limits of the funding table's text columns, in column order.
FUNDING_LIMITS = (("agency_name", 100), ("company_name", 100), ("round_rank", 50),
                  ("inf_from", 100), ("project", 200))


def funding_slice(funding: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows with ``lo <= id <= hi`` (pushed down to the Parquet scan)."""
    return (funding.where(F.col("id").between(lo, hi))
            .select("id", "agency_name", "company_name", "round_rank", "fund_time"))


def dedup_copies(funding: DataFrame) -> DataFrame:
    """One row per group of rows equal in every column but ``id`` (null equals null)."""
    return (funding.groupBy(*FUNDING_COLUMNS)
            .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
            .select("id", *FUNDING_COLUMNS, "copies"))


def length_violations(df: DataFrame, limits) -> "F.Column":
    """``too_long:COLUMN`` for every column longer than its limit, in limit order."""
    checks = [F.when(char_count(c) > n, F.lit(f"too_long:{c}")) for c, n in limits]
    return F.array_compact(F.array(*checks))


def schema_violations(funding: DataFrame) -> DataFrame:
    """Funding rows that break the declared length limits."""
    return (funding.select("id", length_violations(funding, FUNDING_LIMITS).alias("violations"))
            .where(F.size("violations") > 0))


def company_dimension(funding: DataFrame) -> DataFrame:
    """``(company_id, name, first_funding_id)``: dense ids in first-seen order."""
    dim = first_seen_ids(funding, "company_name", "id", "company_id", "first_funding_id")
    return dim.select("company_id", F.col("company_name").alias("name"), "first_funding_id")


def agency_dictionary(funding: DataFrame) -> DataFrame:
    """``(agency_id, agency_name, first_funding_id)``: dense ids in first-seen order."""
    return first_seen_ids(funding, "agency_name", "id", "agency_id", "first_funding_id")


def rebuild_events(funding: DataFrame, partitions: int | None = None) -> DataFrame:
    """One record per ``inf_from``: the first row's fields and investors in id order.

    The investor string of most events is one small aggregate.  An event with
    more rows than an average partition gets it in two levels, so that it is
    never gathered whole before the final concatenation: its rows are
    range-partitioned on ``(inf_from, id)``, each partition joins its stretch of
    the names in id order, and the final step joins at most one piece per
    partition, ordered by each piece's first id.
    """
    n = partitions or int(funding.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = funding.where(F.col("inf_from").isNotNull())
    first = F.struct("id", "company_name", "round_rank", "fund_time", "fund_amount", "project")
    heads = rows.groupBy("inf_from").agg(F.min(first).alias("f"), F.count(F.lit(1)).alias("rows"))
    crowded = F.col("inf_from").isin(crowded_keys(rows, "inf_from", n))
    names = rows.select("inf_from", "id", F.coalesce("agency_name", F.lit("")).alias("_name"))
    usual = names.where(~crowded).groupBy("inf_from").agg(_joined_in_order("id", "_name").alias("investors"))
    pieces = (names.where(crowded)
              .repartitionByRange(n, "inf_from", "id")
              .withColumn("_part", F.spark_partition_id())
              .groupBy("inf_from", "_part")
              .agg(F.min("id").alias("_first"), _joined_in_order("id", "_name").alias("_piece")))
    large = pieces.groupBy("inf_from").agg(_joined_in_order("_first", "_piece").alias("investors"))
    return heads.join(usual.union(large), "inf_from").select(
        "inf_from", F.col("f.id").alias("first_id"), "rows", "f.company_name", "f.round_rank", "f.fund_time",
        "f.fund_amount", "f.project", "investors")


def _joined_in_order(order: str, text: str) -> Column:
    """Aggregate: the ``text`` of all rows by ``order``, joined by semicolons."""
    entries = F.array_sort(F.collect_list(F.struct(order, text)))
    return F.array_join(F.transform(entries, lambda entry: entry[text]), ";")


def round_table(funding: DataFrame) -> DataFrame:
    """Rows per distinct round text (null is one value)."""
    return (funding.groupBy("round_rank").agg(F.count(F.lit(1)).alias("rows"))
            .select("round_rank", round_score("round_rank").alias("round_score"), "rows"))


def band_histogram(scored: DataFrame) -> DataFrame:
    """Rows per (component, band) of the three score components."""
    parts = F.explode(F.array(
        F.struct(F.lit("activity").alias("component"), F.col("activity").alias("band")),
        F.struct(F.lit("round").alias("component"), F.col("round_score").alias("band")),
        F.struct(F.lit("era").alias("component"), F.col("era").alias("band")),
    ))
    return (scored.select(parts.alias("p"))
            .groupBy(F.col("p.component").alias("component"), F.col("p.band").cast("int").alias("band"))
            .agg(F.count(F.lit(1)).alias("rows")))


def unmatched_agencies(counts: DataFrame, tally: DataFrame) -> DataFrame:
    """Funding agency names with no exact tally entry; ``trimmed_match`` if trimming would match."""
    names = tally.select(F.col("agency_name").alias("_t"))
    missing = counts.join(names, counts.agency_name == names._t, "left_anti")
    hits = names.select(F.col("_t"), F.lit(True).alias("_hit"))
    return (missing.join(hits, trim_ascii(missing.agency_name) == hits._t, "left")
            .select("agency_name", F.col("invest_count").alias("rows"),
                    F.coalesce("_hit", F.lit(False)).alias("trimmed_match")))


def agency_scorecard(scored: DataFrame, tally: DataFrame) -> DataFrame:
    """Per agency: rows, companies, events, tally count, activity, mean score, deal span."""
    per_agency = (scored.where(F.col("agency_name").isNotNull()).groupBy("agency_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("company_name").alias("companies"),
        F.countDistinct("inf_from").alias("events"),
        F.max("activity").alias("activity"),
        F.avg("score").alias("mean_score"),
        F.min("fund_time").alias("first_deal"),
        F.max("fund_time").alias("last_deal")))
    counts = tally.select(F.col("agency_name").alias("_t"), F.col("invest_count").alias("tally_count"))
    return (per_agency.join(counts, per_agency.agency_name == counts._t, "left")
            .select("agency_name", "rows", "companies", "events", "tally_count", "activity", "mean_score",
                    "first_deal", "last_deal"))


def company_summary(scored: DataFrame) -> DataFrame:
    """Per company: rows, events, agencies, placeholder rows, deal span and mean score.

    The distinct counts need no score.  Each has an aggregate of its own, so that
    event names are not shuffled for the join that scored the rows, and no row
    is multiplied for the counts.
    """
    agency = F.col("agency_name")
    by_company = scored.where(F.col("company_name").isNotNull()).groupBy("company_name")
    deals = by_company.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(agency == F.lit(PLACEHOLDER_AGENCY), F.lit(1))).alias("placeholder_rows"),
        F.min("fund_time").alias("first_deal"),
        F.max("fund_time").alias("last_deal"),
        F.avg("score").alias("mean_score"))
    events = by_company.agg(F.countDistinct("inf_from").alias("events"))
    agencies = by_company.agg(F.countDistinct(F.when(agency != F.lit(""), agency)).alias("agencies"))
    return deals.join(events, "company_name").join(agencies, "company_name").select(
        "company_name", "rows", "events", "agencies", "placeholder_rows", "first_deal", "last_deal", "mean_score")


def rated_rows(scored: DataFrame, companies: DataFrame, agencies: DataFrame) -> DataFrame:
    """``(funding_id, company_id, agency_id, score)`` for rows with both names."""
    rows = scored.where(F.col("company_name").isNotNull() & F.col("agency_name").isNotNull())
    cdim = companies.select(F.col("company_id"), F.col("name").alias("_cn"))
    adim = agencies.select(F.col("agency_id"), F.col("agency_name").alias("_an"))
    with_company = lookup_join(rows, cdim, "company_name", "_cn", "inner")
    return (lookup_join(with_company, adim, "agency_name", "_an", "inner")
            .select(F.col("id").alias("funding_id"), "company_id", "agency_id", "score"))



def activity_by_year(scored: DataFrame) -> DataFrame:
    """Per deal year (null for undated rows): rows, events, companies, agencies, placeholder rows, mean score.

    Years are few, so every group is large; all measures are combinable
    (counts, distinct counts through partial aggregation, sums for the mean),
    so no group is ever gathered in one place.
    """
    agency = F.col("agency_name")
    return (scored.groupBy(F.year("fund_time").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("inf_from").alias("events"),
        F.countDistinct("company_name").alias("companies"),
        F.countDistinct(F.when(agency != F.lit(""), agency)).alias("agencies"),
        F.count(F.when(agency == F.lit(PLACEHOLDER_AGENCY), F.lit(1))).alias("placeholder_rows"),
        F.avg("score").alias("mean_score")))
