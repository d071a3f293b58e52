"""Scoring funding rows with the three-part weighted rule.

The count lookup is an equi-join on the exact agency name.  The count table
has one row per name; the funding side can be dominated by one name (the
"investor undisclosed" placeholder), so the join splits hot names off and
joins them against a broadcast of their few count rows
(``operators.skew.lookup_join``).  No window is partitioned by agency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.scoring import activity_score, deal_score, era_score, round_score
from dealflow.operators.skew import lookup_join


def attach_counts(funding: DataFrame, counts: DataFrame, default: int = 1) -> DataFrame:
    """Add ``c``: the exact-name count, ``default`` when unknown or the name is null."""
    lookup = counts.select(F.col("agency_name").alias("_cname"), F.col("invest_count").alias("_count"))
    joined = lookup_join(funding, lookup, "agency_name", "_cname", "left")
    return joined.withColumn("c", F.coalesce(F.col("_count"), F.lit(default)).cast("long")).drop("_cname", "_count")


def score_rows(funding: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``activity``, ``round_score``, ``era`` and ``score`` to each funding row."""
    with_c = attach_counts(funding, counts)
    return (with_c
            .withColumn("activity", activity_score("c"))
            .withColumn("round_score", round_score("round_rank"))
            .withColumn("era", era_score("fund_time"))
            .withColumn("score", deal_score("activity", "round_score", "era")))


def agency_investment_counts(funding: DataFrame) -> DataFrame:
    """Rows per exact non-null agency name (partial aggregation absorbs hot names)."""
    return (funding.where(F.col("agency_name").isNotNull())
            .groupBy("agency_name").agg(F.count(F.lit(1)).alias("invest_count")))
