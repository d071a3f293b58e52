"""Influence in a network of partners: a weighted random walk with restarts.

The partner table is aggregated to one row per pair before the walk starts,
agencies are named by number, and the links are dealt out by the passing agency
once: a round moves no links, only the agencies' values and the sums they pass
on.  The values of every round, one row per agency, are checkpointed, so the
lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators.graph import partner_names
from dealflow.operators.keys import dense_index


def partner_pairs(events: DataFrame, min_investors: int = 2) -> DataFrame:
    """``(agency_name, partner, events)``, both ways, for agencies that share an event.

    Pairs form inside each event's row, so no agency's events are gathered.
    """
    names = partner_names(events, min_investors)
    pairs = names.select(F.explode("names").alias("agency_name"), "names").select(
        "agency_name", F.explode("names").alias("partner"))
    return (pairs.where(F.col("agency_name") != F.col("partner")).groupBy("agency_name", "partner")
            .agg(F.count(F.lit(1)).alias("events")))


def numbered_links(pairs: DataFrame, agencies: DataFrame) -> DataFrame:
    """``(_from, _to, events)``: ``pairs`` by agency number, dealt out and sorted by ``_from``."""
    source = agencies.select(F.col("agency_name").alias("partner"), F.col("_id").alias("_from"))
    target = agencies.select("agency_name", F.col("_id").alias("_to"))
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (pairs.join(target, "agency_name").select("partner", "_to", "events").join(source, "partner")
            .select("_from", "_to", "events").repartition(parts, "_from").sortWithinPartitions("_from"))


def influence(pairs: DataFrame, follow: float = 0.85, accuracy: float = 0.002) -> DataFrame:
    """``(agency_name, partners, joint_deals, influence)`` for every agency in ``pairs``.

    An agency passes ``follow`` of its influence to its partners, in
    proportion to shared events; the rest is dealt out evenly.  Every value is
    within the share ``accuracy`` of the exact solution, and all add up to 1.
    """
    agencies = dense_index(pairs.groupBy("agency_name").agg(F.count(F.lit(1)).alias("partners"),
                                                            F.sum("events").alias("joint_deals")), ["agency_name"], "_id")
    number, deals = agencies.agg(F.count(F.lit(1)), F.sum("joint_deals")).first()
    if not number:
        return agencies.drop("_id").withColumn("influence", F.lit(0.0))
    links = numbered_links(pairs, agencies).persist(StorageLevel.DISK_ONLY)
    # Without restarts the walk would settle at each agency's share of all joint deals: start there.
    share = F.col("joint_deals") / F.lit(float(deals))
    now = agencies.select("_id", "joint_deals", share.alias("_now"), share.alias("_last"))
    weight = 1.0
    try:
        while True:
            passed = (now.select(F.col("_id").alias("_from"), (F.col("_now") / F.col("joint_deals")).alias("_each"))
                      .join(links, "_from").groupBy(F.col("_to").alias("_id"))
                      .agg(F.sum(F.col("_each") * F.col("events")).alias("_sum")))
            now = now.join(passed, "_id").select("_id", "joint_deals", "_now", "_last", (
                F.lit((1 - follow) / number) + follow * F.col("_sum")).alias("_next")).checkpoint()
            # A step measured against the shares of deals shrinks to ``follow`` of it per round: this bounds all later ones.
            change, thin = now.agg(F.max(F.abs(F.col("_next") - F.col("_now")) / share),
                                   F.max(share / F.greatest("_next", F.lit((1 - follow) / number)))).first()
            if change * thin * follow / (1 - follow) <= accuracy:
                return agencies.join(now.select("_id", F.col("_next").alias("influence")), "_id").drop("_id")
            # Partners are mutual, so Chebyshev's weights hold: going on past the step, away from the value before,
            # shrinks the error to 0.56 of it per round instead of 0.85.
            beyond = F.lit(weight) * (F.col("_next") - F.col("_last")) + F.col("_last")
            now = now.select("_id", "joint_deals", beyond.alias("_now"), F.col("_now").alias("_last"))
            weight = 1 / (1 - follow**2 * weight / (2 if weight == 1 else 4))
    finally:
        links.unpersist()
