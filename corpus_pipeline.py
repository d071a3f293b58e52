"""From raw documents to training batches, stage by stage.

Each stage takes what the one before kept and returns rows with the columns of
``documents``; the last returns the batches.  Stages never fail on odd rows:
each states what becomes of null and empty texts, ties and repeated rows.  An
empty table stays empty, and further columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.llm import contamination, jaccard_join, line_runs, packing, quality_trees
from dealflow.llm.tables import staged, text_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Null, empty and very short texts fail them.  Rows that share an id go
    together, as soon as one of them is rejected.
    """
    return quality_trees.drop_poor_documents(docs, text_table(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the lines that ten or more documents hold; each such line stays in one of them.

    That is the document with the smallest id.  No row is dropped: null texts stay
    null, and a text of shared lines only becomes empty.
    """
    return line_runs.clean_documents(docs, keep_one=True)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-equal ones, that with the smallest id.

    Null and empty texts have no like and stay.  So do rows that repeat the id of
    a document that stays.
    """
    return jaccard_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage; null and empty texts hold none and stay."""
    return contamination.drop_contaminated(docs, text_table(spark, sf_dir, "benchmark"))


def fill_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens in runs of at most 2,048, each with its place in a training batch.

    Null and empty texts have no tokens and give no row; repeated rows give theirs
    again, next to each other.
    """
    return packing.pack(packing.sequences(docs, packing.default_ranks(), max_tokens=2048))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("similar_documents", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", fill_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    docs = text_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
