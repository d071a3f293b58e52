"""Named queries: each applies one operator to the whole table it is meant for."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm import (contamination, jaccard_join, language_masks, line_runs, packing, quality_trees,
                          suffix_repeats, token_lengths, web_archive)
from dealflow.llm.tables import staged, text_table
from dealflow.session import scratch_path


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of at most 65,536 padded tokens over all documents, from 16 length buckets."""
    sequences = packing.sequences(text_table(spark, data_dir), packing.default_ranks(), max_tokens=2048)
    return packing.pack(sequences, buckets=16, budget=65536, max_tokens=2048)


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those dropped because ten or more documents hold them, and a digest of the rest."""
    kept = line_runs.drop_common_lines(text_table(spark, data_dir).select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_lengths.token_lengths(text_table(spark, data_dir), tokenizer).withColumn(
        "over_limit", F.col("n_tokens") > 2048)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = text_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    masks = language_masks.learn(docs.where(~held_out))
    return language_masks.identify(docs, masks).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_with_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with its place."""
    return contamination.benchmark_passages(text_table(spark, data_dir), text_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to train on."""
    judged = quality_trees.judge(text_table(spark, data_dir), text_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "score")


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal documents that every document belongs to."""
    return jaccard_join.similar_groups(text_table(spark, data_dir), percent=80)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back and lists what each capture stored."""
    path = scratch_path(spark, "archive")
    web_archive.write_archive(text_table(spark, data_dir, "pages"), path)
    payload = F.col("payload")
    # Stored payloads are measured where they are read; only the figures travel on.
    records = web_archive.read_records(spark, path).withColumns({
        "digest": F.when(payload.isNotNull(), web_archive.base32_sha1(payload)).otherwise(F.col("digest")),
        "payload": F.lit(None).cast("binary")})
    captures = staged(web_archive.transactions(records).select(
        F.col("metadata.page_id").cast("long").alias("page_id"), F.col("capture_id").alias("record_id"),
        F.col("response.refers_to").alias("refers"), F.col("response.payload_length").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), F.col("response.type").alias("record_type")), "captures")
    targets = captures.where("refers IS NOT NULL").select("refers").distinct()
    named = (captures.select(F.col("record_id").alias("refers"), F.col("page_id").alias("refers_to"))
             .join(targets, "refers", "left_semi").distinct())
    return captures.join(named, "refers", "left").select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                         "refers_to")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes removed because 200-byte strings over them also occur elsewhere, and a digest of the rest."""
    kept = suffix_repeats.drop_repeated_strings(text_table(spark, data_dir), length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
