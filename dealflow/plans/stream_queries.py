"""Streaming and restartable loads, run to the end of their input.

Each public function takes ``(spark, data_dir)``, streams the named table
with an ``availableNow`` trigger into a fresh table under the shared
checkpoint folder, and returns what the stream committed.  After the whole
input has arrived the result equals the batch query it mirrors, so the
SQL statement is that query's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.plans import funding_queries, graph_queries, load_queries
from dealflow.plans.incremental import load_pending_files, read_loaded_table
from dealflow.session import read_table, scratch_path, table_path
from dealflow.sources.tally import agency_tally
from dealflow.streaming import jobs
from dealflow.streaming.common import run_available, stream_parquet


def _run(spark, data_dir, name, start):
    base = scratch_path(spark, f"stream-{name}")
    source = stream_parquet(spark, table_path(data_dir, name))
    run_available(start(source, f"{base}/table", f"{base}/checkpoint"))
    return f"{base}/table"


def streaming_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event lines streamed into the funding table with continuing row ids."""
    table = _run(spark, data_dir, "event_lines", jobs.start_event_load)
    return jobs.read_event_table(spark, table)


STREAMING_EVENT_LOAD_SQL = load_queries.EVENT_FILE_LOAD_SQL


def streaming_agency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running investment counts per agency over streamed funding rows."""
    table = _run(spark, data_dir, "fund_rows", jobs.start_agency_counts)
    return jobs.read_agency_counts(spark, table)


STREAMING_AGENCY_COUNTS_SQL = funding_queries.AGENCY_INVESTMENT_COUNTS_SQL


def streaming_graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running vertex degrees of the syndicated funding graph over streamed event lines."""
    table = _run(spark, data_dir, "event_lines", jobs.start_graph_degrees)
    return jobs.read_graph_degrees(spark, table)


STREAMING_GRAPH_DEGREES_SQL = graph_queries.GRAPH_VERTEX_DEGREES_SQL


def streaming_funding_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed funding rows scored against the static agency count file."""
    counts = agency_tally(read_table(spark, data_dir, "tally_lines"))
    table = _run(spark, data_dir, "fund_rows",
                 lambda src, out, ckpt: jobs.start_funding_scores(src, counts, out, ckpt))
    return spark.read.parquet(table)


STREAMING_FUNDING_SCORES_SQL = funding_queries.FUNDING_ROW_SCORES_SQL


def streaming_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event records extracted from streamed stored pages."""
    table = _run(spark, data_dir, "web_pages", jobs.start_page_extraction)
    return jobs.read_page_records(spark, table)


def event_load_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event files loaded file by file with a durable record, resumable after a stop."""
    table = scratch_path(spark, "restartable-load")
    lines = read_table(spark, data_dir, "event_lines")
    load_pending_files(lines, table, max_files=50, loads=None)
    return read_loaded_table(spark, table)


EVENT_LOAD_RESTARTABLE_SQL = load_queries.EVENT_FILE_LOAD_SQL
