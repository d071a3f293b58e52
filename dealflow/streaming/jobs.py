"""Structured Streaming versions of the loaders and running aggregates.

Every job reads a stream of Parquet files, keeps its progress (and any
aggregation state) in a checkpoint folder, and writes each micro-batch
idempotently (see ``streaming.common``): a batch attempt goes to its own
folder, becomes visible only with its commit mark, and a replay of a batch
that was already committed is skipped.  A stopped job restarted on the same
checkpoint therefore neither loses nor repeats input.

Running aggregates (agency counts, vertex degrees) use Spark's stateful
``groupBy`` in update mode; the state holds one row per agency or vertex.
On a large cluster set ``spark.sql.streaming.stateStore.providerClass`` to
the RocksDB provider so that state lives off-heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealflow.operators import graph as G
from dealflow.operators.keys import dense_index
from dealflow.operators.loading import FUNDING_TABLE_COLUMNS
from dealflow.operators.scoring import score_rows
from dealflow.functions.text import EVENT_HEADER
from dealflow.plans.load_queries import event_rows
from dealflow.plans.page_queries import event_records
from dealflow.sources import event_lines as E
from dealflow.sources import sinks
from dealflow.sources.pages import extract_event_items
from dealflow.streaming.common import (commit_batch, committed, committed_marks, folder_exists, is_committed,
                                       latest_updates, new_attempt, save_updates, write_batch)


# -- event lines -> funding table --------------------------------------------------

def start_event_load(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the funding rows of streamed event lines to the table at ``table``.

    ``funding_id`` continues from the last committed batch: micro-batches
    arrive in ``line_id`` order, and each batch numbers its rows after the
    largest id committed before it.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks = f"{table}/commits"
        if is_committed(spark, marks, batch_id):
            return
        offset = 0
        if folder_exists(spark, marks):
            before = committed_marks(spark, marks).where(F.col("batch") < batch_id).agg(F.max("last_id")).first()[0]
            offset = before or 0
        attempt = new_attempt()
        rows = event_rows(batch).withColumn("funding_id", F.col("funding_id") + F.lit(offset))
        target = write_batch(rows, f"{table}/data", batch_id, attempt)
        last = spark.read.parquet(target).agg(F.max("funding_id")).first()[0]
        commit_batch(spark, marks, batch_id, attempt, last_id=int(last if last is not None else offset))

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    """Committed rows of a streamed funding table."""
    return committed(spark, f"{table}/data", f"{table}/commits").select(*FUNDING_TABLE_COLUMNS)


# -- running agency counts ---------------------------------------------------------

def start_agency_counts(funding: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running rows per exact agency name; each batch's changed counts are appended."""
    counts = funding.where(F.col("agency_name").isNotNull()).groupBy("agency_name").agg(
        F.count(F.lit(1)).alias("invest_count"))

    def save(batch: DataFrame, batch_id: int) -> None:
        save_updates(batch, batch_id, table, "agency_name")

    writer = counts.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_agency_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current count per agency."""
    return latest_updates(spark, table, "agency_name")


# -- running vertex degrees --------------------------------------------------------

def start_graph_degrees(lines: DataFrame, table: str, checkpoint: str, min_investors: int = 2,
                        available_now: bool = True) -> StreamingQuery:
    """Running out- and in-degree per vertex name of the funding graph."""
    pairs = G.event_pairs(E.strict_events(lines), min_investors=min_investors)
    degrees = G.named_degrees(pairs)

    def save(batch: DataFrame, batch_id: int) -> None:
        save_updates(batch, batch_id, table, "name")

    writer = degrees.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_graph_degrees(spark: SparkSession, table: str) -> DataFrame:
    """Latest degrees per vertex, numbered by name order over the current vertex set."""
    return dense_index(latest_updates(spark, table, "name"), ["name"], "vertex_id").select("vertex_id", "name", "out_degree", "in_degree")


# -- scores against the static count file ----------------------------------------

def start_funding_scores(funding: DataFrame, counts: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Score streamed funding rows against static counts; the file sink commits each batch once."""
    scored = score_rows(funding, counts).select("id", "activity", "round_score", "era", "score")
    writer = (scored.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# -- stored pages -> event records ------------------------------------------------

def start_page_extraction(pages: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Extract event records from streamed pages; append them to a record table and an event file."""
    records = event_records(extract_event_items(pages))

    def save(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, f"{table}/commits", batch_id):
            return
        attempt = new_attempt()
        saved = spark.read.parquet(write_batch(batch, f"{table}/records", batch_id, attempt))
        lines = sinks.event_record_lines(saved)
        sinks.write_headed_lines(lines, EVENT_HEADER, f"{table}/events/batch={batch_id}/attempt={attempt}",
                                 mode="errorifexists")
        commit_batch(spark, f"{table}/commits", batch_id, attempt)

    writer = records.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_page_records(spark: SparkSession, table: str) -> DataFrame:
    """Committed event records of a streamed page extraction."""
    return committed(spark, f"{table}/records", f"{table}/commits").drop("batch", "attempt")
