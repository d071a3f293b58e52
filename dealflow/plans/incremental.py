"""Restartable, incremental loading of event files into the funding table.

The table folder holds ``data/batch=<n>/attempt=<a>`` (funding rows),
``manifest/batch=<n>/attempt=<a>`` (the files of load ``n``) and
``commits/batch=<n>/attempt=<a>`` (the last ``funding_id`` it assigned).  A
load is committed when its commit mark is written; readers see committed
loads only.  A stopped load leaves at most an uncommitted attempt, which is
never read, and the next run loads the same files again as a new attempt,
so every line is loaded exactly once and ids continue without gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dealflow.operators.keys import dense_index
from dealflow.operators.loading import FUNDING_TABLE_COLUMNS
from dealflow.plans.load_queries import event_rows
from dealflow.streaming.common import (commit_batch, committed, committed_marks, folder_exists, new_attempt,
                                       write_batch)


def pending_files(lines: DataFrame, table: str) -> DataFrame:
    """Files of ``lines`` not yet committed to ``table``, with their range of line ids; lines of no file are file ``''``."""
    spark = lines.sparkSession
    files = lines.groupBy(F.coalesce("file_name", F.lit("")).alias("file_name")).agg(
        F.min("line_id").alias("first_line"), F.max("line_id").alias("last_line"))
    if folder_exists(spark, f"{table}/commits"):
        loaded = committed(spark, f"{table}/manifest", f"{table}/commits").select("file_name")
        files = files.join(loaded, "file_name", "left_anti")
    return files


def load_pending_files(lines: DataFrame, table: str, max_files: int = 50, loads: int | None = 1) -> int:
    """Load pending files, oldest first line first, in up to ``loads`` commits (None: all); return how many files.

    The files are listed once, with their ranges of line ids.  Each commit takes
    the next ``max_files`` files and filters by their common range, so of a table
    written in line order it reads only the row groups that hold these files.
    """
    spark = lines.sparkSession
    marks = f"{table}/commits"
    offset, batch = 0, 0
    if folder_exists(spark, marks):
        last_id, last_batch = committed_marks(spark, marks).agg(F.max("last_id"), F.max("batch")).first()
        offset, batch = int(last_id or 0), int(last_batch) + 1
    pending = dense_index(pending_files(lines, table), ["first_line"], "place", start=0)
    starts = range(0, pending.count(), max_files)[:loads]
    done = 0
    for batch, start in enumerate(starts, batch):
        chunk = pending.where(F.col("place").between(start, start + max_files - 1))
        files = chunk.collect()
        names = [r["file_name"] for r in files]
        offset = _load(lines_of(lines, files), chunk.select("file_name"), table, batch, offset)
        done += len(names)
    return done


def lines_of(lines: DataFrame, files: list[Row]) -> DataFrame:
    """The lines of ``files``; lines without an id are looked for everywhere."""
    names = [r["file_name"] for r in files]
    chosen, line = F.col("file_name").isin(names), F.col("line_id")
    if "" in names:
        chosen = chosen | F.col("file_name").isNull()
    ranges = [(r["first_line"], r["last_line"]) for r in files if r["first_line"] is not None]
    near = line.isNull()
    if ranges:
        near = near | line.between(min(a for a, _ in ranges), max(b for _, b in ranges))
    return lines.where(near & chosen)


def _load(lines: DataFrame, files: DataFrame, table: str, batch: int, offset: int) -> int:
    """Write and commit one load; return the last id it gave."""
    spark, attempt = lines.sparkSession, new_attempt()
    rows = event_rows(lines).withColumn("funding_id", F.col("funding_id") + F.lit(offset))
    target = write_batch(rows, f"{table}/data", batch, attempt)
    write_batch(files, f"{table}/manifest", batch, attempt)
    last = spark.read.parquet(target).agg(F.coalesce(F.max("funding_id"), F.lit(offset))).first()[0]
    commit_batch(spark, f"{table}/commits", batch, attempt, last_id=int(last))
    return int(last)


def read_loaded_table(spark: SparkSession, table: str) -> DataFrame:
    """The committed funding rows."""
    return committed(spark, f"{table}/data", f"{table}/commits").select(*FUNDING_TABLE_COLUMNS)
