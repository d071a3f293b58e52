"""Shared plumbing for the streaming jobs: sources, idempotent batch sinks, runs.

A micro-batch (or an incremental load step) writes its rows to a fresh
``batch=<id>/attempt=<uuid>`` folder and then a one-row commit mark to
``commits/batch=<id>/attempt=<uuid>``.  Readers see only committed attempts,
one per batch, so a write that stopped half-way is never read, and a batch
that was already committed is skipped when it is replayed.  Nothing is ever
deleted or overwritten.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet folder (a landing directory) or a single Parquet file.

    The schema comes from the files already present; new files are picked up
    oldest first, ``max_files_per_trigger`` at a time (all at once by default).
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        folder, name = os.path.split(path)
        return reader.option("basePath", folder).parquet(os.path.join(folder, name[:-1] + f"[{name[-1]}]"))
    return reader.parquet(path)


def new_attempt() -> str:
    """A fresh attempt id; it starts with a letter, so partition discovery always reads it as text."""
    return "a" + uuid.uuid4().hex[:12]


def batch_path(folder: str, batch_id: int, attempt: str) -> str:
    return f"{folder}/batch={batch_id}/attempt={attempt}"


def write_batch(df: DataFrame, folder: str, batch_id: int, attempt: str, fmt: str = "parquet") -> str:
    """Write one batch attempt to its own fresh folder."""
    target = batch_path(folder, batch_id, attempt)
    writer = df.write.mode("errorifexists")
    if fmt == "text":
        writer.text(target)
    else:
        writer.parquet(target)
    return target


def committed_attempts(spark: SparkSession, marks: str, after: int = -1) -> dict[int, str]:
    """The committed attempt of every batch later than ``after``, from the names of the commit marks alone.

    A mark counts once it holds its finished file, not when its folder appears.
    """
    files, folder = file_system(spark, marks)
    found: dict[int, str] = {}
    if files.exists(folder):
        later = [n for n in (f.getPath().getName() for f in files.listStatus(folder))
                 if n.startswith("batch=") and int(n[len("batch="):]) > after]
        for name in later:
            done = files.globStatus(file_system(spark, f"{marks}/{name}/attempt=*/part-*")[1])
            attempts = [mark.getPath().getParent().getName()[len("attempt="):] for mark in done]
            if attempts:
                found[int(name[len("batch="):])] = max(attempts)
    return found


def is_committed(spark: SparkSession, marks: str, batch_id: int) -> bool:
    files, pattern = file_system(spark, f"{marks}/batch={batch_id}/attempt=*/part-*")
    return len(files.globStatus(pattern)) > 0


def commit_batch(spark: SparkSession, marks: str, batch_id: int, attempt: str, **values) -> None:
    """Write the commit mark of a batch attempt (with optional values such as the last id)."""
    cols = {"committed": True, **values}
    schema = ", ".join(f"{k} {'boolean' if isinstance(v, bool) else 'long'}" for k, v in cols.items())
    mark = spark.createDataFrame([tuple(cols.values())], schema)
    write_batch(mark.coalesce(1), marks, batch_id, attempt)


def committed_marks(spark: SparkSession, marks: str) -> DataFrame:
    """One commit mark per batch (the latest attempt if a batch was ever committed twice)."""
    all_marks = spark.read.parquet(marks)
    return (all_marks.groupBy("batch").agg(F.max_by(F.struct(*all_marks.columns), "attempt").alias("m"))
            .select("m.*"))


def committed(spark: SparkSession, data: str, marks: str) -> DataFrame:
    """Rows of ``data`` written by the committed attempt of their batch."""
    rows = spark.read.parquet(data)
    done = committed_marks(spark, marks).select("batch", "attempt")
    return rows.join(done, ["batch", "attempt"], "left_semi")


#: After so many batches of a running aggregate, its updates are merged into one row per key.
MERGE_EVERY = 10


def save_updates(batch: DataFrame, batch_id: int, table: str, key: str) -> None:
    """Append a batch of updated aggregate rows unless it is already committed; merge old updates now and then."""
    spark, attempt = batch.sparkSession, new_attempt()
    if is_committed(spark, f"{table}/commits", batch_id):
        return
    write_batch(batch, f"{table}/updates", batch_id, attempt)
    commit_batch(spark, f"{table}/commits", batch_id, attempt)
    if (batch_id + 1) % MERGE_EVERY == 0:
        write_batch(latest_updates(spark, table, key), f"{table}/merged", batch_id, attempt)
        commit_batch(spark, f"{table}/merged-commits", batch_id, attempt)


def latest_updates(spark: SparkSession, table: str, key: str) -> DataFrame:
    """The last committed row of each ``key``.

    Reads the newest merged table and the batches after it, so the cost does not
    grow with the number of batches.
    """
    merges = committed_attempts(spark, f"{table}/merged-commits")
    last = max(merges, default=-1)
    parts = [(last, f"{table}/merged", merges[last])] if merges else []
    parts += [(b, f"{table}/updates", a) for b, a in committed_attempts(spark, f"{table}/commits", last).items()]
    rows = [spark.read.parquet(batch_path(folder, b, a)).withColumn("_batch", F.lit(b)) for b, folder, a in parts]
    if not rows:
        raise FileNotFoundError(f"no batch of {table} was committed")
    values = rows[0].drop("_batch").columns
    latest = F.max_by(F.struct(*values), "_batch").alias("row")
    return reduce(DataFrame.unionByName, rows).groupBy(key).agg(latest).select("row.*")


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` as it takes it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def folder_exists(spark: SparkSession, path: str) -> bool:
    files, where = file_system(spark, path)
    return files.exists(where)
