"""Removal of lines that many documents share, with an index that grows batch by batch.

The index keeps, per line key, the number of documents that hold it, in runs
sorted by key.  A new batch is first anti-joined with the keys already known
to be common; the rest is counted and written as a run of its own.  Once a
level holds ``fanout`` runs they are merged into one run of the next level, so
an index over many batches stays a handful of runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dealflow.llm.tables import staged
from dealflow.llm.word_arrays import even_slices


def line_key(line: bytes) -> int | None:
    """64-bit hash of a line without outer white space and ASCII case; None for a blank line."""
    line = line.strip().lower()
    return xxhash.xxh3_64_intdigest(line) - 2**63 if line else None


class LineRuns:
    """Document counts of line keys, in levelled sorted runs; ``common`` keys are in ``min_docs`` or more."""

    def __init__(self, min_docs: int = 10, fanout: int = 3):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, keys: DataFrame) -> None:
        """Count a batch: one row (``key``) for each document and distinct key in it."""
        if self.levels:
            keys = keys.join(self.common(settled=True), "key", "left_anti")
        self._put(0, keys.groupBy("key").agg(F.count("*").alias("docs")))

    def common(self, settled: bool = False) -> DataFrame:
        """Keys in at least ``min_docs`` documents; ``settled``: only those that one run shows to be so."""
        runs = [run for level in self.levels for run in level]
        counts = runs[0]
        for run in runs[1:]:
            counts = counts.unionByName(run)
        if not settled:
            counts = counts.groupBy("key").agg(F.sum("docs").alias("docs"))
        return counts.where(F.col("docs") >= self.min_docs).select("key").distinct()

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(staged(run.sortWithinPartitions("key"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            merged = self.levels[level][0]
            for other in self.levels[level][1:]:
                merged = merged.unionByName(other)
            self.levels[level] = []
            self._put(level + 1, merged.groupBy("key").agg(F.sum("docs").alias("docs")))


def _distinct_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in even_slices(batch, "text"):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            keys = [[k for k in {line_key(line) for line in (t or b"").split(b"\n")} if k is not None] for t in texts]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("batch"),
                                              pa.array(keys, pa.list_(pa.int64()))], ["id", "batch", "keys"])


def _without(text_col: str):
    """A function for Arrow batches that drops the lines whose key is listed in ``_common``."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [n for n in batch.schema.names if n != "_common"]
            for part in even_slices(batch, text_col):
                texts, total, dropped = [], [], []
                for text, common in zip(part.column(text_col).cast(pa.binary()).to_pylist(),
                                        part.column("_common").to_pylist()):
                    lines = (text or b"").split(b"\n")
                    common = set(common or ())
                    kept = [line for line in lines if line_key(line) not in common] if common else lines
                    texts.append(None if text is None else b"\n".join(kept))
                    total.append(len(lines))
                    dropped.append(len(lines) - len(kept))
                columns = {n: part.column(n) for n in names}
                columns[text_col] = pa.array(texts, pa.binary()).cast(part.column(text_col).type)
                columns["_n_lines"], columns["_n_dropped"] = pa.array(total, pa.int64()), pa.array(dropped, pa.int64())
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return clean


def drop_common_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10,
                      batches: int = 4, fanout: int = 3, keep_one: bool = False) -> DataFrame:
    """``df`` without the lines found in at least ``min_docs`` documents, plus ``_n_lines`` and ``_n_dropped``.

    Lines are compared without outer white space and ASCII case; blank lines
    always stay.  Null texts stay null and count as one empty line.  All other
    columns pass through.  Rows that share an id lose the same lines.  The
    table enters the index in ``batches`` parts, as separate deliveries would.
    ``keep_one`` leaves each common line in the document with the smallest id
    that holds it, so a text with many copies stays in one of them.
    """
    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"),
                     F.pmod(F.xxhash64(df[id_col]), F.lit(batches)).cast("int").alias("batch"))
    kind = rows.schema["id"].dataType.simpleString()
    keys = staged(rows.mapInArrow(_distinct_keys, f"id {kind}, batch int, keys array<long>"), "line-keys")
    runs = LineRuns(min_docs, fanout)
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch).select(F.explode("keys").alias("key")))
    common = staged(runs.common(), "common-lines")
    held = keys.select("id", F.explode("keys").alias("key"))
    if keep_one:
        # Aggregated before the join, so a line that very many documents hold is one row per task.
        first = held.groupBy("key").agg(F.min("id").alias("first"))
        common = staged(first.join(common, "key", "left_semi"), "first-holders")
        held = held.join(common, "key").where(F.col("id") != F.col("first"))
    else:
        held = held.join(common, "key", "left_semi")
    lost = held.groupBy("id").agg(F.collect_set("key").alias("_common"))
    joined = df.join(lost, df[id_col] == lost["id"], "left").select(df["*"], lost["_common"])
    fields = [*df.schema.fields, StructField("_n_lines", LongType()), StructField("_n_dropped", LongType())]
    return joined.mapInArrow(_without(text_col), StructType(fields))


def clean_documents(df: DataFrame, text_col: str = "text", size_col: str = "n_chars", **rules) -> DataFrame:
    """:func:`drop_common_lines` with the columns of ``df`` only; ``size_col``, if there, counts the kept text."""
    own = {c: f"{c} of the table" for c in ("_common", "_n_lines", "_n_dropped") if c in df.columns}
    kept = drop_common_lines(df.withColumnsRenamed(own), text_col=text_col, **rules)
    if size_col in df.columns:
        kept = kept.withColumn(size_col, F.length(text_col).cast(df.schema[size_col].dataType))
    return kept.select(*[kept[own.get(c, c)].alias(c) for c in df.columns])
