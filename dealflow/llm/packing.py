"""Batches for training: length buckets with the least padding, filled up to a token budget.

A histogram of all sequence lengths goes to the driver (at most one entry per
length up to ``max_tokens``).  Dynamic programming finds the bucket limits
that waste the fewest padding tokens.  Inside a bucket every row gets its
place in a hashed order, and as many rows as the budget allows at the
bucket's padded length form a batch.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.tables import staged
from dealflow.llm.word_arrays import even_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the split pattern sees it, in runs so long that matching them could exhaust the stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def bucket_limits(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` upper limits for which padding each length to its limit wastes least."""
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    rows = np.concatenate(([0], np.cumsum([histogram[n] for n in lengths.tolist()])))
    # waste[j]: least padded size of the j shortest lengths; their true size is the same for any choice
    waste = np.concatenate(([0.0], np.full(len(lengths), np.inf)))
    choice = []
    for _ in range(min(buckets, len(lengths))):
        step = np.zeros(len(lengths) + 1, np.int64)
        new = waste.copy()
        for j in range(1, len(lengths) + 1):
            cost = waste[:j] + (rows[j] - rows[:j]) * float(lengths[j - 1])
            step[j] = np.argmin(cost)
            new[j] = cost[step[j]]
        waste = new
        choice.append(step)
    limits, j = [], len(lengths)
    for step in reversed(choice):
        if j:
            limits.append(int(lengths[j - 1]))
            j = int(step[j])
    return limits[::-1]


@lru_cache
def encoding(ranks: str):
    """The byte-pair encoding of a rank file, made once per worker process."""
    import tiktoken

    with open(ranks, "rb") as lines:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def encode(text: str, ranks: str) -> list[int]:
    """The tokens of a whole text; a long run of white space, one piece to the pattern, is encoded by itself."""
    table, tokens, start = encoding(ranks), [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))  # its last character goes with the word that follows
        tokens += table.encode_ordinary(text[start:run.start()])
        tokens += table._encode_single_piece(text[run.start():end])
        start = end
    return tokens + table.encode_ordinary(text[start:])


def sequences(df: DataFrame, ranks: str, max_tokens: int, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Every document's tokens cut into runs of at most ``max_tokens``: id, piece, n_tokens and the ``tokens``.

    ``ranks`` is a byte-pair rank file.  Piece k starts at token
    ``k * max_tokens``.  Null and empty texts have no tokens and give no row;
    repeated rows give theirs again.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in even_slices(batch, "text"):
                found = [np.array(encode(t, ranks) if t else [], np.int32) for t in part.column("text").to_pylist()]
                total = np.array([len(t) for t in found], np.int64)
                pieces = -(-total // max_tokens)
                row = np.repeat(np.arange(len(total)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                size = np.minimum(total[row] - piece * max_tokens, max_tokens)
                tokens = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)).astype(np.int32)),
                                                  pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), pa.array(piece), pa.array(size),
                                                  tokens], ["id", "piece", "n_tokens", "tokens"])

    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece long, n_tokens long, tokens array<int>").withColumnRenamed("id", id_col)


def pack(lengths: DataFrame, id_col: str = "doc_id", buckets: int = 16, budget: int = 65536,
         max_tokens: int = 2048, group_rows: int = 50_000) -> DataFrame:
    """Put the rows of ``lengths`` (id, piece, n_tokens, tokens) into batches of at most ``budget`` padded tokens.

    Returns them with ``bucket`` (0 is the shortest), ``padded_tokens`` (the
    bucket's limit) and ``batch`` (counted from 0 in each bucket).  Only the
    last batch of a bucket can have room left.  An empty table gives no rows.
    Rows of a bucket follow each other by a hash of id and piece.  They are
    numbered in ranges of that hash of about ``group_rows`` rows, so a bucket
    that holds most rows still spreads over many tasks; how many ranges there are
    changes no batch.
    """
    if not 0 < max_tokens <= budget:
        raise ValueError("a batch must have room for the longest sequence")
    rows = staged(lengths.select(id_col, "piece", "n_tokens", "tokens").where(F.col("n_tokens") > 0), "lengths")
    histogram = {n: c for n, c in rows.groupBy("n_tokens").count().collect()}
    limits = bucket_limits(histogram, buckets)
    spark = lengths.sparkSession
    if not limits:
        return rows.selectExpr(f"`{id_col}`", "piece", "n_tokens", "0 AS bucket", "n_tokens AS padded_tokens",
                               "0L AS batch", "tokens")
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(histogram.values()) // group_rows)
    bits = max(1, groups.bit_length())
    upper = F.array(*[F.lit(n).cast("long") for n in limits])
    rows = (rows.withColumn("bucket", F.size(F.filter(upper, lambda n: n < F.col("n_tokens"))))
            .withColumn("padded_tokens", F.element_at(upper, F.col("bucket") + 1))
            .withColumn("_order", F.xxhash64(id_col, "piece"))
            .withColumn("_group", F.shiftright("_order", 64 - bits)))
    before = Window.partitionBy("bucket").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("bucket", "_group").agg(F.count("*").alias("_rows"))
               .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    place = F.row_number().over(Window.partitionBy("bucket", "_group").orderBy("_order", id_col, "piece")) - 1
    return (rows.withColumn("_place", place).join(offsets, ["bucket", "_group"])
            .withColumn("batch", F.floor((F.col("_place") + F.col("_before"))
                                         / F.floor(F.lit(budget) / F.col("padded_tokens"))))
            .select(id_col, "piece", "n_tokens", "bucket", "padded_tokens", "batch", "tokens"))


def default_ranks() -> str:
    """The byte-pair rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
