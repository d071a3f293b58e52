"""Quality rules: fixed limits first, then boosted trees over document statistics.

The trees learn from a bounded sample of labelled documents.  More symbols,
repeated lines, repeated phrases or word-less tokens can only lower a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.boosting import Trees, fit
from dealflow.llm.tables import hashed_share, staged
from dealflow.llm.word_arrays import buffers, byte_values, even_slices, windows, word_hashes

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_digits", "n_capitals",
          "n_lines", "n_distinct_words")
FEATURES = ("word_length", "symbols", "dup_lines", "repeats", "letters", "digits", "capitals", "line_words", "variety")
#: Which way a score may move as a feature grows.
MONOTONIC = {FEATURES.index("symbols"): -1, FEATURES.index("dup_lines"): -1, FEATURES.index("repeats"): -1,
             FEATURES.index("letters"): 1}


def _kinds() -> np.ndarray:
    """A bit per property of a byte: word, character start, symbol, letter (all of non-ASCII), digit, capital."""
    byte = np.arange(256)
    spaces = np.isin(byte, np.frombuffer(b"\t\n\x0b\x0c\r ", np.uint8))
    starts = (byte & 0xC0) != 0x80
    capital = (byte >= 65) & (byte <= 90)
    bits = (~spaces & starts, np.isin(byte, np.frombuffer(SYMBOLS, np.uint8)),
            starts & (capital | (byte >= 97) & (byte <= 122) | (byte >= 128)), (byte >= 48) & (byte <= 57), capital)
    return np.stack(bits)


def _repeated_lines(text: bytes | None) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier one."""
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def text_counts(texts: pa.Array) -> np.ndarray:
    """The :data:`COUNTS` of every text, one row each."""
    data, offsets = buffers(texts)
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    hashes, n_words = word_hashes(texts, byte_values())
    out[:, 0] = n_words
    for column, kind in zip((1, 2, 5, 6, 7), _kinds()):
        out[:, column] = np.diff(np.concatenate(([0], np.cumsum(kind[data])))[offsets])
    lines = [_repeated_lines(t) for t in texts.cast(pa.binary()).to_pylist()]
    out[:, 8], out[:, 3] = zip(*lines) if lines else ((), ())
    text_of = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    if len(hashes) > 2:
        whole = np.flatnonzero(text_of[2:] == text_of[:-2])
        phrase = (windows(hashes, 3) + text_of[2:] * np.uint64(0xD1B54A32D192ED03))[whole]
        _, which, often = np.unique(phrase, return_inverse=True, return_counts=True)
        again = whole[often[which] > 1]
        repeated = np.zeros(len(hashes), bool)
        for k in range(3):
            repeated[again + k] = True
        out[:, 4] = np.bincount(text_of[repeated].astype(np.int64), minlength=len(texts))
    distinct = np.unique(hashes + text_of * np.uint64(0xD1B54A32D192ED03), return_index=True)[1]
    out[:, 9] = np.bincount(text_of[distinct].astype(np.int64), minlength=len(texts))
    return out


def features(counts: np.ndarray) -> np.ndarray:
    """The :data:`FEATURES` of documents with these :data:`COUNTS`: rates, so length alone decides nothing."""
    (words, chars, symbols, dup_lines, repeats, letters, digits, capitals, lines,
     distinct) = counts.T.astype(float)
    some_words, some_chars, some_lines = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack((chars / some_words, symbols / some_words, dup_lines / some_lines, repeats / some_words,
                     letters / some_chars, digits / some_chars, capitals / some_words, words / some_lines,
                     distinct / np.sqrt(some_words)), axis=1)


def count_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the :data:`COUNTS` of every row of ``df``; null texts have no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in even_slices(batch, "text"):
                columns = [pa.array(c) for c in text_counts(part.column("text")).T]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", *COUNTS])

    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def train(counted: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
          sample: int = 20_000, keep_share: float = 0.998) -> tuple[Trees, float] | None:
    """Trees and the score that ``keep_share`` of good documents reach; None without both labels.

    Learns from about ``sample`` labelled documents, chosen by a hash of the
    id.  ``counted`` comes from :func:`count_texts`.  A document with several
    labels counts as its worst; null labels are ignored.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label")))
    chosen = hashed_share(known, "id", sample, known.count())
    rows = counted.join(F.broadcast(chosen), "id").orderBy("id").select("label", *COUNTS).toPandas()
    y = rows.pop("label").to_numpy()
    if len(np.unique(y)) < 2:
        return None
    x = features(rows.to_numpy())
    model = fit(x, y, MONOTONIC)
    return model, min(0.5, float(np.quantile(model.probability(x)[y == 1], 1 - keep_share)))


def judge(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Counts, ``base_failed``, ``score`` and ``kept`` for every document.

    A document fails the base rules with fewer than ``min_words`` words or
    with more than ``max_repeat_percent`` of its words in repeated phrases of
    three.  Of the others the trees keep those that score like labelled good
    ones; without usable labels all others stay and ``score`` is null.
    """
    counted = staged(count_texts(df, id_col, text_col), "text-counts")
    found = train(counted, labels, id_col, label_col)
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    if found is None:
        scored, least = counted.withColumn("score", F.lit(None).cast("double")), 0.0
    else:
        model, least = found

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = np.stack([pc.fill_null(batch.column(c), 0).to_numpy(zero_copy_only=False) for c in COUNTS], 1)
                chance = pa.array(model.probability(features(counts)), pa.float64())
                yield pa.RecordBatch.from_arrays([*batch.columns, chance], [*batch.schema.names, "score"])

        kind = counted.schema["id"].dataType.simpleString()
        scored = counted.mapInArrow(score, f"id {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", score double")
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("score", F.lit(1.0)) >= least))
            .withColumnRenamed("id", id_col))


def drop_poor_documents(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", **rules) -> DataFrame:
    """``df`` without the documents that :func:`judge` rejects."""
    rejected = judge(df, labels, id_col, **rules).where(~F.col("kept")).select(F.col(id_col).alias("_rejected"))
    return df.join(rejected, df[id_col] == rejected["_rejected"], "left_anti")
