"""Language identification with a Bloom filter that answers for all languages at once.

Each slot of the filter holds one bit per language.  The slots of an n-gram,
combined by AND, give the languages whose texts commonly hold it.  Per text
the filter counts, for each language, the n-grams it contains, takes off the
number expected from chance hits alone, and the largest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.word_arrays import buffers, even_slices, scramble

GRAM = 5
PROBES = 3


def _letters() -> np.ndarray:
    """A value per byte: ASCII letters by lower case, non-ASCII bytes, and one value for everything else."""
    values = scramble(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    other = [b for b in range(128) if not chr(b).isalpha()]
    values[other] = values[32]
    return values


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of GRAM bytes, and offsets of each text's runs; runs never cross texts."""
    data, offsets = buffers(texts)
    value = _letters()[data]
    n = max(0, len(value) - GRAM + 1)
    out = np.zeros(n, np.uint64)
    for k in range(GRAM):
        out = out * np.uint64(0x9E3779B97F4A7C15) + value[k:k + n]
    inside = np.ones(n, bool)
    for k in range(1, GRAM):
        cut = offsets[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n)]] = False
    starts = np.concatenate(([0], np.cumsum(inside)))[np.minimum(offsets, n)]
    return scramble(out[inside]), starts


@dataclass
class LanguageMasks:
    """The filter: ``slots[k]`` has a bit for each of the languages 8k to 8k+7."""

    languages: list[str]
    slots: list[np.ndarray]
    common: int

    @classmethod
    def build(cls, members: dict[str, np.ndarray], common: int = 0) -> LanguageMasks:
        """From each language's n-gram hashes; ``common`` is the language for texts without a known n-gram."""
        languages = sorted(members)
        size = 1 << max(10, int(16 * max(map(len, members.values()))).bit_length())
        slots = [np.zeros(size, np.uint8) for _ in range(0, len(languages), 8)]
        for k, language in enumerate(languages):
            for at in cls._places(members[language], size):
                np.bitwise_or.at(slots[k // 8], at, np.uint8(1 << k % 8))
        return cls(languages, slots, common)

    @staticmethod
    def _places(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
        for probe in range(PROBES):
            yield (hashes >> np.uint64(21 * probe)) & np.uint64(size - 1)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """A language and a score from 0 to 1 for each text; ``und`` for texts without letters."""
        hashes, starts = grams(texts)
        total = np.diff(starts)
        counts = np.zeros((len(texts), len(self.languages)))
        places = list(self._places(hashes, len(self.slots[0])))
        for plane, slots in enumerate(self.slots):
            found = slots[places[0]]
            for at in places[1:]:
                found = found & slots[at]
            for k in range(8 * plane, min(8 * plane + 8, len(self.languages))):
                hits = np.diff(np.concatenate(([0], np.cumsum((found >> np.uint8(k % 8)) & 1, dtype=np.int64)))[starts])
                chance = np.mean((slots >> np.uint8(k % 8)) & 1) ** PROBES
                counts[:, k] = np.maximum(0, (hits - chance * total) / (1 - chance))
        best = np.where(counts.any(axis=1), counts.argmax(axis=1), self.common)
        score = counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1e-9)
        written = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)
        names = [self.languages[b] if w else "und" for b, w in zip(best, written)]
        return names, np.where(written, np.clip(score, 0, 1), 0.0)


def learn(df: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          docs: int = 1_000, min_share: float = 0.03) -> LanguageMasks | None:
    """The filter of the languages in ``df``; None if no row has a text and a language.

    Reads about ``docs`` documents of each language, chosen by a hash of the
    id, and keeps the n-grams that at least ``min_share`` of them hold - so at
    most ``1 / min_share`` times as many as an average document has.
    """
    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"), df[lang_col].alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {lang: n for lang, n in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    by_language = lambda values: F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("lang"))
    # One scan for all languages, each with its own share.
    share = by_language({lang: int(min(1.0, docs / n) * 2**20) for lang, n in sizes.items()})
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(2**20)) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in even_slices(batch, "text"):
                hashes, starts = grams(part.column("text"))
                text_of = np.repeat(np.arange(len(part)), np.diff(starts))
                once = np.unique(hashes + text_of.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03),
                                 return_index=True)[1]
                names = np.array(part.column("lang").to_pylist(), object)[text_of[once]]
                for lang in np.unique(names.astype(str)):
                    found, n = np.unique(hashes[once][names == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found.view(np.int64)),
                                                      pa.array(n)], ["lang", "gram", "docs"])

    least = {lang: min_share * min(n, docs) for lang, n in sizes.items()}
    counts = sample.mapInArrow(count, "lang string, gram long, docs long").groupBy("lang", "gram").agg(
        F.sum("docs").alias("docs"))
    top = counts.where(F.col("docs") >= by_language(least)).select("lang", "gram").toPandas()
    found = {lang: g["gram"].to_numpy().view(np.uint64) for lang, g in top.groupby("lang")}
    names = sorted(found)
    return LanguageMasks.build(found, max(range(len(names)), key=lambda k: sizes[names[k]])) if found else None


def identify(df: DataFrame, masks: LanguageMasks | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` for every row of ``df``; only the text is looked at.

    Null texts and texts without letters are ``und`` with score 0.  So is every
    text if nothing was learned (``masks`` is None).
    """
    if masks is None:
        return df.select(id_col, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = df.sparkSession.sparkContext.broadcast(masks)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in even_slices(batch, "text"):
                names, score = shared.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(score)],
                                                 ["id", "lang_pred", "score"])

    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
