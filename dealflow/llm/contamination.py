"""Benchmark passages in training texts, found also when some words were replaced.

Spaced seeds: masks over eight words hash five positions and ignore the rest,
so a replaced word spoils only the masks that look at it.  Together the masks
hit every passage of 8 to 13 words of which a fifth was replaced, wherever the
replaced words stand.  Texts are scanned
against the seeds of the benchmark; around each hit the two word sequences are
laid over each other and compared word by word.  Items too short for a mask are
looked up whole.  The benchmark goes to the tasks in blocks of bounded size, one
scan per block, so it may grow too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from dealflow.llm.word_arrays import byte_values, even_slices, windows, word_hashes

SPAN = 8
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 3, 5, 6, 7), (1, 2, 3, 6, 7))
PUNCTUATION = b"\t\n\x0b\x0c\r !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


@dataclass
class SeedBlock:
    """Benchmark items as word hashes, with their seeds sorted for look-up; ``maybe`` rules most hashes out.

    ``short`` has, by number of words, the sorted hashes and the items of under ``SPAN`` words.
    """

    item_ids: list
    words: list[np.ndarray]
    seeds: list[np.ndarray]
    item: list[np.ndarray]
    place: list[np.ndarray]
    maybe: list[np.ndarray]
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, item_ids: list, texts: list[str | None]) -> SeedBlock:
        hashes, n = word_hashes(pa.array(texts, pa.string()), byte_values(True, PUNCTUATION))
        ends = np.cumsum(n)
        block = cls(item_ids, [hashes[e - k:e] for e, k in zip(ends, n)], [], [], [], [], {})
        owner = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(hashes)) - np.repeat(ends - n, n)
        for mask in MASKS:
            seeds = windows(hashes, SPAN, mask)
            whole = owner[:len(seeds)] == owner[SPAN - 1:]
            order = np.argsort(seeds[whole], kind="stable")
            block.seeds.append(seeds[whole][order])
            block.item.append(owner[:len(seeds)][whole][order])
            block.place.append(place[:len(seeds)][whole][order])
            maybe = np.zeros(1 << 20, bool)
            maybe[block.seeds[-1] >> np.uint64(44)] = True
            block.maybe.append(maybe)
        for size in range(1, SPAN):
            if len(owners := np.flatnonzero(n == size)):
                seeds = windows(hashes, size)[ends[owners] - size]
                order = np.argsort(seeds, kind="stable")
                block.short[size] = seeds[order], owners[order]
        return block

    def overlays(self, hashes: np.ndarray, portion: int = 1_000_000) -> Iterator[tuple[int, int]]:
        """Each item and the position where its first word would lie, for every seed hit.

        Hits are expanded for a stretch of text at a time, about ``portion`` of
        them, so a phrase of many items and texts takes time but not memory.
        """
        hits, times = [], np.zeros(len(hashes) - SPAN + 1, np.int64)
        for mask, seeds, item, place, maybe in zip(MASKS, self.seeds, self.item, self.place, self.maybe):
            found = windows(hashes, SPAN, mask)
            at = np.flatnonzero(maybe[found >> np.uint64(44)])
            first, last = np.searchsorted(seeds, found[at], "left"), np.searchsorted(seeds, found[at], "right")
            times[at] += last - first
            hits.append((at, first, last - first, item, place))
        cuts = np.flatnonzero(np.diff(np.cumsum(times) // portion)) + 1
        for low, high in pairwise([0, *cuts.tolist(), len(times)]):
            rows = []
            for at, first, n, item, place in hits:
                part = slice(*np.searchsorted(at, (low, high)))
                k = np.repeat(first[part] - np.cumsum(n[part]) + n[part], n[part]) + np.arange(n[part].sum())
                rows.append(np.stack((item[k], np.repeat(at[part], n[part]) - place[k]), axis=1))
            yield from np.unique(np.concatenate(rows), axis=0).tolist()

    def short_items(self, hashes: np.ndarray, n: np.ndarray) -> Iterator[tuple]:
        """Like :meth:`passages`, for items of under ``SPAN`` words: where each first stands whole in a text."""
        ends = np.cumsum(n)
        for size, (seeds, item) in self.short.items():
            found = windows(hashes, size)
            first = np.searchsorted(seeds, found, "left")
            at = np.flatnonzero(seeds[np.minimum(first, len(seeds) - 1)] == found)
            text = np.searchsorted(ends, at, "right")
            inside = at + size <= ends[text]
            at, text = at[inside], text[inside]
            _, once = np.unique(text * len(seeds) + first[at], return_index=True)
            for a, t in zip(at[once].tolist(), text[once].tolist()):
                start = a - int(ends[t] - n[t])
                for k in range(first[a], np.searchsorted(seeds, found[a], "right")):
                    yield t, self.item_ids[item[k]], start, start + size - 1, size

    def passages(self, texts: pa.Array, window: int, share: float) -> Iterator[tuple]:
        """Text number, item id, first and last word of the passage in the text, and equal words in it."""
        hashes, n = word_hashes(texts, byte_values(True, PUNCTUATION))
        yield from self.short_items(hashes, n)
        if len(hashes) < SPAN:
            return
        ends = np.cumsum(n)
        best: dict[tuple[int, int], tuple] = {}
        for item, start in self.overlays(hashes):
            words = self.words[item]
            # A hit near a border may lie in any text that the laid-over item touches.
            for text in range(int(np.searchsorted(ends, max(start, 0), "right")),
                              int(np.searchsorted(ends, min(start + len(words), len(hashes)) - 1, "right")) + 1):
                low, high = max(start, int(ends[text] - n[text])), min(start + len(words), int(ends[text]))
                size = min(window, len(words))
                if high - low < size:
                    continue
                equal = hashes[low:high] == words[low - start:high - start]
                sums = np.concatenate(([0], np.cumsum(equal)))
                good = np.flatnonzero(sums[size:] - sums[:-size] >= share * size)
                if len(good):
                    a, b = int(good[0]), int(good[-1]) + size
                    row = (int(sums[b] - sums[a]), a + low - int(ends[text] - n[text]), b + low - int(ends[text] - n[text]))
                    best[text, item] = max(best.get((text, item), (0, 0, 0)), row)
        for (text, item), (equal, first, last) in best.items():
            yield text, self.item_ids[item], first, last - 1, equal


def benchmark_passages(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 13, share: float = 0.8,
                       block_bytes: int = 20_000_000) -> DataFrame:
    """One row per text and benchmark item that share a passage.

    A passage is ``window`` words in a row (the whole item if shorter) of
    which at least ``share`` are equal at the same places, ignoring ASCII case
    and punctuation.  Returns ``id_col``, ``item_col``, ``first_word`` and
    ``last_word`` in the text, and ``equal_words``.  Of items under eight words
    no word may differ.  Null and empty texts and items match nothing.
    """
    spark = df.sparkSession
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // block_bytes
    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    id_kind, item_kind = rows.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    item_type = to_arrow_type(items.schema["item"].dataType)
    kind = f"id {id_kind}, item {item_kind}, first_word long, last_word long, equal_words long"

    def scan(number: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).orderBy("item", "text").collect()
        block = spark.sparkContext.broadcast(SeedBlock.build([r["item"] for r in part], [r["text"] for r in part]))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in even_slices(batch, "text"):
                    found = list(block.value.passages(piece.column("text"), window, share))
                    text, item, first, last, equal = zip(*found) if found else ((),) * 5
                    yield pa.RecordBatch.from_arrays(
                        [piece.column("id").take(pa.array(text, pa.int64())), pa.array(item, item_type),
                         *[pa.array(c, pa.int64()) for c in (first, last, equal)]],
                        ["id", "item", "first_word", "last_word", "equal_words"])

        return rows.mapInArrow(find, kind)

    found = reduce(DataFrame.unionByName, [scan(k) for k in range(blocks)])
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_contaminated(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", min_words: int = 5,
                      **search) -> DataFrame:
    """``df`` without the documents that hold a benchmark passage.

    An item of fewer than ``min_words`` words, such as "yes", is no reason to drop a document.
    """
    found = benchmark_passages(df, benchmark, id_col, **search).where(F.col("equal_words") >= min_words)
    leaks = found.select(F.col(id_col).alias("_leak")).distinct()
    return df.join(leaks, df[id_col] == leaks["_leak"], "left_anti")
