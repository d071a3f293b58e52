"""Removal of long byte strings that occur more than once in a corpus, from sorted suffixes.

Equal strings must meet in one task before their suffixes can be sorted
together.  So every window of ``length`` bytes is dealt by its anchor: the
64-byte gram in it with the smallest hash, which equal windows share at the
same place.  Neighbouring windows with one anchor travel as one segment.

1. Anchors are counted; segments whose anchor occurs once are done.
2. Equal segments of the rest are counted, and one of each kind is cut out of
   its text.
3. Each task sorts the suffixes of its segments (``suffix_sort``); equal
   neighbours in that order are repeated strings.
4. What they cover goes back to all documents with such a segment.

Segments of an anchor that very many different texts surround are cut into
pieces of a few windows and dealt by the bytes that these windows share, so
they spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.suffix_sort import suffix_order
from dealflow.llm.tables import staged
from dealflow.llm.word_arrays import buffers, even_slices, scramble

GRAM = 64
#: Windows hashed in one go, so that memory does not grow with a text.
STEP = 1 << 20
#: An anchor with more different segments than this is dealt in pieces of PIECE windows.
CROWD, PIECE = 1000, 8
#: Bytes of segments sorted together.
BLOCK = 4_000_000

_BYTES = scramble(np.arange(1, 257, dtype=np.uint64))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from every place on, doubling the hashed width each time."""
    hashes, width = _BYTES[data], 1
    while width < GRAM:
        hashes = hashes[:-width] * _ODD + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    return hashes


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from every place on."""
    done = 1
    while done < width:
        more = min(done, width - done)
        values = np.minimum(values[:-more], values[more:])
        done += more
    return values


def _segments(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For blocks of all texts: text number, first window, windows, bytes from it to the anchor, anchor hash, segment hash."""
    for low in range(0, len(data) - length + 1, STEP):
        part = data[low:low + STEP + length - 1]
        grams = _grams(part)
        places = np.arange(len(grams), dtype=np.uint64)
        low_bits = np.uint64(2 * STEP - 1)
        best = _smallest(grams & ~low_bits | places, length - GRAM + 1)  # of equal hashes, the leftmost
        text = np.searchsorted(offsets, np.arange(low, low + len(best), 64), "right")
        cuts = offsets[text.min():text.max() + 1] - low  # ends of the texts in this part
        new = np.append(True, best[1:] != best[:-1])
        inside = np.ones(len(best), bool)
        for end in cuts[cuts < len(part)].tolist():
            inside[max(0, end - length + 1):end] = False
            if end < len(new):
                new[end] = True
        new |= np.append(False, ~inside[:-1])
        first = np.flatnonzero(new & inside)
        ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
        anchor = (best[first] & low_bits).astype(np.int64)
        same = (ends - first).astype(np.uint64)
        for place in (0, GRAM, 2 * GRAM, length - GRAM) if length <= 4 * GRAM else range(0, length - GRAM + 1, 32):
            same = scramble(same * _ODD + grams[first + place]) * _ODD + grams[ends - 1 + place]
        yield (np.searchsorted(offsets, first + low, "right") - 1, first + low, ends - first, anchor - first,
               scramble(grams[anchor]), scramble(same))


def _anchored(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Segments of whole texts.  Equal ones in a row (texts that repeat themselves) are one row with their number."""
    for batch in batches:
        data, offsets = buffers(batch.column("text"))
        for text, first, windows, reach, anchor, same in _segments(data, offsets, length):
            again = ((anchor[1:] == anchor[:-1]) & (same[1:] == same[:-1]) & (text[1:] == text[:-1])
                     & (first[1:] == first[:-1] + windows[:-1]))
            head = np.flatnonzero(np.append(True, ~again)[:len(text)])
            number, text = np.diff(np.append(head, len(text))), text[head]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text)), batch.column("digest").take(pa.array(text)),
                 pa.array(anchor[head].view(np.int64)), pa.array(same[head].view(np.int64)),
                 pa.array(first[head] - offsets[text]), pa.array(windows[head].astype(np.int32)),
                 pa.array(reach[head].astype(np.int32)), pa.array(number)],
                ["id", "digest", "anchor", "same", "start", "windows", "reach", "times"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text; those of crowded anchors in pieces with a key of their own."""
    names = ["key", "anchor", "same", "copies", "skipped", "windows", "piece"]
    for batch in batches:
        for part in even_slices(batch, "text"):
            data, offsets = buffers(part.column("text"))
            data, rows = data.tobytes(), []
            for offset, wanted in zip(offsets.tolist(), part.column("wanted").to_pylist()):
                for s in wanted:
                    begin, windows = offset + s["start"], s["windows"]
                    if not s["crowded"]:
                        rows.append((s["anchor"], s["anchor"], s["same"], s["copies"], 0, windows,
                                     data[begin:begin + windows + length - 1]))
                        continue
                    at, anchor = 0, begin + s["reach"]
                    while at < windows:
                        slot = (s["reach"] - at) // PIECE  # windows of a slot start at most so many pieces before the anchor
                        number = min(windows - at, s["reach"] - at - slot * PIECE + 1)
                        last = anchor - slot * PIECE  # every window of the slot holds the bytes from here on
                        key = xxhash.xxh3_64_intdigest(data[last:last + length - PIECE + 1], slot) - 2**63
                        rows.append((key, s["anchor"], s["same"], s["copies"], at, number,
                                     data[begin + at:begin + at + number + length - 1]))
                        at += number
            kinds = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.binary()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _repeated(block: pa.Table, length: int) -> pa.RecordBatch:
    """The ranges of repeated windows in the segments of a block that holds all segments of its keys."""
    pieces = block.column("piece").combine_chunks().cast(pa.large_binary())
    _, ends, data = pieces.buffers()
    ends = np.frombuffer(ends, np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
    windows, copies, skipped = (block.column(c).to_numpy() for c in ("windows", "copies", "skipped"))
    row = np.repeat(np.arange(len(windows)), windows)
    number = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    order, equal = suffix_order(np.frombuffer(data, np.uint8), ends[row] + number, length)
    twice = np.zeros(len(row), bool)
    twice[order] = equal | np.append(equal[1:], False)
    twice |= copies[row] > 1
    new, last = number == 0, np.append(number[1:] == 0, True)
    first = np.flatnonzero(twice & (new | ~np.append(False, twice[:-1])))
    final = np.flatnonzero(twice & (last | ~np.append(twice[1:], False)))
    return pa.RecordBatch.from_arrays(
        [block.column(c).combine_chunks().take(pa.array(row[first])) for c in ("anchor", "same")]
        + [pa.array(number[first] + skipped[row[first]]), pa.array(number[final] + skipped[row[first]] + 1)],
        ["anchor", "same", "low", "high"])


def _sorted_blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Takes rows in order of their key and sorts the suffixes of some whole keys at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(b.column("piece").nbytes for b in held) >= BLOCK:
            last = held[-1].column("key")[-1].as_py()
            cut = int(np.searchsorted(batch.column("key").to_numpy(), last, "right"))
            if cut < len(batch):
                yield _repeated(pa.Table.from_batches([*held, batch.slice(0, cut)]), length)
                held, batch = [], batch.slice(cut)
        if len(batch):
            held.append(batch)
    if held:
        yield _repeated(pa.Table.from_batches(held), length)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text outside its spans."""
    for batch in batches:
        for part in even_slices(batch, "text"):
            data, offsets = buffers(part.column("text"))
            spans = part.column("spans")
            row = np.repeat(np.arange(len(part)), spans.value_lengths().fill_null(0).to_numpy().astype(np.int64))
            flat = spans.flatten()
            depth = np.zeros(len(data) + 1, np.int32)
            np.add.at(depth, offsets[row] + flat.field("begin").to_numpy(), 1)
            np.add.at(depth, offsets[row] + flat.field("end").to_numpy(), -1)
            gone = np.cumsum(depth)[:-1] > 0
            before = np.append(0, np.cumsum(gone))
            new = gone & ~np.append(False, gone[:-1])
            starts = offsets[:-1][offsets[:-1] < len(data)]
            new[starts] = gone[starts]
            runs = np.append(0, np.cumsum(new))
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(part), [None, pa.py_buffer(offsets - before[offsets]), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(offsets)), pa.array(np.diff(before[offsets])),
                 pa.array(np.diff(runs[offsets])), kept.cast(pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_strings(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Texts without the bytes that any ``length``-byte string covers that also starts elsewhere in the table.

    Returns per row of ``df``: ``id_col``, ``n_bytes`` (UTF-8), ``n_removed``,
    ``n_spans`` (stretches removed) and the rest as binary ``kept``, which can
    end inside a character.  "Elsewhere" includes other places in the same text,
    overlapping ones too, and rows that repeat the same text or id; strings
    never run over the end of a text.  Null and empty texts have no bytes.
    """
    if length % 8 or length < 2 * GRAM:
        raise ValueError(f"length must be a multiple of 8 and at least {2 * GRAM}")
    texts = df.select(df[id_col].alias("id"), F.coalesce(df[text_col], F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))  # tells apart texts that share an id
    kind = texts.schema["id"].dataType.simpleString()
    anchored = texts.where(F.octet_length("text") >= length).mapInArrow(
        partial(_anchored, length=length), f"id {kind}, digest long, anchor long, same long, start long, windows int, "
                                           "reach int, times long")
    often = anchored.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor")
    shared = staged(anchored.join(often, "anchor"), "shared-segments")
    one = {c: F.first(c).alias(c) for c in ("id", "digest", "start", "windows", "reach")}
    segments = staged(shared.groupBy("anchor", "same").agg(F.sum("times").alias("copies"), *one.values()), "segments")
    crowded = segments.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor", F.lit(True).alias("crowded"))
    wanted = (segments.join(crowded, "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
              .groupBy("id", "digest").agg(F.collect_list(F.struct(
                  "anchor", "same", "copies", "start", "windows", "reach", "crowded")).alias("wanted")))
    pieces = _with(texts, wanted, "inner").select("text", "wanted").mapInArrow(
        partial(_cut, length=length), "key long, anchor long, same long, copies long, skipped int, windows int, piece binary")
    repeated = staged(pieces.repartition("key").sortWithinPartitions("key").mapInArrow(
        partial(_sorted_blocks, length=length), "anchor long, same long, low long, high long"), "repeated")
    # Equal segments in a row cover everything from the first to the last.
    windows = F.when(F.col("times") > 1, F.col("windows") * F.col("times")).otherwise(F.col("high"))
    spans = (shared.join(repeated, ["anchor", "same"]).groupBy("id", "digest").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("low")).alias("begin"), (F.col("start") + windows + length - 1).alias("end"))).alias("spans")))
    return _with(texts, spans, "left").select("id", "text", "spans").mapInArrow(
        _without, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def _with(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``texts`` joined with what was found for them; null ids match."""
    found = found.withColumnsRenamed({"id": "of", "digest": "of_digest"})
    return texts.join(found, texts["id"].eqNullSafe(found["of"]) & (texts["digest"] == found["of_digest"]), how)
