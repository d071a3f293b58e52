"""Stretches of a text that repeat a phrase over and over, found by internal pattern matching.

The words of a block of texts form one sequence in which words of different
texts never match.  Prefix doubling sorts its suffixes and on the way names
all stretches of 2, 4, 8, ... words.  A run of period q, four times as long or
more, holds an aligned (dyadic) block of about q words whose next occurrence
lies q words on.  So each block asks for its occurrences in the window next to
it: the smallest places above a limit within the block's suffix array
interval, which a wavelet tree answers.  Three or more occurrences form a
progression and leave two candidate periods.  Every candidate is extended both
ways with the names of the stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealflow.llm.wavelet import WaveletMatrix
from dealflow.llm.word_arrays import buffers, byte_values, even_slices, scramble, word_hashes

LEAST_WORDS, LEAST_PERIODS = 6, 4


class Stretches:
    """Suffix order of a sequence of numbers, and a name for each stretch of ``2**k`` of them.

    ``names[k][i]`` is the first place in the suffix order of all suffixes that
    share the stretch from ``i`` on; ``sizes[k][i]`` tells how many they are.
    """

    def __init__(self, letters: np.ndarray):
        n = len(letters)
        self.order = np.argsort(letters, kind="stable")
        ranked = letters[self.order]
        self.names: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        slots = np.arange(n)  # places of the order whose suffix isn't told apart yet
        new = np.append(True, ranked[1:] != ranked[:-1])[:n]
        name, size = np.full(n + 1, -1), np.zeros(n + 1, np.int64)  # nothing follows the end
        while True:
            head = np.flatnonzero(new)
            number = np.diff(np.append(head, len(slots)))
            members = self.order[slots]
            name, size = name.copy(), size.copy()
            name[members], size[members] = np.repeat(slots[head], number), np.repeat(number, number)
            self.names.append(name)
            self.sizes.append(size)
            slots = slots[np.repeat(number > 1, number)]
            if not len(slots):
                return
            members = self.order[slots]
            group, follows = name[members], name[np.minimum(members + (1 << len(self.names) - 1), n)]
            key = group << 32 | follows + 1
            by_key = np.argsort(key)
            self.order[slots], key = members[by_key], key[by_key]
            new = np.append(True, key[1:] != key[:-1])

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many numbers agree from places ``a`` and ``b`` on, or before them if ``back``."""
        done, end = np.zeros(len(a), np.int64), len(self.order)
        for k in range(len(self.names) - 1, -1, -1):
            width, name = 1 << k, self.names[k]
            if back:
                at_a, at_b = a - done - width, b - done - width
                fits = (at_a >= 0) & (at_b >= 0)
            else:
                at_a, at_b = a + done, b + done
                fits = (at_a < end) & (at_b < end)
            done += width * (fits & (name[at_a * fits] == name[at_b * fits]))
        return done


def _candidates(stretches: Stretches) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances, among them one inside each run with its period."""
    n, tree, found = len(stretches.order), None, []
    for k in range(1, len(stretches.names)):
        width = 1 << k
        # This width serves the periods from least to most; those are the distances to look at.
        least, most = (2 * width + 1) // 3, (4 * width - 2) // 3
        block = np.arange(0, n - least, width)
        block = block[stretches.sizes[k][block] > 1]
        if not len(block):
            continue
        tree = tree or WaveletMatrix(stretches.order)
        low = stretches.names[k][block]
        high = low + stretches.sizes[k][block]
        first = tree.successor(low, high, block + least, n + most)
        near = first <= block + most
        block, low, high, first = block[near], low[near], high[near], first[near]
        second = tree.successor(low, high, first + 1, n + most)
        third = tree.successor(low, high, second + 1, n + most)
        found += [(block, first - block), (block, second - block)]
        row = third <= block + most
        block, first, step = block[row], first[row], (second - first)[row]
        # The block lies in a run of a shorter period, and so do its occurrences: only where
        # the ends of the two runs correspond can the distance be a period of both.
        for back in (True, False):
            reach = stretches.common(first, first + step, back) - stretches.common(block, block + step, back)
            found.append((block, first - block + (-reach if back else reach)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place, distance = (np.concatenate(x) for x in zip(*found))
    inside = (distance > 0) & (place + distance < n)
    return place[inside], distance[inside]


def find_runs(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs, in order of start and period."""
    if not len(letters):
        return (np.zeros(0, np.int64),) * 3
    stretches = Stretches(letters)
    place, period = _candidates(stretches)
    start = place - stretches.common(place, place + period, back=True)
    end = place + period + stretches.common(place, place + period)
    long_ = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, end, period = start[long_], end[long_], period[long_]
    order = np.lexsort((period, end, start))  # of several periods of one stretch, the smallest counts
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    values = byte_values()
    for batch in batches:
        for part in even_slices(batch, "text"):
            words, number = word_hashes(part.column("text"), values)
            text = np.repeat(np.arange(len(part)), number)
            start, length, period = find_runs(scramble(words ^ scramble(text.astype(np.uint64))))
            repeats = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeats, start + period, 1)
            np.add.at(repeats, start + length, -1)
            ends = np.append(0, np.cumsum(number))
            runs = pa.StructArray.from_arrays([pa.array(start - ends[text[start]]), pa.array(length), pa.array(period)],
                                              ["start", "length", "period"])
            cuts = pa.array(np.searchsorted(start, ends).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(number), pa.ListArray.from_arrays(cuts, runs),
                 _joined(part.column("text"), text, np.cumsum(repeats)[:-1] == 0)], ["id", "n_words", "runs", "collapsed"])


def _joined(texts: pa.Array, text: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of each text with one space between them; ``text`` has the text number of each word."""
    data, offsets = buffers(texts)
    inside = np.concatenate(([False], byte_values()[data] != 0, [False]))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))[kept]
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))[kept]
    text = text[kept]
    spaced = ends[:-1][text[1:] == text[:-1]]  # another word follows, so white space does
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    stays = np.cumsum(change, dtype=np.int8)[:-1] > 0
    stays[spaced] = True
    data = data.copy()
    data[spaced] = 32
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.append(0, np.cumsum(stays))[offsets]),
                                            pa.py_buffer(data[stays])).cast(pa.string())


def collapse_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Periodic runs of words in each text, and the text with each run cut to one period.

    A run is a stretch with a smallest period q (words q apart are equal) of at
    least 6 words and 4 periods that no neighbouring word extends.  Words are
    parted by ASCII white space and compared exactly.

    Returns per row of ``df``: ``id_col``, ``n_words``, ``runs`` (structs of
    ``start``, counted in words from 0, ``length`` and ``period``, in order of
    start and period) and ``collapsed``: the words that no run holds after its
    first period, with one space between them.  Null, empty and blank texts have
    no words, no runs and an empty ``collapsed``; repeated rows each return one.
    """
    kind = df.schema[id_col].dataType.simpleString()
    return df.select(df[id_col].alias("id"), df[text_col].alias("text")).mapInArrow(
        _collapsed, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    ).withColumnRenamed("id", id_col)
