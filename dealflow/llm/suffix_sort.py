"""Order of suffixes by deep-shallow sorting, for all groups of a block at once.

A multikey quicksort on four-byte characters orders the suffixes to a shallow
depth.  Suffixes that still agree share a long prefix; a blind trie orders each
such group: a node skips what all its suffixes have in common and branches on
the first eight-byte character in which they differ, so only branching
characters are sorted.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 32


def characters(data: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes at every place of ``data`` as one big-endian number (a view)."""
    return np.ndarray(max(0, len(data) - width + 1), f">u{width}", np.ascontiguousarray(data), strides=(1,))


def _groups(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which members of groups that begin at ``new`` have company, and the group number of those."""
    alone = new & np.append(new[1:], True)
    return ~alone, np.cumsum(new)[~alone]


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes at ``starts`` by their first ``length`` bytes, a multiple of 8.

    Also tells for each place in that order whether the suffix equals the one
    before it in all these bytes.  ``data`` must reach ``length`` bytes beyond
    every start.
    """
    order, equal = np.arange(len(starts)), np.zeros(len(starts), bool)
    slots, group = order.copy(), np.zeros(len(starts), np.int64)
    four = characters(data, 4)
    for depth in range(0, min(SHALLOW, length), 4):
        members = order[slots]
        key = group.astype(np.uint64) << np.uint64(32) | four[starts[members] + depth].astype(np.uint64)
        by_key = np.argsort(key)
        order[slots], key = members[by_key], key[by_key]
        together, group = _groups(np.append(True, key[1:] != key[:-1])[:len(key)])
        slots = slots[together]
    # Blind tries: every group is the node of one, and all tries grow downwards together.
    eight, at = characters(data, 8), starts[order[slots]]
    for depth in range(min(SHALLOW, length), length, 8):
        if not len(slots):
            break
        key = eight[at + depth]
        new = np.append(True, group[1:] != group[:-1])
        differs = np.append(False, key[1:] != key[:-1]) & ~new
        if not differs.any():
            continue  # every node skips this character
        branches = np.zeros(group[-1] + 1, bool)
        branches[group[differs]] = True
        moved = np.flatnonzero(branches[group])
        by_key = moved[np.lexsort((key[moved].astype(np.uint64), group[moved]))]
        order[slots[moved]], at[moved], key[moved] = order[slots[by_key]], at[by_key], key[by_key]
        new |= np.append(False, key[1:] != key[:-1])
        together, group = _groups(new)
        slots, at = slots[together], at[together]
    equal[slots] = np.append(False, group[1:] == group[:-1])[:len(slots)]
    return order, equal
