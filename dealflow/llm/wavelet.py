"""A wavelet matrix over numbers below ``2**bits``: order statistics of any range, for many ranges at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Answers range queries over ``values`` in one step per bit, whatever the width of the ranges."""

    def __init__(self, values: np.ndarray):
        self.levels: list[tuple[int, np.ndarray]] = []  # per bit from the highest: the bit, zeros before each place
        for bit in range(max(1, int(values.max(initial=0)).bit_length()) - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(~one, dtype=np.int32)).astype(np.int32)))
            values = np.concatenate((values[~one], values[one]))

    def _below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each range are under its ``limit``."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one = (limit >> bit & 1).astype(bool)
            zero_low, zero_high = zeros[low], zeros[high]
            count += np.where(one, zero_high - zero_low, 0)
            low = np.where(one, zeros[-1] + low - zero_low, zero_low)
            high = np.where(one, zeros[-1] + high - zero_high, zero_high)
        return count

    def successor(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray, none: int) -> np.ndarray:
        """The smallest value at or above ``limit`` in ``values[low:high]``, or ``none``."""
        over = limit >> len(self.levels) > 0
        nth = self._below(low, high, np.where(over, 0, limit))
        exists = (nth < high - low) & ~over
        low, high, nth = low[exists], high[exists], nth[exists]
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            zero_low, zero_high = zeros[low], zeros[high]
            one = nth >= zero_high - zero_low
            value |= one.astype(np.int64) << bit
            nth = np.where(one, nth - (zero_high - zero_low), nth)
            low = np.where(one, zeros[-1] + low - zero_low, zero_low)
            high = np.where(one, zeros[-1] + high - zero_high, zero_high)
        found = np.full(len(exists), none, np.int64)
        found[exists] = value
        return found
