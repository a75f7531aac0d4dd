"""Elias-Fano coding of rising numbers: about two bits a number beyond the bits
that tell neighbours apart, with direct access and search. All calls take
arrays and work on the coded form, which may be memory-mapped."""

from __future__ import annotations

import numpy as np

WORD = np.uint64(64)
ONE = np.uint64(1)


def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """Arrays, under keys that begin with ``name``, of the non-decreasing values."""
    values = values.astype(np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    width = max(0, (top // max(n, 1)).bit_length() - 1)
    low = np.zeros(n * width // 64 + 2, np.uint64)
    if width:
        rest = values & np.uint64((1 << width) - 1)
        place = np.arange(n, dtype=np.uint64) * np.uint64(width)
        at, shift = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        # Numbers that begin in one word of 64 bits stand next to each other.
        begins = np.flatnonzero(np.diff(at, prepend=-1))
        np.bitwise_or.at(low, at[begins], np.bitwise_or.reduceat(rest << shift, begins))
        over = shift + np.uint64(width) > WORD
        low[at[over] + 1] |= rest[over] >> (WORD - shift[over])
    ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    bits = np.zeros((top >> width) // 64 * 64 + (n // 64 + 3) * 64, np.uint8)
    bits[ones] = 1
    high = np.packbits(bits, bitorder="little").view(np.uint64)
    before = np.cumsum(np.bitwise_count(high), dtype=np.int64) - np.bitwise_count(high)
    return {f"{name}_low": low, f"{name}_high": high, f"{name}_before": before.astype(np.uint32), f"{name}_shape": np.array([n, width])}


#: Place of the one with a given rank (0 to 7) in each byte.
PLACES = np.array([([i for i in range(8) if byte >> i & 1] + [0] * 8)[:8] for byte in range(256)], np.int64)


def _select(word: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Place of the one with ``rank`` ones below it in each word."""
    word, rank, place = word.copy(), rank.astype(np.int64), np.zeros(len(word), np.int64)
    for half in (32, 16, 8):
        ones = np.bitwise_count(word & np.uint64((1 << half) - 1))
        beyond = rank >= ones
        rank -= ones * beyond
        shift = beyond * np.uint8(half)
        place += shift
        word >>= shift
    return place + PLACES[word.astype(np.uint8), rank]


class EliasFano:
    """Read access to the numbers that ``encode`` stored under ``name``."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.low, self.high = arrays[f"{name}_low"], arrays[f"{name}_high"]
        self.before = arrays[f"{name}_before"]
        self.size, self.width = arrays[f"{name}_shape"].tolist()
        self.zeros = np.arange(len(self.before), dtype=np.int64) * 64 - self.before

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(i), np.uint64)
        place = i.astype(np.uint64) * np.uint64(self.width)
        at, shift = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        # Shifting by 63 and by one more keeps each shift below 64 bits.
        value = self.low[at] >> shift | (self.low[at + 1] << (np.uint64(63) - shift)) << ONE
        return value & np.uint64((1 << self.width) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The numbers at the places ``i``."""
        i = np.asarray(i, np.int64)
        word = np.searchsorted(self.before, i.astype(np.uint32), "right") - 1
        place = word * 64 + _select(self.high[word], i - self.before[word])
        return (place - i).astype(np.uint64) << np.uint64(self.width) | self._low(i)

    def _zero(self, i: np.ndarray) -> np.ndarray:
        """Place of the zeros with the numbers ``i`` (-1 for the number -1)."""
        word = np.searchsorted(self.zeros, np.maximum(i, 0), "right") - 1
        return np.where(i < 0, -1, word * 64 + _select(~self.high[word], np.maximum(i, 0) - self.zeros[word]))

    def _bucket(self, upper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place (exclusive) of the numbers with these upper bits,
        which stand between two zeros."""
        begin = self._zero(upper - 1) + 1
        rest = ~self.high[begin >> 6] >> (begin & 63).astype(np.uint64)
        end = begin + np.bitwise_count(~rest & (rest - ONE))
        later = np.flatnonzero(rest == 0)  # the second zero is in another word
        end[later] = self._zero(upper[later])
        return begin - upper, end - upper

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first number that is not below each value (``size``: none),
        and whether it equals the value."""
        values = np.asarray(values, np.uint64)
        # The last upper bits have no numbers; greater ones count as these.
        top = int(self.zeros[-1]) - 1
        upper = np.minimum(values >> np.uint64(self.width), np.uint64(top)).astype(np.int64)
        start, stop = self._bucket(upper)
        rest = values & np.uint64((1 << self.width) - 1)
        equal = np.zeros(len(values), bool)
        open_ = np.flatnonzero(start < stop)
        while len(open_):
            middle = (start[open_] + stop[open_]) >> 1
            low = self._low(middle)
            less = low < rest[open_]
            equal[open_] |= low == rest[open_]
            start[open_[less]] = middle[less] + 1
            stop[open_[~less]] = middle[~less]
            open_ = open_[start[open_] < stop[open_]]
        return start, equal

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Place of the first number that is not below each value (``size``: none)."""
        return self.find(values)[0]
