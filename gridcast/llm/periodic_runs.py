"""Runs: stretches of a text that say the same words over and over.

A run repeats its first ``period`` words at least REPEATS times over at least LEAST
words, and no word before or after it continues that. All runs of a text are found:

- For every period the text is probed at multiples of it. A run covers such a place,
  from which at least PROBE words agree with those one period on.
- From there the run is followed both ways by asking how far two places agree. Words
  are compared one by one for a few steps only, until both places are in a difference
  cover. Just these places are sorted; the least agreement between neighbours in their
  order answers the rest (a range minimum from a sparse table).

Texts without such a place are never sorted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import MULTIPLIER, WHITE, in_batches, mix, pieces, prefix_hashes, span_hashes, text_buffers, word_spans

LEAST, REPEATS, PROBE = 24, 3, 8
#: Every difference modulo CYCLE lies between two numbers of COVER.
CYCLE, COVER = 31, np.array([1, 5, 11, 24, 25, 27])
RANK = np.full(CYCLE, -1)
RANK[COVER] = np.arange(len(COVER))
#: Steps after which places with these remainders are both in the cover.
STEPS = np.array(
    [[min(t for t in range(CYCLE) if RANK[(a + t) % CYCLE] >= 0 and RANK[(b + t) % CYCLE] >= 0) for b in range(CYCLE)] for a in range(CYCLE)]
)


class Agreement:
    """Answers how many codes agree from two places on. No two suffixes of ``codes``
    may be the same up to its end."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.concatenate([codes.astype(np.int64) + 1, np.zeros(CYCLE, np.int64)])
        places = (np.arange(0, len(codes), CYCLE)[:, None] + COVER).ravel()
        places = places[places < len(codes)]
        order, levels = self._sorted(places)
        self.table = self._least(self._neighbours(places, order, levels))
        self.place = np.empty_like(order)
        self.place[order] = np.arange(len(order))

    def _sorted(self, places: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Order of the suffixes at ``places``, and their ranks by the first CYCLE,
        2 * CYCLE, 4 * CYCLE ... codes."""
        bits = int(self.codes.max()).bit_length()
        keys = []
        for start in range(0, CYCLE, 63 // bits):
            key = np.zeros(len(places), np.int64)
            for step in range(start, min(start + 63 // bits, CYCLE)):
                key = key << bits | self.codes[places + step]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
        levels, ahead = [], len(COVER)
        while True:
            rank = np.empty(len(places), np.int64)
            rank[order] = np.concatenate([np.zeros(min(1, len(places)), np.int64), np.cumsum(new)])
            levels.append(rank)
            if np.all(new):
                return order, levels
            following = np.zeros(len(places), np.int64)
            following[:-ahead] = rank[ahead:] + 1
            key = rank * (len(places) + 1) + following
            order = np.argsort(key, kind="stable")
            new = key[order][1:] != key[order][:-1]
            ahead *= 2

    def _neighbours(self, places: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Codes that each suffix in order shares with the next one."""
        a, b = order[:-1].copy(), order[1:].copy()
        for level in range(len(levels) - 1, -1, -1):
            ahead = len(COVER) << level
            inside = np.flatnonzero(np.maximum(a, b) + ahead < len(places))
            same = inside[levels[level][a[inside]] == levels[level][b[inside]]]
            a[same] += ahead
            b[same] += ahead
        whole = places[a] - places[order[:-1]]
        return whole + self._compared(places[a], places[b], np.full(len(a), CYCLE))

    def _least(self, row: np.ndarray) -> np.ndarray:
        """Row k holds the least of each 2**k values in a row."""
        rows = max(1, len(row).bit_length())
        table = np.zeros((rows, len(row)), np.int32)
        table[0] = row
        for k in range(1, rows):
            half = 1 << (k - 1)
            size = len(row) - 2 * half + 1
            table[k, :size] = np.minimum(table[k - 1, :size], table[k - 1, half : half + size])
        return table

    def _compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Codes that agree from a and b on, ``most`` at most, one by one."""
        agreed = np.zeros(len(a), np.int64)
        left = np.flatnonzero(most > 0)
        while len(left):
            left = left[self.codes[a[left] + agreed[left]] == self.codes[b[left] + agreed[left]]]
            agreed[left] += 1
            left = left[agreed[left] < most[left]]
        return agreed

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        steps = STEPS[a % CYCLE, b % CYCLE]
        agreed = self._compared(a, b, steps)
        on = np.flatnonzero(agreed == steps)
        x, y = ((p[on] + steps[on]) // CYCLE * len(COVER) + RANK[(p[on] + steps[on]) % CYCLE] for p in (a, b))
        # A place past the last sorted one is past the end, where nothing agrees.
        inside = np.maximum(x, y) < len(self.place)
        on, x, y = on[inside], self.place[x[inside]], self.place[y[inside]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        k = np.frexp(high - low)[1] - 1
        agreed[on] += np.minimum(self.table[k, low], self.table[k, high - (1 << k)])
        return agreed


def probed(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which PROBE words of a text agree with those a period
    on. Each run has such a place for its period."""
    ahead = words
    for step in (1, 2, 4):
        ahead = mix(ahead[:-step] * np.uint64(MULTIPLIER) + ahead[step:]) if len(ahead) > step else ahead[:0]
    places, periods = [], []
    for period in range(1, int(np.diff(first).max(initial=0)) // REPEATS + 1):
        step = max(period, PROBE)
        found = np.flatnonzero(ahead[:-period:step] == ahead[period::step]) if period < len(ahead) else ()
        if len(found):
            places.append(found * step)
            periods.append(np.full(len(found), period))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place, period = np.concatenate(places), np.concatenate(periods)
    text = np.searchsorted(first, place, "right")
    own = (text == np.searchsorted(first, place + period + PROBE - 1, "right")) & (period <= np.diff(first)[text - 1] // REPEATS)
    return place[own], period[own]


def runs_of(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start (word number over all texts), length and period of all runs, in order.
    Text i has the words first[i] .. first[i + 1]."""
    place, period = probed(words, first)
    if not len(place):
        return place, place, period
    texts, own = np.unique(np.searchsorted(first, place, "right") - 1, return_inverse=True)
    # These texts only, each between two marks that stand nowhere else.
    sizes = np.diff(first)[texts]
    starts = np.cumsum(sizes + 1) - sizes
    inner = np.repeat(starts - first[texts], sizes) + np.concatenate([np.arange(first[t], first[t + 1]) for t in texts])
    codes = np.full(starts[-1] + sizes[-1] + 1, -1)
    codes[inner] = np.unique(words[inner - np.repeat(starts - first[texts], sizes)], return_inverse=True)[1]
    marks = np.flatnonzero(codes < 0)
    codes[marks] = codes.max() + 1 + np.arange(len(marks))

    at = place - first[texts][own] + starts[own]
    right = Agreement(codes)(at, at + period)
    left = Agreement(codes[::-1])(len(codes) - at, len(codes) - at - period)
    start, length = place - left, left + period + right
    long = length >= np.maximum(LEAST, REPEATS * period)
    # A multiple of a period gives the same stretch again.
    found = np.unique(np.stack([start[long], length[long], period[long]], axis=1), axis=0)
    new = np.ones(len(found), bool)
    new[1:] = np.any(found[1:, :2] != found[:-1, :2], axis=1)
    found = found[new]
    return tuple(found[np.lexsort([found[:, 2], found[:, 0]])].T)


def _collapsed(data: np.ndarray, ends: np.ndarray, starts: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, with one space between them."""
    kept = np.flatnonzero(keep)
    text = np.searchsorted(first, kept, "right") - 1
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[kept]] += 1
    edges[ends[kept]] -= 1
    take = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    gaps = ends[kept[:-1]][text[:-1] == text[1:]]
    take[gaps] = True
    spaced = data.copy()
    spaced[gaps] = 32
    sizes = np.bincount(text, ends[kept] - starts[kept], len(first) - 1) + np.maximum(np.bincount(text, minlength=len(first) - 1) - 1, 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(spaced[take])]).cast(pa.string())


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            data, offsets = text_buffers(piece.column("text"))
            starts, ends, first = word_spans(data, offsets)
            start, length, period = runs_of(span_hashes(prefix_hashes(data), starts, ends), first)
            drop = np.zeros(len(starts) + 1, np.int64)
            np.add.at(drop, start + period, 1)
            np.add.at(drop, start + length, -1)
            bounds = np.searchsorted(start, first).astype(np.int32)
            fields = {"start": start - first[np.searchsorted(first, start, "right") - 1], "length": length, "period": period}
            found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields.values()], list(fields))
            yield pa.record_batch(
                {
                    "doc_id": piece.column("doc_id"),
                    "n_words": pa.array(np.diff(first), pa.int64()),
                    "runs": pa.ListArray.from_arrays(pa.array(bounds), found),
                    "collapsed": _collapsed(data, ends, starts, first, np.cumsum(drop[:-1]) == 0),
                }
            )


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``n_words``, all ``runs`` by start and then period
    (``start`` and ``length`` in words), and ``collapsed``: the text with one space
    between words and without the words that a run repeats.

    Words are told apart by case, and by 64-bit hashes. A stretch whose period can be
    divided counts once, with its smallest period. Texts that are null, empty or short
    have no runs and collapse to their words. Repeated rows come out as often as they
    came in; other columns are left out."""
    given = in_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = given.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start: long, length: long, period: long>>"
    return given.mapInArrow(_described, f"doc_id {kind}, n_words long, runs {runs}, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with most repeats, the first of equals; null without runs."""
    return F.reduce(runs, F.get(runs, 0), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
