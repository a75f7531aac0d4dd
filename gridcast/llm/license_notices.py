"""Search for short licence notices, exact and with a few changed characters.

A notice with up to k edits keeps, by the pigeonhole principle, one of k + 1 parts
unharmed. One automaton looks for the parts of all notices in a single pass; only
around its hits does the regex library match with bounded errors."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import in_batches

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@dataclass(frozen=True)
class Notice:
    """A notice as lower-case words, its label and how many edits it may have."""

    label: str
    words: str
    edits: int


NOTICES = (
    Notice("mit", "released under the mit license", 3),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 7),
    Notice("apache-2", "licensed under the apache license version 2 0", 4),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", 2),
    Notice("cc-by", "licensed under the creative commons attribution", 4),
    Notice("gpl", "licensed under the gnu general public license", 4),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mpl-2", "subject to the terms of the mozilla public license", 4),
)

# Lower case for A-Z, a space for every other ASCII character that is not a
# letter or digit.
SPELLING = bytes((b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32) for b in range(256))


PLACES = pa.list_(
    pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.string()), ("score", pa.float64()), ("phrase", pa.bool_())])
)


class Scanner:
    """Finds phrases and notices in texts of words with single spaces."""

    def __init__(self, phrases: dict[str, str], notices: tuple[Notice, ...]):
        self.phrases = phrases
        self.notices = [(n, regex.compile(f"(?b)(?:{n.words}){{e<={n.edits}}}")) for n in notices]
        parts: dict[str, list[tuple[int, int]]] = {}
        for number, notice in enumerate(notices):
            size, count = len(notice.words), notice.edits + 1
            cuts = [size * i // count for i in range(count + 1)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                parts.setdefault(notice.words[start:end], []).append((number, start))
        self.seeds = ahocorasick.Automaton()
        for part, places in parts.items():
            self.seeds.add_word(part, (len(part), places))
        if parts:
            self.seeds.make_automaton()

    def phrases_in(self, text: str) -> list[tuple[int, str, str]]:
        """Start (in ``text``), label and words of every place of a phrase."""
        found, padded = [], f" {text} "
        for phrase, label in self.phrases.items():
            at = padded.find(f" {phrase} ")
            while at >= 0:
                found.append((at, label, phrase))
                at = padded.find(f" {phrase} ", at + 1)
        return found

    def notices_in(self, text: str) -> list[tuple[int, int, int, str, float]]:
        """Notice number, start, end, label and similarity of every match. Of matches of
        one notice that overlap, the most similar stays.

        Each seed has a window of its own, about as long as the notice, so the time
        grows with the text and its seeds."""
        found: dict[int, set[tuple[float, int, int]]] = {}
        searched: dict[int, int] = {}
        for end, (size, places) in self.seeds.iter(text) if self.notices else ():
            for number, start in places:
                notice, pattern = self.notices[number]
                begin = max(0, end + 1 - size - start - notice.edits)
                stop = min(len(text), begin + len(notice.words) + 2 * notice.edits + 1)
                if stop - begin < len(notice.words) - notice.edits or searched.get(number) == begin:
                    continue
                searched[number] = begin
                if match := pattern.search(text, begin, stop):
                    found.setdefault(number, set()).add((1 - sum(match.fuzzy_counts) / len(notice.words), match.start(), match.end()))
        kept = []
        for number, matches in found.items():
            taken = SortedSpans()
            for score, start, end in sorted(matches, key=lambda m: (-m[0], m[1])):
                if taken.add(start, end):
                    kept.append((number, start, end, self.notices[number][0].label, score))
        return sorted(kept)


class SortedSpans:
    """Spans that don't overlap."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Take the span in unless it overlaps one that is there."""
        at = bisect(self.starts, start)
        if (at and self.ends[at - 1] > start) or (at < len(self.starts) and self.starts[at] < end):
            return False
        self.starts.insert(at, start)
        self.ends.insert(at, end)
        return True


def find_notices(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``found`` of every row: each place with its
    ``label``, ``first_word`` (from 0), the ``words`` that stand there, ``score``
    (1: as the notice spells it) and ``phrase`` (an exact phrase, not a notice).

    Words are runs of ASCII letters and digits, lower-cased, and of all other
    characters beyond ASCII. Null and empty texts have no words."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, notices)
        for batch in batches:
            counts, found = [], []
            for value in batch.column("text"):
                words = (value.as_py() or "").encode().translate(SPELLING).split()
                plain = b" ".join(words).decode()
                exact = [(at, label, spelled, 1.0, True) for at, label, spelled in scanner.phrases_in(plain)]
                close = [(at, label, plain[at:end], score, False) for _, at, end, label, score in scanner.notices_in(plain)]
                counts.append(len(words))
                number = last = 0
                found.append([])
                for at, label, spelled, score, phrase in sorted(exact + close):
                    number, last = number + plain.count(" ", last, at), at
                    found[-1].append({"label": label, "first_word": number, "words": spelled, "score": score, "phrase": phrase})
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()), "found": pa.array(found, PLACES)})

    given = in_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return given.mapInArrow(
        run, f"doc_id {kind}, n_words long, found array<struct<label: string, first_word: long, words: string, score: double, phrase: boolean>>"
    )
