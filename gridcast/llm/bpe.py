"""Byte-pair encoding of many texts, equal to the tokenizers library's.

A text is cut into words by the tokenizer's own pattern; a word has the same
ids wherever it stands. Ids of frequent words come from a compiled lexicon,
those of other words from the tokenizer's merges. Each Python worker remembers
the words it has seen lately."""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm.lexicon import compile_lexicon, look_up
from gridcast.llm.mapped import map_arrays, save_arrays
from gridcast.llm.words import in_batches, pieces, prefix_hashes, span_hashes, text_buffers, word_spans
from gridcast.session import shared_dir

#: How byte-level tokenizers without a pattern of their own cut texts.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 400_000
#: White space outside ASCII.
OTHER_SPACE = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable
    ones stand for themselves, the rest for the characters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``values`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0)
    return values[at + np.repeat(starts - ends + lengths, lengths)]


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[int], Callable[[int], bytes]]:
    """For each span the number of its text, the hash of each distinct text, and
    a function that gives the text of a number."""
    coded = pa.array(span_hashes(prefix_hashes(data), starts, ends)).dictionary_encode()
    number = coded.indices.to_numpy()
    at = np.empty(len(coded.dictionary), np.int64)
    at[number[::-1]] = np.arange(len(number))[::-1]
    starts, ends, raw = starts[at].tolist(), ends[at].tolist(), data.tobytes()
    return number, coded.dictionary.to_pylist(), lambda i: raw[starts[i] : ends[i]]


class Encoder:
    """Encodes with the tokenizer of a JSON file (byte-level BPE, with or
    without a pattern, NFC and lower case)."""

    def __init__(self, path: str, lexicon: dict[str, np.ndarray] | None = None):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path) as file:
            rules = json.load(file)
        steps = [rules["pre_tokenizer"], *(rules["pre_tokenizer"].get("pretokenizers") or [])]
        own = [step["pattern"]["Regex"] for step in steps if step["type"] == "Split"]
        self.split = regex.compile(own[0] if own else BYTE_LEVEL).findall
        #: Whether white space is encoded; it then goes with the word after it.
        self.spaces = not own
        normal = json.dumps(rules["normalizer"])
        self.nfc, self.lower = '"NFC"' in normal, '"Lowercase"' in normal
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = byte_letters()
        self.lexicon = lexicon
        self.known: dict[int, bytes] = {}
        self.tokens = self._spelling(rules["decoder"] is None)
        self.whole = self._ranked().encode_ordinary if self.spaces else None

    def _spelling(self, plain: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What decoding writes for each id. Without a decoder the library joins
        the tokens as the vocabulary spells them with spaces."""
        letters = {ord(letter): b for b, letter in enumerate(self.letters)}
        spelled = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            spelled[i] = f"{token} ".encode() if plain else token.encode() if token in self.special else token.translate(letters).encode("latin-1")
        lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        return np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(lengths) - lengths, lengths

    def _ranked(self) -> tiktoken.Encoding:
        """The same merges in the faster library, where a token's id is its rank."""
        letters = {ord(letter): b for b, letter in enumerate(self.letters)}
        ranks = {t.translate(letters).encode("latin-1"): i for t, i in self.tokenizer.get_vocab().items() if t not in self.special}
        return tiktoken.Encoding("merges", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})

    def words(self, text: str) -> list[str]:
        """The words of a text in order; special tokens are words of their own."""
        if "<|" in text and (parts := self.marks.split(text))[1:]:
            return [w for part in parts for w in ([part] if part in self.special else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if self.nfc:
            text = unicodedata.normalize("NFC", text)
        if self.lower:
            # A capital sigma becomes the same letter at a word's end as elsewhere.
            text = text.replace("Σ", "σ").lower()
        return self.split(text)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        found = look_up(self.lexicon, [w.encode() for w in words]) if self.lexicon else [None] * len(words)
        return [self.merge(word) if ids is None else ids for word, ids in zip(words, found, strict=True)]

    def merge(self, word: str) -> bytes:
        if word in self.special:
            return np.uint32(self.special[word]).tobytes()
        letters = "".join([self.letters[b] for b in word.encode()])
        return array("I", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()

    def _learn(self, marks: list[int], spans: list[bytes]) -> None:
        """Remember the ids of spans of text, each under its hash."""
        if self.whole:
            for mark, span in zip(marks, spans, strict=True):
                ids = self.whole(span.decode()) if b"<|" not in span else None
                self.known[mark] = b"".join(self.encode_words(self.words(span.decode()))) if ids is None else array("I", ids).tobytes()
            return
        split = [self.words(span.decode()) for span in spans]
        words = list(set().union(*split))
        ids = dict(zip(words, self.encode_words(words), strict=True))
        for mark, parts in zip(marks, split, strict=True):
            self.known[mark] = b"".join([ids[part] for part in parts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text starts (one more
        entry than texts). Nulls are empty.

        Texts are cut at ASCII white space, and each distinct span is encoded
        once. Only where other white space stands beside it can the cut tell;
        such texts are encoded whole."""
        data, offsets = text_buffers(texts)
        starts, ends, first = word_spans(data, offsets)
        odd = np.zeros(0, np.int64)
        if self.spaces:
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = edge[ends] = True
            cuts = np.flatnonzero(edge)
            starts, ends, first = cuts[:-1], cuts[1:], np.searchsorted(cuts, offsets)
            odd = np.flatnonzero([any(mark in t for mark in OTHER_SPACE) for t in texts.to_pylist()] if (data > 127).any() else [])
        span, distinct, sample = distinct_spans(data, starts, ends)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [i for i, mark in enumerate(distinct) if mark not in self.known]
        self._learn([distinct[i] for i in new], [sample(i) for i in new])
        ids = [self.known[mark] for mark in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        table = np.frombuffer(b"".join(ids), np.uint32)
        lengths = sizes[span]
        flat = gather(table, (np.cumsum(sizes) - sizes)[span], lengths)
        bounds = np.concatenate([[0], np.cumsum(lengths)])[first]
        return self._whole(texts, odd, flat, bounds) if len(odd) else (flat, bounds)

    def _whole(self, texts: pa.Array, odd: np.ndarray, flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same with the texts at ``odd`` encoded without cutting them."""
        parts = np.split(flat, bounds[1:-1])
        for i in odd.tolist():
            parts[i] = np.frombuffer(b"".join(self.encode_words(self.words(texts[i].as_py()))), np.uint32)
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """What the library's decode gives for each text, special tokens included."""
        letters, starts, lengths = self.tokens
        text = gather(letters, starts[ids], lengths[ids]).tobytes()
        at = np.concatenate([[0], np.cumsum(lengths[ids])])[bounds].tolist()
        end = 0 if self.spaces else 1
        return [text[a : max(a, b - end)].decode(errors="replace") for a, b in zip(at[:-1], at[1:], strict=True)]


_encoders: dict[tuple, Encoder] = {}


def encoder(path: str, lexicon: str | None = None) -> Encoder:
    """This worker's encoder for a tokenizer file and a lexicon's address."""
    key = (path, lexicon)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(path, map_arrays(lexicon) if lexicon else None)
    return _encoders[key]


def build_lexicon(texts: DataFrame, tokenizer: str, folder: str, size: int = 50_000, text: str = "text") -> str:
    """Compile the most frequent words of all texts, ``size`` at most, with their ids and
    return the lexicon's address under ``folder``. Words of about equal frequency (within
    a sixteenth of a doubling) are in it together or not at all. Other words are merged
    when they are met, so the ids never depend on what is in it."""
    shared_dir(texts.sparkSession)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts = encoder(tokenizer).words, Counter()
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, offsets = text_buffers(piece.column("text"))
                starts, ends, _ = word_spans(data, offsets)
                number, distinct, sample = distinct_spans(data, starts, ends)
                for i, n in enumerate(np.bincount(number, minlength=len(distinct)).tolist()):
                    for word in split(sample(i).decode()):
                        counts[word] += n
                if len(counts) > REMEMBERED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = in_batches(texts).select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Only as many words as the lexicon takes reach the driver.
    ranked = counted.where("n > 1").withColumn("level", F.floor(16 * F.log2("n"))).checkpoint()
    levels = sorted(ranked.groupBy("level").count().collect(), reverse=True)
    total = np.cumsum([row["count"] for row in levels])
    taken = [row.level for row in levels][: int(np.searchsorted(total, size, "right"))]
    frequent = [row.word for row in ranked.where(F.col("level") >= min(taken)).select("word").collect()] if taken else []
    encode = Encoder(tokenizer)
    words = {w.encode(): np.frombuffer(encode.merge(w), np.uint32).tolist() for w in frequent if w not in encode.special}
    return save_arrays(folder, compile_lexicon(words))


def encode_texts(docs: DataFrame, tokenizer: str, lexicon: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit integers) and ``decoded`` of
    every row. Null and empty texts have no ids. Repeated rows are encoded alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, lexicon)
        for batch in batches:
            for piece in pieces(batch, "text"):
                ids, bounds = encode.encode(piece.column("text"))
                yield pa.record_batch(
                    {
                        "doc_id": piece.column("doc_id"),
                        "ids": pa.Array.from_buffers(pa.binary(), len(piece), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)]),
                        "decoded": pa.array(encode.decode(ids, bounds), pa.string()),
                    }
                )

    given = in_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return given.mapInArrow(run, f"doc_id {given.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")
