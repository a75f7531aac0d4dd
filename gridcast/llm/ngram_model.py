"""Word-pair language model in a compact trie that tasks memory-map.

The first level holds the words, sorted by hash: a word's place is its id, and
running counts give how often it occurred. The second level holds, for each word,
the words seen after it with their quantised smoothed probabilities. Hashes,
pointers, counts and ids are Elias-Fano coded (ids as rises above the last id of
the word before), so that a pair is found by one successor search in its
context's range.

Both levels are cut into segments of bounded size, also within a very frequent
word, which tasks build in parallel and write to shared storage. The driver
keeps their addresses only."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.elias_fano import EliasFano, encode
from gridcast.llm.mapped import map_arrays, save_arrays
from gridcast.llm.words import in_batches, pieces, word_hashes

#: Stands for the end of a text, and for what precedes its first word.
END = np.uint64(0x454E44)
SIGN = np.uint64(1 << 63)
LOW = np.uint64((1 << 32) - 1)
BLOCK_TOKENS = 400_000
SEGMENT_WORDS = 2_000_000
SEGMENT_TOKENS = 1_000_000
#: Few words still make so many segments, so that the work spreads.
LEAST_SEGMENTS = 24
#: Steps of a stored probability for each halving.
STEPS = 1000


def token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Groups of whole texts with BLOCK_TOKENS tokens or a little more: their ids,
    the tokens end to end, each text closed by END, and where each text starts."""
    ids, parts, starts, size = [], [], [], 0
    for batch in batches:
        for piece in pieces(batch, "text"):
            hashes, first = word_hashes(piece.column("text"))
            tokens = np.insert(hashes, first[1:], END)
            ids.append(piece.column("doc_id"))
            parts.append(tokens)
            starts.append(first[:-1] + np.arange(len(piece)) + size)
            size += len(tokens)
            if size >= BLOCK_TOKENS:
                yield pa.concat_arrays(ids), np.concatenate(parts), np.concatenate(starts)
                ids, parts, starts, size = [], [], [], 0
    if size:
        yield pa.concat_arrays(ids), np.concatenate(parts), np.concatenate(starts)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and the place of each value among them."""
    coded = pa.array(values).dictionary_encode()
    found = coded.dictionary.to_numpy()
    order = np.argsort(found)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return found[order], place[coded.indices.to_numpy()]


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


@dataclass
class NgramModel:
    """Addresses and sizes of a trained model; small enough to send to tasks."""

    tokens: int = 0
    words: int = 0
    #: Weight of the single-word probabilities, in occurrences of the context.
    prior: float = 1.0
    vocabulary: list[tuple[int, int, int, str]] = field(default_factory=list)
    pairs: dict[int, str] = field(default_factory=dict)
    n_segments: int = LEAST_SEGMENTS


class Reader:
    """Looks words and pairs up in the mapped levels of a model."""

    def __init__(self, model: NgramModel):
        self.model = model
        self.firsts = np.array([first for first, *_ in model.vocabulary], np.uint64)
        self.offsets = np.array([ids for _, ids, *_ in model.vocabulary], np.int64)
        self.masses = np.array([mass for _, _, mass, _ in model.vocabulary], np.int64)
        self.levels: dict[str, dict[str, EliasFano | np.ndarray]] = {}

    def _level(self, address: str, names: tuple[str, ...]) -> dict:
        if address not in self.levels:
            arrays = map_arrays(address)
            self.levels[address] = {name: EliasFano(arrays, name) for name in names} | {"shares": arrays.get("shares")}
        return self.levels[address]

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Id (-1: unknown), count and running count before it of each word."""
        ids, counts, before = (np.full(len(hashes), x, np.int64) for x in (-1, 0, 0))
        values = hashes ^ SIGN
        segment = np.searchsorted(self.firsts, values, "right") - 1
        for s in np.unique(segment[segment >= 0]).tolist():
            level = self._level(self.model.vocabulary[s][3], ("hashes", "counts"))
            mine = np.flatnonzero(segment == s)
            at, known = level["hashes"].find(values[mine])
            mine, at = mine[known], at[known]
            start = level["counts"].get(at).astype(np.int64)
            ids[mine], before[mine] = at + self.offsets[s], start + self.masses[s]
            counts[mine] = level["counts"].get(at + 1).astype(np.int64) - start
        return ids, counts, before

    def count_ids(self, ids: np.ndarray) -> np.ndarray:
        """How often the words with these ids occurred."""
        counts = np.zeros(len(ids), np.int64)
        segment = np.searchsorted(self.offsets, ids, "right") - 1
        for s in np.unique(segment).tolist():
            level = self._level(self.model.vocabulary[s][3], ("hashes", "counts"))
            mine = segment == s
            at = ids[mine] - self.offsets[s]
            counts[mine] = (level["counts"].get(at + 1) - level["counts"].get(at)).astype(np.int64)
        return counts

    def segments(self, before: np.ndarray, counts: np.ndarray, next_before: np.ndarray) -> np.ndarray:
        """Segment of each pair. It rises with the pair of ids, and holds about as
        many tokens as any other: a context's share is cut by its next words."""
        place = before + counts * (next_before / max(self.model.tokens, 1))
        return np.minimum(place / max(self.model.tokens, 1) * self.model.n_segments, self.model.n_segments - 1).astype(np.int64)

    def find_pairs(self, keys: np.ndarray, segment: np.ndarray) -> np.ndarray:
        """Stored probability of each distinct pair of ids, 0 for an unseen one."""
        shares = np.zeros(len(keys))
        order = np.argsort(segment, kind="stable")
        cuts = np.searchsorted(segment[order], np.arange(self.model.n_segments + 1))
        for s, address in self.model.pairs.items():
            mine = order[cuts[s] : cuts[s + 1]]
            if not len(mine):
                continue
            level = self._level(address, ("contexts", "starts", "followers"))
            contexts, starts, followers = level["contexts"], level["starts"], level["followers"]
            first, second = keys[mine] >> np.uint64(32), keys[mine] & LOW
            context, back = distinct(first)
            at, seen = contexts.find(context)
            at = np.minimum(at, contexts.size - 1)
            start, end = starts.get(at).astype(np.int64), starts.get(at + 1).astype(np.int64)
            base = np.where(start > 0, followers.get(np.maximum(start - 1, 0)), np.uint64(0))
            target = base[back] + second + np.uint64(1)
            found, equal = followers.find(target)
            hit = seen[back] & equal & (found < end[back])
            shares[mine[hit]] = np.exp2(level["shares"][found[hit]] / -STEPS)
        return shares


def _pairs(reader: Reader, tokens: np.ndarray, starts: np.ndarray):
    """The distinct words of a block and each token's among them, with ids and
    counts; and each token's predecessor."""
    words, token = distinct(np.append(tokens, END))
    previous = np.roll(token, 1)[:-1]
    previous[starts] = token[-1]
    return reader.find_words(words), token[:-1], previous


def train(texts: DataFrame, folder: str, text: str = "text", prior: float = 1.0) -> NgramModel:
    """Count all words and pairs of the texts (A-Z lower-cased, null: empty) and
    write the model to ``folder`` on shared storage. No text, no knowledge: every
    word is then equally likely. Holds up to 2**31 distinct words."""
    given = in_batches(texts).select(F.lit(0).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in token_blocks(batches):
            words, token = distinct(tokens)
            yield pa.record_batch({"word": pa.array(words.view(np.int64)), "n": pa.array(np.bincount(token))})

    counted = given.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    words, tokens = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if words >= 2**31:
        raise ValueError(f"{words} distinct words are too many for this model")
    model = NgramModel(tokens, words, prior)

    def build_words(table: pa.Table) -> pa.Table:
        hashes = table.column("word").to_numpy().view(np.uint64) ^ SIGN
        order = np.argsort(hashes)
        counts = np.concatenate([[0], np.cumsum(table.column("n").to_numpy()[order])])
        address = save_arrays(folder, encode(hashes[order], "hashes") | encode(counts, "counts"))
        return pa.table({"first": [str(hashes[order[0]])], "words": [len(order)], "tokens": [int(counts[-1])], "address": [address]})

    parts = max(LEAST_SEGMENTS, -(-words // SEGMENT_WORDS))
    ranged = counted.withColumn("part", F.floor((F.col("word") / 2.0**64 + 0.5) * parts))
    built = ranged.groupBy("part").applyInArrow(build_words, "first string, words long, tokens long, address string").collect()
    ids = mass = 0
    for row in sorted(built, key=lambda row: int(row["first"])):
        model.vocabulary.append((int(row["first"]), ids, mass, row.address))
        ids, mass = ids + row.words, mass + row.tokens
    model.n_segments = max(LEAST_SEGMENTS, -(-tokens // SEGMENT_TOKENS))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        for _, tokens, starts in token_blocks(batches):
            (ids, counts, before), token, previous = _pairs(reader, tokens, starts)
            keys, pair = distinct((previous << 32 | token).view(np.uint64))
            first, second = (keys >> np.uint64(32)).astype(np.int64), (keys & LOW).astype(np.int64)
            segment = reader.segments(before[first], counts[first], before[second])
            keys = ids[first] << 32 | ids[second]
            yield pa.record_batch({"segment": pa.array(segment.astype(np.int32)), "pair": pa.array(keys), "n": pa.array(np.bincount(pair).astype(np.int32))})

    def build_pairs(table: pa.Table) -> pa.Table:
        order = np.argsort(keys := table.column("pair").to_numpy())
        keys = keys[order]
        begins = run_starts(keys)
        keys, seen = keys[begins], np.add.reduceat(table.column("n").to_numpy()[order], begins, dtype=np.int64)
        starts = run_starts(keys >> 32)
        contexts = keys[starts] >> 32
        followers = (keys & int(LOW)) + 1
        ends = np.append(starts[1:], len(keys))
        base = np.concatenate([[0], np.cumsum(followers[ends - 1])[:-1]])
        totals = Reader(model).count_ids(contexts) + prior
        lengths = ends - starts
        levels = encode(contexts, "contexts") | encode(np.append(starts, len(keys)), "starts")
        levels |= encode(followers + np.repeat(base, lengths), "followers")
        levels["shares"] = np.round(-STEPS * np.log2(seen / np.repeat(totals, lengths))).astype(np.uint16)
        return pa.table({"segment": table.column("segment")[:1], "address": [save_arrays(folder, levels)]})

    pairs = given.mapInArrow(count_pairs, "segment int, pair long, n int")
    model.pairs = {r.segment: r.address for r in pairs.groupBy("segment").applyInArrow(build_pairs, "segment int, address string").collect()}
    return model


def score(docs: DataFrame, model: NgramModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``word_score`` and ``score``: log10 probabilities of the whole text by single
    words, and by each word after the one before. Null and empty texts consist of
    their end. Repeated rows are scored alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        for names, tokens, starts in token_blocks(batches):
            (ids, counts, before), token, previous = _pairs(reader, tokens, starts)
            single = (counts + 1) / (model.tokens + model.words + 1)
            keys, pair = distinct((previous << 32 | token).view(np.uint64))
            first, second = (keys >> np.uint64(32)).astype(np.int64), (keys & LOW).astype(np.int64)
            known = (ids[first] >= 0) & (ids[second] >= 0)
            a, b = first[known], second[known]
            shares = np.zeros(len(keys))
            shares[known] = reader.find_pairs((ids[a] << 32 | ids[b]).view(np.uint64), reader.segments(before[a], counts[a], before[b]))
            smoothed = shares + single[second] * (model.prior / (counts[first] + model.prior))
            yield pa.record_batch(
                {
                    "doc_id": names,
                    "n_tokens": pa.array(np.diff(np.append(starts, len(tokens)))),
                    "n_known": pa.array(np.add.reduceat((counts > 0)[token].astype(np.int64), starts)),
                    "word_score": pa.array(np.add.reduceat(np.log10(single)[token], starts)),
                    "score": pa.array(np.add.reduceat(np.log10(smoothed)[pair], starts)),
                }
            )

    given = in_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = given.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, word_score double, score double")
