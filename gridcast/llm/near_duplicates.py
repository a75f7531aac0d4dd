"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature holds SYMBOLS minima of 16 bits, cut into chunks. Two signatures
that differ in fewer than 2 * CHUNKS symbols have, by the pigeonhole
principle, a chunk that differs in one symbol at most. So each chunk is
indexed once per symbol that may be wrong, and all such pairs meet under an
equal key. At a similarity of 0.8 a pair misses every key with a probability
of 2 in 100,000; each pair that meets is confirmed on the full shingle sets.

Equal shingle sets are settled before the join. Under one key, documents are
first compared with the smallest one only. What is then still unconnected is
compared with all others around, block by block. So groups of copies cost little
and yet no link between components is lost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import components
from gridcast.llm.words import in_batches, mix, pieces, shingle_hashes, word_hashes
from gridcast.session import shared_dir

CHUNKS, WIDTH = 8, 5
SYMBOLS = CHUNKS * WIDTH
FACTORS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
BLOCK = 1 << 15
#: Documents on a side, and shingles, that are compared at once.
GROUP = 256
SHINGLES = 1 << 13


def signature(shingles: np.ndarray) -> np.ndarray:
    """Lowest 16 bits of the minimum of each of SYMBOLS hash functions."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), BLOCK):
        hashed = shingles[start : start + BLOCK, None] * FACTORS
        hashed ^= hashed >> np.uint64(29)
        np.minimum(least, hashed.min(axis=0), out=least)
    return mix(least) & np.uint64(0xFFFF)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, one key per chunk and symbol left out of it."""
    chunks = signatures.reshape(-1, CHUNKS, WIDTH)
    places = np.uint64(16) * np.arange(WIDTH - 1, dtype=np.uint64)
    keys = np.empty(chunks.shape, np.uint64)
    for gap in range(WIDTH):
        rest = np.delete(chunks, gap, axis=2)
        index = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(WIDTH) + np.uint64(gap)
        keys[:, :, gap] = mix(mix((rest << places).sum(axis=2, dtype=np.uint64)) + index)
    return keys.reshape(len(signatures), SYMBOLS)


def _described(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, first = word_hashes(piece.column("text"))
                sets = [shingle_hashes(hashes[a:b], words) for a, b in zip(first[:-1], first[1:], strict=True)]
                digests = np.array([[x.sum(dtype=np.uint64), mix(x).sum(dtype=np.uint64)] for x in sets], np.uint64)
                keys = chunk_keys(np.array([signature(x) for x in sets]))
                yield pa.record_batch(
                    {
                        "doc_id": piece.column("doc_id"),
                        "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                        "digest": pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(sets), [None, pa.py_buffer(digests)]).cast(pa.binary()),
                        "keys": pa.ListArray.from_arrays(
                            pa.array(np.arange(len(sets) + 1, dtype=np.int32) * SYMBOLS), pa.array(keys.view(np.int64).ravel())
                        ),
                    }
                )

    return describe


def _confirmed(words: int, percent: int):
    def shingles(texts: pa.Array) -> list[np.ndarray]:
        hashes, first = word_hashes(texts)
        return [shingle_hashes(hashes[a:b], words) for a, b in zip(first[:-1], first[1:], strict=True)]

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = piece.column("other_text").dictionary_encode()  # one scan of each text
                others = shingles(texts.dictionary)
                keep = []
                for mine, other in zip(shingles(piece.column("text")), texts.indices.to_pylist(), strict=True):
                    shared = len(np.intersect1d(mine, others[other], assume_unique=True))
                    keep.append(100 * shared >= percent * (len(mine) + len(others[other]) - shared))
                yield piece.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` (distinct runs of ``words`` words,
    A-Z lower-cased), ``component_id`` and ``kept`` (the document stands for its
    component).

    Documents are linked where their shingle sets overlap by ``percent`` of
    their union; a component is all that links reach, named by its smallest id.
    A text with fewer words is one shingle. Texts that are null, empty or
    without words are linked with nothing, as are rows without an id. Repeated
    rows come out as often as they came in."""
    shared_dir(docs.sparkSession)
    given = in_batches(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    described = given.mapInArrow(_described(words), "doc_id long, n_shingles long, digest binary, keys array<long>").checkpoint()
    sets = described.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("same"))

    # Sets of fewer shingles can only be equal to reach the similarity.
    few = percent / (100 - percent) if percent < 100 else float("inf")
    indexed = (
        described.where(F.col("n_shingles") >= few)
        .join(sets, (described["digest"] == sets["digest"]) & (described["doc_id"] == sets["same"]), "left_semi")
        .select("doc_id", F.explode("keys").alias("key"))
    )
    met = indexed.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("members")).where("members > 1")
    buckets = indexed.join(met, "key").checkpoint()
    heads = buckets.where("doc_id != head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")).distinct().checkpoint()

    candidates = buckets.select("doc_id").distinct()
    texts = given.join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"]).checkpoint()
    links = _confirm(heads, texts, words, percent).checkpoint()
    found = components(links)

    more = _settle(_mixed(buckets.where("members > 2"), found).checkpoint(), texts, words, percent)
    joined = components(more.union(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    result = (
        described.select("doc_id", "n_shingles", "digest")
        .join(sets, "digest", "left")
        .join(joined.withColumnRenamed("node", "same"), "same", "left")
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "same", "doc_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    mine = texts.select(F.col("doc_id").alias("a"), "text")
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text"))
    return pairs.join(mine, "a").join(other, "b").mapInArrow(_confirmed(words, percent), "a long, b long")


def _mixed(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """Members of the keys that hold several components, with their own component
    and the most frequent one under the key (``main``)."""
    placed = buckets.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    counted = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = counted.groupBy("key").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    return placed.join(main.select("key", "main"), "key").select("main", "doc_id", "component").distinct()


def _settle(mixed: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links of the members outside their keys' main component with all that any
    key of that component holds.

    Both sides are dealt into blocks of about GROUP documents. A task compares two
    blocks by one matrix product, so texts travel once per block, not per pair."""
    outside = F.col("component") != F.col("main")
    blocks = F.ceil(F.sum(outside.cast("long")) / GROUP).alias("rows"), F.ceil(F.count("*") / GROUP).alias("columns")
    members = mixed.join(mixed.groupBy("main").agg(*blocks).where("rows > 0"), "main")
    place = F.xxhash64("doc_id")
    rows = members.where(outside).select(
        "main", "doc_id", "component", F.lit(True).alias("asks"), F.pmod(place, "rows").alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column")
    )
    columns = members.select(
        "main", "doc_id", "component", F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), F.pmod(place, "columns").alias("column")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        hashes, first = word_hashes(table.column("text").combine_chunks())
        sets = [shingle_hashes(hashes[a:b], words) for a, b in zip(first[:-1], first[1:], strict=True)]
        sizes = np.array([len(x) for x in sets])
        asks, ids, parts = (table.column(name).to_numpy() for name in ("asks", "doc_id", "component"))
        ask, answer = np.flatnonzero(asks), np.flatnonzero(~asks)
        coded = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(coded, kind="stable")
        coded, owner = coded[order], owner[order]
        shared = np.zeros((len(ask), len(answer)), np.float32)
        for start in range(0, int(coded[-1]) + 1, SHINGLES):
            a, b = np.searchsorted(coded, [start, start + SHINGLES])
            holds = np.zeros((len(sets), SHINGLES), np.float32)
            holds[owner[a:b], coded[a:b] - start] = 1
            shared += holds[ask] @ holds[answer].T
        alike = 100 * shared >= percent * (sizes[ask][:, None] + sizes[answer] - shared)
        alike &= parts[ask][:, None] != parts[answer]
        x, y = np.nonzero(alike)
        # One link to each component is enough.
        _, one = np.unique(np.stack([x, parts[answer][y]], axis=1), axis=0, return_index=True)
        return pa.table({"a": ids[ask][x[one]], "b": ids[answer][y[one]]})

    dealt = rows.union(columns).join(texts, "doc_id")
    return dealt.groupBy("main", "row", "column").applyInArrow(compare, "a long, b long")
