"""Documents packed into fixed-length training sequences along a Hilbert curve.

Each text becomes a small vector, the mean of hashed word vectors, and its place
on a Hilbert curve through that space. Ranges of the curve are sorted and packed
in parallel, so sequences hold texts with similar words. Documents are cut
wherever a sequence is full; only the last sequence of a range needs padding."""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gridcast.llm.bpe import encoder
from gridcast.llm.words import in_batches, mix, pieces, word_hashes

DIMENSIONS = 3
BITS = 16


def text_vectors(texts: pa.Array) -> np.ndarray:
    """Mean over the words of each text of DIMENSIONS numbers drawn from the
    word's hash, in -1 .. 1; texts without words are at zero."""
    hashes, first = word_hashes(texts)
    drawn = np.stack([mix(hashes + np.uint64(d)).view(np.int64) / 2.0**63 for d in range(DIMENSIONS)], axis=1)
    sums = np.concatenate([np.zeros((1, DIMENSIONS)), np.cumsum(drawn, axis=0)])
    return (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place on the Hilbert curve of points with coordinates in -1 .. 1.

    Works down from the highest bit: each bit of a coordinate turns or swaps the
    frame of the finer ones (Skilling's method); the bits, interleaved and Gray
    decoded, are the place."""
    x = np.clip((points + 1) * 2 ** (BITS - 1), 0, 2**BITS - 1).astype(np.int64).T.copy()
    for bit in range(BITS - 1, 0, -1):
        lower = (1 << bit) - 1
        for d in range(DIMENSIONS):
            turned = (x[d] >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[d]) & lower)
            x[0] ^= np.where(turned, lower, swap)
            x[d] ^= swap
    for d in range(1, DIMENSIONS):
        x[d] ^= x[d - 1]
    flips = np.zeros_like(x[0])
    for bit in range(BITS - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in range(BITS - 1, -1, -1):
        for d in range(DIMENSIONS):
            key = key << 1 | (x[d] >> bit & 1)
    return key


@F.arrow_udf(LongType())
def curve_key(texts: pa.Array) -> pa.Array:
    batch = pa.record_batch({"text": texts})
    return pa.array(np.concatenate([np.zeros(0, np.int64), *(hilbert_keys(text_vectors(p.column("text"))) for p in pieces(batch, "text"))]))


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    Every text (null: empty) is encoded and closed by ``end_id``. A row is a
    piece: its document, ``start`` there, ``sequence_id``, ``offset`` there, and
    the token ``ids`` (little-endian 32-bit integers) with ``doc_tokens``, the
    tokens of the whole document. Each token is in one piece. All sequences but
    the last of a range are full. Repeated rows are packed each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(tokenizer)
        # Sequences are numbered within the range that this task packs.
        number, filled = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            for piece in pieces(batch, "text"):
                ids, bounds = encode.encode(piece.column("text"))
                ids = np.insert(ids, bounds[1:], end_id).astype(np.uint32)
                bounds = bounds + np.arange(len(bounds))
                # A piece begins where a document or a sequence does.
                full = np.arange(-filled % length, bounds[-1], length)
                cuts = np.unique(np.concatenate([bounds, full]))
                owner = np.searchsorted(bounds, cuts[:-1], "right") - 1
                place = filled + cuts[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": piece.column("doc_id").take(pa.array(owner)),
                        "start": pa.array(cuts[:-1] - bounds[owner]),
                        "doc_tokens": pa.array(np.diff(bounds)[owner]),
                        "sequence_id": pa.array(number + place // length),
                        "offset": pa.array(place % length),
                        "ids": pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer((4 * cuts).astype(np.int32)), pa.py_buffer(ids)]),
                    }
                )
                filled += int(bounds[-1])

    given = in_batches(docs).select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    kind = given.schema["doc_id"].dataType.simpleString()
    # Copies share a place on the curve; their ids keep such a group divisible.
    ordered = given.withColumn("place", curve_key("text")).repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return ordered.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    return pa.array([None if i is None else crc32(i) for i in ids.to_pylist()], pa.int64())


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
