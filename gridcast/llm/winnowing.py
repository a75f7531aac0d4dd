"""Document fingerprints by winnowing.

Of the hashes of every run of GRAM bytes, the smallest in each window of WINDOW
neighbours is kept with its position, the rightmost of equal ones. Two texts
that share GRAM + WINDOW - 1 bytes in a row therefore share a fingerprint hash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gridcast.llm.words import in_batches, pieces, prefix_hashes, span_hashes, text_buffers

#: Small enough that texts from 46 bytes on are recognised by half of their bytes.
GRAM = 12
WINDOW = 12
PLACES = np.uint64((1 << 32) - 1)


def winnow(texts: pa.Array, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes (32 bits) and byte positions of all fingerprints end to end, and
    where that of each text starts (one more entry than texts).

    A text of fewer than ``gram`` bytes is hashed whole, one with fewer runs
    than ``window`` has a single hash, an empty or null one has none."""
    data, offsets = text_buffers(texts)
    sizes = np.diff(offsets)
    sums = prefix_hashes(data)
    short = (sizes > 0) & (sizes < gram)
    # One number per byte holds the hash, and below it the place counted from
    # the end, so that the minimum is the rightmost of the smallest hashes.
    begins = np.arange(max(len(data) - gram + 1, 0))
    ranked = np.full(len(data), np.iinfo(np.uint64).max, np.uint64)
    ranked[begins] = span_hashes(sums, begins, begins + gram) & ~PLACES | PLACES - begins.astype(np.uint64)
    at = offsets[:-1][short]
    ranked[at] = span_hashes(sums, at, at + sizes[short]) & ~PLACES | PLACES - at.astype(np.uint64)

    least, width = ranked, 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    runs = np.where(short, 1, np.maximum(sizes - gram + 1, 0))
    many = runs >= window
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, offsets[:-1][many], 1)
    np.add.at(inside, (offsets[:-1] + runs - window + 1)[many], -1)
    chosen = least[np.cumsum(inside)[: len(least)] > 0]
    few = (runs > 0) & ~many
    spans = np.stack([offsets[:-1][few], (offsets[:-1] + runs)[few]], axis=1).ravel()
    single = np.minimum.reduceat(np.append(ranked, PLACES), spans)[::2] if len(spans) else chosen[:0]
    places = (PLACES - (np.concatenate([chosen, single]) & PLACES)).astype(np.int64)
    places = np.unique(places)
    hashes = (ranked[places] >> np.uint64(32)).astype(np.uint32)
    first = np.searchsorted(places, offsets)
    return hashes, places - np.repeat(offsets[:-1], np.diff(first)), first


def fingerprints(docs: DataFrame, texts: list[str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and, for each text column, a struct of the ``hashes`` (big-endian
    32-bit integers in order of position) and their byte ``positions``. Null and
    empty texts have empty fingerprints; equal texts have equal ones."""
    kept = [f"kept_{i}" for i in range(len(keep))]
    given = in_batches(docs).select(*(F.col(name).alias(k) for name, k in zip(keep, kept, strict=True)), *(F.col(t).cast("string").alias(f"text_{i}") for i, t in enumerate(texts)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text_0"):
                columns = {name: piece.column(name) for name in kept}
                for i in range(len(texts)):
                    hashes, places, first = winnow(piece.column(f"text_{i}"))
                    bounds = first.astype(np.int32)
                    binary = [None, pa.py_buffer(4 * bounds), pa.py_buffer(hashes.astype(">u4"))]
                    columns[f"print_{i}"] = pa.StructArray.from_arrays(
                        [pa.Array.from_buffers(pa.binary(), len(piece), binary), pa.ListArray.from_arrays(pa.array(bounds), pa.array(places))],
                        ["hashes", "positions"],
                    )
                yield pa.record_batch(columns)

    shape = "struct<hashes: binary, positions: array<long>>"
    kinds = [f"{name} {given.schema[name].dataType.simpleString()}" for name in kept]
    printed = given.mapInArrow(run, ", ".join([*kinds, *(f"print_{i} {shape}" for i in range(len(texts)))]))
    return printed.toDF(*keep, *texts)


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Shared part of the distinct hashes of two fingerprints, 0 to 1. Two empty
    fingerprints are alike."""

    def alike(x: bytes, y: bytes) -> float:
        x, y = set(np.frombuffer(x, ">u4").tolist()), set(np.frombuffer(y, ">u4").tolist())
        return len(x & y) / len(x | y) if x or y else 1.0

    return pa.array([alike(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())
