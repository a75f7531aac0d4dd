"""The best documents for each of many queries, by exact integer scores.

A document is a vector of impacts, one per term, a query one of weights, and the score
is their inner product. Documents are ordered by the length of their vectors and
searched bucket by bucket, the longest first. No score exceeds the product of both
lengths (Cauchy-Schwarz), so a query is done with a task's documents once the next
bucket is too short for its results so far. Inside a bucket, a document must hold one
of the terms without which the largest impacts there can't reach those results. What
survives both bounds is scored again, exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.words import LOWER_CODES, in_batches, pieces, prefix_hashes, span_hashes, text_buffers, word_spans
from gridcast.session import new_work_dir

#: Terms consist of letters, digits and all that isn't ASCII.
GAPS = np.ones(256, bool)
GAPS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: Terms of all queries that are searched at once. More queries take further passes.
BLOCK_TERMS = 1 << 20
#: Documents that are searched first, to know from which score on a result counts.
HEAD = 4096


def counted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every term with A-Z lower-cased, its text, and the terms of each text."""
    data, offsets = text_buffers(texts)
    starts, ends, first = word_spans(data, offsets, GAPS)
    sizes = np.diff(first)
    return span_hashes(prefix_hashes(data, LOWER_CODES), starts, ends), np.repeat(np.arange(len(texts)), sizes), sizes


def lists(owner: np.ndarray, values: np.ndarray, rows: int) -> pa.ListArray:
    """One list per row, from values in the order of their rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)), pa.array(values))


@dataclass
class Queries:
    """Queries by number: ``owner`` and ``term`` (a place in ``vocabulary``, sorted
    hashes) with ``repeats``; ``weight`` of each word in the vocabulary."""

    ids: list
    vocabulary: np.ndarray
    owner: np.ndarray
    term: np.ndarray
    repeats: np.ndarray
    weight: np.ndarray | None = None


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            hashes, owner, _ = counted_terms(piece.column("text"))
            yield pa.record_batch({"id": piece.column("id"), "terms": lists(owner, hashes.view(np.int64), len(piece))})


def query_blocks(queries: DataFrame, query_id: str, text: str) -> Iterator[Queries]:
    """The different queries that have terms, in blocks of about BLOCK_TERMS terms."""
    given = in_batches(queries).select(F.col(query_id).alias("id"), F.col(text).cast("string").alias("text")).distinct()
    kind = given.schema["id"].dataType.simpleString()
    terms = given.mapInArrow(_query_terms, f"id {kind}, terms array<long>").where("size(terms) > 0")
    blocks = 1 + (terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS
    for block in range(blocks):
        rows = terms.where(F.pmod(F.xxhash64("id", "terms"), F.lit(blocks)) == block).toArrow()
        if len(rows):
            column = rows.column("terms").combine_chunks()
            hashes = column.flatten().to_numpy().view(np.uint64)
            vocabulary, term = np.unique(hashes, return_inverse=True)
            pairs = np.repeat(np.arange(len(rows)), column.value_lengths().to_numpy()) * len(vocabulary) + term
            pairs, repeats = np.unique(pairs, return_counts=True)
            yield Queries(rows.column("id").to_pylist(), vocabulary, pairs // len(vocabulary), pairs % len(vocabulary), repeats)


def _vectors(vocabulary: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, owner, sizes = counted_terms(piece.column("text"))
                term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[term] == hashes
                pairs, counts = np.unique(owner[known] * len(vocabulary) + term[known], return_counts=True)
                owner, term = pairs // len(vocabulary), (pairs % len(vocabulary)).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": piece.column("doc_id"),
                        "n_terms": pa.array(sizes, pa.int64()),
                        "terms": lists(owner, term, len(piece)),
                        "counts": lists(owner, counts.astype(np.int32), len(piece)),
                    }
                )

    return count


def _impacts(documents: int, all_terms: int, weight: np.ndarray):
    """Impacts of a document's terms, and the length of their vector. Each impact
    counts there with the root of its term's weight, as in the queries."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            sizes = batch.column("terms").value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(batch)), sizes)
            share = 100 - 75 + 75 * batch.column("n_terms").to_numpy() * documents // all_terms
            impact = 1_000_000_000 * counts // (1000 * counts + 8 * share[owner])
            squares = np.bincount(owner, weight[terms] * impact.astype(float) ** 2, len(batch))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "length": pa.array(np.sqrt(squares)),
                    "terms": batch.column("terms"),
                    "impacts": lists(owner, impact.astype(np.int32), len(batch)),
                }
            )

    return weigh


class Bucket:
    """Documents of similar vector length, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: int):
        self.ids, self.length = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
        self.terms, self.impacts = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "impacts"))
        self.sizes = batch.column("terms").value_lengths().to_numpy().astype(np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        order = np.argsort(self.terms, kind="stable")
        self.holders = np.repeat(np.arange(len(batch)), self.sizes)[order]
        self.held = self.impacts[order]
        self.bounds = np.searchsorted(self.terms[order], np.arange(vocabulary + 1))
        self.most = np.zeros(vocabulary, np.int64)
        present = np.flatnonzero(np.diff(self.bounds))
        self.most[present] = np.maximum.reduceat(self.held, self.bounds[present]) if len(present) else 0

    def candidates(self, terms: np.ndarray, weights: np.ndarray, roots: np.ndarray, least: int) -> np.ndarray:
        """Documents that may score ``least`` or more. ``roots`` are the query's
        coordinates that belong to the vector lengths."""
        bound = (weights * self.most[terms]).astype(float)
        order = np.argsort(-bound, kind="stable")
        rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0.0) * (1 + 1e-9)
        focus = order[: np.count_nonzero(rest >= max(least, 1))]
        if not len(focus):
            return focus
        spans = [slice(self.bounds[t], self.bounds[t + 1]) for t in terms[focus]]
        holders = np.concatenate([self.holders[span] for span in spans])
        parts = np.concatenate([self.held[span] * float(w) for span, w in zip(spans, weights[focus], strict=True)])
        part = np.bincount(holders, parts, len(self.ids))
        others = math.sqrt(np.sum(roots[order[len(focus) :]] ** 2)) * self.length
        return np.flatnonzero((part > 0) & ((part + np.minimum(others, rest[len(focus)])) * (1 + 1e-9) >= least))

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents, by the weights of the whole vocabulary."""
        sizes = self.sizes[rows]
        first = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.first[rows] - first, sizes)
        return np.add.reduceat(weights[self.terms[places]] * self.impacts[places], first)


def _best(queries: Queries, k: int, least: np.ndarray):
    """Per query its k best documents among those of a task, which come in descending
    order of length; ``least`` holds scores below which none counts."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, vocabulary = len(queries.ids), len(queries.vocabulary)
        bounds = np.searchsorted(queries.owner, np.arange(count + 1))
        weights, roots = queries.repeats * queries.weight[queries.term], queries.repeats * np.sqrt(queries.weight[queries.term])
        lengths = np.sqrt(np.bincount(queries.owner, roots**2, count))
        floor = least.copy()
        scores, ids = [np.zeros(0, np.int64)] * count, [np.zeros(0, np.int64)] * count
        dense = np.zeros(vocabulary, np.int64)
        for batch in batches:
            bucket = Bucket(batch, vocabulary)
            for q in np.flatnonzero(lengths * bucket.length.max(initial=0) * (1 + 1e-9) >= np.maximum(floor, 1)):
                own = slice(bounds[q], bounds[q + 1])
                rows = bucket.candidates(queries.term[own], weights[own], roots[own], floor[q])
                if not len(rows):
                    continue
                dense[queries.term[own]] = weights[own]
                exact = bucket.scores(rows, dense)
                dense[queries.term[own]] = 0
                enough = exact >= max(floor[q], 1)
                score, doc = np.append(scores[q], exact[enough]), np.append(ids[q], bucket.ids[rows[enough]])
                order = np.lexsort([doc, -score])[:k]
                scores[q], ids[q] = score[order], doc[order]
                if len(order) == k:
                    floor[q] = max(floor[q], scores[q][-1])
        found = np.repeat(np.arange(count), [len(x) for x in ids])
        if len(found):
            yield pa.record_batch({"query": pa.array(found), "doc_id": pa.array(np.concatenate(ids)), "score": pa.array(np.concatenate(scores))})

    return search


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query: ``query_id``,
    ``rank`` from 1, ``doc_id``, ``score``. Equal scores rank by ascending id.

    A term weighs more the fewer documents hold it, and counts in a document by how
    often it occurs there for its length. Null and empty texts have no terms; queries
    without any give no rows. Repeated queries count once, and a query id with several
    texts is ranked for each. Repeated documents count and rank one by one. Documents
    without an id count towards the weights but are never a result. Terms are told
    apart by 64-bit hashes."""
    spark = docs.sparkSession
    given = in_batches(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = queries.schema[query_id].dataType.simpleString()
    result = spark.createDataFrame([], f"{query_id} {kind}, rank int, doc_id long, score long")
    for block in query_blocks(queries, query_id, query):
        path = new_work_dir(spark, "impact-vectors")
        given.mapInArrow(_vectors(block.vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<int>").write.parquet(path)
        vectors = spark.read.parquet(path).where("n_terms > 0")
        documents, all_terms = vectors.agg(F.count("*"), F.sum("n_terms")).first()
        if not documents:
            continue
        holders = np.zeros(len(block.vocabulary), np.int64)
        for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        block.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()])

        weigh = _impacts(documents, all_terms, block.weight)
        impacts = vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(weigh, "doc_id long, length double, terms array<int>, impacts array<int>")
        found = "query long, doc_id long, score long"
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = F.row_number().over(best).alias("rank")

        least = np.zeros(len(block.ids), np.int64)
        long = impacts.agg(F.percentile_approx("length", max(0.0, 1 - HEAD / documents))).first()[0]
        head = impacts.where(F.col("length") >= F.lit(long)).mapInArrow(_best(block, k, least), found)
        for number, score in head.select("*", ranked).where(F.col("rank") == k).select("query", "score").collect():
            least[number] = score
        ordered = impacts.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))
        results = ordered.mapInArrow(_best(block, k, least), found).select("*", ranked).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query long, {query_id} {kind}")
        result = result.union(results.join(names, "query").select(query_id, "rank", "doc_id", "score"))
    return result
