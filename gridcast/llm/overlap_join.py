"""Documents whose sets of word runs overlap, by a sparse matrix product.

Documents are the rows of a matrix and word runs (shingles) its columns, rare ones
first. The product with its transpose counts what each two documents share. It is taken
in blocks of columns, and a pair is dropped as soon as the sizes of both sets rule out
that the columns left could make it alike:

- A similar pair shares one of each document's leading columns, those that it may lack
  at its size, and one more. Only rows that meet in these columns are multiplied.
- Of the pairs that meet, most differ in more leading columns than their sizes allow.
- The rest is counted over all columns.

Equal sets are one row. Where many documents meet in a column, each is first paired
with one of them only. The documents which that leaves unconnected are then multiplied
with all others there, block by block, so no group ever emits all its pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import components
from gridcast.llm.words import MULTIPLIER, in_batches, mix, pieces, shingle_hashes, word_hashes
from gridcast.session import shared_dir

#: Shingles are counted together by the first bits of their hashes. That orders the
#: columns well enough, and any order gives the same result.
COUNTER_BITS, PART_BITS = 20, 15
#: Up to so many documents in a column are paired directly.
NARROW = 32
#: Documents, and shingles in all, on each side of a block; columns multiplied at once.
GROUP, SHINGLES, COLUMNS = 256, 1 << 20, 1 << 13
SALTS = 64


def _counted(words: int):
    """Counters of all shingles of a task, as rows of 2**PART_BITS each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                runs, _ = word_hashes(piece.column("text"))  # runs across two texts do no harm here
                if len(runs) >= words:
                    runs = _runs(runs, words)
                    counters += np.bincount((runs >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(counters))
        yield from _parts(dict(enumerate(counters.reshape(-1, 1 << PART_BITS))))

    return count


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mix(runs * np.uint64(MULTIPLIER) + words[i : i + len(runs)])
    return runs


def _parts(counters: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for part, counts in counters.items():
        if counts.any():
            yield pa.record_batch({"part": pa.array([part]), "counts": pa.array([counts.astype(np.int64).tobytes()])})


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield from _parts(sums)


def commonness(given: DataFrame, words: int) -> np.ndarray:
    """How common the shingles under each counter are, from 0 to 127 in steps of a
    quarter of a doubling: a table of one megabyte, whatever the number of documents."""
    kind = "part long, counts binary"
    counts = np.zeros((1 << (COUNTER_BITS - PART_BITS), 1 << PART_BITS), np.int64)
    for part, sums in given.select("text").mapInArrow(_counted(words), kind).repartition("part").mapInArrow(_summed, kind).collect():
        counts[part] = np.frombuffer(sums, np.int64)
    return np.minimum(4 * np.log2(1 + counts.ravel()), 127).astype(np.uint8)


def _described(words: int, percent: int, common: np.ndarray):
    def leading(shingles: np.ndarray) -> np.ndarray:
        columns = common[shingles >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64) << np.uint64(56) | shingles >> np.uint64(8)
        count = len(columns) - -(-percent * len(columns) // 100) + 1
        return np.sort(np.partition(columns, count - 1)[:count] if count < len(columns) else columns)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, first = word_hashes(piece.column("text"))
                sets = [shingle_hashes(hashes[a:b], words) for a, b in zip(first[:-1], first[1:], strict=True)]
                digests = np.array([[x.sum(dtype=np.uint64), mix(x).sum(dtype=np.uint64)] for x in sets], np.uint64)
                lead = [leading(x) if len(x) else x for x in sets]
                ends = np.cumsum([0, *map(len, lead)]).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": piece.column("doc_id"),
                        "version": piece.column("version"),
                        "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                        "digest": pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(sets), [None, pa.py_buffer(digests)]).cast(pa.binary()),
                        "lead": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lead).view(np.int64))),
                    }
                )

    return describe


def products(mine: list[np.ndarray], others: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the sets in ``mine`` and ``others`` (sorted) that are alike."""
    sizes = [np.array([len(x) for x in side]) for side in (mine, others)]
    need = -(-percent * (sizes[0][:, None] + sizes[1]) // (100 + percent))
    columns = np.intersect1d(np.concatenate(mine), np.concatenate(others))
    places = []
    for side in (mine, others):
        every, owner = np.concatenate(side), np.repeat(np.arange(len(side)), [len(x) for x in side])
        at = np.minimum(np.searchsorted(columns, every), max(len(columns) - 1, 0))
        held = np.flatnonzero(columns[at] == every) if len(columns) else at[:0]
        order = held[np.argsort(at[held], kind="stable")]
        places.append((owner[order], at[order]))
    left = [np.bincount(owner, minlength=len(size)) for (owner, _), size in zip(places, sizes, strict=True)]
    shared = np.zeros(need.shape, np.float32)
    for start in range(0, len(columns), COLUMNS):
        if not np.any(shared + np.minimum(left[0][:, None], left[1]) >= need):
            break
        blocks = []
        for side, (owner, at) in enumerate(places):
            a, b = np.searchsorted(at, [start, start + COLUMNS])
            block = np.zeros((len(left[side]), COLUMNS), np.float32)
            block[owner[a:b], at[a:b] - start] = 1
            left[side] = left[side] - np.bincount(owner[a:b], minlength=len(left[side]))
            blocks.append(block)
        shared += blocks[0] @ blocks[1].T
    return np.nonzero(shared >= np.maximum(need, 1))


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    hashes, first = word_hashes(texts)
    return [shingle_hashes(hashes[a:b], words) for a, b in zip(first[:-1], first[1:], strict=True)]


def _alike(words: int, percent: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = piece.column("other_text").dictionary_encode()  # one scan of each text
                others = _sets(texts.dictionary, words)
                pairs = zip(_sets(piece.column("text"), words), texts.indices.to_pylist(), strict=True)
                keep = [len(products([mine], [others[other]], percent)[0]) > 0 for mine, other in pairs]
                yield piece.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return count


def _possible(percent: int) -> Column:
    """Whether the leading columns of documents x and y leave room for the overlap.
    Up to the lower of both last ones, the columns of both are known."""
    last = F.least(F.element_at("x.lead", -1), F.element_at("y.lead", -1))
    known = [F.filter(lead, lambda column: column <= last) for lead in ("x.lead", "y.lead")]
    differ = F.size(known[0]) + F.size(known[1]) - 2 * F.size(F.array_intersect(*known))
    return (100 + percent) * differ <= (100 - percent) * (F.col("x.n_shingles") + F.col("y.n_shingles"))


def overlapping(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` (distinct runs of ``words`` words, A-Z
    lower-cased) and ``component_id``, the smallest id that links reach.

    Two documents are linked where they share ``percent`` of all shingles that either
    has. A text with fewer words is one shingle. Texts that are null, empty or without
    words are linked with nothing, as are rows without an id. Rows are told apart by
    their texts: repeated rows come out as often as they came in, and rows that share
    an id but not a text each have the component of their text."""
    shared_dir(docs.sparkSession)
    given = in_batches(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    given = given.withColumn("version", F.xxhash64("text"))
    describe = _described(words, percent, commonness(given, words))
    described = given.mapInArrow(describe, "doc_id long, version long, n_shingles long, digest binary, lead array<long>").checkpoint()
    sets = described.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
    sets = sets.agg(F.min(F.struct("doc_id", "version")).alias("source"), F.first("n_shingles").alias("n_shingles"), F.first("lead").alias("lead"))
    sets = sets.withColumn("node", F.monotonically_increasing_id()).checkpoint()

    # Smaller sets can only be equal to be alike.
    rows = sets.where(F.col("n_shingles") >= (percent / (100 - percent) if percent < 100 else float("inf")))
    entries = rows.select("node", "n_shingles", F.explode("lead").alias("column"))
    met = entries.groupBy("column").agg(F.min("node").alias("head"), F.count("*").alias("members")).where("members > 1")
    shared = entries.join(met, "column").checkpoint()

    sizes = 100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles")
    narrow = shared.where(F.col("members") <= NARROW)
    direct = narrow.alias("x").join(narrow.alias("y"), "column").where(sizes & F.expr("x.node < y.node")).selectExpr("x.node a", "y.node b")
    headed = shared.where((F.col("members") > NARROW) & F.expr("node != head")).selectExpr("node a", "head b")
    x, y = (rows.select("node", "n_shingles", "lead").alias(name) for name in "xy")
    met = direct.union(headed).distinct().join(x, F.expr("a = x.node")).join(y, F.expr("b = y.node"))
    possible = met.where(sizes & _possible(percent)).select("a", "b").checkpoint()

    wide = shared.where(F.col("members") > NARROW).select("column", "node", "n_shingles")
    compared = possible.select("a").union(possible.select("b")).union(wide.select("node")).toDF("node").distinct()
    sources = sets.join(compared, "node", "left_semi").select("node", "source.doc_id", "source.version")
    texts = given.join(sources, ["doc_id", "version"]).select("node", "text").dropDuplicates(["node"]).checkpoint()
    links = possible.join(texts.toDF("a", "text"), "a").join(texts.toDF("b", "other_text"), "b")
    found = components(links.mapInArrow(_alike(words, percent), "a long, b long").checkpoint())
    more = _multiplied(_unconnected(wide, found).checkpoint(), texts, words, percent)
    joined = components(more.union(found.select("node", "component")))

    placed = sets.select("node", "digest", F.col("source.doc_id").alias("least")).join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = placed.join(names, "component").select("digest", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    return described.select("doc_id", "n_shingles", "digest").join(placed, "digest", "left").select("doc_id", "n_shingles", component)


def _unconnected(wide: DataFrame, found: DataFrame) -> DataFrame:
    """Documents that meet in columns with several components: their own component, and
    ``main``, the most frequent one of such a column."""
    placed = wide.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counted = placed.groupBy("column", "component").agg(F.count("*").alias("n"))
    main = counted.groupBy("column").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    return placed.join(main.select("column", "main"), "column").select("main", "node", "n_shingles", "component").distinct()


def _multiplied(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the documents outside a main component and all that meet it.

    Both sides are dealt into blocks, and a task multiplies two of them."""
    outside = F.col("component") != F.col("main")

    def blocks(of: Column) -> Column:
        return F.ceil(F.greatest(F.sum(of) / GROUP, F.sum(of * F.col("n_shingles")) / SHINGLES))

    counted = members.groupBy("main").agg(blocks(outside.cast("long")).alias("rows"), blocks(F.lit(1)).alias("columns")).where("rows > 0")
    # A main component may hold most documents, so its members meet the counts in shares.
    salted = counted.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    members = members.withColumn("salt", F.pmod(F.hash("node"), F.lit(SALTS))).join(salted, ["main", "salt"])
    place = F.xxhash64("node")
    row, column = F.pmod(place, "rows").alias("row"), F.pmod(place, "columns").alias("column")
    every = [F.explode(F.sequence(F.lit(0), F.col(name) - 1)).alias(name[:-1]) for name in ("rows", "columns")]
    asked = members.where(outside).select("main", "node", "component", F.lit(True).alias("asks"), row, every[1])
    answers = members.select("main", "node", "component", F.lit(False).alias("asks"), every[0], column)

    def multiply(table: pa.Table) -> pa.Table:
        sets = _sets(table.column("text").combine_chunks(), words)
        asks, ids, parts = (table.column(name).to_numpy() for name in ("asks", "node", "component"))
        ask, answer = np.flatnonzero(asks), np.flatnonzero(~asks)
        x, y = products([sets[i] for i in ask], [sets[i] for i in answer], percent) if len(ask) and len(answer) else (ask[:0], ask[:0])
        apart = parts[ask[x]] != parts[answer[y]]
        x, y = x[apart], y[apart]
        # One link to each component is enough.
        _, single = np.unique(np.stack([x, parts[answer[y]]], axis=1), axis=0, return_index=True)
        return pa.table({"a": ids[ask[x[single]]], "b": ids[answer[y[single]]]})

    dealt = asked.union(answers).join(texts, "node")
    return dealt.groupBy("main", "row", "column").applyInArrow(multiply, "a long, b long")
