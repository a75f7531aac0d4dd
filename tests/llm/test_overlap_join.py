"""The overlap join against comparing every two documents. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridcast.llm import overlap_join


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").lower().split()
    size = min(size, len(words))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if size else frozenset()


def compared_one_by_one(rows: list, size: int, percent: int) -> list:
    """(id, set size, component) of each row, by comparing every two sets."""
    sets = [shingles(text, size) for _, text in rows]
    nodes = sorted({s for (doc, _), s in zip(rows, sets, strict=True) if s and doc is not None}, key=sorted)
    root = {node: node for node in nodes}

    def top(node):
        while root[node] is not node:
            node = root[node]
        return node

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if 100 * len(a & b) >= percent * len(a | b):
                root[top(a)] = top(b)
    least: dict = {}
    for (doc, _), s in zip(rows, sets, strict=True):
        if s and doc is not None:
            least[top(s)] = min(doc, least.get(top(s), doc))
    return [(doc, len(s), least[top(s)] if s and doc is not None else doc) for (doc, _), s in zip(rows, sets, strict=True)]


def edited(pick: random.Random, words: list, edits: int) -> str:
    copy = list(words)
    for at in pick.sample(range(len(words)), edits):
        copy[at] = f"new{pick.randrange(10**6)}"
    return " ".join(copy)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d", "a b c d e f g", "a b c d e f g h"]
    for size in (30, 200, 400):
        base = pick.choices(vocabulary, k=size)
        # Some copies link to many others, some only in a chain, some to nothing.
        texts += [edited(pick, base, pick.randrange(1 + size // 20)) for _ in range(70)]
    passage = " ".join(pick.choices(vocabulary, k=60))
    texts += [" ".join(pick.choices(vocabulary, k=pick.randrange(1, 300))) + f" {passage}" * (i % 2) for i in range(100)]
    texts += [texts[20], texts[20], texts[150]]
    rows = list(enumerate(texts))
    pick.shuffle(rows)
    return [*rows, (25, texts[25]), (7, texts[100]), (None, texts[40]), (None, None)]


@pytest.mark.parametrize("narrow,group", [(32, 256), (2, 16)])
def test_components_match_comparing_every_pair(spark, rows, monkeypatch, narrow, group):
    monkeypatch.setattr(overlap_join, "NARROW", narrow)
    monkeypatch.setattr(overlap_join, "GROUP", group)
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], "doc_id long, text string, component_id string, version string").repartition(3)
    got = sorted(map(tuple, overlap_join.overlapping(docs).collect()), key=str)
    assert got == sorted(compared_one_by_one(rows, 4, 85), key=str)


def test_products_over_several_blocks_of_columns(monkeypatch):
    monkeypatch.setattr(overlap_join, "COLUMNS", 7)
    pick = np.random.default_rng(2)
    base = pick.choice(1000, 60, replace=False)
    mine, others = ([np.unique(np.append(pick.choice(base, 55, replace=False), pick.integers(0, 1000, pick.integers(9)))) for _ in range(20)] for _ in "ab")
    x, y = overlap_join.products(mine, others, 80)
    alike = {(i, j) for i, a in enumerate(mine) for j, b in enumerate(others) if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))}
    assert alike and {*zip(x.tolist(), y.tolist(), strict=True)} == alike


def test_an_empty_table_has_no_components(spark):
    assert overlap_join.overlapping(spark.createDataFrame([], "doc_id long, text string")).collect() == []
