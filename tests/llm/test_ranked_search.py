"""Ranked search against scoring every document. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from gridcast.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def scored_one_by_one(docs: list, queries: set, k: int) -> list:
    counted = [(doc, terms(text)) for doc, text in docs if terms(text)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(term for _, c in counted for term in c)
    rows = []
    for query, text in queries:
        found = []
        for doc, have in counted:
            share = 25 + 75 * sum(have.values()) * n // total
            score = sum(
                repeats * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1))) * (10**9 * have[term] // (1000 * have[term] + 8 * share))
                for term, repeats in terms(text).items()
            )
            if score and doc is not None:
                found.append((-score, doc))
        rows += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return rows


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(7)
    words = [f"w{i}" for i in range(200)]
    often = [1 / (i + 1) for i in range(200)]
    texts = [" ".join(pick.choices(words, often, k=pick.choice([1, 5, 40, 300]))) for _ in range(400)]
    texts += [None, "", " -- !", "Ñu_ñu ñu", "W1,w1;W1", "w0 " * 30_000, *texts[:40]]
    return [*enumerate(texts), (3, texts[3]), (None, texts[5]), (None, "w7 w8")]


def test_results_and_ties_match_scoring_every_document(spark, rows, monkeypatch):
    monkeypatch.setattr(ranked_search, "HEAD", 20)
    pick = random.Random(8)
    queries = [(i, " ".join(rows[pick.randrange(400)][1].split()[:12])) for i in range(60)]
    queries += [(60, None), (61, "?!"), (62, "unheard of"), (63, "ñu W1 w1"), queries[0], (1, "w5 w5 w9"), (None, "w3")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([(*row, 1) for row in queries], "item_id int, text string, rank int")
    expected = scored_one_by_one(rows, {(i, t) for i, t in queries}, 10)
    got = ranked_search.search(docs, asked)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    # In several blocks, each with its own vocabulary, nothing changes.
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 300)
    assert sorted(map(str, map(tuple, ranked_search.search(docs, asked).collect()))) == sorted(map(str, expected))


def test_empty_tables_give_no_results(spark):
    schema = "doc_id long, text string"
    none, one = spark.createDataFrame([], schema), spark.createDataFrame([(1, "a b")], schema)
    for docs, asked in ((none, one), (one, none), (none, none)):
        assert ranked_search.search(docs, asked, query_id="doc_id").select("rank").collect() == []
