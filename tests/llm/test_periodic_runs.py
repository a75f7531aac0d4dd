"""Runs of repeated words against a search of every period and place. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm.periodic_runs import LEAST, REPEATS, find_runs, runs_of, strongest
from gridcast.llm.words import mix


def every_run(words: list) -> list[tuple]:
    """(start, period, length) of all runs, the smallest period of each stretch."""
    found: dict = {}
    for period in range(1, len(words) // REPEATS + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(LEAST, REPEATS * period):
                found.setdefault((at, end - at + period), period)
            at = max(end, at + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def repetitive(pick: random.Random, size: int) -> list[int]:
    words: list = []
    while len(words) < size:
        unit = [pick.randrange(pick.choice([2, 3, 50])) for _ in range(pick.randrange(1, 40))]
        words += (unit * pick.randrange(1, 12))[: pick.randrange(1, 200)]
    return words


@pytest.mark.parametrize("seed", range(40))
def test_runs_of_neighbouring_texts_match_a_full_search(seed):
    pick = random.Random(seed)
    texts = [repetitive(pick, pick.randrange(300)) for _ in range(pick.randrange(1, 6))]
    texts.append(texts[0])
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    start, length, period = runs_of(mix(np.array(sum(texts, []), np.uint64) + np.uint64(1)), first)
    expected = [(s + int(at), p, n) for text, at in zip(texts, first, strict=False) for s, p, n in every_run(text)]
    assert list(zip(start.tolist(), period.tolist(), length.tolist(), strict=True)) == expected


def test_texts_collapse_to_the_words_that_no_run_repeats(spark):
    pick = random.Random(3)
    texts = [None, "", " \n\t", "one", "a b\n" * 12, "a b\n" * 11 + " a", "x " * 50_000, "Ö\xa0ö  ñ\r\n" * 30 + "end"]
    texts += [" ".join(f"w{word}" for word in repetitive(pick, 200)) for _ in range(30)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "a b " * 20, "x"), (4, texts[4], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = find_runs(docs).withColumn("best", strongest(F.col("runs"))).collect()
    assert len(got) == len(rows)
    for row in got:
        words = ("a b " * 20 if row.doc_id is None else texts[row.doc_id] or "").replace("\r", " ").split(" ")
        words = [w for part in words for w in part.replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = every_run(words) if len(words) < 1000 else [(0, 1, len(words))]
        assert row.n_words == len(words) and [(r.start, r.period, r.length) for r in row.runs] == runs
        again = {at for start, period, length in runs for at in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for at, word in enumerate(words) if at not in again)
        best = min(runs, key=lambda r: (-r[2] / r[1], r[0], r[1]), default=None)
        assert best == (row.best and (row.best.start, row.best.period, row.best.length))


def test_an_empty_table_has_no_runs(spark):
    assert find_runs(spark.createDataFrame([], "doc_id int, text string")).collect() == []
