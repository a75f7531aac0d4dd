"""The as-of join against a plain search through all versions."""

from __future__ import annotations

import random

import pytest

from gridcast.operators.asof import with_known


@pytest.mark.parametrize("before", [False, True])
@pytest.mark.parametrize("spread", [1, 5])
def test_latest_version_known_at_each_row(spark, before, spread):
    rng = random.Random(3)
    rows = [(n, rng.randrange(4), rng.randrange(12)) for n in range(80)] * 2 + [(99, 0, None), (98, None, 5)]
    versions = [(rng.randrange(3), rng.randrange(2, 12), tie, rng.random()) for tie in range(40)] + [(None, 1, 0, 0.5)]
    got = with_known(
        spark.createDataFrame(rows, "n int, key int, at int"),
        spark.createDataFrame(versions, "key int, since int, tie int, value double"),
        ["key"],
        "at",
        "since",
        ("tie",),
        before,
        spread,
    )

    def known(key, at):
        told = [v for v in versions if None not in (key, at) and v[0] == key and (v[1] < at or v[1] == at and not before)]
        return max(told, key=lambda v: v[1:3])[3] if told else None

    def ordered(found):
        return sorted(found, key=str)

    assert ordered((r.n, r.key, r.at, r.known and r.known.value) for r in got.collect()) == ordered((*r, known(r[1], r[2])) for r in rows)
