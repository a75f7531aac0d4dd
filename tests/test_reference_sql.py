"""Each job against its reference SQL, on the sf0.01 dataset."""

from __future__ import annotations

import pytest
from datasets import dataset, duck_views
from gridcast.plans import (
    ingest,
    ingest_sql,
)


@pytest.fixture(scope="module")
def duck_by_dataset():
    return {name: duck_views(dataset(name)) for name in ("sf0.01", "odd")}


def test_approx_percentiles_within_rank_error(spark, small_dir, duck_small):
    import math

    got = {r.channel: r for r in ingest.approx_usage_percentiles(spark, small_dir).collect()}
    ranks = duck_small.execute(ingest_sql.USAGE_RANKS_SQL).fetchdf()
    assert set(got) == set(ranks["channel"])
    for channel, grp in ranks.groupby("channel"):
        row = got[channel]
        n = int(grp["n"].iloc[0])
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            hit = grp[grp["wh"] == value]
            assert len(hit), (channel, q, value)
            target = math.ceil(q * n)
            lo, hi = hit["first_rank"].min(), hit["last_rank"].max()
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n, (channel, q, distance)
