"""Order-insensitive comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, dict):
        return sorted((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        items = [_norm(x) for x in v]
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return sorted(items)
        return items
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for _, r in pdf.iterrows()]


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, ref_pdf: pd.DataFrame, key: list[str], rel=1e-9, abs_tol=1e-7):
    got_pdf = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert list(ref_pdf.columns) == columns, (list(ref_pdf.columns), columns)
    key_idx = [columns.index(k) for k in key]
    got = rows_of(got_pdf, columns)
    ref = rows_of(ref_pdf, columns)
    got_keys = [tuple(r[i] for i in key_idx) for r in got]
    assert len(set(map(str, got_keys))) == len(got_keys), "duplicate keys in result"
    assert len(got) == len(ref), f"row count {len(got)} != {len(ref)}"
    got_map = {str(tuple(r[i] for i in key_idx)): r for r in got}
    mismatches = []
    for r in ref:
        k = str(tuple(r[i] for i in key_idx))
        g = got_map.get(k)
        if g is None:
            mismatches.append(("missing", r))
            continue
        for c, a, b in zip(columns, g, r):
            if not _close(a, b, rel, abs_tol):
                mismatches.append((k, c, a, b))
    assert not mismatches, f"{len(mismatches)} mismatches, first: {mismatches[:5]}"
