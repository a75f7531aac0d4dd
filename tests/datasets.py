"""The test datasets, and DuckDB views of their tables."""

from __future__ import annotations

import os

import duckdb

PROJECT_TABLES = [
    "sites",
    "meter_readings",
    "site_weather",
    "price_payloads",
    "tool_requests",
    "model_runs",
    "stored_forecasts",
    "meter_links",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
