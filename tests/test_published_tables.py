"""Published tables: the last complete run counts, and earlier ones can be read."""

from __future__ import annotations

import datetime as dt

import pytest

from gridcast.plans import ingest
from gridcast.sources import schemas
from gridcast.sources.tables import table_path

D0, T0 = dt.date(2023, 1, 1), dt.datetime(2023, 1, 2)


def readings_folder(spark, path, values) -> str:
    """A made-up feed: per value one reading, sent twice, and one that it corrects."""
    rows = [(1, "Fridge", D0 + dt.timedelta(i), value, T0, "gateway") for i, value in enumerate(values)]
    rows += [*rows, *((1, "fridge ", row[2], 9e9, T0 - dt.timedelta(1), "gateway") for row in rows)]
    spark.createDataFrame(rows, schemas.METER_READINGS).write.parquet(table_path(path, "meter_readings"))
    return path


def test_a_second_ingest_replaces_the_first_for_readers(spark, tmp_path):
    root = str(tmp_path / "readings")
    for name, values in (("a", [1.0, 2.0, None]), ("b", [5.0, -6.0])):
        run = ingest.ingest_readings_to(spark, readings_folder(spark, str(tmp_path / name), values), root)
        clean, quarantine = ingest.stored_readings(spark, root)
        wanted = {D0 + dt.timedelta(i): value if value and value > 0 else None for i, value in enumerate(values)}
        assert {row.day: row.wh for row in clean.collect()} == {row.day: row.wh for row in run.collect()} == wanted
        reasons = sorted(row.reason for row in quarantine.collect())
        assert reasons == sorted(["superseded"] * len(values) + (["missing_value", "repeated", "repeated"] if name == "a" else ["negative_value", "repeated"]))
