"""Day-per-row input: a date, a temperature and one energy column per
channel, as exported by single-household meters. ``unpivot_channels`` turns
it into the long readings every job reads; missing values stay as rows with
a null value, since row-based windows count them."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import clean_value, normalize_channel


#: Cells of a history file that are turned into rows at once.
BLOCK_CELLS = 200_000


def _cells_as_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for site, content in zip(batch.column("site_id").to_pylist(), batch.column("content"), strict=True):
            lines = csv.reader(io.TextIOWrapper(io.BytesIO(content.as_py()), "utf-8", newline=""))
            channels = next(lines, [])[2:]
            while channels and (block := list(islice(lines, max(1, BLOCK_CELLS // len(channels))))):
                block = [line for line in block if line]
                line = pa.array(np.repeat(np.arange(len(block)), len(channels)))
                values = pa.array([cell or None for row in block for cell in row[2:]], pa.string())
                yield pa.record_batch(
                    {
                        "site_id": pa.array(np.full(len(line), site)),
                        "channel": pa.array(channels * len(block), pa.string()),
                        "day": pa.array([row[0] for row in block], pa.string()).cast(pa.date32()).take(line),
                        "wh": values.cast(pa.float64()),
                        "tavg": pa.array([row[1] or None for row in block], pa.string()).cast(pa.float64()).take(line),
                    }
                )


#: Over how many tasks Spark lists the folders of a read.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def site_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files in ``folder``, one row each. Every core lists a share of the sites'
    folders: a task for each folder, as Spark plans it, takes far longer to start than
    to list one."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, spark.sparkContext.defaultParallelism)
    try:
        return spark.read.format("binaryFile").load(folder)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_site_files(spark: SparkSession, folder: str) -> DataFrame:
    """Long rows (site_id, channel, day, wh, tavg) of the history files in
    ``folder/site_id=N/``: a header with Date, tavg and the site's channels, then a
    line per day. Every cell gives a row, an empty one a null value.

    Headers differ and may hold quoted line breaks, so a file is read as a whole, by
    one task; it holds one site's days."""
    files = site_files(spark, folder).select(F.col("site_id").cast("long").alias("site_id"), "content")
    return files.mapInArrow(_cells_as_rows, "site_id long, channel string, day date, wh double, tavg double")


def read_wide_csv(spark, path: str) -> DataFrame:
    """A headed delimited file, every column read as text and cast later."""
    return spark.read.option("header", True).csv(path)


def unpivot_channels(
    wide: DataFrame, site_id: int | None = None, date_col: str = "Date", temp_col: str = "tavg"
) -> tuple[DataFrame, DataFrame]:
    """Long readings (site_id, channel, day, wh) and weather (site_id, day,
    tavg) from a wide table: every column but the date, the temperature and
    an optional ``site_id`` column is a channel."""
    site = F.col("site_id") if "site_id" in wide.columns else F.lit(site_id).cast("long")
    channels = [c for c in wide.columns if c not in (date_col, temp_col, "site_id")]
    base = wide.select(
        site.alias("site_id"),
        F.to_date(F.col(date_col)).alias("day"),
        *[F.col(f"`{c}`").cast("double").alias(c) for c in channels],
        F.col(temp_col).cast("double").alias("tavg") if temp_col in wide.columns else F.lit(None).cast("double").alias("tavg"),
    )
    long = base.unpivot(["site_id", "day"], [F.col(f"`{c}`") for c in channels], "label", "value").select(
        "site_id", normalize_channel("label").alias("channel"), "day", clean_value("value").alias("wh")
    )
    weather = base.select("site_id", "day", "tavg")
    return long, weather
