"""Joins of rows with what was known at their moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_known(
    rows: DataFrame, versions: DataFrame, keys: list[str], at: str, since: str, ties: tuple[str, ...] = (), before: bool = False, spread: int = 1
) -> DataFrame:
    """``rows`` with ``known``: of the versions with a row's ``keys``, the one with the
    latest ``since`` not after the row's ``at`` (with ``before``: earlier than it), then
    the greatest ``ties``. It is null where nothing was known yet.

    Both sides are sorted together by time, so the work grows with their sum and not
    with rows times versions. Where very many rows share a key, ``spread`` deals them
    over so many tasks, each with a copy of the key's versions."""
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(spread)).cast("int")
    asking = rows.select(*keys, part.alias("part"), F.col(at).alias("moment"), F.lit(not before).alias("later"), F.struct(*rows.columns).alias("row"))
    told = versions.dropna(subset=keys).select(
        *keys,
        F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"),
        F.col(since).alias("moment"),
        F.lit(before).alias("later"),
        F.struct(*(c for c in versions.columns if c not in keys)).alias("version"),
    )
    in_time = Window.partitionBy(*keys, "part").orderBy("moment", "later", *(f"version.{c}" for c in ties))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.last("version", ignorenulls=True).over(so_far).alias("known")
    return asking.unionByName(told, allowMissingColumns=True).select("row", known).where("row is not null").select("row.*", "known")
