"""Column expressions shared by the operators. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.config import ACTUAL_PRICE_INDICATOR, PRICE_INDICATORS


def normalize_channel(col: Column | str) -> Column:
    """Channel label trimmed of surrounding white space and lower-cased;
    interior spaces and non-ASCII characters are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def clean_value(col: Column | str) -> Column:
    """Energy value, with null, NaN and negative values read as missing (null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | F.isnan(c) | (c < 0), F.lit(None).cast("double")).otherwise(c)


def nan_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def parse_day_arg(col: Column | str) -> Column:
    """A typed date argument as a date: valid only when, trimmed, it reads
    YYYY-MM-DD and names a real calendar day; otherwise null."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def day_of_week(day: Column | str) -> Column:
    """Monday 0 .. Sunday 6."""
    d = F.col(day) if isinstance(day, str) else day
    return F.weekday(d)


def calendar_columns(day: str = "day") -> dict[str, Column]:
    d = F.col(day)
    dow = day_of_week(d)
    return {
        "day_of_week": dow,
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
        "month": F.month(d),
        "day_of_month": F.dayofmonth(d),
        "quarter": F.quarter(d),
    }


def price_indicator(price_type: Column | str) -> Column:
    """Indicator a price type reads; unknown text reads the regulated price."""
    t = F.col(price_type) if isinstance(price_type, str) else price_type
    pairs = []
    for name, indicator in PRICE_INDICATORS.items():
        pairs += [F.lit(name), F.lit(indicator)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), t), F.lit(ACTUAL_PRICE_INDICATOR)).cast("int")


def parse_horizon(col: Column | str) -> Column:
    """Horizon text as an integer, null when it is not a plain integer."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(r"^[+-]?[0-9]{1,9}$"), c.cast("int"))
