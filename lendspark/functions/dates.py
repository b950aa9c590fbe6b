"""Date key arithmetic. A date key is the integer ``YYYYMMDD``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date: Column) -> Column:
    """``YYYYMMDD`` of a date as an integer."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def key_year(key: Column) -> Column:
    return F.floor(key / 10000).cast("int")


def key_month(key: Column) -> Column:
    return F.pmod(F.floor(key / 100), F.lit(100)).cast("int")


def key_quarter(key: Column) -> Column:
    return F.floor((key_month(key) + 2) / 3).cast("int")


def key_day(key: Column) -> Column:
    return F.pmod(key, F.lit(100)).cast("int")


def key_to_date(key: Column) -> Column:
    """The date of a ``YYYYMMDD`` key; NULL when the key is not a real date."""
    return F.try_to_date(F.format_string("%08d", key), "yyyyMMdd")


GRAIN_COLUMNS = {
    "day": ("Year", "Month", "Day"),
    "month": ("Year", "Month"),
    "quarter": ("Year", "Quarter"),
    "year": ("Year",),
}


def key_parts(key: Column, grain: str) -> list[Column]:
    """The period columns of a date key at a grain: day, month, quarter or year."""
    parts = {"Year": key_year, "Quarter": key_quarter, "Month": key_month, "Day": key_day}
    if grain not in GRAIN_COLUMNS:
        raise ValueError(f"unknown grain {grain!r}; use one of {sorted(GRAIN_COLUMNS)}")
    return [parts[name](key).alias(name) for name in GRAIN_COLUMNS[grain]]
