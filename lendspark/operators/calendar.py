"""The calendar dimension and date-key lookups.

The calendar holds one row per day between two bounds. It is generated with
``spark.range`` (one row per day, no driver-side loop) and extended by an anti
join, so existing days are never rewritten or deleted. It has about 366 rows
for each year, so Spark broadcasts it to lookups by its size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark import schemas as S
from lendspark.functions.dates import date_key


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def build_calendar(spark: SparkSession, start=S.CALENDAR_START, end=S.CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Raises ``ValueError`` when ``end`` is before ``start``.
    """
    start, end = _as_date(start), _as_date(end)
    if end < start:
        raise ValueError(f"calendar end {end} is before its start {start}")
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    cal = spark.range(days).select(d.alias("Date"))
    out = cal.select(
        date_key(F.col("Date")).alias("DateKey"),
        F.col("Date"),
        F.year("Date").cast("smallint").alias("Year"),
        F.quarter("Date").cast("tinyint").alias("Quarter"),
        F.month("Date").cast("tinyint").alias("Month"),
        F.date_format("Date", "MMMM").alias("MonthName"),
        F.dayofmonth("Date").cast("tinyint").alias("Day"),
        F.date_format("Date", "EEEE").alias("DayOfWeekName"),
    )
    return out


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Add the source rows whose key the target lacks; never update or delete."""
    return target.unionByName(source.join(target.select(*keys), keys, "left_anti"))


def extend_calendar(spark: SparkSession, dim_date: DataFrame | None, start=S.CALENDAR_START,
                    end=S.CALENDAR_END) -> DataFrame:
    """The calendar with every missing day of ``start..end`` added."""
    days = build_calendar(spark, start, end)
    if dim_date is None:
        return days
    return insert_missing(dim_date.select(*days.columns), days, ["DateKey"])


def lookup_date_key(df: DataFrame, dim_date: DataFrame, date_col: str, key_col: str) -> DataFrame:
    """Add ``key_col``: the calendar key of ``date_col``, NULL if the calendar lacks the day."""
    keys = dim_date.select(F.col("Date").alias("_lookup_date"), F.col("DateKey").alias(key_col))
    joined = df.join(keys, df[date_col] == keys["_lookup_date"], "left")
    return joined.drop("_lookup_date")


def keep_dated(df: DataFrame, key_col: str) -> DataFrame:
    """Rows whose date found a calendar key; the others are dropped."""
    return df.where(F.col(key_col).isNotNull())


def in_calendar(date: Column, start=S.CALENDAR_START, end=S.CALENDAR_END) -> Column:
    """True when ``date`` lies between the calendar bounds (NULL stays NULL)."""
    return date.between(F.lit(_as_date(start)), F.lit(_as_date(end)))
