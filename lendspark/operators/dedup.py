"""Keep one whole row per business key.

``latest_per_key`` numbers the rows of each key in a total order and keeps
the first. Spark plans ``row_number() == 1`` as a partial group limit before
the shuffle and a final one after it, so exact repeats and older versions are
dropped map-side and a key with many versions never ships them all.
NULL key values form one group, as in SQL ``PARTITION BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(df: DataFrame, keys: Sequence[str], leading: Sequence[str]) -> list[Column]:
    """Order "leading columns, then every other column in schema order",
    each descending with NULLs last.

    With the key columns excluded this is a total order over distinct rows, so
    the survivor never depends on row order or partitioning.
    """
    rest = [c for c in df.columns if c not in keys and c not in leading]
    return [F.col(c).desc_nulls_last() for c in [*leading, *rest]]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order_by``; every other row is dropped."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_version_rank", rank).where(F.col("_version_rank") == 1).drop("_version_rank")
