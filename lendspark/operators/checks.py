"""Constraint checks as jobs that return the violating values.

Parquet tables accept anything, so the warehouse's keys, relationships,
required columns and text limits are enforced by these checks before a load
publishes. Each returns a small DataFrame of violations; an empty result
means the constraint holds. Children are aggregated per value before the
anti join, so a hot foreign key value (one customer holding a large share of
loans) is counted map-side and reaches the join as a single row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a value in every required column."""
    return df.dropna(how="any", subset=list(cols))


def as_text(col: Column) -> Column:
    """A key value as exact text (numbers in decimal)."""
    return col.cast("string")


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values occurring in two or more rows, with ``occurrences``. NULL keys are skipped."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return (present.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                      bounded_parent: bool = False) -> DataFrame:
    """Child values without a parent, with ``row_count``; NULL children pass.

    By default child rows are counted per value first (a partial aggregate,
    so a hot value reaches the join as one row) and then anti-joined. With
    ``bounded_parent`` (a parent whose size is bounded by construction, such
    as the calendar) the parent is broadcast and the anti join runs first,
    map-side, so only violating rows are ever shuffled.
    """
    present = child.where(F.col(child_col).isNotNull()).select(F.col(child_col).alias("_child_value"))
    parents = parent.select(F.col(parent_col).alias("_parent_value")).where(F.col("_parent_value").isNotNull())
    if bounded_parent:
        orphans = present.join(F.broadcast(parents), present["_child_value"] == parents["_parent_value"],
                               "left_anti")
        return orphans.groupBy("_child_value").agg(F.count(F.lit(1)).alias("row_count"))
    values = present.groupBy("_child_value").agg(F.count(F.lit(1)).alias("row_count"))
    return values.join(parents, values["_child_value"] == parents["_parent_value"], "left_anti")


def count_column_violations(df: DataFrame, required: Sequence[str], limits: Mapping[str, int]) -> DataFrame:
    """``(column_name, rule, violations)`` for each required column and text limit, 0 included.

    One aggregate over the table, which only reads the columns with rules.
    """
    rules = [(c, "required", F.col(c).isNull()) for c in required]
    rules += [(c, "too_long", F.length(c) > n) for c, n in limits.items()]
    counts = df.agg(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                                       F.count_if(broken).cast("bigint").alias("violations"))
                              for c, rule, broken in rules]).alias("counts"))
    return counts.select(F.inline("counts"))
