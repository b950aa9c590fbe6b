"""Helpers shared by the corpus operators: written tables, bounded filters and graph components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.session import new_run_dir
from lendspark.sources.tables import table_path

#: Bits of the membership filter: 512 rows of 4 KB, whatever the number of keys.
FILTER_BITS = 1 << 24


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no more than its own tasks.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bit(keys: Iterable[Column]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))


def probably_in(df: DataFrame, columns: list[str], keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``columns`` may occur in ``keys``; none that do is dropped.

    A bitmap of fixed size is broadcast, so that the exact join that follows
    shuffles few rows. With very many keys it lets more rows pass, never fewer.
    """
    bits = (keys.select(_bit(F.col(c) for c in columns).alias("_bit"))
            .groupBy(F.bitmap_bucket_number("_bit").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_map")))
    # Eight bytes of a bitmap at a time as a number, the first byte highest.
    numbers = F.transform(F.sequence(F.lit(0), F.lit(511)), lambda i: F.conv(F.hex(F.substr("_map", i * 8 + 1, F.lit(8))), 16, -10).cast("long"))
    bits = bits.select("_bucket", numbers.alias("_map"))
    bit = _bit(df[c] for c in columns)
    place = F.bitmap_bit_position(bit)
    number = F.get("_map", F.floor(place / 64).cast("int"))
    return (df.join(F.broadcast(bits), F.bitmap_bucket_number(bit) == bits["_bucket"])
            .where(F.getbit(number, (56 - place % 64 + 2 * (place % 8)).cast("int")) == 1)
            .drop("_bucket", "_map"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of the edges ``(a, b)``; component is its smallest node.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, below the smallest node that it knows.
    A node with very many neighbours is reduced to one minimum before the join,
    and each round starts from files in the shared folder.
    """
    def hang(pairs: DataFrame, keep: Column) -> DataFrame:
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(least, "u").where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))

    pairs = written(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct(), "edges")
    before = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        large = hang(both, F.expr("v > u")).where("u <> v").distinct()
        own = large.select("u", F.col("u").alias("v"))
        small = hang(large.union(own), F.expr("v <> m")).distinct()
        pairs = written(small, "edges")
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        pairs.select("v", "v").distinct())


def whole_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables in which no run of equal ``key`` is cut; the input is sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        if held and held[-1].column(key)[-1].as_py() != batch.column(key)[0].as_py():
            yield pa.Table.from_batches(held)
            held = []
        if len(changes):
            cut = int(changes[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def running_totals(df: DataFrame, order: list[Column], values: dict[str, Column]) -> DataFrame:
    """``df`` with, for each of ``values``, its sum over this row and all before it in ``order``.

    Rows are dealt out by ranges of the order; each range adds the totals of
    those before it, so no task sees more than its range. ``order`` has no ties.
    """
    dealt = written(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = (dealt.groupBy("_range").agg(*[F.sum(v).alias(f"_{k}") for k, v in values.items()])
              .select("_range", *[F.coalesce(F.sum(f"_{k}").over(before), F.lit(0)).alias(f"_{k}") for k in values]))
    return dealt.join(starts, "_range").select(
        *df.columns, *[(F.sum(v).over(within) + F.col(f"_{k}")).alias(k) for k, v in values.items()])


def sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), the same ones on every run."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(share * (1 << 30)))
