"""Mix sources to target weights by systematic sampling, with DataFrame functions only.

Each source gets a share of the budget by its weight, at most a multiple of its
own size. Its documents stand in a fixed order, stratified by size; each adds
its expected number of copies to a running sum that starts at one random offset, and a
document is emitted once for every integer that its step crosses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm.tables import running_totals

#: The documents of one source and size class are dealt over so many blocks.
BLOCKS = 64


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share
    ``budget`` times all sizes. A target stops at ``most`` times its source's
    size and the others share the excess by weight. With sources sorted by the level
    at which they stop, each one's level follows from the sums before it.
    """
    own = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_totals(own, [F.col("source").asc_nulls_last()], {"rank": F.lit(1)})
    turn = (F.col("rank") - 1) % len(weights)
    weighed = ranked.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn.cast("int")])
    weighed = weighed.withColumn("stop", most * F.col("source_size") / F.col("weight"))
    filled = running_totals(weighed, [F.col("stop"), F.col("rank")],
                            {"full": most * F.col("source_size"), "weights": F.col("weight")})
    totals = own.agg(F.sum("source_size").alias("size")).crossJoin(  # one row beside one row
        weighed.agg(F.sum("weight").alias("weight"))).first()
    if totals["size"] is None:
        return filled.select("source", "source_size", F.lit(0.0).alias("target"))
    level = (budget * totals["size"] - F.col("full") + most * F.col("source_size")) / (
        totals["weight"] - F.col("weights") + F.col("weight"))
    found = filled.where(level <= F.col("stop")).agg(F.min_by(level, F.struct("stop", "rank"))).first()[0]
    shared = F.col("weight") * F.lit(float("inf") if found is None else found)
    return filled.select("source", "source_size", F.least(most * F.col("source_size"), shared).alias("target"))


def with_copies(docs: DataFrame, targets: DataFrame, size: Column, seed: int = 0,
                id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes the row).

    Columns of ``docs`` with these names are replaced. The result depends on the
    rows and the seed alone. Rows with a NULL source form a source of their own.
    """
    added = ("size", "source_size", "target", "copies")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), size.alias("size"))
    source = F.col(f"row.{source_column}")
    class_ = F.floor(F.log2(F.col("size") + 1) * 16).cast("int")
    known = (rows.join(targets, source.eqNullSafe(targets["source"]))
             .withColumn("source_key", F.xxhash64(source.isNull(), source))
             .withColumn("class", class_)
             .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), f"row.{id_column}"), F.lit(BLOCKS))))
    place = ["source_key", "class", "block"]
    # One row for each size class and block of a source.
    earlier = Window.partitionBy("source_key").orderBy("class", "block").rowsBetween(Window.unboundedPreceding, -1)
    counts = (known.groupBy(*place).agg(F.count("*").alias("n"))
              .select(*place, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy(*place).orderBy("size", f"row.{id_column}")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_key"), F.lit(1 << 20)) / (1 << 20)
    place_of = (F.col("before") + F.row_number().over(within)).cast("double")
    return (known.join(counts, place)
            .withColumn("place", place_of).withColumn("rate", rate).withColumn("offset", offset)
            .withColumn("copies", F.least(F.floor(F.col("place") * F.col("rate") + F.col("offset"))
                                          - F.floor((F.col("place") - 1) * F.col("rate") + F.col("offset")),
                                          F.ceil("rate")).cast("long"))
            .select(*[F.col(f"row.{c}") for c in docs.columns if c not in added], *added))
