"""From raw documents to a training mix, in stages that each write their result.

``run(spark, folder)`` takes ``documents`` through ``STAGES``. A stage starts
from the files of the one before it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.decontaminate import without_passages
from lendspark.llm.jobs import training_sample
from lendspark.llm.line_dedup import deduplicated
from lendspark.llm.mixing import source_targets, with_copies, word_count
from lendspark.llm.near_dedup import near_duplicates
from lendspark.llm.tables import read, written
from lendspark.llm.toxicity import fit_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic.

    Rows are judged by their text alone: repeated rows fare alike, and NULL and empty texts stay.
    """
    return without_toxic(docs, fit_toxicity(training_sample(docs, read(spark, folder, "labels"), "toxic")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all equal or similar lines; documents of which nothing is left go.

    The line with the smallest ``doc_id`` (NULL first) and place stays. Documents
    without any lines, NULL texts included, stay. Rows that repeat both id and text count as one and stay together.
    """
    named = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "doc_id", "text")
    kept = deduplicated(named).where("removed_lines = 0 or btrim(text, ' \n\t\r') <> ''")
    n_chars = F.coalesce(F.char_length("text"), F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    changed = {"text": F.col("text"), "n_chars": n_chars}
    return kept.select(*[(changed[c] if c in changed else F.col(f"doc.{c}")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    The row with the smallest ``doc_id`` (NULL first) stays, of equal ids the one with
    the smaller text hash. Of rows that repeat both id and text one stays. Texts without words have no duplicates.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key"), "text")
    found = written(near_duplicates(keyed, id_column="key"), "near-duplicates")
    gone = found.where("not kept").select("key").distinct()
    repeated = found.where("kept and n_shingles > 0").groupBy("key").count().where("count > 1").select("key")
    single = keyed.join(gone.union(repeated), "key", "left_anti").select("doc.*")
    return single.union(keyed.join(repeated, "key").groupBy("key").agg(F.min("doc").alias("doc")).select("doc.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Rows are judged by their text alone: repeated rows fare alike, and NULL and empty texts stay.
    """
    return without_passages(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their targets; ``copy`` counts the repeats.

    A NULL source is a source of its own. Texts without words take no room in the
    mix; they stay once for each copy drawn. Repeated rows are drawn one by one. A column ``copy`` is replaced.
    """
    size = word_count(F.col("text"))
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("doc"))
    mixed = with_copies(rows, source_targets(docs.select("source", size.alias("size"))), word_count(F.col("doc.text")))
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        *[f"doc.{c}" for c in docs.columns if c != "copy"], "copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
