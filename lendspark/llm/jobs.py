"""The corpus operators applied to a folder of tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import licenses
from lendspark.llm.byte_bpe import decoded, encoded
from lendspark.llm.decontaminate import find_passages
from lendspark.llm.divergence import source_divergence
from lendspark.llm.fill_in_middle import fill_in_middle, restored
from lendspark.llm.fingerprints import fingerprints
from lendspark.llm.language import fit_language, with_language
from lendspark.llm.line_dedup import deduplicated
from lendspark.llm.mixing import source_targets, with_copies, word_count
from lendspark.llm.near_dedup import near_duplicates
from lendspark.llm.quality import fit_quality, with_quality
from lendspark.llm.tables import probably_in, read, sampled, written
from lendspark.llm.token_lengths import length_histogram
from lendspark.llm.toxicity import fit_toxicity, with_toxicity

#: Labelled documents that a classifier learns from at most, a sample of those outside the held-out part.
TRAINING_ROWS = 20_000


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, kept out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def _marked(scores: DataFrame, *columns: str) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), *columns)


def training_sample(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``(text, label)`` of a bounded sample of labelled documents outside the held-out part."""
    chosen = labels.where(~held_out(F.col("doc_id"))).where(F.col(label).isNotNull()).select("doc_id", label)
    chosen = written(sampled(chosen, "doc_id", TRAINING_ROWS).groupBy("doc_id").agg(F.max(label).alias(label)), "chosen")
    return probably_in(docs.select("doc_id", "text"), ["doc_id"], chosen).join(chosen, "doc_id").select("text", label)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of all documents and of edited copies, with their likeness."""
    return fingerprints(read(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents, with the words that differ from the standard notice."""
    return licenses.license_notices(read(spark, folder, "documents"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Token lengths of all documents; the vocabulary lies in the folder that TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return length_histogram(read(spark, folder, "documents"), ranks)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents contain benchmark items, with up to 8 percent of edits."""
    return find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat, exactly or nearly, an earlier line of the corpus."""
    return deduplicated(read(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles agree to 80 percent or more."""
    return near_duplicates(read(spark, folder, "documents"), width=4, similarity=0.8)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150 percent of the corpus takes from each document."""
    docs = read(spark, folder, "documents")
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = with_copies(sizes, source_targets(sizes), F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from documents outside the held-out part."""
    docs = read(spark, folder, "documents")
    training = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    chosen = sampled(training, "doc_id", TRAINING_ROWS)
    return _marked(with_language(docs, fit_language(chosen)), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learned from labelled ones outside the held-out part and as many unlabelled."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    others = docs.where(~held_out(F.col("doc_id"))).select("doc_id").distinct().join(known, "doc_id", "left_anti")
    # Apart from each other, as few documents of a large corpus have labels.
    chosen = written(sampled(known, "doc_id", TRAINING_ROWS).unionByName(
        sampled(others, "doc_id", TRAINING_ROWS), allowMissingColumns=True), "chosen")
    sample = probably_in(docs, ["doc_id"], chosen).join(chosen, "doc_id")
    return _marked(with_quality(docs, fit_quality(sample)), "content_score", "metadata_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learned from labelled documents outside the held-out part."""
    docs = read(spark, folder, "documents")
    model = fit_toxicity(training_sample(docs, read(spark, folder, "labels"), "toxic"))
    return _marked(with_toxicity(docs, model), "score", "predicted")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of each document and of the bytes that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = encoded(read(spark, folder, "documents"), ranks).select(
        F.struct("doc_id", "n_tokens", "inner_starts", F.sha2("tokens", 256).alias("ids_sha256")).alias("row"), "tokens")
    return decoded(tokens, ranks, id_column="row").select(
        "row.doc_id", "row.n_tokens", "row.ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"), "row.inner_starts")


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for filling in the middle, with digests of the result and of the text rebuilt from it."""
    return fill_in_middle(read(spark, folder, "documents")).select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms that set each one apart."""
    return source_divergence(read(spark, folder, "documents"))
