"""How the sources of a language differ in their words: sparse count vectors, compared exactly.

A ``CountVectorizer`` learns the terms that enough documents use and turns every
document into a sparse vector of counts. Vectors are summed by source, and each
language keeps the terms that enough of its own documents have.
Each source then has a smoothed share for every term of its language, as a whole
number of billionths, and two sources differ by the sum of ``(p - q)^2 / (p + q)``
over all terms, each rounded down. Terms that a source lacks all have the same
share, so only terms that occur are looked at one by one.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.llm.tables import written
from lendspark.session import new_run_dir

#: What separates terms: ASCII characters that are not letters.
_GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares are counted in billionths.
_UNIT = 1_000_000_000
#: No limit but that of the vectorizer's own type.
_MOST_TERMS = 2**31 - 1


def _filled(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _words(text: Column) -> Column:
    """All terms of a text, with an empty one where it starts or ends with a gap."""
    # Only A-Z are folded; ``lower`` does just that where all is ASCII, and is much faster.
    folded = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.split(folded, _GAPS)


def _fit(documents: DataFrame, min_documents: int) -> CountVectorizerModel:
    """The vectorizer of all languages at once: what enough documents of one language have, enough of all have."""
    # The vectorizer refuses an empty vocabulary, so an empty term is always in it.
    never = documents.sparkSession.range(min_documents).select(F.array(F.lit("")).alias("terms"))
    return CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_documents, vocabSize=_MOST_TERMS).fit(
        documents.select("terms").union(never))


def _vocabulary(model: CountVectorizerModel, spark: SparkSession) -> DataFrame:
    """``(index, term)`` of the vectorizer without the empty term, by way of its saved form."""
    path = new_run_dir(spark, "vocabulary")
    model.save(path)
    return spark.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("index", "term")).where("term <> ''")


def _share(count: Column) -> Column:
    """The smoothed share of a term with this count, in a row that has ``total`` and ``terms``."""
    unit = F.lit(_UNIT).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", unit * (count + 2), (F.col("total") + 2 * F.col("terms")).cast("decimal(20,0)"))


def _gap(p: str, q: str) -> str:
    return f"({p} - {q}) * ({p} - {q}) div ({p} + {q})"


def source_divergence(docs: DataFrame, min_documents: int = 10, top: int = 10, text_column: str = "text",
                      lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source differs from the others of its language.

    ``part`` is ``pair`` with every other source as ``item`` and the difference as
    ``value``, or ``term`` with the ``top`` terms that the source uses more than its
    language as a whole. The largest value has rank 1; ties go by item. Terms are
    runs of letters, where every character outside ASCII counts as a letter and
    only A-Z are folded; those in fewer than ``min_documents`` documents of a
    language are left out. NULL text, language and source count as empty;
    repeated rows count each time; a source without any terms is compared too.
    The vocabulary must fit the memory of one process.
    """
    lang, source = _filled(lang_column), _filled(source_column)
    documents = docs.select(lang.alias("lang"), source.alias("source"), _words(_filled(text_column)).alias("terms"))
    model = _fit(documents, min_documents)

    vectors = model.transform(documents).select("lang", "source", F.unwrap_udt("vector").alias("v"))
    found = written(vectors.select("lang", "source", F.explode(F.arrays_zip("v.indices", "v.values")).alias("c"))
                    .groupBy("lang", "source", F.col("c.indices").alias("index"))
                    .agg(F.sum(F.col("c.values").cast("long")).alias("count"), F.count("*").alias("documents")), "term-counts")
    kept = found.groupBy("lang", "index").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
    vocabulary = written(kept.join(_vocabulary(model, docs.sparkSession), "index").select("lang", "index", "term"), "terms")
    counts = found.join(vocabulary, ["lang", "index"]).select("lang", "source", "index", "count")

    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = written(docs.select(lang.alias("lang"), source.alias("source")).distinct()
                     .join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
                     .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"))
                     .withColumn("rest", F.when(F.col("terms") > 0, _share(F.lit(0)))), "sources")
    shares = written(counts.join(groups, ["lang", "source"]).select("lang", "source", "index", "count", _share(F.col("count")).alias("p")),
                     "shares")
    pairs, typical = _pairs(groups, shares), _typical(groups, shares, vocabulary, top)
    return pairs.unionByName(typical)


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Differences of all pairs of sources of a language.

    Starts from the difference of the terms that both lack, times all terms, and
    corrects it for the terms of each and again for those of both.
    """
    a = groups.select("lang", F.col("source").alias("a"), F.col("rest").alias("rest_a"), "terms")
    b = groups.select("lang", F.col("source").alias("b"), F.col("rest").alias("rest_b"))
    pairs = a.join(b, "lang").where("a <> b")
    lacked = _gap("rest_a", "rest_b")
    # Many terms of a source share the same few counts, so each share is compared once.
    own = shares.groupBy("lang", F.col("source").alias("a"), "p").agg(F.count("*").alias("n"))
    one = (own.join(pairs, ["lang", "a"]).groupBy("lang", "a", "b")
           .agg(F.expr(f"sum(n * ({_gap('p', 'rest_b')} - {lacked}))").alias("value")))
    left = shares.join(groups, ["lang", "source"]).select("index", "lang", F.col("source").alias("a"), F.col("p").alias("p"), F.col("rest").alias("rest_a"))
    right = left.select("lang", "index", F.col("a").alias("b"), F.col("p").alias("q"), F.col("rest_a").alias("rest_b"))
    both = (left.join(right, ["lang", "index"]).where("a < b").groupBy("lang", "a", "b")
            .agg(F.expr(f"sum({_gap('p', 'q')} - {_gap('p', 'rest_b')} - {_gap('rest_a', 'q')} + {lacked})").alias("value")))
    parts = (pairs.select("lang", "a", "b", F.expr(f"coalesce(terms * ({lacked}), 0)").alias("value"))
             .unionByName(one).unionByName(one.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
             .unionByName(both).unionByName(both.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")  # the other sources of one
    return (parts.groupBy("lang", F.col("a").alias("source"), F.col("b").alias("item")).agg(F.sum("value").alias("value"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank")))


def _typical(groups: DataFrame, shares: DataFrame, vocabulary: DataFrame, top: int) -> DataFrame:
    """The terms that a source uses most above their share in the whole language."""
    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    in_all = shares.groupBy("lang", "index").agg(F.sum("count").alias("in_all"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")  # cut to the top before the shuffle
    return (shares.join(in_all, ["lang", "index"]).join(whole, "lang").withColumn("q", _share(F.col("in_all"))).where("p > q")
            .join(vocabulary.select("lang", "index", F.col("term").alias("item")), ["lang", "index"])
            .select("lang", "source", F.lit("term").alias("part"), "item", F.expr(_gap("p", "q")).alias("value"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
