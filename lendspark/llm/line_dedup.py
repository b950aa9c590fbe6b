"""Keep one line of each group of equal or similar lines in a corpus.

Lines compare in lower case without outer white space, by the Jaccard index of
their sets of five-character shingles, one from every character. To find lines that
may be alike, longer pieces are sampled that begin with certain characters, and
distinct lines are dealt down trees by their minwise ones until all members of a node
can be compared. Pairs are confirmed on their full sets. Confirmed links are joined
into components, of which the first line stays. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm.near_dedup import small_nodes
from lendspark.llm.tables import connected_components, probably_in, written

#: Characters of a shingle; a shorter line is one shingle.
WIDTH = 5
#: Trees, and the minwise shingles that their first branches take at once: single ones are common to very many lines.
TREES, FIRST = 10, 3
#: Largest node whose members are all compared, and the share of equal minwise shingles that makes a link almost certain.
NODE_SIZE, SURE = 512, 0.95
#: Pairs with a smaller share of equal minwise shingles are not looked at; those of similarity 0.8 rarely have so few.
LEAST_ALIKE = 0.3

#: Sampled pieces of nine characters begin with white space, a sign, a digit, an e or a character outside ASCII: some in any script.
_SAMPLED = r"(?s)(?=([^a-df-z].{8}))"
#: The hashes of 32 bits in equal parts, one for each tree.
_STARTS = [-(1 << 31) + k * ((1 << 32) // TREES) for k in range(TREES)]


def _plain(line: Column) -> Column:
    return F.lower(F.btrim(line, F.lit(" \t\r\f\v")))


def _shingles(line: Column) -> Column:
    """Hashes of the distinct shingles of a line."""
    def hashes(letters: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.octet_length(letters) - 4 * WIDTH, F.lit(0)) + 1, F.lit(4))
        return F.transform(places, lambda k: F.xxhash64(F.substr(letters, k, F.lit(4 * WIDTH))))

    # Four bytes for each character, so that any place is found at once; made once for a line, as the item of an array.
    return F.array_distinct(F.flatten(F.transform(F.array(F.encode(line, "UTF-32")), hashes)))


def _with_tokens(lines: DataFrame) -> DataFrame:
    """``lines`` with ``tokens``: for each tree the ``FIRST`` sampled shingles whose hashes follow its start, in a circle."""
    # With white space around it, each line has one at least.
    sampled = F.regexp_extract_all(F.concat(F.lit(" "), "plain", F.lit(" " * 8)), F.lit(_SAMPLED), F.lit(1))
    hashes = F.transform(sampled, lambda x: F.hash(x))
    starts = F.array(*[F.lit(x).cast("int") for x in _STARTS])
    # A start that is also a hash would stand twice among them.
    rows = lines.withColumn("own", F.sort_array(F.array_except(hashes, starts)))
    rows = rows.withColumn("own", F.when(F.size("own") > 0, F.col("own")).otherwise(F.array(F.lit(0))))
    rows = rows.withColumn("all", F.sort_array(F.concat("own", starts))).withColumn("circle", F.concat(*["own"] * (FIRST + 1)))
    tokens = F.concat(*[F.slice("circle", F.array_position("all", F.lit(x).cast("int")).cast("int") - k, FIRST) for k, x in enumerate(_STARTS)])
    return rows.withColumn("tokens", tokens).drop("own", "all", "circle")


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(id, row, place, plain, line)`` of every line that is not blank.

    ``row`` tells apart rows that share an id; rows equal in both id and text count as one.
    """
    id_, text = F.col(id_column), F.col(text_column)
    # Hashed before the text is split, so once for each text and not for each line.
    rows = docs.select(id_.alias("id"), F.xxhash64(id_, text).alias("row"), F.split(text, "\n").alias("lines"))
    return (rows.select("id", "row", F.posexplode("lines").alias("place", "line"))
            .withColumn("plain", _plain(F.col("line"))).where("plain <> ''").withColumn("line", F.xxhash64("plain")))


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose full sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("line").alias(side), F.col("plain").alias(f"text_{side}")), side)
    sets = pairs.select("a", "b", _shingles(F.col("text_a")).alias("x"), _shingles(F.col("text_b")).alias("y"))
    sized = sets.select("a", "b", F.size(F.array_intersect("x", "y")).alias("both"), (F.size("x") + F.size("y")).alias("sum"))
    return sized.where(100 * F.col("both") >= round(100 * similarity) * (F.col("sum") - F.col("both"))).select("a", "b")


def _linked(lines: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """``(line, component)`` for each distinct line, by hash, that is linked with another one."""
    classes = written(signed.select(F.col("line").alias("digest"), "tokens").dropDuplicates(["digest"]), "distinct-lines")
    nodes = small_nodes(classes, TREES, FIRST, None, NODE_SIZE, SURE)
    members = Window.partitionBy("node")  # at most NODE_SIZE
    nodes = written(nodes.select("node", "digest", F.min("digest").over(members).alias("first"), F.count("*").over(members).alias("size")),
                    "small-nodes")
    wanted = nodes.select(F.col("digest").alias("line")).distinct()
    # An inner join, as Spark would move a semi join before the filter.
    texts = written(probably_in(lines.select("line", "plain"), ["line"], wanted).join(wanted, "line").dropDuplicates(["line"]), "line-texts")

    # First each member with the first of its node, which links nearly all near copies; then all pairs that are still apart.
    stars = nodes.where("digest <> first").select(F.col("first").alias("a"), F.col("digest").alias("b")).distinct()
    found = written(_confirmed(stars, texts, similarity), "line-links")
    parts = connected_components(found)
    apart = (nodes.where("size > 2").join(parts.withColumnRenamed("node", "digest"), "digest", "left")
             .select("node", "digest", F.coalesce("component", "digest").alias("part"))
             .withColumn("apart", F.min("part").over(members) < F.max("part").over(members)).where("apart").join(classes, "digest"))
    a, b = (apart.select("node", *[F.col(c).alias(f"{c}_{side}") for c in ("digest", "tokens", "part")]) for side in "ab")
    alike = F.aggregate(F.zip_with("tokens_a", "tokens_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda x, y: x + y)
    pairs = (a.join(b, "node").where("digest_a < digest_b and part_a <> part_b").where(alike >= LEAST_ALIKE * TREES * FIRST)
             .select(F.col("digest_a").alias("a"), F.col("digest_b").alias("b")).distinct())
    more = written(_confirmed(pairs, texts, similarity), "line-links")
    if not more.isEmpty():
        parts = connected_components(found.union(more))
    return parts.select(F.col("node").alias("line"), "component")


def deduplicated(docs: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the text reduced to the lines that stay, and ``removed_lines``.

    Of each component the line with the smallest id (NULL first) and place
    stays. Blank lines stay. NULL texts stay NULL. A text whose lines all go
    becomes empty. A column named ``removed_lines`` is replaced.
    """
    texts = _lines(docs, id_column, text_column)
    lines = written(_with_tokens(texts).select("id", "row", "place", "line", "tokens"), "lines")
    linked = _linked(texts, lines, similarity)
    repeated = lines.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    groups = written(repeated.join(linked, "line", "full").select("line", F.coalesce("component", "line").alias("component")),
                     "line-groups")
    members = written(probably_in(lines, ["line"], groups).join(groups, "line")
                      .select("component", "row", "place", F.struct("id", "row", "place").alias("at")), "line-members")
    first = members.groupBy("component").agg(F.min("at").alias("at")).select("at.row", "at.place")
    gone = written(members.select("row", "place").distinct().join(first, ["row", "place"], "left_anti")
                   .groupBy("row").agg(F.collect_set("place").alias("gone")), "lines-gone")  # of one document

    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(id_column, text_column).alias("row")).join(gone, "row", "left")
    rows = rows.withColumn("lines", F.when(F.col("gone").isNotNull(), F.split(f"doc.{text_column}", "\n")))
    rows = rows.withColumn("left", F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone")))
    left = F.array_join(F.transform("left", lambda place: F.get("lines", place)), "\n")
    kept = F.when(F.col("gone").isNull(), F.col(f"doc.{text_column}")).otherwise(left).alias(text_column)
    return rows.select(*[kept if c == text_column else F.col(f"doc.{c}") for c in docs.columns if c != "removed_lines"],
                       F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))
