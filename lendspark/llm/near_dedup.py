"""Near-duplicate documents by a chosen-path similarity join over word-shingle sets.

Every document becomes the set of its word shingles. Documents with the same
set form one class. Classes are dealt down several independent trees: at each
node a class goes to the branch of its minwise token, until a node is small
enough to compare all its members. Members that look alike by their sketches
are then compared on their full sets, and links of at least the asked
similarity are joined into components.

Two sets of similarity ``s`` share a branch with probability ``s``, so in a deep
tree most similar pairs would part. From the third level on, a quarter of the nodes
therefore branch twice, by two tokens: at 0.8 a pair then shares as many branches
at each level as at the one before, and so do the rows. A node that keeps nearly all
its members holds near copies, which stay together anyway: it branches once, by several tokens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.llm.shingles import mix, shingle_sets, text_pieces
from lendspark.llm.tables import connected_components, probably_in, whole_runs, written

TREES = 10
#: Minwise tokens of a set: paths follow them, and sketches compare their low bytes.
TOKENS = 96
#: Largest node whose members are all compared.
NODE_SIZE = 4096
#: A node that keeps this share of its members over one level holds near copies; if it can't be cut, it branches by so many tokens at once.
KEPT, STEPS = 0.9, 6
#: Sets whose minwise tokens agree so much are almost certainly linked at 0.8 (two standard deviations).
SURE = 0.87
#: Sketches must agree so much less than the asked similarity (over five standard deviations).
SLACK = 0.2

_FACTORS = mix(np.arange(TOKENS, dtype=np.uint64), 11) | np.uint64(1)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (_FACTORS[:, None] * shingles[at : at + 1024]).min(axis=1), out=least)
    return least >> np.uint64(16)


def _signed(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Signatures of ``(id, text)``, made for a few megabytes of text at a time."""
    for batch in (piece for whole in batches for piece in text_pieces(whole)):
        sizes, digests, tokens, sketches = [], [], [], []
        for shingles in shingle_sets(batch.column(1), width):
            least = _minima(shingles) if len(shingles) else None
            sizes.append(len(shingles))
            digests.append(None if least is None else _digest(shingles))
            tokens.append(None if least is None else least.astype(np.uint32).tobytes())
            sketches.append(None if least is None else least.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(tokens, pa.binary()), pa.array(sketches, pa.binary())],
            ["id", "n_shingles", "digest", "tokens", "sketch"])


def shingle_signatures(docs: DataFrame, width: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, digest, tokens, sketch)`` of each row; the last three are NULL without words."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _signed(batches, width),
                           f"id {kind}, n_shingles long, digest binary, tokens binary, sketch binary")


def _tokens(first: Column, width: int | None, count: int = 1) -> Column:
    """``count`` tokens from the column ``tokens``: ``width`` bytes each, or items of an array without a width."""
    if width is None:
        return F.slice("tokens", first + 1, F.lit(count))
    return F.substr("tokens", first * width + 1, F.lit(count * width))


def _token_count(width: int | None) -> Column:
    return F.size("tokens") if width is None else (F.octet_length("tokens") / width).cast("int")


def small_nodes(classes: DataFrame, trees: int = TREES, first: int = 1, width: int | None = 4,
                node_size: int | None = None, sure: float = SURE) -> DataFrame:
    """``(node, digest)`` after branching: nodes of 2 to ``node_size`` (``NODE_SIZE``) members in every tree.

    ``tokens`` has ``width`` bytes for each token, or is an array of them. The root of each tree branches by
    ``first`` tokens at once; a class needs ``trees * first`` tokens at least.
    """
    most = node_size or NODE_SIZE

    def token(branch: int) -> Column:
        return _tokens(F.pmod(F.xxhash64("node", F.lit(branch)), _token_count(width)).cast("int"), width)

    roots = F.array(*[F.xxhash64(F.lit(t), _tokens(F.lit(t * first), width, first)) for t in range(trees)])
    front = classes.select("digest", F.explode(roots).alias("node"), F.lit(None).cast("long").alias("parent"))
    found, level = None, first
    while True:
        # The least and the greatest member are all of a node of two, so only larger nodes are looked up again.
        sizes = written(front.groupBy("node").agg(F.count("*").alias("size"), F.min("digest").alias("a"), F.max("digest").alias("b"))
                        .where("size > 1"), "node-sizes")
        pairs = (sizes.where("size = 2").groupBy("a", "b").agg(F.min("node").alias("node"))  # once for all trees
                 .select("node", F.explode(F.array("a", "b")).alias("digest")))
        more = sizes.where("size > 2").select("node", "size")
        sized = written(probably_in(front, ["node"], more).join(more, "node"), "nodes")
        small = pairs.union(sized.where(F.col("size") <= most).select("node", "digest"))
        found = small if found is None else found.union(small)
        kept = F.coalesce(F.col("size") > KEPT * F.col("parent"), F.lit(False))
        large = sized.where(F.col("size") > most).withColumn("kept", kept)
        if large.isEmpty():
            return found
        if level > first:
            blocks = written(_blocks(large.where("kept"), classes, width, most, sure), "blocks")
            found = found.union(blocks.select("node", "digest"))
            large = large.join(blocks.select(F.col("whole").alias("node")).distinct(), "node", "left_anti")
        once = F.when(F.col("kept"), F.xxhash64("node", *[token(k) for k in range(STEPS)])).otherwise(F.xxhash64("node", token(0)))
        twice = ~F.col("kept") & (F.pmod(F.xxhash64("node", F.lit("second")), F.lit(4)) == 0)
        branches = F.array(once, *[F.when(twice, F.xxhash64("node", F.lit(1), token(1)))] * (level > 1))
        front = (large.join(classes.select("digest", "tokens"), "digest")
                 .select("digest", F.explode(F.array_compact(branches)).alias("node"), F.col("size").alias("parent")))
        level += 1


def _blocks(large: DataFrame, classes: DataFrame, width: int | None, most: int, sure: float) -> DataFrame:
    """``(whole, node, digest)``: nodes of near copies dealt into small blocks; nodes that can't be are left out.

    The members that are surely linked with a node's first one are in one component
    with it, so they may be dealt out, each block with that first member. The others
    must meet everyone and stand in every block; a node with many of them isn't cut.
    """
    places = F.sequence(F.lit(0), _token_count(width) - 1)
    tokens = (large.join(classes.select("digest", "tokens"), "digest")
              .withColumn("tokens", F.transform(places, lambda place: _tokens(place, width))))
    first = tokens.groupBy("node").agg(F.min_by("tokens", "digest").alias("first"), F.min("digest").alias("least"))
    alike = F.aggregate(F.zip_with("tokens", "first", lambda a, b: (a == b).cast("int")), F.lit(0), lambda a, b: a + b)
    told = tokens.join(first, "node").select("node", "digest", "size", (alike >= sure * F.size("tokens")).alias("sure"),
                                             (F.col("digest") == F.col("least")).alias("is_first"))
    cut = told.groupBy("node").agg(F.count_if(~F.col("sure")).alias("others")).where(F.col("others") < most // 2)
    blocks = F.ceil(F.col("size") / (most // 2))
    everywhere = F.sequence(F.lit(0).cast("long"), blocks - 1)
    own = F.array(F.pmod(F.xxhash64("node", "digest"), blocks))
    return (told.join(cut, "node").withColumn("block", F.explode(F.when(F.col("sure") & ~F.col("is_first"), own).otherwise(everywhere)))
            .select(F.col("node").alias("whole"), F.xxhash64("node", "block").alias("node"), "digest"))


def _groups(table: pa.Table, least: float, kind: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each row whose sketch is like that of another one in its node, and the rows."""
    nodes = table.column("node").to_numpy()
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=kind).reshape(len(nodes), -1)
    group, at, step = np.arange(len(nodes)), np.arange(len(nodes)), 1
    while True:
        at = at[at + step < len(nodes)]
        at = at[nodes[at] == nodes[at + step]]
        if not len(at):
            break
        left = at[group[at] != group[at + step]]  # of one group already, if equal
        left = left[(sketch[left] == sketch[left + step]).sum(axis=1) >= least * sketch.shape[1]]
        while len(left):
            a, b = group[left], group[left + step]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (group[group] != group).any():
                group = group[group]
            left = left[group[left] != group[left + step]]
        step += 1
    return group, np.flatnonzero(np.bincount(group)[group] > 1)


def look_alikes(nodes: DataFrame, sketches: DataFrame, similarity: float, kind: type = np.uint8) -> DataFrame:
    """``(members, digest)``: groups of classes that may be linked; a group met in many trees appears once.

    ``sketches`` has ``(digest, sketch)``: minwise values, each a number of the NumPy type ``kind``.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "node"):
            group, rows = _groups(table, similarity - SLACK, kind)
            digests = table.column("digest").take(pa.array(rows)).combine_chunks()
            if pa.types.is_integer(digests.type):
                halves = digests.to_numpy().view(np.uint64)
            else:
                halves = np.frombuffer(b"".join(digest[:8] for digest in digests.to_pylist()), dtype=np.uint64)
            sums = np.zeros(len(group), dtype=np.uint64)
            np.add.at(sums, group[rows], mix(halves))
            yield pa.RecordBatch.from_arrays([pa.array(sums[group[rows]].view(np.int64)), digests], ["members", "digest"])

    return (nodes.join(sketches, "digest").select("node", "digest", "sketch")
            .repartition("node").sortWithinPartitions("node")
            .mapInArrow(compare, f"members long, digest {nodes.schema['digest'].dataType.simpleString()}").distinct())


def packed_sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=np.uint64) for x in column.to_pylist()]


def _linked(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    if min(len(a), len(b)) < similarity * max(len(a), len(b)):
        return False
    every = np.concatenate([a, b])
    every.sort()
    both = np.count_nonzero(every[1:] == every[:-1])
    return 100 * both >= round(100 * similarity) * (len(every) - both)


def _links(batches: Iterable[pa.RecordBatch], similarity: float,
           unpack: Callable[[pa.ChunkedArray], list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Verified links within each group, leaving out those between members already connected."""
    for table in whole_runs(batches, "members"):
        groups = table.column("members").to_numpy()
        digests = table.column("digest").to_pylist()
        sets = unpack(table.column("shingles"))
        bounds = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(groups)]
        a, b = [], []
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start == 2:  # most groups
                if _linked(sets[start], sets[start + 1], similarity):
                    a.append(digests[start + 1])
                    b.append(digests[start])
                continue
            label, sizes = np.arange(end - start), np.array([len(x) for x in sets[start:end]])
            starts = np.cumsum(sizes) - sizes
            shingles, codes = np.unique(np.concatenate(sets[start:end]), return_inverse=True)
            codes, own = codes.astype(np.int32), np.zeros(len(shingles), dtype=bool)
            for i in range(end - start - 1):  # with all later ones; near copies are linked with the first
                later = slice(i + 1, None)
                open_ = label[later] != label[i]
                open_ &= np.minimum(sizes[later], sizes[i]) >= similarity * np.maximum(sizes[later], sizes[i])
                if not open_.any():
                    continue
                mine = codes[starts[i] : starts[i + 1]]
                own[mine] = True
                both = np.add.reduceat(own[codes[starts[i + 1] :]], starts[later] - starts[i + 1], dtype=np.int64)
                own[mine] = False
                open_ &= 100 * both >= round(100 * similarity) * (sizes[later] + sizes[i] - both)
                for j in (np.flatnonzero(open_) + i + 1).tolist():
                    if label[i] != label[j]:
                        label[label == label[j]] = label[i]
                        a.append(digests[start + j])
                        b.append(digests[start + i])
        kind = table.schema.field("digest").type
        yield pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], ["a", "b"])


def links(found: DataFrame, sets: DataFrame, similarity: float,
          unpack: Callable[[pa.ChunkedArray], list[np.ndarray]] = packed_sets) -> DataFrame:
    """``(a, b)``: verified links within the groups ``(members, digest)``.

    ``sets`` has ``(digest, shingles)``, from which ``unpack`` makes sorted arrays of distinct hashes.
    """
    kind = found.schema["digest"].dataType.simpleString()
    return (found.join(sets, "digest").select("members", "digest", "shingles")
            .repartition("members").sortWithinPartitions("members")
            .mapInArrow(lambda batches: _links(batches, similarity, unpack), f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for each row of ``docs``.

    ``component_id`` is the smallest id that links of at least ``similarity``
    (Jaccard, to whole percents) reach; the row that bears it is ``kept``. Rows without
    words or text have no shingles, stand alone and are kept. Rows that repeat
    an id repeat its result; rows with a NULL id are linked like others and are
    kept only if no linked row has an id.
    """
    signed = written(shingle_signatures(docs, width, id_column, text_column), "signatures")
    classes = signed.where("digest is not null").dropDuplicates(["digest"])
    found = written(look_alikes(small_nodes(classes), classes.select("digest", "sketch"), similarity), "alike")

    wanted = found.select("digest").distinct()
    holders = (probably_in(signed.where("digest is not null"), ["digest"], wanted).join(wanted, "digest")
               .groupBy("digest").agg(F.min("id").alias(id_column)).select(id_column))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in text_pieces(whole)):
            every = [x for x in shingle_sets(batch.column(0), width) if len(x)]
            yield pa.RecordBatch.from_arrays([pa.array([_digest(x) for x in every], pa.binary()),
                                              pa.array([x.tobytes() for x in every], pa.binary())], ["digest", "shingles"])

    rows = docs.select(id_column, text_column)
    holders = written(holders.distinct(), "holders")
    texts = probably_in(rows, [id_column], holders).alias("t").join(
        holders.alias("h"), F.col(f"t.{id_column}").eqNullSafe(F.col(f"h.{id_column}")), "left_semi")
    full = texts.select(F.col(text_column).alias("text")).mapInArrow(sets, "digest binary, shingles binary").dropDuplicates(["digest"])
    parts = connected_components(links(found, full, similarity)).withColumnRenamed("node", "digest")

    least = signed.where("digest is not null").groupBy("digest").agg(F.min("id").alias("least"))
    joined = written(least.join(parts, "digest", "left").select(
        "digest", "least", F.coalesce("component", "digest").alias("component")), "classes")
    heads = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(heads, "component").select("digest", "component_id")
    out = signed.select("id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                      F.col("id").eqNullSafe(component).alias("kept"))
