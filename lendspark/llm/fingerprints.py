"""Document fingerprints: a Merkle tree over sentences, paragraphs and sections.

A line is a paragraph; its sentences, long ones in pieces, are the leaves. A section ends after a
blank line, or after a paragraph whose digest is divisible by ``SECTION``, so
that an insertion moves no section border but those beside it. Each
node's digest is that of its children's digests.

A fingerprint is text: the root, then each section as its digest and, in
brackets, its leaves with their lengths. Equal roots mean equal texts; where
roots differ, the sections and leaves that differ show where. The likeness
of two fingerprints is the share of characters in leaves that both have.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.session import partitions

#: Mean number of paragraphs in a section without blank lines.
SECTION = 8
#: A sentence, or 40 characters of it and the rest of the word.
_LEAF = re.compile(r"[^.!?\n]{0,40}[^.!?\s]*[.!?]*[^\S\n]*\n?")


def _digest(data: bytes, size: int) -> bytes:
    return hashlib.blake2b(data, digest_size=size).digest()


def merkle(text: str) -> tuple[str, Counter]:
    """The fingerprint of a text, and its leaves' digests with the characters that each stands for."""
    leaves: Counter = Counter()
    sections, section, paragraph = [], [], []
    shown = []

    def close() -> None:
        nonlocal section, shown
        if section:
            digest = _digest(b"".join(section), 16)
            sections.append((digest, "".join(shown)))
            section, shown = [], []

    for leaf in _LEAF.findall(text):
        if not leaf:
            continue
        digest = _digest(leaf.encode("utf-8", "surrogatepass"), 16)
        paragraph.append(digest)
        short = digest[:6].hex()
        leaves[short] += len(leaf)
        shown.append(f"{short}g{len(leaf)}")
        if leaf[-1] == "\n":
            digest = _digest(b"p" + b"".join(paragraph), 16)
            section.append(digest)
            if digest[0] % SECTION == 0 or leaf.isspace():
                close()
            paragraph = []
    if paragraph:
        section.append(_digest(b"p" + b"".join(paragraph), 16))
    close()
    root = _digest(b"s" + b"".join(d for d, _ in sections), 16).hex()
    return ":".join([root, *(f"{d[:6].hex()}({s})" for d, s in sections)]), leaves


def likeness(a: Counter, b: Counter) -> float:
    """Twice the characters in common leaves over those of both texts; 1 for two empty texts."""
    total = a.total() + b.total()
    if not total:
        return 1.0
    if len(a) > len(b):
        a, b = b, a
    return 2 * sum(min(n, b[leaf]) for leaf, n in a.items() if leaf in b) / total


def _sections(fingerprint: str) -> list[tuple[str, list[tuple[str, int]]]]:
    """The sections of a fingerprint with their leaves and these leaves' lengths."""
    sections = []
    for section in fingerprint.split(":")[1:]:
        digest, _, leaves = section.rstrip(")").partition("(")
        parts = leaves.split("g")  # a length and the next leaf's digest stand between two of these letters
        digests = [part[-12:] for part in parts[:-1]]
        sections.append((digest, list(zip(digests, [int(part[:-12]) for part in parts[1:-1]] + [int(parts[-1])]))))
    return sections


def differences(fingerprint: str, other: str) -> list[tuple[int, int]]:
    """The stretches of a text, in characters, that another text lacks, found from their fingerprints.

    Equal roots end the search at once, and sections that both have are passed over;
    in the others the leaves are compared. Texts that differ in the order or number of equal parts alone have none.
    """
    if fingerprint.partition(":")[0] == other.partition(":")[0]:
        return []
    own, others = _sections(fingerprint), _sections(other)
    common = {digest for digest, _ in own} & {digest for digest, _ in others}
    known = {leaf for digest, leaves in others if digest not in common for leaf, _ in leaves}
    found: list[tuple[int, int]] = []
    at = 0
    for digest, leaves in own:
        for leaf, size in leaves:
            if digest not in common and leaf not in known:
                start = found.pop()[0] if found and found[-1][1] == at else at
                found.append((start, at + size))
            at += size
    return found


def _in_order(docs: DataFrame) -> DataFrame:
    """``(id, text, bucket, extra)``: ranges of ascending ids, each with a copy of the next range's first row.

    The borders are quantiles of the ids alone, so texts are shuffled once.
    The last range gets the first row of all. ``extra`` marks the copies.
    """
    number = F.coalesce(F.col("id").cast("double"), F.lit(-1.7e308))
    n = 4 * partitions(docs.sparkSession)
    ids = docs.select(number.alias("id"))
    borders = sorted(set(ids.approxQuantile("id", [i / n for i in range(1, n)], 0.2 / n)))
    splits = [float("-inf"), *borders, float("inf")] if borders else [float("-inf"), 0.0, float("inf")]
    bucket = Bucketizer(splits=splits, inputCol="number", outputCol="bucket")
    rows = bucket.transform(docs.withColumn("number", number)).withColumn("bucket", F.col("bucket").cast("int"))
    # At most one row for each range.
    firsts = sorted((r["bucket"], r["id"]) for r in
                    bucket.transform(ids.withColumnRenamed("id", "number")).groupBy(F.col("bucket").cast("int").alias("bucket"))
                    .agg(F.min("number").alias("id")).collect())
    goes_to = docs.sparkSession.createDataFrame(
        [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "number double, earlier int")
    rows = rows.join(F.broadcast(goes_to), "number", "left")
    places = F.array_compact(F.array(F.struct("bucket", F.lit(False).alias("extra")),
                                     F.when(F.col("earlier").isNotNull(), F.struct(F.col("earlier").alias("bucket"),
                                                                                 F.lit(True).alias("extra")))))
    return (rows.select("id", "text", F.explode(places).alias("place")).select("id", "text", "place.*")
            .repartition("bucket").sortWithinPartitions("bucket", "extra", "id", "text"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from zip(*[c.to_pylist() for c in batch.slice(at, 256).columns])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each text and an edited copy whose second half comes from the next document.

    The next document follows in ascending id (NULL first, ties by text; after the last
    one comes the first). The edited text has the last ``n_chars // 2``
    characters replaced by the first as many of the next one. NULL texts count as empty.
    ``edits`` are the stretches of the edited text that the tree of the first one lacks.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(now, after) -> tuple:
            (key, text, _, _, (own, leaves)), (_, following, _, _, (_, next_leaves)) = now, after
            half = len(text) // 2
            edited = text[: len(text) - half] + following[:half]
            edited_print, edited_leaves = merkle(edited)
            edits = [{"start": start, "end": end} for start, end in differences(edited_print, own)]
            return (key, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own,
                    edited_print, likeness(leaves, edited_leaves), likeness(leaves, next_leaves), edits)

        out, held = [], None
        for key, text, bucket, extra in _rows(batches):
            if held and held[3] and extra and held[2] == bucket:
                continue  # a further row with the first id of the next range
            row = (key, text or "", bucket, extra, merkle(text or ""))
            if held and not held[3]:
                out.append(result(held, row))
            held = row
            if len(out) >= 512:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], schema)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    names = [id_column, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "edits"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(),
             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
    schema = pa.schema(list(zip(names, kinds)))
    return _in_order(rows).mapInArrow(compare, f"{id_column} long, n_chars long, edited_sha256 string, fingerprint string, "
                                               "edited_fingerprint string, near_edited double, near_next double, "
                                               "edits array<struct<start: long, end: long>>")
