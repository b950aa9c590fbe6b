"""Exact histogram of encoded document lengths, with the sums that answer any context limit.

Documents are encoded where they lie and counted by length before the shuffle,
so the table that moves has one row for each length. Sums over all longer
documents give, for every limit, how many are cut and how many tokens remain.
"""

from __future__ import annotations

import base64
import functools
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.tables import running_totals

#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest text encoded at once; see ``_lengths``.
PIECE = 1 << 20


@functools.cache
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def _length(encode, text: str) -> int:
    """Tokens of a text. Long texts are cut before a space between letters, where tokens never join."""
    n, start = 0, 0
    while len(text) - start > PIECE:
        cut = text.rfind(" ", start + 1, start + PIECE)
        while cut > start and not (text[cut - 1].isalpha() and text[cut + 1].isalpha()):
            cut = text.rfind(" ", start + 1, cut)
        if cut <= start:
            break
        n += len(encode(text[start:cut]))
        start = cut
    return n + len(encode(text[start:]))


def length_histogram(docs: DataFrame, ranks_file: str, text_column: str = "text") -> DataFrame:
    """One row for each encoded length that occurs, in tokens; NULL and empty texts have length 0.

    ``documents`` have this length and ``longer`` have more; ``tokens`` are
    those of all documents up to this length, and ``truncated_tokens`` those
    of the whole corpus if texts were cut at this length. ``quantile`` is the share of documents up to it.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks).encode_ordinary
        counts: Counter = Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                counts.update(_length(encode, text or "") for text in batch.column(0).slice(at, 256).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())],
                                         ["length", "documents"])

    lengths = (docs.select(text_column).mapInArrow(count, "length long, documents long")
               .groupBy("length").agg(F.sum("documents").alias("documents")))
    summed = running_totals(lengths, [F.col("length")], {
        "up_to": F.col("documents"), "tokens": F.col("length") * F.col("documents")})
    total = summed.agg(F.max("up_to")).first()[0] or 0
    longer = F.lit(total) - F.col("up_to")
    return summed.select("length", "documents", longer.alias("longer"), "tokens",
                         (F.col("tokens") + longer * F.col("length")).alias("truncated_tokens"),
                         (F.col("up_to") / F.lit(float(max(1, total)))).alias("quantile"))


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``(context_limit, longer, truncated_tokens)``: what each limit would cut and keep."""
    asked = histogram.sparkSession.createDataFrame([(x,) for x in limits], "context_limit long")
    kept = F.least(F.col("length"), F.col("context_limit")) * F.col("documents")
    return (histogram.crossJoin(F.broadcast(asked)).groupBy("context_limit")  # a few limits beside each length
            .agg(F.sum(F.when(F.col("length") > F.col("context_limit"), F.col("documents")).otherwise(0)).alias("longer"),
                 F.sum(kept).alias("truncated_tokens")))
