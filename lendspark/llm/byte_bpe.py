"""Encode texts with a byte-level BPE vocabulary, and decode them again, in Arrow batches.

The tokenizers library merges the bytes; it writes each byte as one printable
character, by a fixed table. Most words occur many times, so a worker encodes each
distinct one once and puts the results of a batch together with NumPy.
Token ids are packed as unsigned 32-bit little-endian integers, as training
loaders map them into memory (``numpy.frombuffer(ids, "<u4")``).
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.shingles import text_pieces
from lendspark.llm.token_lengths import SPLIT

#: Characters encoded at a time; a longer text is cut where tokens never join.
PIECE = 1 << 20
#: Distinct runs that a worker remembers, before it begins anew.
REMEMBERED = 1 << 18

# Characters with the property White_Space, as the split pattern's \s takes them.
_BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs that no match of the split pattern crosses: ASCII letters, other characters up to a blank (each with one space before), or blanks.
_RUNS = re.compile(f" ?[A-Za-z]++(?![\x80-\U0010ffff])| ?[^{_BLANKS}]+|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+")
#: A space between two other characters: no token holds it and the character before it.
_SAFE_CUT = re.compile(f"(?<=[^{_BLANKS}]) (?=[^{_BLANKS}])")


def _byte_signs() -> list[str]:
    """The printable character that stands for each byte: itself where it has one, else one from 256 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in own else next(others)) for byte in range(256)]


_SIGNS = _byte_signs()


def read_ranks(file: str) -> dict[bytes, int]:
    """Tokens and their ranks from a ``.tiktoken`` file: lines of base64 and a number."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two tokens that merge into ``token`` last; None if merges don't lead to it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [(ranks.get(a + b, ranks[token]), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        rank, at = min(pairs)
        if rank >= ranks[token]:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def build_tokenizer(ranks: dict[bytes, int]) -> str:
    """The vocabulary as a tokenizer of the tokenizers library, in its JSON form."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    def written(token: bytes) -> str:
        return "".join(_SIGNS[byte] for byte in token)

    halves = (_halves(token, ranks) for token in sorted(ranks, key=ranks.__getitem__))
    tokenizer = Tokenizer(models.BPE({written(t): rank for t, rank in ranks.items()},
                                     [(written(a), written(b)) for a, b in filter(None, halves)], ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start .. start + size - 1`` of all runs, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


class _Encoder:
    """Encodes lists of texts, remembering the runs that it met."""

    def __init__(self, form: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(form)
        self._forget()

    def _forget(self) -> None:
        self._codes: defaultdict[str, int] = defaultdict(count().__next__)  # numbers runs in the order they come
        self._sizes = self._lengths = np.zeros(0, dtype=np.int64)
        self._ids, self._spans = np.zeros(0, dtype=np.uint32), np.zeros((0, 2), dtype=np.int64)

    def _learn(self, runs: list[str]) -> None:
        encoded = self._tokenizer.encode_batch(runs, add_special_tokens=False)
        sizes = np.array([len(e) for e in encoded], dtype=np.int64)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), dtype=np.uint32, count=int(sizes.sum()))
        spans = np.array([span for e in encoded for span in e.offsets], dtype=np.int64).reshape(-1, 2)
        self._sizes = np.concatenate([self._sizes, sizes])
        self._lengths = np.concatenate([self._lengths, np.array([len(run) for run in runs], dtype=np.int64)])
        self._ids, self._spans = np.concatenate([self._ids, ids]), np.concatenate([self._spans, spans])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of each text, and ids, first and last character of all tokens, counted through the texts."""
        if len(self._codes) > REMEMBERED:
            self._forget()
        known = len(self._codes)
        runs = [_RUNS.findall(text) for text in texts]
        codes = np.fromiter(map(self._codes.__getitem__, chain.from_iterable(runs)), dtype=np.int64)
        if len(self._codes) > known:
            self._learn(list(islice(self._codes, known, None)))
        sizes, lengths = self._sizes[codes], self._lengths[codes]
        take = _gather((np.cumsum(self._sizes) - self._sizes)[codes], sizes)
        starts = np.repeat(np.cumsum(lengths) - lengths, sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, runs)])]
        return np.diff(ends), self._ids[take], starts + self._spans[take, 0], starts + self._spans[take, 1]


@functools.cache
def _encoder(form: str) -> _Encoder:
    return _Encoder(form)


def _segments(text: str) -> Iterator[str]:
    """The text in parts of about ``PIECE`` characters between which tokens never join."""
    start = 0
    while len(text) - start > PIECE and (cut := _SAFE_CUT.search(text, start + PIECE)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _encoded(encoder: _Encoder, ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
    rows, blocks, size = [], [[]], 0
    for row, text in enumerate(texts):
        for part in _segments(text):
            if size + len(part) > PIECE and blocks[-1]:
                blocks.append([])
                size = 0
            rows.append(row)
            blocks[-1].append(part)
            size += len(part)
    done = [encoder.encode(block) for block in blocks]
    before = np.cumsum([0, *(sum(map(len, block)) for block in blocks)])
    tokens = np.concatenate([d[1] for d in done]).astype("<u4").tobytes()
    starts, ends = (np.concatenate([d[k] + at for d, at in zip(done, before)]) for k in (2, 3))
    counts = np.zeros(len(texts), dtype=np.int64)
    np.add.at(counts, rows, np.concatenate([d[0] for d in done]))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    split = np.concatenate([[0, 0], np.cumsum(starts[1:] < ends[:-1])])[: len(starts) + 1]
    shift = np.repeat(np.cumsum([0, *map(len, texts[:-1])]), counts)
    spans = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x - shift, pa.int32())) for x in (starts, ends)]
    packed = pa.array([tokens[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
    return pa.RecordBatch.from_arrays([ids, pa.array(counts, pa.int64()), packed, *spans,
                                       pa.array(split[bounds[1:]] - split[bounds[:-1]], pa.int64())],
                                      ["id", "n_tokens", "tokens", "starts", "ends", "inner_starts"])


def encoded(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_tokens, tokens, starts, ends, inner_starts)`` of each row of ``docs``.

    ``tokens`` are packed ids. ``starts`` and ``ends`` are the characters that each
    token covers, from 0; a character of several tokens counts for all of them, and
    ``inner_starts`` tokens begin within one. NULL and empty texts have no tokens.
    Repeated rows and NULL ids give a row each.
    """
    form = build_tokenizer(read_ranks(ranks_file))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, PIECE):
                yield _encoded(_encoder(form), piece.column("id"), piece.column("text").to_pylist())

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, n_tokens long, tokens binary, starts array<int>, ends array<int>, "
                           "inner_starts long").withColumnRenamed("id", id_column)


def decoded(rows: DataFrame, ranks_file: str, id_column: str = "doc_id", tokens_column: str = "tokens") -> DataFrame:
    """``(id, bytes, text)`` of each row of packed token ids.

    ``bytes`` are exactly those that were encoded. A character whose tokens are
    all there is whole in ``text``; where a row starts or ends within a character,
    the odd bytes read as U+FFFD, as does an id that the vocabulary lacks. NULL gives NULLs.
    """
    ranks = read_ranks(ranks_file)
    table = [b"\xef\xbf\xbd"] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        table[rank] = token
    letters, sizes = b"".join(table), np.array([len(token) for token in table], dtype=np.int64)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, starts = np.frombuffer(letters, dtype=np.uint8), np.cumsum(sizes) - sizes
        for batch in batches:
            out = []
            for packed in batch.column("tokens"):
                if packed.is_valid:
                    ids = np.minimum(np.frombuffer(packed.as_buffer(), dtype="<u4"), len(sizes) - 1)
                    out.append(flat[_gather(starts[ids], sizes[ids])].tobytes())
                else:
                    out.append(None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, pa.binary())], ["id", "bytes"])

    rows = rows.select(F.col(id_column).alias("id"), F.col(tokens_column).alias("tokens"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, bytes binary").select(
        F.col("id").alias(id_column), "bytes", F.make_valid_utf8(F.col("bytes").cast("string")).alias("text"))
