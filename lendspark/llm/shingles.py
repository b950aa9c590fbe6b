"""Word hashes and shingle sets of Arrow text columns, computed on whole batches with NumPy.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D;
A-Z compare as a-z. Hashes have 64 bits and depend on nothing but the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a longer word makes its piece longer.
PIECE_BYTES = 1 << 19

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finisher of splitmix64)."""
    x = values + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(_FOLDED.astype(np.uint64))


class _Powers:
    """Powers of the hash factor and of its inverse, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, factor in (("up", _FACTOR), ("down", _INVERSE)):
                factors = np.full(n, factor, dtype=np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors))
        return cls.up[:n], cls.down[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text array and each row's bounds in them; NULL rows are empty."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_pieces(batch: pa.RecordBatch, size: int = 2 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose ``text`` has at most ``size`` bytes, or one row."""
    ends = text_bytes(batch.column("text"))[1]
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def _pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into pieces that end with a row or a separator."""
    start = 0
    while start < len(data):
        end, size = len(data), PIECE_BYTES
        while start + size < len(data):
            row_end = int(bounds[np.searchsorted(bounds, start + size, side="right") - 1])
            if row_end > start:
                end = row_end
                break
            gaps = np.flatnonzero(_SEPARATOR[data[start : start + size]])
            if len(gaps):
                end = start + int(gaps[-1]) + 1
                break
            size *= 2
        yield start, end
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's bounds among them."""
    data, bounds = text_bytes(texts)
    hashes, starts_at = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for a, b in _pieces(data, bounds):
        piece = data[a:b]
        word = ~_SEPARATOR[piece]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        edges = bounds[np.searchsorted(bounds, a, side="right") : np.searchsorted(bounds, b, side="left")] - a
        edges = edges[edges > 0]
        first[edges] = word[edges]
        last[edges - 1] = word[edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        up, down = _Powers.of(len(piece))
        sums = np.cumsum(_BYTE_VALUE[piece] * up, dtype=np.uint64)
        before = np.where(starts > 0, sums[starts - 1], np.uint64(0)) if len(starts) else sums[:0]
        hashes.append(mix((sums[ends] - before) * down[starts] + (ends - starts).astype(np.uint64)))
        starts_at.append(starts + a)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_at), bounds, side="left")


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its shingles of ``width`` words.

    A row with fewer words has its whole word sequence as one shingle; a row
    without words, or NULL, has none.
    """
    words, bounds = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        runs = mix(runs + words[k : k + len(runs)], k + 1)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            short = np.zeros(1, dtype=np.uint64)
            for k in range(b - a):
                short = mix(short + words[a + k], k + 1)
            yield mix(short, b - a)
        else:
            yield words[:0]
