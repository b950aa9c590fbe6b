"""Find benchmark passages in documents by shared character q-grams in diagonal bands.

A passage with few edits shares many q-grams with its benchmark item, all near
one diagonal (place in the text minus place in the item). For ``k`` edits and an
item of ``m`` characters at least ``m - q + 1 - k * q`` are shared within a band of
``k`` diagonals. Bands overlap by half, so each such alignment lies whole in one of
them. What reaches the bound is aligned within its band to confirm it.

Letters A-Z compare as a-z, and any run of white space as one blank. Q-grams that
are common in the benchmark, or are one short run repeated (rules, rows of zeros),
say little and would pair with very many places: an item leaves them out and asks
for as many fewer, so long as it can still ask for some. The benchmark is read in
blocks of bounded size, and every block meets all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.shingles import text_bytes

#: Bytes of a q-gram: it is compared as one 64-bit number.
Q = 8
#: Edits allowed for each byte of an item.
EDITS = 0.08
#: Bytes of an item that tells a leak from ordinary text. Shorter ones are searched for apart from the others.
SHORTEST = 40
#: Places in a block where a q-gram may stand before items leave it out, and the hits that an item still asks for if it has so many.
COMMON, LEAST_HITS = 32, 4
#: Pairs of places in a text and in items that are looked at together.
PAIRS = 1 << 22
#: Bytes of benchmark text in a block, and of documents searched at a time.
BLOCK_BYTES, PIECE_BYTES = 1 << 22, 1 << 21

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[0x09:0x0E] = 0x20


def _grams(data: np.ndarray) -> np.ndarray:
    """Each run of eight bytes as a number."""
    n = max(0, len(data) - Q + 1)
    return np.ndarray((n,), np.dtype("<u8"), np.ascontiguousarray(data), 0, (1,)) if n else np.zeros(0, np.uint64)


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


def _compared(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes as they compare, each row's bounds among them, and which bytes of ``data`` they are."""
    plain = _PLAIN[data]
    kept = plain != 0x20
    kept[1:] |= kept[:-1]
    kept[bounds[:-1][bounds[:-1] < len(data)]] = True  # runs end with their row
    return plain[kept], np.concatenate([[0], np.cumsum(kept)])[bounds], kept


def _repeats(grams: np.ndarray) -> np.ndarray:
    """Which q-grams are a run of up to four bytes, repeated."""
    return np.logical_or.reduce([grams >> np.uint64(8 * n) == grams & np.uint64((1 << 8 * (Q - n)) - 1) for n in (1, 2, 3, 4)])


def edit_budget(length: int) -> int:
    """Edits allowed in an item, few enough that a q-gram is left whole."""
    return max(0, min(int(EDITS * length), (length - Q) // Q))


def distance_within(item: np.ndarray, text: np.ndarray, most: int, first: int = 0, last: int | None = None) -> tuple[int, int] | None:
    """Fewest edits between ``item`` and a stretch of ``text`` that starts from ``first`` to ``last`` (``2 * most``), and its end.

    Only ``3 * most`` diagonals are filled; None if more than ``most`` edits are needed.
    """
    width = 3 * most + 1
    far = most + 1
    steps = np.arange(width)
    row = np.where((steps >= first) & (steps <= (2 * most if last is None else last)), 0, far)
    padded = np.concatenate([text, np.zeros(len(item) + width, np.uint8)])
    for j, byte in enumerate(item):
        change = row + (padded[j : j + width] != byte)
        skipped = np.append(row[1:], far) + 1
        row = np.minimum(change, skipped)
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > most:
            return None
    ends = len(item) + steps
    row = np.where(ends <= len(text), row, far)
    best = int(row.argmin())
    return (int(row[best]), int(ends[best])) if row[best] <= most else None


def _length_within(item: np.ndarray, text: np.ndarray, most: int) -> int:
    """Length of the stretch at the end of ``text`` that is nearest to ``item``, at most ``most`` edits away."""
    nowhere = np.full(most, 0xFF, np.uint8)  # no text has this byte
    return distance_within(item[::-1], np.concatenate([nowhere, text[::-1]]), most, most, most)[1] - most


def _stands_alone(data: np.ndarray, low: int, start: int, end: int, high: int) -> bool:
    """Whether a stretch lies in its row, from ``low`` to ``high``, and no word goes on beyond it."""
    def in_word(byte: int) -> bool:
        return byte >= 0x80 or chr(byte).isalnum()

    return end <= high and not (start > low and in_word(data[start - 1])) and not (end < high and in_word(data[end]))


class Passages:
    """A block of benchmark items, ready to be found in texts."""

    def __init__(self, items: list[tuple[object, str]]) -> None:
        texts = [np.frombuffer(text.strip().encode("utf-8", "surrogatepass"), np.uint8) for _, text in items]
        self.items = [(key, _compared(text, np.array([0, len(text)]))[0]) for (key, _), text in zip(items, texts) if len(text)]
        self.items.sort(key=lambda item: len(item[1]) < Q)
        self.lengths = np.array([len(data) for _, data in self.items if len(data) >= Q], dtype=np.int64)
        self.budgets = np.array([edit_budget(n) for n in self.lengths], dtype=np.int64)
        self.short = self._short()
        grams = [_grams(data) for _, data in self.items[: len(self.lengths)]] or [np.zeros(0, np.uint64)]
        every = np.concatenate(grams)
        sizes = np.array([len(g) for g in grams])
        item, place = np.repeat(np.arange(len(grams)), sizes), np.concatenate([np.arange(n) for n in sizes])
        self.cells = np.zeros(1 << 22, dtype=bool)
        self.cells[_cell(every)] = True

        _, code, times = np.unique(every, return_inverse=True, return_counts=True)
        common = np.where(_repeats(every), len(every) + COMMON, times[code])
        rarest = np.lexsort([common, item])
        rank = np.empty(len(every), dtype=np.int64)
        rank[rarest] = np.arange(len(every)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        kept = common <= COMMON
        if len(self.lengths):
            kept |= rank < self.budgets[item] * Q + LEAST_HITS
        order = np.flatnonzero(kept)[np.argsort(every[kept], kind="stable")]
        self.grams, self.item, self.place = every[order], item[order], place[order]
        self.bounds = np.bincount(self.item, minlength=len(self.lengths))[: len(self.lengths)] - self.budgets * Q

    def _short(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each length below ``Q``, the items as sorted numbers, and which items they are."""
        by_length: dict[int, list[tuple[int, int]]] = {}
        for i in range(len(self.lengths), len(self.items)):
            data = self.items[i][1]
            by_length.setdefault(len(data), []).append((int.from_bytes(data.tobytes(), "little"), i))
        return {n: (np.array([x for x, _ in sorted(found)], np.uint64), np.array([i for _, i in sorted(found)]))
                for n, found in by_length.items()}

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """``(row, item, start, end, edits)``, places in bytes of the row's text."""
        data, bounds = text_bytes(texts)
        if not self.items:
            return
        at = 0
        while at < len(bounds) - 1:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + PIECE_BYTES, side="right")) - 1)
            own = bounds[at : end + 1] - bounds[at]
            plain, edges, kept = _compared(data[bounds[at] : bounds[end]], own)
            found = [*self._exact(plain, edges), *(self._find(plain, edges) if len(self.lengths) else ())]
            places = np.flatnonzero(kept) if found else None
            for row, item, first, last, edits in found:
                yield at + row, item, int(places[first] - own[row]), int(places[last - 1] + 1 - own[row]), edits
            at = end

    def _exact(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Items too short for a q-gram, where they stand as words of their own."""
        if not self.short or not len(data):
            return
        grams = _grams(np.concatenate([data, np.zeros(Q - 1, np.uint8)]))
        for n, (numbers, items) in self.short.items():
            own = grams & np.uint64((1 << 8 * n) - 1)
            low = np.searchsorted(numbers, own, side="left")
            for at in np.flatnonzero(numbers[np.minimum(low, len(numbers) - 1)] == own).tolist():
                row = int(np.searchsorted(bounds, at, side="right")) - 1
                if _stands_alone(data, int(bounds[row]), at, at + n, int(bounds[row + 1])):
                    for i in items[low[at] : np.searchsorted(numbers, own[at], side="right")].tolist():
                        yield row, i, at, at + n, 0

    def _dense(self, hit: np.ndarray) -> np.ndarray:
        """Places of hits with enough others around them.

        A passage of any item, at its full edit budget, has a stretch as long as the
        shortest item with ``least`` hits: an edit spoils ``Q`` places at most, and of the
        stretches that cover the passage one has no less than its share of the hits.
        """
        short = int(self.lengths.min())
        covering = -(-(self.lengths + self.budgets - Q + 1) // short)
        bounds = self.lengths - Q + 1 - self.budgets * Q  # of all q-grams
        shares = np.maximum(-(-bounds // covering), np.minimum(bounds, short - Q * self.budgets))
        least = max(1, int(shares.min()))
        hit = np.pad(hit, (0, max(0, short - len(hit))))
        sums = np.concatenate([[0], np.cumsum(hit, dtype=np.int32)])
        full = np.flatnonzero(sums[short:] - sums[:-short] >= least)
        if not len(full):
            return full
        reach = int(self.lengths.max() + self.budgets.max())
        marks = np.zeros(len(hit) + 1, dtype=np.int32)
        np.add.at(marks, np.maximum(full - reach, 0), 1)
        np.add.at(marks, np.minimum(full + short + reach, len(hit)), -1)
        return np.flatnonzero(hit & (np.cumsum(marks[:-1]) > 0))

    def _bands(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(items, bands)`` with enough hits, each item's bands from left to right."""
        grams = _grams(data)
        places = self._dense(self.cells[_cell(grams)])
        low = np.searchsorted(self.grams, grams[places], side="left")
        counts = np.searchsorted(self.grams, grams[places], side="right") - low
        places, low, counts = (x[counts > 0] for x in (places, low, counts))
        span = 4 * len(data) + 8
        found, sizes, at, ends = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, np.cumsum(counts)
        while at < len(places):
            end = max(at + 1, int(np.searchsorted(ends, ends[at] - counts[at] + PAIRS, side="right")))
            n = counts[at:end]
            entry = np.arange(n.sum()) + np.repeat(low[at:end] - np.cumsum(n) + n, n)
            item = self.item[entry]
            band = (np.repeat(places[at:end], n) - self.place[entry] + len(data)) // np.maximum(self.budgets[item], 1)
            # Each hit counts for its band and for the one that starts half a band earlier.
            new, times = np.unique(np.concatenate([item * span + band, item * span + band - 1]), return_counts=True)
            found, code = np.unique(np.concatenate([found, new]), return_inverse=True)
            sizes = np.bincount(code, np.concatenate([sizes, times]), len(found)).astype(np.int64)
            at = end
        enough = sizes >= np.maximum(self.bounds[found // span], 1)
        return found[enough] // span, found[enough] % span

    def _find(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        seen: dict[tuple[int, int], int] = {}
        for i, b in zip(*[x.tolist() for x in self._bands(data)]):
            k, (_, wanted) = int(self.budgets[i]), self.items[i]
            begin = b * max(k, 1) - len(data)
            row = int(np.searchsorted(bounds, max(begin + 2 * k, 0), side="right")) - 1
            for r in {row, int(np.searchsorted(bounds, max(begin, 0), side="right")) - 1}:
                if r >= len(bounds) - 1:
                    continue
                a, z = max(begin, int(bounds[r])), min(begin + len(wanted) + 3 * k + 2, int(bounds[r + 1]))
                if z <= seen.get((r, i), -1):
                    continue
                text = data[a:z]
                exact = text.tobytes().find(wanted.tobytes())
                match = (0, exact + len(wanted)) if exact >= 0 else distance_within(wanted, text, k)
                if match and a + match[1] > seen.get((r, i), -1):
                    end = a + match[1]
                    begins = end - (len(wanted) if exact >= 0 else
                                    _length_within(wanted, data[max(int(bounds[r]), end - len(wanted) - k) : end], k))
                    if len(wanted) < 2 * Q and not _stands_alone(data, int(bounds[r]), begins, end, int(bounds[r + 1])):
                        continue
                    seen[r, i] = end + len(wanted) // 2  # the next band may show the same passage
                    yield r, i, begins, end, match[0]


def benchmark_blocks(benchmark: DataFrame, shortest: int = 1) -> Iterator[Passages]:
    """Blocks of whole items with a bounded amount of text; a longer item is a block of its own.

    Items of fewer than ``SHORTEST`` bytes have blocks of their own, as they would weaken the filter of the others.
    """
    held: dict[bool, list] = {False: [], True: []}
    sizes = {False: 0, True: 0}
    items = benchmark.where(F.octet_length("text") >= shortest).select(F.col("item_id").alias("id"), "text").distinct()
    for row in items.toLocalIterator():
        short = len(row["text"].encode("utf-8", "surrogatepass")) < SHORTEST
        if held[short] and sizes[short] + len(row["text"]) > BLOCK_BYTES:
            yield Passages(held[short])
            held[short], sizes[short] = [], 0
        held[short].append((row["id"], row["text"]))
        sizes[short] += len(row["text"])
    if held[True]:
        yield Passages(held[True])
    yield Passages(held[False])


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, item_id, start, end, edits)``: each benchmark passage in each document, places in characters.

    NULL and empty texts and items have none. Items of fewer than 16 bytes are found where they stand as words of their own.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    key = "long" if benchmark.schema["item_id"].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint") else "string"
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item_id {key}, start long, end long, edits int"

    def finder(block: Passages):
        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(block.find(batch.column(1)))
                if not found:
                    continue
                holders, items, starts, ends, edits = map(list, zip(*found))
                texts = [text.encode("utf-8", "surrogatepass") for text in batch.column(1).take(pa.array(holders)).to_pylist()]
                starts, ends = ([len(text[:at].decode(errors="ignore")) for text, at in zip(texts, places)]
                                for places in (starts, ends))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(holders)),
                     pa.array([block.items[i][0] for i in items], pa.int64() if key == "long" else pa.string()),
                     pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(edits, pa.int32())],
                    ["id", "item_id", "start", "end", "edits"])
        return find

    benchmark = benchmark.select(F.col("item_id").cast(key), "text")
    out = None
    for block in benchmark_blocks(benchmark):
        part = rows.mapInArrow(finder(block), schema)
        out = part if out is None else out.union(part)
    return out.withColumnRenamed("id", id_column)


def without_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, with all their columns.

    An item of fewer than ``shortest`` bytes, such as a single word, is no sign of a leak.
    """
    at = docs.columns.index(text_column)

    def keeper(block: Passages):
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[found[0] for found in block.find(batch.column(at))]] = False
                yield batch.filter(pa.array(clean))
        return keep

    for block in benchmark_blocks(benchmark, shortest):
        docs = docs.mapInArrow(keeper(block), docs.schema)
    return docs
