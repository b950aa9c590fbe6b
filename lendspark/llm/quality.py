"""Document quality by co-training two classifiers that see different sides of a page.

One sees the text's content (its words and signs), the other the page's
metadata (source, language, size and layout). Each learns from the labelled
documents, then names the label of unlabelled ones it is sure of, and the other
learns from those; after a few rounds both are calibrated and their views combined.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm import linear

#: Ranges that each measure is cut into, each a feature of its own.
RANGES = 16
#: Rounds, and the share of the unlabelled documents that each view labels in a round.
ROUNDS, SURE = 5, 0.05
#: Hashed values of source and language.
NAMES = 64

_WORD = re.compile(r"\S+")
_SIGNS = re.compile(r"[^\w\s]")


def content_measures(text: str) -> list[float]:
    """Variety and length of words, and the shares of repeated words, capitals, digits and signs."""
    words = _WORD.findall(text)
    counts = Counter(words)
    n, size = max(1, len(words)), max(1, len(text))
    signs = _SIGNS.findall(text)
    ends = sum(k for w, k in counts.items() if not w[-1].isalnum())
    return [len(counts) / n, len(counts) / n**0.8, max(counts.values(), default=0) / n, (size - n) / n,
            sum(map(str.isupper, words)) / n, len(signs) / size, ends / n, len(set(signs)) / (1 + len(signs)),
            sum(k for w, k in counts.items() if len(w) == 1) / n]


def metadata_measures(text: str) -> list[float]:
    """Size, lines, and how well the page compresses, as a crawler's record would have them."""
    data = text.encode("utf-8", "surrogatepass")
    lines = text.count("\n") + 1
    packed = len(zlib.compress(data, 1))
    return [float(len(data)), float(lines), len(data) / lines, packed / max(1, len(data)), packed / max(1.0, len(data) ** 0.9)]


@dataclass
class View:
    """One side of a page: borders of its measures' ranges, a classifier and its calibration."""

    borders: np.ndarray
    model: linear.Linear
    slope: float = 1.0
    shift: float = 0.0

    def rows(self, measures: np.ndarray, names: np.ndarray) -> linear.Rows:
        n, k = measures.shape
        columns = [j * (RANGES + 1) + np.searchsorted(self.borders[j], measures[:, j]) for j in range(k)]
        columns += [k * (RANGES + 1) + names[:, j] for j in range(names.shape[1])]
        return linear.Rows(np.repeat(np.arange(n), len(columns)), np.stack(columns, axis=1).reshape(-1), n)

    def logits(self, measures: np.ndarray, names: np.ndarray) -> np.ndarray:
        return self.slope * self.model.logits(self.rows(measures, names)) + self.shift

    @classmethod
    def fit(cls, measures: np.ndarray, names: np.ndarray, labels: np.ndarray) -> View:
        cuts = np.linspace(0, 1, RANGES + 1)[1:-1]
        view = cls(np.quantile(measures, cuts, axis=0).T, linear.Linear())
        features = measures.shape[1] * (RANGES + 1) + NAMES * max(1, names.shape[1])
        view.model = linear.fit(view.rows(measures, names), labels, features, decay=1e-3, steps=200)
        return view

    def calibrate(self, measures: np.ndarray, names: np.ndarray, labels: np.ndarray) -> None:
        """Scale the scores so that they fit labelled rows which the view didn't learn from."""
        z = self.model.logits(self.rows(measures, names))
        for _ in range(50):
            p = linear.sigmoid(self.slope * z + self.shift)
            w = p * (1 - p) + 1e-6
            x = np.stack([z, np.ones_like(z)])
            step = np.linalg.solve((x * w) @ x.T + 1e-3 * np.eye(2), x @ (p - labels) + 1e-3 * np.array([self.slope - 1, self.shift]))
            self.slope, self.shift = self.slope - float(step[0]), self.shift - float(step[1])


def _measured(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    content, metadata = [], []
    for at in range(0, batch.num_rows, 256):
        for text in batch.column("text").slice(at, 256).to_pylist():
            content.append(content_measures(text or ""))
            metadata.append(metadata_measures(text or ""))
    names = [[zlib.crc32(f"{c}={v}".encode()) % NAMES for v in batch.column(c).to_pylist()] for c in ("source", "lang")]
    return (np.array(content).reshape(batch.num_rows, -1), np.array(metadata).reshape(batch.num_rows, -1),
            np.array(names, dtype=np.int64).T.reshape(batch.num_rows, 2))


def fit_quality(sample: DataFrame) -> tuple[View, View] | None:
    """Both views from ``(text, source, lang, quality)``, a sample of bounded size; quality is NULL where unlabelled.

    Returns None if no row is labelled. Only measures of the texts reach the driver.
    """
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, metadata, names = _measured(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), *[pa.array(list(x.astype(float)), pa.list_(pa.float64())) for x in (content, metadata, names)]],
                ["quality", "content", "metadata", "names"])

    rows = (sample.select("text", "source", "lang", F.col("quality").cast("int").alias("quality"))
            .mapInArrow(measure, "quality int, content array<double>, metadata array<double>, names array<double>").collect())
    rows.sort(key=lambda r: (r["quality"] is None, r["quality"], r["content"], r["metadata"]))
    labelled = np.array([r["quality"] is not None for r in rows], dtype=bool)
    if not labelled.any():
        return None
    names = np.array([r["names"] for r in rows]).astype(np.int64)
    sides = [(np.array([r["content"] for r in rows]), names[:, :0]), (np.array([r["metadata"] for r in rows]), names)]
    truth = np.array([r["quality"] or 0 for r in rows], dtype=float)
    apart = labelled & (np.arange(len(rows)) % 5 == 0)  # for the calibration
    known = [labelled & ~apart, labelled & ~apart]
    labels = [truth.copy(), truth.copy()]
    good = truth[labelled].mean()
    for turn in range(ROUNDS + 1):
        views = [View.fit(m[k], n[k], y[k]) for (m, n), k, y in zip(sides, known, labels)]
        if turn == ROUNDS:
            break
        for i, view in enumerate(views):
            free = np.flatnonzero(~labelled & ~known[1 - i])
            order = free[np.argsort(view.model.logits(view.rows(sides[i][0][free], sides[i][1][free])), kind="stable")]
            many = int(SURE * (~labelled).sum())
            low, high = order[: int(many * (1 - good))], order[len(order) - min(len(order), int(many * good)) :]
            for chosen, value in ((low, 0.0), (high, 1.0)):
                labels[1 - i][chosen], known[1 - i][chosen] = value, True
    for view, (m, n) in zip(views, sides):
        view.calibrate(m[apart], n[apart], truth[apart])
    return views[0], views[1]


def with_quality(docs: DataFrame, views: tuple[View, View] | None, id_column: str = "doc_id") -> DataFrame:
    """``(id, content_score, metadata_score, score)`` of each row, from 0 to 1; higher is better.

    NULL texts count as empty. Without a model all scores are 0.5.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, metadata, names = _measured(batch)
            a, b = ((views[0].logits(content, names[:, :0]), views[1].logits(metadata, names)) if views
                    else (np.zeros(batch.num_rows),) * 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(linear.sigmoid(z)) for z in (a, b, (a + b) / 2)]],
                ["id", "content_score", "metadata_score", "score"])

    rows = docs.select(F.col(id_column).alias("id"), "text", "source", "lang")
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, content_score double, metadata_score double, "
                                  "score double").withColumnRenamed("id", id_column)
