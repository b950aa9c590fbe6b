"""Toxicity scores from a classifier that is indifferent to which group a text mentions.

Features are the words of a text and their beginnings, so that inflected forms
share evidence, and whether each occurs repeatedly. While the classifier learns, every labelled text that names a
group is paired with a copy that names another one, and differences between the
two scores are penalised: a group's name cannot become evidence by itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm import linear
from lendspark.llm.tables import written

#: Terms that name groups of people; within a row, each can stand for any other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender", "nonbinary"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic", "protestant"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics", "protestants"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "lesbian", "bisexual", "straight", "heterosexual", "homosexual"),
    ("african", "american", "european", "mexican", "chinese", "indian", "arab", "turkish"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)

#: Lengths of the word beginnings that are features besides whole words.
BEGINNINGS = (4, 5, 6)
#: Numbers of occurrences in one text that are features of their own.
REPEATS = (2, 4)
#: Distinct words whose features a task keeps at a time.
KNOWN_WORDS = 1 << 19

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def words(text: str | None) -> list[str]:
    """Runs of letters with their marks, such as vowel signs, in lower case."""
    return _WORD.findall(text.lower()) if text else []


def _features(word: str) -> list[str]:
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def _levels(counts: dict[str, int]) -> Iterator[str]:
    """Each feature that occurs, and once more for every number of occurrences that it reaches."""
    for feature, n in counts.items():
        yield feature
        for times in REPEATS:
            if n >= times:
                yield f"{feature}*{times}"


def _all_features(found: Iterable[str]) -> set[str]:
    counts: Counter = Counter()
    for word, n in Counter(found).items():
        for feature in _features(word):
            counts[feature] += n
    return set(_levels(counts))


@dataclass
class ToxicityModel:
    """Weights by feature; a text's score is the logistic function of the sum over its distinct features."""

    numbers: dict[str, int]
    linear: linear.Linear
    bases: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        self.bases = frozenset(f.partition("*")[0] for f in self.numbers)

    def score(self, texts: Iterable[str | None], known: dict[str, tuple[str, ...]]) -> Iterator[float]:
        """``known`` keeps the features of words already met."""
        for text in texts:
            counts: dict[str, int] = {}
            for word, n in Counter(words(text)).items():
                features = known.get(word)
                if features is None:
                    if len(known) >= KNOWN_WORDS:
                        known.clear()
                    features = known[word] = tuple(f for f in _features(word) if f in self.bases)
                for feature in features:
                    counts[feature] = counts.get(feature, 0) + n
            found = [self.numbers[f] for f in _levels(counts) if f in self.numbers] if counts else []
            yield float(linear.sigmoid(self.linear.bias + self.linear.weights[found].sum()))


def _counts(texts: DataFrame, chosen: frozenset[str] | None) -> DataFrame:
    """In how many texts each feature (of the chosen ones) occurs."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                features = _all_features(words(text))
                counts.update(features if chosen is None else features & chosen)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                         ["feature", "n"])

    return texts.select("text").mapInArrow(count, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def fit_toxicity(labelled: DataFrame, identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
                 tie: float = 1.0, features: int = 4096) -> ToxicityModel:
    """Learn from ``(text, toxic)``, a sample of bounded size whose feature numbers the driver holds.

    Rows without a label are left out. Without toxic rows every text gets the
    same low score. ``tie`` weighs the penalty on score changes between a text and its counterfactual copy.
    At most ``features`` are weighed, those that go with toxic texts most clearly.
    """
    rows = written(labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic")), "labelled")
    totals = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    frequent = (_counts(rows.where("toxic = 1"), None).where(F.col("n") >= (3 if toxic >= 100 else 2))
                .orderBy(F.desc("n"), "feature").limit(16 * features).collect())
    with_toxic = {r["feature"]: r["n"] for r in frequent}
    with_clean = {r["feature"]: r["n"] for r in _counts(rows.where("toxic = 0"), frozenset(with_toxic)).collect()}

    def evidence(feature: str) -> float:
        """Log likelihood ratio of the feature going with toxic texts, negative if it goes with others."""
        t, c = with_toxic[feature], with_clean.get(feature, 0)
        share, expected = t / (t + c), toxic / (toxic + clean)
        ratio = t * np.log(share / expected) + (c * np.log((1 - share) / (1 - expected)) if c else 0.0)
        return float(ratio if share > expected else -ratio)

    # So much evidence that chance alone would hardly give it to one of all these features.
    enough = np.log(max(2, len(with_toxic)))
    best = sorted(((e, f) for f in with_toxic if (e := evidence(f)) > enough), reverse=True)[:features]
    numbers = {f: i for i, (_, f) in enumerate(best)}
    other = {term: group[(i + 1) % len(group)] for group in identity_terms for i, term in enumerate(group)}

    def number(found: list[str]) -> list[int]:
        return sorted(numbers[f] for f in _all_features(found) if f in numbers)

    def numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, swapped = [], []
            for text in batch.column(0).to_pylist():
                found = words(text)
                own.append(number(found))
                swapped.append(None if other.keys().isdisjoint(found) else number([other.get(w, w) for w in found]))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(own, pa.list_(pa.int32())),
                                              pa.array(swapped, pa.list_(pa.int32()))], ["toxic", "own", "swapped"])

    table = rows.mapInArrow(numbered, "toxic int, own array<int>, swapped array<int>").collect()
    table.sort(key=lambda r: (r["toxic"], r["own"]))
    pairs = [r for r in table if r["swapped"] is not None]
    model = linear.fit(linear.Rows.of([r["own"] for r in table]), np.array([r["toxic"] for r in table], dtype=float),
                       len(numbers), pairs=(linear.Rows.of([r["own"] for r in pairs]),
                                            linear.Rows.of([r["swapped"] for r in pairs])), tie=tie, decay=1e-5)
    return ToxicityModel(numbers, model)


def with_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """``(id, score, predicted)`` of each row's whole text; NULL and empty texts get the score of a text without evidence."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            scores = [s for at in range(0, batch.num_rows, 256)
                      for s in model.score(batch.column(1).slice(at, 256).to_pylist(), known)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()),
                 pa.array([int(s >= threshold) for s in scores], pa.int32())], ["id", "score", "predicted"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(score, f"id {kind}, score double, predicted int")
            .select(F.col("id").alias(id_column), "score", "predicted"))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text", threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with all their columns."""
    at = docs.columns.index(text_column)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            yield batch.filter(pa.array([s < threshold for start in range(0, batch.num_rows, 256)
                                         for s in model.score(batch.column(at).slice(start, 256).to_pylist(), known)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
