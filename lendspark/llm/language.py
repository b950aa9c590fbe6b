"""Language identification by words first and shorter character runs for words never seen.

A word that the model knows counts with its log frequency in each language. For
an unseen word, the longest character runs of which any is known stand in: five
characters, then four, down to one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.tables import written
from lendspark.llm.toxicity import words

LONGEST_RUN = 5
#: Distinct words whose scores a task keeps at a time.
KNOWN_WORDS = 1 << 18
#: The score reflects the evidence of so many average words at most.
EVIDENCE = 20


def _runs(word: str, n: int) -> list[str]:
    word = f"<{word}>" if n > 1 else word
    return [word[i : i + n] for i in range(len(word) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language of words and character runs; row 0 says nothing."""

    languages: list[str]
    places: list[dict[str, int]]
    logs: np.ndarray

    def of_word(self, word: str) -> np.ndarray:
        at = self.places[0].get(word)
        if at is not None:
            return self.logs[at]
        for n in range(LONGEST_RUN, 0, -1):
            found = [self.places[n][r] for r in _runs(word, n) if r in self.places[n]]
            if found:
                return self.logs[found].mean(axis=0)
        return self.logs[0]


def fit_language(labelled: DataFrame, most_words: int = 100_000, most_runs: int = 30_000) -> LanguageModel:
    """Learn from ``(text, lang)``, a sample of bounded size; rows without text or language are left out.

    The model keeps the most frequent words, and character runs of each length, up to these numbers.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_language: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(lang, Counter()).update(words(text))
        rows = []
        for lang, counts in by_language.items():
            runs: dict[int, Counter] = {n: Counter() for n in range(1, LONGEST_RUN + 1)}
            for word, k in counts.items():
                for n in runs:
                    for run in _runs(word, n):
                        runs[n][run] += k
            for n, table in {0: counts, **runs}.items():
                rows += [(n, item, lang, k) for item, k in table.items()]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in
                                          zip(zip(*rows) if rows else ([],) * 4, schema.types)], schema=schema)

    schema = pa.schema([("n", pa.int32()), ("item", pa.string()), ("lang", pa.string()), ("k", pa.int64())])
    counted = written(labelled.where("text is not null and lang is not null").select("text", "lang")
                      .mapInArrow(count, "n int, item string, lang string, k long")
                      .groupBy("n", "item", "lang").agg(F.sum("k").alias("k"))
                      .groupBy("n", "item").agg(F.collect_list(F.struct("lang", "k")).alias("parts"),  # one for each language
                                                F.sum("k").alias("total")), "language-counts")
    totals = {(r["n"], r["lang"]): r["k"] for r in counted.select("n", F.explode("parts").alias("part"))
              .groupBy("n", "part.lang").agg(F.sum("part.k").alias("k")).collect()}
    languages = sorted({lang for _, lang in totals})
    places, logs = [], [np.zeros(len(languages))]
    for n in range(LONGEST_RUN + 1):  # 0: whole words
        chosen = (counted.where((F.col("n") == n) & (F.col("total") > 1)).orderBy(F.desc("total"), "item")
                  .limit(most_runs if n else most_words).select("item", "parts").collect())
        size = np.array([totals.get((n, lang), 0) for lang in languages]) + 1.0
        places.append({})
        for row in chosen:
            places[-1][row["item"]] = len(logs)
            seen = dict(row["parts"])
            logs.append(np.log((np.array([seen.get(lang, 0) for lang in languages]) + 0.1) / size))
    return LanguageModel(languages, places, np.array(logs))


def with_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` of each row's whole text.

    ``lang_pred`` is ``und`` with score 0 for NULL, texts without a letter, and
    all texts if the model learned nothing.
    """
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, int] = {}
        table = np.zeros((KNOWN_WORDS + 1, len(model.languages)))
        for batch in batches:
            languages, scores = [], []
            for at in range(0, batch.num_rows, 256):
                for text in batch.column(1).slice(at, 256).to_pylist():
                    found = words(text)
                    if not found or not model.languages:
                        languages.append("und")
                        scores.append(0.0)
                        continue
                    total = np.zeros(len(model.languages))
                    for start in range(0, len(found), KNOWN_WORDS // 2):
                        part = found[start : start + KNOWN_WORDS // 2]
                        new = set(part).difference(places)
                        if len(places) + len(new) > KNOWN_WORDS:
                            places.clear()
                            new = set(part)
                        for word in new:
                            places[word] = len(places)
                            table[places[word]] = model.of_word(word)
                        total += table[np.fromiter(map(places.__getitem__, part), np.int64, len(part))].sum(axis=0)
                    total *= min(len(found), EVIDENCE) / len(found)
                    likely = np.exp(total - total.max())
                    best = int(likely.argmax())
                    languages.append(model.languages[best])
                    scores.append(float(likely[best] / likely.sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double")
            .select(F.col("id").alias(id_column), "lang_pred", "score"))
