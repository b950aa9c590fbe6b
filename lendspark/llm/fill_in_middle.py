"""Rearrange documents so that a language model learns to fill in a missing middle.

A text is cut twice and written as prefix, suffix, middle (``psm``) or suffix,
prefix, middle (``spm``), each part after its marker. Cuts fall between words and
are found as byte places; lengths are reported in characters. A sparse index
converts between the two: it records only the characters of several bytes, so a
text in ASCII costs nothing and every other place is one binary search away.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.llm.shingles import text_bytes, text_pieces

#: Marks the start of the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


class CharacterIndex:
    """Converts places between bytes and characters of one UTF-8 buffer.

    Holds the place of each character of two to four bytes and the bytes that
    these characters have beyond one each. Places lie between characters.
    """

    def __init__(self, data: np.ndarray):
        self._bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self._bytes]
        self._excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0).astype(np.int64))])
        self._characters = self._bytes - self._excess[:-1]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        """Characters before each byte place."""
        return places - self._excess[np.searchsorted(self._bytes, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """Bytes before each character place."""
        return places + self._excess[np.searchsorted(self._characters, places)]


def _word_cuts(data: np.ndarray, bounds: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units of each text, and the byte places after ``share % (units + 1)`` units for every column of ``shares``.

    A unit is a word with the blanks before it; blanks at the end of a text are a unit too.
    """
    ends_word = ~_BLANK[data]
    if len(data):
        starts = np.zeros(len(data), dtype=bool)
        starts[bounds[:-1][bounds[:-1] < len(data)]] = True
        ends_word[:-1] &= _BLANK[data[1:]] | starts[1:]
    ends = np.concatenate([np.flatnonzero(ends_word) + 1, [0]])
    first, last = np.searchsorted(ends[:-1], bounds[:-1], side="right"), np.searchsorted(ends[:-1], bounds[1:], side="right")
    words, full = last - first, bounds[1:] > bounds[:-1]
    tail = np.zeros(len(words), dtype=np.int64)
    tail[full] = _BLANK[data[bounds[1:][full] - 1]]
    units = words + tail
    cuts = shares % (units + 1)[:, None]
    places = ends[np.clip(first[:, None] + cuts - 1, 0, len(ends) - 1)]
    places = np.where(cuts == 0, bounds[:-1, None], np.where(cuts > words[:, None], bounds[1:, None], places))
    return units, places


def _character_cuts(index: CharacterIndex, bounds: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``_word_cuts`` with characters as units."""
    edges = index.to_characters(bounds)
    units = np.diff(edges)
    return units, index.to_bytes(edges[:-1, None] + shares % (units + 1)[:, None])


def _rearranged(batch: pa.RecordBatch, by_words: bool) -> pa.RecordBatch:
    data, bounds = text_bytes(batch.column("text"))
    index = CharacterIndex(data)
    shares = np.stack([batch.column(c).to_numpy() for c in ("cut_1", "cut_2")], axis=1)
    units, places = _word_cuts(data, bounds, shares) if by_words else _character_cuts(index, bounds, shares)
    places.sort(axis=1)
    characters = np.diff(np.concatenate([index.to_characters(bounds[:-1])[:, None], index.to_characters(places)], axis=1), axis=1)
    raw, out = data.tobytes(), []
    forms = batch.column("form").to_pylist()
    p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))
    for form, start, end, (a, b) in zip(forms, bounds[:-1].tolist(), bounds[1:].tolist(), places.tolist()):
        if form == "plain":
            out.append(raw[start:end])
        elif form == "psm":
            out.append(b"".join((p, raw[start:a], s, raw[b:end], m, raw[a:b])))
        else:
            out.append(b"".join((s, raw[b:end], p, raw[start:a], m, raw[a:b])))
    plain = np.array([form == "plain" for form in forms], dtype=bool)
    return pa.RecordBatch.from_arrays(
        [batch.column("id"), pa.array(units, pa.int64()), batch.column("form"),
         *[pa.array(characters[:, k], pa.int64(), mask=plain) for k in (0, 1)], pa.array(out, pa.binary()).cast(pa.string())],
        ["id", "units", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, rate: int = 50, spm_share: int = 80, seed: int = 42, by_words: bool = True,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, units, form, prefix_chars, middle_chars, output)`` of each row of ``docs``.

    ``rate`` percent of texts are rearranged, ``spm_share`` percent of these
    suffix first. ``units`` counts the places between which a text may be cut,
    plus one: words, or characters unless ``by_words``. Choices follow from the
    seed and the id, so equal ids make equal choices and a NULL id counts as an
    empty one. Empty and NULL texts, and texts that contain a marker, stay as they
    are (``plain``, lengths NULL); the output of a NULL text is empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)

    def draw(k: int) -> Column:
        return F.conv(F.substring("drawn", 8 * k + 1, 8), 16, 10).cast("long")

    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (F.when((F.col("text") == "") | marked | (draw(2) % 100 >= rate), "plain")
            .when(draw(3) % 100 < spm_share, "spm").otherwise("psm"))
    rows = (docs.select(F.col(id_column).alias("id"), text.alias("text"), drawn.alias("drawn"))
            .select("id", "text", form.alias("form"), draw(0).alias("cut_1"), draw(1).alias("cut_2")))

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                yield _rearranged(piece, by_words)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(rearrange, f"id {kind}, units long, form string, prefix_chars long, middle_chars long, output string"
                           ).withColumnRenamed("id", id_column)


def restored(output: Column, form: Column) -> Column:
    """The original text of an output of ``fill_in_middle``, from its form alone."""
    def part(after: str, before: str | None) -> Column:
        """What follows the first ``after``, up to the next ``before``."""
        start = F.locate(after, output) + F.lit(len(after))
        return F.substr(output, start) if before is None else F.substr(output, start, F.locate(before, output) - start)

    psm = F.concat(part(PREFIX, SUFFIX), part(MIDDLE, None), part(SUFFIX, MIDDLE))
    spm = F.concat(part(PREFIX, MIDDLE), part(MIDDLE, None), part(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
