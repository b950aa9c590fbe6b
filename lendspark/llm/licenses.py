"""Find license notices by conditional compression with license texts as dictionaries.

Near words that speak of licenses, stretches of a text that follow the words of a
template are candidate blocks, however their lines are wrapped. Each block is compressed alone and
with every template as a raw zstandard dictionary: the template that saves most
bytes describes the block best. Templates are confirmed in this order by comparing the words: most words of
the block must follow the template's, and those that differ are returned.
Lines without such a stretch are blocks too, as a notice can be as short as a name.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Standard notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License."),
    "MIT": (
        "Released under the MIT License. Licensed under the MIT License. Permission is hereby granted, free of charge, to any "
        'person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the '
        "Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
        'shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", '
        "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT "
        "HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution. Neither the name of the copyright holder nor the names of its contributors may "
        "be used to endorse or promote products derived from this software without specific prior written permission. THIS "
        'SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
        "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
        "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
        "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
        "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
        "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3. This program is free software: you can "
        "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later version. This program is "
        "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2. This program is free software; you can "
        "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation; either version 2 of the License, or (at your option) any later version. This program is "
        "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0. This work is licensed under the Creative Commons Attribution 4.0 International License. "
        "To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/."),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0. This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 "
        "International License. To view a copy of this license, visit http://creativecommons.org/licenses/by-sa/4.0/."),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0. This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 "
        "International License. To view a copy of this license, visit http://creativecommons.org/licenses/by-nc/4.0/."),
}

#: A text that matches may hold a notice.
CUE = r"(?i)licen[sc]|copyright|redistribut|permission is hereby|public domain|as is"
#: Share of a block's words that must follow the template.
LEAST_COMMON = 0.75
#: Fewest words that a stretch has in common with its template, less what differs; and what a word of its own costs.
LEAST_WORDS, OWN_WORD = 5, 3
#: Words between two places that follow a template, beyond which they are two stretches.
GAP = 40
#: Words before and after a stretch that may belong to it although they follow the template singly.
EDGE = 10

_CUE, _WORD = re.compile(CUE), re.compile(r"\w+(?:[.\-]\w+)*")


class Template:
    """A standard notice: its words, where each three of them stand, and a compressor that knows it."""

    def __init__(self, name: str, text: str) -> None:
        import zstandard

        known = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.name, self.words = name, _WORD.findall(text.lower())
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
        self.places: dict[tuple[str, str, str], list[int]] = {}
        for at, triple in enumerate(zip(self.words, self.words[1:], self.words[2:])):
            self.places.setdefault(triple, []).append(at)

    def runs(self, words: list[str], triples: list[tuple[int, tuple[str, str, str]]]) -> Iterator[tuple[int, int]]:
        """Word ranges that go through the template from front to back; none is much longer than it."""
        found: list[list[int]] = []
        at = 0
        for k, triple in triples:
            places = self.places.get(triple)
            if places is None:
                continue
            ahead = bisect_right(places, at)
            if found and k - found[-1][1] <= GAP and ahead < len(places):
                found[-1][1], at = k + 3, places[ahead]
            else:
                found.append([k, k + 3])
                at = places[0]
        for i, (first, last) in enumerate(found):
            before = found[i - 1][1] if i else 0
            after = found[i + 1][0] if i + 1 < len(found) else len(words)
            yield min(first, max(before, first - EDGE)), max(last, min(after, last + EDGE))

    def best_part(self, words: list[str], begin: int, end: int) -> tuple[int, int, int, int]:
        """``(score, -missing, first, last)`` of the part of a range that follows the template best."""
        best, score, first, lost, before = (0, 0, begin, begin), 0, 0, 0, None
        for m in SequenceMatcher(None, words[begin:end], self.words, autojunk=False).get_matching_blocks()[:-1]:
            if before:
                own, missing = m.a - before.a - before.size, m.b - before.b - before.size
                score, lost = score - OWN_WORD * own - min(missing, OWN_WORD), lost + missing
            if score <= 0:
                score, first, lost = 0, m.a, 0
            score, before = score + m.size, m
            best = max(best, (score, -lost, begin + first, begin + m.a + m.size))
        return best


class Scanner:
    """Templates ready to find, rank and confirm."""

    def __init__(self, templates: dict[str, str]) -> None:
        import zstandard

        self.alone = zstandard.ZstdCompressor(level=3)
        self.templates = [Template(name, text) for name, text in templates.items()]
        self.triples = {triple for template in self.templates for triple in template.places}
        #: Characters around a cue that a notice can reach, and words of a block that can follow a template.
        self.reach = 2 * max(map(len, templates.values()), default=0)
        self.longest = max((len(template.words) for template in self.templates), default=0) / LEAST_COMMON

    def notices(self, text: str) -> Iterator[tuple[int, int, str, float, float, list[str], list[str]]]:
        """``(start, end, license, saving, common, added, missing)`` of each notice in a text, from front to back."""
        regions: list[list[int]] = []
        for cue in _CUE.finditer(text):
            if regions and cue.start() - self.reach <= regions[-1][1]:
                regions[-1][1] = cue.end() + self.reach
            else:
                regions.append([max(0, cue.start() - self.reach), cue.end() + self.reach])
        for low, high in regions:  # whole lines where they end nearby
            low = max(text.rfind("\n", 0, low), text.rfind(" ", 0, low)) + 1
            high = min((at for at in (text.find("\n", high), text.find(" ", high)) if at >= 0), default=len(text))
            for start, end, *notice in self._in_region(text[low:high]):
                yield low + start, low + end, *notice

    def _in_region(self, text: str) -> list[tuple[int, int, str, float, float, list[str], list[str]]]:
        spans = [word.span() for word in _WORD.finditer(text)]
        starts = [start for start, _ in spans]
        words = [text[a:b].lower() for a, b in spans]
        cues = [bisect_right(starts, cue.start()) - 1 for cue in _CUE.finditer(text)]
        triples = [(k, t) for k, t in enumerate(zip(words, words[1:], words[2:])) if t in self.triples]
        parts = [template.best_part(words, *run) for template in self.templates for run in template.runs(words, triples)]
        taken: list[tuple[int, int]] = []  # apart from each other, in order
        found = []

        def free(first: int, last: int) -> tuple[int, int]:
            """What earlier finds leave of a word range, from its first free word on."""
            at = bisect_right(taken, (first, len(words) + 1))
            first = max(first, taken[at - 1][1]) if at else first
            return first, min(last, taken[at][0]) if at < len(taken) else last

        def confirm(first: int, last: int, start: int, end: int) -> None:
            notice = self.best(text[start:end])
            if notice:
                taken.insert(bisect_right(taken, (first, last)), (first, last))
                found.append((start, end, *notice))

        for _, _, first, last in sorted((p for p in parts if p[0] >= LEAST_WORDS), reverse=True):
            first, last = free(first, last)
            if last - first >= LEAST_WORDS and bisect_left(cues, first) < bisect_left(cues, last):
                start, end = spans[first][0], spans[last - 1][1]
                begin = text.rfind("\n", 0, start) + 1
                close = text.find("\n", end) if "\n" in text[end:] else len(text)
                if (not first or spans[first - 1][1] <= begin) and (last == len(words) or spans[last][0] >= close):
                    start, end = begin, close  # nothing else stands on these lines
                confirm(first, last, start, end)

        judged = -1
        for cue in cues:
            if cue < 0 or starts[cue] < judged:
                continue
            begin, close = text.rfind("\n", 0, starts[cue]) + 1, text.find("\n", starts[cue])
            judged = close = len(text) if close < 0 else close
            first, last = bisect_left(starts, begin), bisect_left(starts, close)
            if first < last <= first + self.longest and free(first, last) == (first, last):
                confirm(first, last, begin, close)
        return sorted(found)

    def best(self, block: str) -> tuple[str, float, float, list[str], list[str]] | None:
        """``(license, saving, common, added, missing)`` of the template that a block follows, or None."""
        data = block.lower().encode("utf-8", "surrogatepass")
        alone = len(self.alone.compress(data))
        ranked = sorted(((1 - len(template.compressor.compress(data)) / alone, i) for i, template in enumerate(self.templates)),
                        reverse=True)
        found = _WORD.findall(block.lower())
        if not found:
            return None
        best = None
        for saving, i in ranked:
            if saving <= 0:
                break  # knowing the template doesn't help to write the block
            wanted = self.templates[i].words
            least = max(LEAST_COMMON, best[0] if best else 0)
            if (Counter(found) & Counter(wanted)).total() < least * len(found):
                continue  # can't be confirmed, or not as the best
            same = SequenceMatcher(None, found, wanted, autojunk=False).get_matching_blocks()[:-1]
            common = sum(m.size for m in same) / len(found)
            if sum(m.size for m in same if m.size > 1) >= LEAST_COMMON * len(found):  # single words are in any text
                kept = {k for m in same for k in range(m.a, m.a + m.size)}
                used = {k for m in same for k in range(m.b, m.b + m.size)}
                missing = [w for k, w in enumerate(wanted[same[0].b : same[-1].b + same[-1].size], same[0].b) if k not in used]
                own = [w for k, w in enumerate(found) if k not in kept]
                best = max(best or (0,), (common, -len(missing), saving, self.templates[i].name, own, missing))
        if not best:
            return None
        common, _, saving, name, added, missing = best
        return name, saving, common, added, missing


def license_notices(docs: DataFrame, templates: dict[str, str] | None = None,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, start, end, license, saving, common, added_words, missing_words)`` of each notice.

    A notice is a stretch of text, or whole lines where nothing else stands on them; places are in characters.
    Texts without one, NULL and empty ones have no row.
    """
    templates = TEMPLATES if templates is None else templates

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates)
        for batch in batches:
            rows = [(at, *notice) for at in range(batch.num_rows) for notice in scanner.notices(batch.column(1)[at].as_py())]
            if rows:
                holders, *columns = zip(*rows)
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(holders)), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                    ["id", "start", "end", "license", "saving", "common", "added_words", "missing_words"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.col("text").rlike(CUE))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, start long, end long, license string, "
                                 "saving double, common double, added_words array<string>, missing_words array<string>"
                           ).withColumnRenamed("id", id_column)
