"""Licences of files: what their own text says, else what their folder says.

Notices in a text are compared with licence templates by the cosine of sparse
TF-IDF vectors, with document frequencies counted over all files. A notice is one
line, a paragraph, or a block of comment lines, which are read as one. Whole texts and
whole blocks are also compared with the full licence texts and the usual file headers,
so that a licence is known without its title. Files that say nothing get
the licence of the nearest folder above them that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import StepTables

# Notices and titles by which licences are known, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
    ),
    "MIT": ("Released under the MIT License.", "The MIT License (MIT)", "Licensed under the MIT license."),
    "BSD-2-Clause": ("BSD 2-Clause License", "Released under the 2-clause BSD license."),
    "BSD-3-Clause": ("BSD 3-Clause License", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    "ISC": ("ISC License", "Released under the ISC License."),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL-2.0": ("Licensed under the GNU General Public License, version 2.", "GNU General Public License Version 2, June 1991"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.", "GNU General Public License Version 3, 29 June 2007"),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3.", "GNU Lesser General Public License Version 3, 29 June 2007"),
    "AGPL-3.0": ("Licensed under the GNU Affero General Public License, version 3.", "GNU Affero General Public License Version 3, 19 November 2007"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": ("CC0 1.0 Universal", "Dedicated to the public domain under CC0 1.0."),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
    "the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of the "
    "GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>.",
)
# Headers of source files: the whole of each, and a first paragraph that stands alone.
HEADERS = {
    name: (_GNU_HEADER[0].format(*of), " ".join(_GNU_HEADER).format(*of))
    for name, of in {
        "GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"),
        "LGPL-3.0": ("Lesser General Public License", "3"), "AGPL-3.0": ("Affero General Public License", "3"),
    }.items()
} | {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
        "to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
        "KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
}
# Full texts, in files named by identifier.
FULL_TEXTS = {
    x.name.removesuffix(".txt"): (x.read_text("utf-8"),)
    for x in sorted(resources("wordloom.llm").joinpath("licence_texts").iterdir(), key=lambda x: x.name)
}
# Every header and full text has one of these.
_LEGAL = re.compile(r"licen[sc]e|warrant", re.IGNORECASE)
MIN_COSINE = 0.8
# A word of no template weighs as much as one that this share of the files has.
OTHER_WORDS_SHARE = 0.01
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"

_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_COMMENT = re.compile(r"\s*(?:#|//|/?\*|--|;|%)+/?")
_VOCABULARY = frozenset(w for known in (TEMPLATES, HEADERS, FULL_TEXTS) for notices in known.values() for notice in notices for w in _WORD.findall(notice.lower()))


def document_frequencies(files: DataFrame) -> tuple[int, dict[str, int]]:
    """The number of files, and how many have each word of the templates."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            found[""] += batch.num_rows
            for text in batch["text"]:
                found.update(_VOCABULARY.intersection(_WORD.findall((text.as_py() or "").lower())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "files": pa.array(found.values(), pa.int64())})

    counts = files.select(F.col("text").cast("string")).mapInArrow(count, "word string, files long")
    totals = {row.word: row.files for row in counts.groupBy("word").agg(F.sum("files").alias("files")).collect()}
    return totals.pop("", 0), totals


class NoticeFinder:
    """Finds the best template for the notices of a text."""

    def __init__(self, files: int, frequencies: dict[str, int], min_cosine: float = MIN_COSINE):
        self._min = min_cosine
        self._weight = {w: math.log((files + 2) / (frequencies.get(w, 0) + 1)) for w in _VOCABULARY}
        self._other = -math.log(OTHER_WORDS_SHARE)
        self._templates, cues = [], set()
        for name, notices in TEMPLATES.items():
            for notice in notices:
                vector, norm = self._vector(notice)
                self._templates.append((name, vector, norm))
                # Text with none of the heaviest words can't reach the cosine (Cauchy-Schwarz).
                rest = 1.0
                for word in sorted(vector, key=vector.get, reverse=True):
                    if rest < min_cosine**2:
                        break
                    cues.add(word)
                    rest -= (vector[word] / norm) ** 2
        self._cues = frozenset(cues)
        self._long = [(name, *self._vector(text)) for known in (HEADERS, FULL_TEXTS) for name, texts in known.items() for text in texts]

    def _vector(self, text: str) -> tuple[dict[str, float], float]:
        counts = Counter(_WORD.findall(text.lower()))
        vector = {w: n * self._weight.get(w, self._other) for w, n in counts.items()}
        return vector, math.sqrt(sum(x * x for x in vector.values())) or 1.0

    def _closest(self, text: str, templates: list[tuple[str, dict[str, float], float]]) -> tuple[float, str]:
        vector, norm = self._vector(text)
        best = (0.0, "")
        for name, template, length in templates:
            few, many = sorted((vector, template), key=len)
            shared = sum(x * many[w] for w, x in few.items() if w in many)
            best = max(best, (round(shared / norm / length, 6), name))
        return best

    def best(self, text: str) -> tuple[str | None, float]:
        """Identifier and cosine of the closest template, or ``None, 0`` below the least cosine."""
        best = (0.0, "")
        lower = text.lower()
        if any(cue in lower for cue in self._cues):
            for notice in (*_notices(text), *_blocks(text)):
                if not self._cues.isdisjoint(_WORD.findall(notice.lower())):
                    best = max(best, self._closest(notice, self._templates))
        if _LEGAL.search(text):
            for part in {text, *_blocks(text)}:
                if _LEGAL.search(part):
                    best = max(best, self._closest(part, self._long))
        return (best[1], min(best[0], 1.0)) if best[0] >= self._min else (None, 0.0)


def _notices(text: str) -> Iterator[str]:
    block: list[str] = []
    for line in text.split("\n"):
        comment = _COMMENT.match(line)
        if comment:
            block.append(line[comment.end() :])
            continue
        if block:
            yield " ".join(block)
            yield from block
            block = []
        yield line
    if block:
        yield " ".join(block)
        yield from block


def _blocks(text: str) -> Iterator[str]:
    """Paragraphs and comments of several lines, each as one line without comment signs."""
    comment: list[str] = []
    paragraph: list[str] = []
    inside = False
    for line in [*text.split("\n"), ""]:
        sign = _COMMENT.match(line)
        inside = inside or line.lstrip().startswith("/*")
        words = line[sign.end() :] if sign else line
        if words.strip():
            paragraph.append(words)
        elif paragraph:
            if len(paragraph) > 1:
                yield " ".join(paragraph)
            paragraph = []
        if sign or inside:
            comment.append(words)
        elif comment:
            yield " ".join(comment)
            comment = []
        inside = inside and "*/" not in line
    if comment:
        yield " ".join(comment)


def scan_licences(files: DataFrame) -> DataFrame:
    """The licence of each row of ``files`` (``path``, ``text``), with all other columns but ``text``.

    Adds ``licence`` (an SPDX identifier or NULL), ``score`` (the cosine) and
    ``licence_from``: ``text``, the folder that it is inherited from, or NULL. If a
    folder has several licence files, the best match counts, of equal ones the first
    identifier. Rows without a path inherit nothing.
    """
    shared = files.sparkSession.sparkContext.broadcast(document_frequencies(files))
    names = [c for c in files.columns if c not in ("text", "licence", "score", "licence_from")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(*shared.value)
        for batch in batches:
            found = [finder.best(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                [*names, "licence", "score"],
            )

    schema = files.select(*names).schema.add("licence", "string").add("score", "double")
    own = files.select(*names, F.col("text").cast("string")).mapInArrow(scan, schema)
    return inherit_licences(StepTables(files.sparkSession, "licences").save(own))


def inherit_licences(own: DataFrame) -> DataFrame:
    """Fill missing ``licence`` values from licence files in the folders above ``path``.

    ``own`` is read several times, so pass a written table.
    """
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    given = own.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull())
    given = given.groupBy(folder.alias("folder")).agg(
        F.min(F.struct((-F.col("score")).alias("order"), "licence")).alias("given")
    )
    folders = own.where("licence is null and path is not null").select(folder.alias("of")).distinct()
    steps = F.split("of", "/")
    above = folders.select("of", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"), steps.alias("steps"))
    above = above.select("of", "depth", F.array_join(F.slice("steps", 1, F.col("depth")), "/").alias("folder"))
    nearest = above.join(given, "folder").groupBy("of").agg(F.max(F.struct("depth", "folder", "given")).alias("nearest"))
    said = F.col("licence").isNotNull()
    return own.join(nearest, F.when(~said, folder) == nearest["of"], "left").select(
        *[c for c in own.columns if c not in ("licence", "score")],
        F.coalesce("licence", "nearest.given.licence").alias("licence"),
        F.when(said, F.col("score")).otherwise(F.coalesce(-F.col("nearest.given.order"), F.lit(0.0))).alias("score"),
        F.when(said, "text").otherwise(F.col("nearest.folder")).alias("licence_from"),
    )
