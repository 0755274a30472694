"""Licences of the files of a source tree.

Texts are compared with licence templates by the cosine of sparse TF-IDF
vectors: with whole licence texts, and with notices, standard headers, titles and
SPDX identifiers wherever in a text they may stand.  A file without a licence of
its own takes that of the licence file in the nearest folder above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored

_GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public "
        "License as published by the Free Software Foundation, either version {2} of the License, or (at your option) "
        "any later version.")
_ONLY = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
         "License version {0} as published by the Free Software Foundation.")
#: Notices, standard headers and titles by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": ["This program is licensed under the GNU Affero General Public License, version 3",
                 _GNU.format("program", "Affero ", 3), "GNU Affero General Public License Version 3, 19 November 2007"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license"],
    "CC-BY-4.0": ["This work is licensed under CC BY 4.0",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License",
                  "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-NC-4.0": ["This work is licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC-BY-SA-4.0": ["This work is licensed under CC BY-SA 4.0",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                     "Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "CC0-1.0": ["Licensed under CC0 1.0", "Licensed under the Creative Commons CC0 1.0 Universal License"],
    "GPL-2.0": ["This program is licensed under the GNU General Public License, version 2", _GNU.format("program", "", 2),
                _ONLY.format(2), "GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["This program is licensed under the GNU General Public License, version 3", _GNU.format("program", "", 3),
                _ONLY.format(3), "GNU General Public License Version 3, 29 June 2007"],
    "ISC": ["Released under the ISC License"],
    "LGPL-2.1": ["This library is licensed under the GNU Lesser General Public License, version 2.1",
                 _GNU.format("library", "Lesser ", 2.1), "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3",
                 _GNU.format("library", "Lesser ", 3), "GNU Lesser General Public License Version 3, 29 June 2007"],
    "MIT": ["Released under the MIT License"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Mozilla Public License Version 2.0"],
    "Unlicense": ["Released into the public domain under the Unlicense License"],
}
SIMILARITY = 0.6
#: Longer templates are whole licence files, laid where a text shares most of their phrases.
WINDOW_TERMS = 400
PHRASE_TERMS = 4
_CUE = r"(?i)licen[sc]e|copyright|spdx"
#: Names and versions that a notice must share with its template, and words that make another licence of it.
_NAME = re.compile(r"\d.*|by(-..)?|apache|attribution.*|bsd.*|cc0|gnu|isc|lesser|mit|mozilla|unlicense")
_OTHER = {"affero", "lesser"}
_TERM = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def standard_templates() -> dict[str, list[str]]:
    """``TEMPLATES`` with each licence's SPDX tags and, where there is a file of it, its full text."""
    found = {}
    for name, texts in TEMPLATES.items():
        tags = [name, f"{name}-only", f"{name}-or-later"] if "GPL" in name else [name]
        file = Path(__file__).with_name("licence_texts") / f"{name}.txt"
        # "This work is licensed under ..." is also written from "licensed" on.
        short = [text[text.index("licensed"):] for text in texts if "licensed" in text]
        found[name] = texts + short + [f"SPDX-License-Identifier: {t}" for t in tags] + (
            [file.read_text("utf-8")] if file.exists() else [])
    return found


def terms(text: str) -> list[str]:
    """Lower-case words and version numbers; punctuation only inside them."""
    return _TERM.findall(text.lower().replace("licence", "license"))


def _is_cue(term: str) -> bool:
    return term.startswith(("license", "copyright", "spdx"))


def _phrases(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[k:] for k in range(PHRASE_TERMS)))


def _others(words: list[str]) -> Counter:
    return Counter(t for t in words if t in _OTHER)


class Matcher:
    """Finds the template that a text or a part of it is most like."""

    def __init__(self, templates: dict[str, list[str]]):
        known = [(name, terms(text)) for name, texts in sorted(templates.items()) for text in texts]
        seen = Counter(t for _, words in known for t in set(words))
        self.idf = {t: math.log((1 + len(known)) / n) + 1 for t, n in seen.items()}
        self.rare = math.log(1 + len(known)) + 1
        self.whole, self.phrases, self.at_cue = [], {}, {}
        for name, words in known:
            vector = self.vector(words)
            if len(words) > WINDOW_TERMS:
                # Phrases that a template repeats don't tell where in it a text is.
                often = Counter(_phrases(words))
                for at, phrase in enumerate(_phrases(words)):
                    if often[phrase] == 1:
                        self.phrases.setdefault(phrase, []).append((len(self.whole), at))
                self.whole.append((name, len(words), vector, _others(words)))
                continue
            names = {t for t in words if _NAME.fullmatch(t)} if len(words) < 100 else set()
            for at, term in enumerate(words):
                if _is_cue(term):
                    self.at_cue.setdefault(term, []).append((name, at, len(words), vector, names))

    def vector(self, words: list[str]) -> dict[str, float]:
        weights = {t: n * self.idf.get(t, self.rare) for t, n in Counter(words).items()}
        size = math.sqrt(sum(w * w for w in weights.values())) or 1.0
        return {t: w / size for t, w in weights.items()}

    def best(self, text: str) -> tuple[str | None, float | None]:
        """Licence and similarity, or nulls; ties go by name.

        A notice is laid over the text so that a word on licensing in it meets the
        same word of the text, for each such pair.  A whole licence is laid where
        most of its phrases meet the text's, however long the rest of the text is.
        A notice with "not" before its word on licensing states no licence.
        """
        words, found = terms(text), []

        def compare(name: str, a: dict[str, float], b: dict[str, float]) -> None:
            similarity = round(sum(w * b.get(t, 0.0) for t, w in a.items()), 9)
            if similarity >= SIMILARITY:
                found.append((-similarity, name))

        meeting = Counter((k, i - at) for i, phrase in enumerate(_phrases(words)) for k, at in self.phrases.get(phrase, ()))
        places = {}
        for (k, start), n in meeting.items():
            places[k] = max(places.get(k, (0, 0)), (n, -start))
        for k, (_, before) in places.items():
            name, n, vector, others = self.whole[k]
            window = words[max(0, -before):max(0, n - before)]
            # A licence that speaks more often of another one than the template does is that other one.
            if _others(window) <= others:
                compare(name, self.vector(window), vector)
        for i, term in enumerate(words):
            if not _is_cue(term):
                continue
            windows = {}
            for name, at, n, vector, names in self.at_cue.get(term, ()):
                span = max(0, i - at), i - at + n
                if span not in windows:
                    windows[span] = self.vector(words[slice(*span)])
                if n < 100 and "not" in words[max(0, i - at - 1):i]:
                    continue
                if names <= windows[span].keys() and _OTHER & windows[span].keys() <= vector.keys():
                    compare(name, windows[span], vector)
        return (min(found)[1], -min(found)[0]) if found else (None, None)


def own_licences(files: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """(path, licence, similarity) for files (path, text) that hold a text like a template; see ``Matcher``."""
    matcher = Matcher(templates or standard_templates())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.best(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch([batch.column("path"), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], ["path", "licence", "similarity"])

    found = files.filter(F.col("text").rlike(_CUE)).select("path", "text").mapInArrow(
        run, "path string, licence string, similarity double").filter("licence is not null")
    return found.groupBy("path").agg(F.min(F.struct(-F.col("similarity"), "licence")).alias("best")).select(
        "path", F.col("best.licence").alias("licence"), (-F.col("best.col1")).alias("similarity"))


def folder(path: Column) -> Column:
    """The folder of a path, '' at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def tree_licences(files: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """(path, licence, similarity, found_in) for every file (path, text).

    ``found_in`` is the path of the file that states the licence: the file itself
    or the licence file (a name starting with LICENSE, LICENCE or COPYING) of the
    nearest folder at or above it; of several in a folder the first by name.  All
    three are null where neither exists.  A null text has no licence of its own,
    and a null path inherits none.  Repeated paths give repeated rows.
    """
    own = stored(own_licences(files, templates), "licences")
    stated = own.filter(F.col("path").rlike(r"(?i)(^|/)(licen[sc]e|copying)[^/]*$")).groupBy(
        folder(F.col("path")).alias("above")).agg(F.min(F.struct("path", "licence", "similarity")).alias("file"))
    # Folders, not files, are joined with all folders above them.
    folders = files.select(folder(F.col("path")).alias("folder")).filter("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(stated, "above").groupBy(
        "folder").agg(F.max_by("file", F.length("above")).alias("file"))
    own = own.select(F.col("path").alias("of"), F.col("licence").alias("own"), F.col("similarity").alias("own_similarity"))
    found = files.select("path", folder(F.col("path")).alias("at")).join(own, F.col("path") == F.col("of"), "left").join(
        nearest.repartition("folder", "file"), F.col("at") == F.col("folder"), "left")
    has_own = F.col("own").isNotNull()
    return found.select(
        "path", F.coalesce("own", "file.licence").alias("licence"),
        F.coalesce("own_similarity", "file.similarity").alias("similarity"),
        F.when(has_own, F.col("path")).otherwise(F.col("file.path")).alias("found_in"))
