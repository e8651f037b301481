"""Licence scan: stretches of a text compared with licence texts and notices by the Dice coefficient over word bigrams."""

from __future__ import annotations

import re
from bisect import bisect, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
}
#: Names that follow words such as "licensed under the".
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU AGPL v3", "AGPLv3"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD license", "BSD license", "New BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "GNU LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "GNU LGPL v3", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
}
LEADS = ("Licensed under the", "Released under the", "Distributed under the", "Available under the", "Subject to the terms of the")
#: File header of the GNU licences, by name and version.
GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
GNU = {"AGPL-3.0": ("Affero General", "3"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
       "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3")}
LEAST_DICE = 0.85
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")


def license_templates() -> dict[str, list[str]]:
    """The full text, notices and common header wordings of each licence, by SPDX identifier."""
    texts = {name: [f"{lead} {title}" for lead in LEADS for title in titles] + [f"SPDX-License-Identifier: {name}"]
             for name, titles in NAMES.items()}
    for name, notice in NOTICES.items():
        texts[name].append(notice)
    for name, (title, version) in GNU.items():
        texts[name].append(GNU_HEADER.format(title, version))
    for file in (files("leadmend.llm") / "license_texts").iterdir():
        texts[file.name.removesuffix(".txt")].append(file.read_text(encoding="utf-8"))
    return texts


def _bigrams(words: Sequence[str]) -> Counter:
    return Counter(zip(["", *words], [*words, ""], strict=True))


class _Template:
    """A licence text, the bigrams inside a stretch that any match shares with it, and words of which any match has one."""

    def __init__(self, name: str, words: list[str], least: float) -> None:
        self.name, self.n, self.bigrams = name, len(words), _bigrams(words)
        # 2 * common / (a + b) >= least with common <= a; two of the common ones may be those at the ends.
        self.shared = max(int(np.ceil((self.n + 1) * least / (2 - least) - 1e-9)) - 2, 1)
        self.keys: set[str] = set()
        open_pairs = list(zip(words, words[1:], strict=False))
        for word in sorted(set(words), key=lambda w: (-len(w), w)):
            if self.keys and len(open_pairs) < self.shared:
                break
            self.keys.add(word)
            open_pairs = [pair for pair in open_pairs if word not in pair]

    def stretches(self, words: list[str], pairs: list[tuple[str, str]], least: float) -> Iterator[tuple[float, int, int]]:
        """(dice, first word, word after the last) of the matches in a text."""
        if self.n == 1:
            yield from ((1.0, i, i + 1) for i, word in enumerate(words) if (word, "") in self.bigrams)
            return
        hits = np.fromiter((pair in self.bigrams for pair in pairs), dtype=np.int64, count=len(pairs))
        starts = np.arange(-(self.n // 2), len(words))
        low, high = np.clip(starts, 0, len(pairs)), np.clip(starts + self.n - 1, 0, len(pairs))
        while hits.sum() >= self.shared:
            total = np.concatenate([[0], np.cumsum(hits)])
            within = total[high] - total[low]
            best = int(within.argmax())
            if within[best] < self.shared:
                return
            start, end = int(low[best]), int(high[best])
            for _ in range(3):  # move the ends to where the stretch is most similar
                ends = np.arange(start + 1, min(start + 2 * self.n, len(pairs)) + 1)
                end = int(ends[((total[ends] - total[start] + 2) / (ends - start + self.n + 3)).argmax()])
                begins = np.arange(max(end - 2 * self.n, 0), end)
                start = int(begins[((total[end] - total[begins] + 2) / (end - begins + self.n + 3)).argmax()])
            common = (_bigrams(words[start:end + 1]) & self.bigrams).total()
            dice = 2 * common / (end - start + self.n + 3)
            if dice >= least:
                yield dice, start, end + 1
            hits[start:end] = 0


def scan_licenses(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """(doc_id, license, dice, start, end): every stretch of a text in ``docs`` (doc_id, text) that matches a licence.

    ``notices`` has one or more texts, of any length, per licence; by default
    those of ``license_templates``.  Case, punctuation and line breaks are
    ignored.  A stretch may begin and end anywhere; its Dice is 2 * common / (a + b)
    over word bigrams.  Positions are code points, end exclusive.  Of overlapping
    stretches the one with the most similar words stays (Dice times length), then
    the first and the first by name.  Null and empty texts, and those without a
    match, give no row.
    """
    given = license_templates() if notices is None else notices
    templates = [_Template(name, words, least) for name, texts in sorted(given.items())
                 for text in ([texts] if isinstance(texts, str) else texts) if (words := [w.lower() for w in _WORD.findall(text)])]
    by_key: dict[str, list[int]] = {}
    for i, template in enumerate(templates):
        for key in template.keys:
            by_key.setdefault(key, []).append(i)

    def matches(text: str) -> Iterator[tuple[str, float, int, int]]:
        words = _WORD.findall(text.lower())
        likely = {i for key in by_key.keys() & set(words) for i in by_key[key]}
        if not likely:
            return
        spans = [(m.start(), m.end()) for m in _WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        pairs = list(zip(words, words[1:], strict=False))
        distinct = set(pairs)
        found = []
        for template in (templates[i] for i in sorted(likely)):
            if template.n == 1 or len(distinct & template.bigrams.keys()) * max(template.bigrams.values()) >= template.shared:
                found += [(-dice * (end - start), start, template.name, end, dice)
                          for dice, start, end in template.stretches(words, pairs, least)]
        taken: list[tuple[int, int]] = []
        for _, start, name, end, dice in sorted(found):
            at = bisect(taken, (start, end))
            if (at == 0 or taken[at - 1][1] <= start) and (at == len(taken) or taken[at][0] >= end):
                insort(taken, (start, end))
                yield name, dice, spans[start][0], spans[end - 1][1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "license", "dice", "start", "end"]
        types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
        for batch in batches:
            rows = [(doc_id.as_py(), *m) for doc_id, text in zip(*batch.columns, strict=True) for m in matches(text.as_py())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("bigint"), "text") \
        .mapInArrow(run, "doc_id bigint, license string, dice double, start bigint, end bigint")
