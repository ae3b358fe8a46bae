"""License notices found by conditional compression.

Lines that speak of licensing form blocks with the lines around them. A block is compressed alone
and with every template as a raw Zstandard dictionary; the template that saves most is the
likely source. Templates are tried in that order until one's wording stands in the block with few
differences, none of which decides a license (numbers, negations and terms such as NC or
Lesser). Its words are then taken out and the rest is searched again, so a block yields every
license that it names.

Defined cases: null and empty texts have no blocks. A block that no template confirms is returned
once with a null license, so unknown notices stay visible; a denied license ("not licensed
under") counts as unconfirmed. A license named several times in one block is reported
where it is found first; blocks and repeated rows are reported one by one. Of templates that save
equally much, the longer one is tried first. Whole texts are searched; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcensus.llm.common import table

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_3 = _BSD_2 + """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

#: Public license texts (without their disclaimers) and usual notices by SPDX identifier.
TEMPLATES = {
    "MIT": [_MIT, "Released under the MIT License.", "Licensed under the MIT License.", "MIT License"],
    "ISC": [_ISC, "Licensed under the ISC License.", "ISC License"],
    "BSD-2-Clause": [_BSD_2, "Released under the 2-Clause BSD License.", "BSD 2-Clause License"],
    "BSD-3-Clause": [_BSD_3, "Released under the 3-Clause BSD License.", "BSD 3-Clause License"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}
for _id, _name in (("GPL-{}.0", "General"), ("LGPL-{}.0", "Lesser General"), ("AGPL-{}.0", "Affero General")):
    for _version in ("3",) if _name != "General" else ("2", "3"):
        TEMPLATES[_id.format(_version)] = [
            f"This work is licensed under the GNU {_name} Public License, version {_version}.",
            f"GNU {_name} Public License, version {_version}", f"GNU {_name} Public License v{_version}",
            f"{_id.split('-')[0]}v{_version}", _id.format(_version)]
        TEMPLATES[_id.format(_version) + "-or-later"] = [
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{_name} Public License as published by the Free Software Foundation, either version {_version} of the License, "
            "or (at your option) any later version."]
for _terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    TEMPLATES[f"CC-{_terms}-4.0"] = [f"Licensed under CC {_terms} 4.0.", f"CC {_terms} 4.0"]
for _id, _texts in TEMPLATES.items():
    _texts.append(f"SPDX-License-Identifier: {_id}")

CUE = r"(?i)licen[sc]e|copyright|public domain|all rights reserved|permission is hereby|hereby granted|redistribution|free software|\b[AL]?GPLv"
#: Lines around a cue belong to its block if they hold one of these.
LEGAL = re.compile(r"(?i)software|permi|condition|distribut|copies|copy|terms|version|notice|warrant|liab|gnu|creative|\bcc\b|source|published|names? of")
NEIGHBOURS = 3
DECISIVE = re.compile(r"\d.*|v|by|nc|nd|sa|lesser|affero|not|later|only")
DENIED = {"not", "never", "isn", "aren", "longer"}
LATER = re.compile(r"(of the license )?or (at your option )?(any )?(later|newer)\b")
FOUND = "doc_id long, line int, license string, saved double, differences string"


def _words(text: str) -> list[str]:
    """Lower-case words and numbers, without list or comment marks at the start; 2.0 equals 2."""
    text = re.sub(r"^\s*(?:\(?\d{1,2}[.)]|[*#/;-]+)\s", "", text)
    text = re.sub(r"(?<=\d)\+", " or later", text)
    if "SPDX-License-Identifier:" in text:  # every license of an expression gets a tag of its own
        text = re.sub(r"\s(?:OR|AND)\s", " SPDX-License-Identifier: ", text)
    return [w.removesuffix(".0") for w in re.findall(r"[a-z]+|\d+(?:\.\d+)*", text.lower())]


def license_blocks(text: str) -> Iterator[tuple[list[str], list[int]]]:
    """The words of each run of lines around a cue, with their line numbers."""
    lines = text.split("\n")
    cues = [i for i, line in enumerate(lines) if re.search(CUE, line)]
    chosen = set(cues) | {k for i in cues for k in range(max(i - NEIGHBOURS, 0), min(i + NEIGHBOURS + 1, len(lines)))
                          if LEGAL.search(lines[k])}
    in_order = sorted(chosen)
    for before, after in zip(in_order, in_order[1:]):  # short gaps belong to the text around them
        if after - before <= NEIGHBOURS:
            chosen.update(range(before, after))
    block: list[tuple[str, int]] = []
    for i in sorted(chosen):
        if i - 1 not in chosen and block:
            yield tuple(map(list, zip(*block)))
            block = []
        block += [(word, i) for word in _words(lines[i])]
    if block:
        yield tuple(map(list, zip(*block)))


def find_wording(words: list[str], template: list[str], allowed: int) -> tuple[int, int, list[str]] | None:
    """Where ``template`` stands in ``words`` with at most ``allowed`` differing words, and these.

    The longest common run gives the place to compare. If the wording differs too much there, the words
    on both sides of it are searched in the same way.
    """
    open_parts = [(0, len(words))]
    while open_parts:
        first, last = open_parts.pop()
        part = words[first:last]
        if len(part) < len(template) - allowed or len(set(template) - set(part)) > allowed:
            continue
        a, b, n = SequenceMatcher(None, template, part, autojunk=False).find_longest_match()
        start = max(b - a - allowed, 0)
        near = part[start:b - a + len(template) + allowed]
        steps = SequenceMatcher(None, template, near, autojunk=False).get_opcodes()
        same = [s for s in steps if s[0] == "equal"]
        begin, end = same[0][3], same[-1][4]
        different = [f"-{w}" for kind, i, j, _, _ in steps if kind != "equal" for w in template[i:j]]
        different += [f"+{w}" for kind, _, _, i, j in steps if kind != "equal" and begin < j <= end for w in near[i:j]]
        if len(different) <= allowed and not any(DECISIVE.fullmatch(w[1:]) for w in different):
            return first + start + begin, first + start + end, different
        open_parts += [(first, first + b), (first + b + n, last)]
    return None


class LicenseFinder:
    """Names the licenses of blocks; holds the templates as dictionaries."""

    def __init__(self, templates: dict[str, list[str]], max_different_share: float):
        self.share = max_different_share
        self.alone = zstandard.ZstdCompressor(level=3)
        self.given = []
        for license_id, texts in templates.items():
            for words in map(_words, texts):
                raw = zstandard.ZstdCompressionDict(" ".join(words).encode().ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                self.given.append((license_id, words, set(words), zstandard.ZstdCompressor(level=3, dict_data=raw)))

    def best(self, words: list[str]) -> tuple | None:
        """The confirmed template that saves most: its license, share saved, place and differences."""
        held, text = set(words), " ".join(words).encode()
        size = len(self.alone.compress(text))
        likely = [(len(c.compress(text)), -len(template), license_id, template) for license_id, template, own, c in self.given
                  if len(own - held) <= self.share * len(template)]  # others lack too many words to be confirmed
        for left, _, license_id, template in sorted(likely):
            place = find_wording(words, template, int(self.share * len(template)))
            if place:
                return license_id, 1 - left / size, *place
        return None

    def licenses(self, words: list[str], lines: list[int]) -> list[tuple]:
        """``line, license, saved, differences`` of every license of a block, or one row without license."""
        found: dict[str, tuple] = {}
        parts = [(0, len(words))]
        while parts:
            first, last = parts.pop()
            match = self.best(words[first:last]) if first < last else None
            if match:
                license_id, saved, begin, end, different = match
                begin, end = first + begin, first + end
                if "GPL" in license_id and "later" not in license_id and LATER.match(" ".join(words[end:end + 9])):
                    license_id += "-or-later"
                if not DENIED & set(words[max(begin - 2, 0):begin]):
                    row = (lines[begin], license_id, saved, " ".join(different))
                    found[license_id] = min(found.get(license_id, row), row)
                parts += [(first, begin), (end, last)]
        return sorted(found.values()) or [(lines[0], None, None, None)]


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, max_different_share: float = 0.2) -> DataFrame:
    """One row per license of a block: its first ``line``, ``license`` (or null), the share of bytes ``saved`` and the differing words."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LicenseFinder(templates, max_different_share)
        for batch in batches:
            rows = [(doc, *row) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for block in license_blocks(text.as_py()) for row in finder.licenses(*block)]
            columns = zip(*rows) if rows else [()] * 5
            types = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "line", "license", "saved", "differences"])

    return docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(CUE)).mapInArrow(scan, FOUND)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in ``documents``."""
    return scan_licenses(table(spark, folder, "documents"))
