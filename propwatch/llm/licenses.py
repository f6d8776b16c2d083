"""Licence notices in documents: normalised lines compared with licence texts by shared word pairs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Notices, file headers and paragraphs of licence texts, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License."],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
                  "Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                     "Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                     "Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
# Names that short notices use, by SPDX identifier. GNU licences without a version allow any.
NAMES = {
    "0BSD": ["0BSD license"], "AGPL-3.0": ["GNU Affero General Public License", "GNU Affero General Public License v3.0", "AGPLv3", "AGPL-3.0"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 license", "Apache-2.0", "Apache license"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD license"], "BSL-1.0": ["Boost Software License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "GPL-1.0-or-later": ["GNU General Public License", "GPL", "GNU GPL"],
    "GPL-2.0": ["GNU General Public License v2.0", "GNU General Public License version 2", "GPLv2", "GPL v2", "GPL-2.0", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License v3.0", "GNU General Public License version 3", "GPLv3", "GPL v3", "GPL-3.0", "GNU GPL v3"],
    "ISC": ["ISC license"], "LGPL-2.0-or-later": ["GNU Lesser General Public License", "LGPL"],
    "LGPL-2.1": ["GNU Lesser General Public License v2.1", "GNU Lesser General Public License version 2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0", "GNU Lesser General Public License version 3", "LGPLv3", "LGPL-3.0"],
    "MIT": ["MIT license", "MIT"], "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL-2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"], "Zlib": ["zlib license"],
}


# Titles and first sentences of licence texts.
OPENINGS = {
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", "Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": ["BSD 2-Clause License"], "BSD-3-Clause": ["BSD 3-Clause License"], "ISC": ["ISC License"], "MIT": ["MIT License", "The MIT License (MIT)"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007",
                "The GNU General Public License is a free, copyleft license for software and other kinds of works."],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007",
                 "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General "
                 "Public License, supplemented by the additional permissions listed below."],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
}
# Licences that begin like another one and differ in what follows.
LONGER = {"BSD-2-Clause": "BSD-3-Clause"}


def _gnu(what: str, name: str, version: str) -> list[str]:
    """The first paragraph of a GNU file header, for any later version and for one version only."""
    start = f"This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
    return [start + f"as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.",
            start + f"version {version} as published by the Free Software Foundation."]


PARAGRAPHS = {
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "AGPL-3.0": _gnu("program", "Affero General Public License", "3"),
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD-3-Clause": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
                "https://www.boost.org/LICENSE_1_0.txt)",
                "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
                'documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the '
                "Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to "
                "do so, all subject to the following:"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
                "available at https://www.eclipse.org/legal/epl-2.0/"],
    "GPL-2.0": _gnu("program", "General Public License", "2"),
    "GPL-3.0": _gnu("program", "General Public License", "3"),
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1": _gnu("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("library", "Lesser General Public License", "3"),
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
            "is furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "MPL-2.0": ["If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "Unlicense": ["Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as "
                  "a compiled binary, for any purpose, commercial or non-commercial, and by any means."],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
             "redistribute it freely, subject to the following restrictions:"],
}
SHORT = ("Licensed under the {}", "Released under the {}", "Distributed under the {}", "Licensed under {}",
         "This project is licensed under the {}", "This software is licensed under the {}", "License: {}")
TEMPLATES = {name: [*NOTICES.get(name, []), *PARAGRAPHS.get(name, []), *OPENINGS.get(name, []), *(form.format(n) for n in NAMES.get(name, []) for form in SHORT),
                    *(f"SPDX-License-Identifier: {name}{end}" for end in (("", "-only", "-or-later") if name.split("-")[0].endswith("GPL") else ("",)))]
             for name in sorted({*NOTICES, *PARAGRAPHS, *OPENINGS, *NAMES})}
MIN_DICE = 0.8

_WORD = re.compile(r"[^\W_]+")
_SPDX = re.compile(r"(SPDX-License-Identifier:)\s*([\w.+() -]+)")


def bigrams(text: str) -> Counter:
    """Pairs of neighbouring words, in lower case and without punctuation, with a mark at either end, so
    that a single word has pairs too."""
    words = ["", *_WORD.findall(text.lower()), ""]
    return Counter(zip(words, words[1:])) if len(words) > 2 else Counter()


class Matcher:
    """Licence templates by their word pairs, so that a text is only compared with those that share some.

    Two texts of a and b pairs have a Dice coefficient of at most 2 min(a, b) / (a + b), which limits the
    size of a text that can be close enough to a template."""

    def __init__(self, templates: dict[str, list[str]], min_dice: float):
        self.min_dice, self.templates, self.holders, marks = min_dice, [], {}, set()
        for name, texts in sorted(templates.items()):
            for t in dict.fromkeys(texts):
                own = bigrams(t)
                for pair, n in own.items():
                    self.holders.setdefault(pair, []).append((len(self.templates), n))
                self.templates.append((name, own.total()))
                marks |= self.marks(own)
        self.longest = int((2 - min_dice) * max((size for _, size in self.templates), default=0) / min_dice)
        self.marked = re.compile(r"(?i)(?<![^\W_])(?:" + "|".join(map(re.escape, sorted(marks))) + r")(?![^\W_])" if marks else r"(?!)")

    def marks(self, own: Counter) -> set[str]:
        """Words of a template, longest first, of which every text that is close enough has one: such a text
        lacks at most a share (2 - 2d) / (2 - d) of the template's pairs, and these words stand in more."""
        chosen, spare = set(), own.total() * (2 - 2 * self.min_dice) / (2 - self.min_dice)
        for word in sorted({w for pair in own for w in pair if w}, key=lambda w: (-len(w), w)):
            if sum(n for pair, n in own.items() if chosen & set(pair)) > spare + 1e-9:
                break
            chosen.add(word)
        return chosen

    def best(self, line: str) -> tuple[str, float] | None:
        """The closest template's licence and its Dice coefficient; of equals the first by name."""
        own, shared = bigrams(line), Counter()
        total = own.total()
        least, most = (total * s for s in (self.min_dice / (2 - self.min_dice), (2 - self.min_dice) / self.min_dice))
        for pair, n in own.items() if total <= self.longest else ():
            for i, m in self.holders.get(pair, ()):
                if least - 1e-9 <= self.templates[i][1] <= most + 1e-9:
                    shared[i] += min(n, m)
        found = [(2 * n / (total + self.templates[i][1]), self.templates[i][0]) for i, n in shared.items()]
        dice, name = min(found, key=lambda x: (-x[0], x[1]), default=(0, ""))
        return (name, dice) if dice >= self.min_dice and found else None

    def size(self, line: str) -> int:
        """The number of words, exact for lines that are short enough for a template."""
        return len(_WORD.findall(line[:40 * self.longest]))

    def line_counts(self, lines: list[str]) -> Callable[[int], tuple[int, int]]:
        """A function from a line to its number of words and of those that follow their neighbour in some template."""
        @lru_cache(None)
        def own(j: int) -> list[str]:
            return _WORD.findall(lines[j][:40 * self.longest].lower())

        @lru_cache(None)
        def counts(j: int) -> tuple[int, int]:
            before = own(j - 1)[-1:] if j else []
            return len(own(j)), sum(pair in self.holders for pair in zip([*before, *own(j)], [*before, *own(j)][1:]))

        return counts

    def runs(self, lines: list[str], i: int, taken: set[int], counts: Callable[[int], tuple[int, int]]) -> Iterator[range]:
        """Runs of several lines that are short enough for a template and have line i as their first marked one.
        They end at lines without words and at those that are taken. A text with n pairs that is close enough
        shares at least d n / (2 - d) of them with a template; runs with fewer known pairs are left out."""
        count = lambda j: counts(j) if 0 <= j < len(lines) and j not in taken else (0, 0)
        size, share = lambda j: count(j)[0], self.min_dice / (2 - self.min_dice)
        first, (before, known_before) = i, count(i)
        while before < self.longest and size(first):
            last, n, known = i, before, known_before
            while n < self.longest and size(last):
                if last > first and known + 2 >= share * (n + 1) - 1e-9:
                    yield range(first, last + 1)
                last += 1
                n, known = n + count(last)[0], known + count(last)[1]
            first -= 1
            if first >= 0 and self.marked.search(lines[first]):
                break
            before, known_before = before + count(first)[0], known_before + count(first)[1]

    def notices(self, text: str) -> list[dict]:
        """Licence notices by line: whole lines and their sentences, then notices wrapped over several lines."""
        lines = text.split("\n") if self.marked.search(text) else []
        marked, found = [i for i, line in enumerate(lines) if self.marked.search(line)], {}
        for i in marked:
            parts = [lines[i]] if self.size(lines[i]) < self.longest else []
            sentences = re.split(r"(?<=[.:;])\s+(?=[A-Z])", lines[i])
            parts += sentences + [re.split(r"\s[-\u2013\u2014(]|[,;] (?:see|which) ", x, maxsplit=1)[0] for x in sentences]
            if spdx := _SPDX.search(lines[i]):
                parts += [f"{spdx[1]} {name}" for name in re.split(r"\s+(?:OR|AND|WITH)\s+|[\s()]+", spdx[2]) if name]
            for name, dice in sorted(filter(None, map(self.best, dict.fromkeys(parts)))):
                found[i, name] = dice
        taken, counts = {i for i, _ in found}, self.line_counts(lines)
        for i in marked:
            wrapped = [(-hit[1], run.start, run.stop, hit[0]) for run in self.runs(lines, i, taken, counts)
                       if (hit := self.best("\n".join(lines[run.start:run.stop])))] if i not in taken else []
            if wrapped:
                dice, first, end, name = min(wrapped)
                found[first, name] = -dice
                taken |= set(range(first, end))
        return self.told_apart([{"line": i, "license": name, "dice": dice} for (i, name), dice in sorted(found.items())])

    def told_apart(self, notices: list[dict]) -> list[dict]:
        """Notices of a licence count for a longer one that begins alike, if that one's own words come next."""
        after: dict = {}
        for n in reversed(notices):
            longer = LONGER.get(n["license"])
            if longer and after.get("license") == longer:
                n["license"] = longer
            after = n
        return notices


def scan(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, min_dice: float = MIN_DICE, id_col: str = "doc_id",
         text: str = "text") -> DataFrame:
    """(doc_id, licenses, notices) for every row: the licences named in it, sorted, and each notice with its
    line from 0 (the first, if it is wrapped), licence and Dice coefficient.

    Every line of a text is compared, every sentence of a line, and lines joined with their neighbours. Null
    texts have no notices; repeated rows are scanned one by one."""
    notice = pa.list_(pa.struct([("line", pa.int32()), ("license", pa.string()), ("dice", pa.float64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates, min_dice)
        for b in batches:
            found = [matcher.notices(t or "") for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, notice)], ["doc_id", "notices"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(find, f"doc_id {kind}, notices array<struct<line:int,license:string,dice:double>>").select(
        "doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
