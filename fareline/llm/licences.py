"""Licence scans by sentence rules.

Every sentence of a text is normalised and looked up among known licence
sentences, which turns the text into a sequence of sentence identifiers.
Licence rules are ordered sequences of identifiers. At each place the longest
rule that fits names the licence. Other sentences may stand between two
identifiers of a rule, up to ``GAP``, as copyright lines and addresses often do.
Sentences with a part that varies, such as the holder's name, are known by patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words

GAP = 3

#: Known sentences of public licence texts and notices.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-long": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "apache-limits": "See the License for the specific language governing permissions and limitations under the License",
    "mit-notice": "Released under the MIT License",
    "mit-notice-licensed": "Licensed under the MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-notice-kept": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following',
    "unlicense-release": "This is free and unencumbered software released into the public domain",
    "gnu-apply-program": "To do so, attach the following notices to the program",
    "gnu-apply-library": "To apply these terms, attach the following notices to the library",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl3-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-redistribute": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl-no-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
}

#: Licences of the GNU family: SPDX name, title and versions.
GNU = (
    ("GPL", "gnu general public license", ("1.0", "2.0", "3.0")),
    ("LGPL", "gnu library general public license", ("2.0",)),
    ("LGPL", "gnu lesser general public license", ("2.1", "3.0")),
    ("AGPL", "gnu affero general public license", ("3.0",)),
    ("GFDL", "gnu free documentation license", ("1.1", "1.2", "1.3")),
)
#: Names by which one-line notices call a licence, as patterns over normalised text.
NAMES = {
    "Apache-2.0": r"apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?",
    "MIT": r"mit|expat",
    "ISC": r"isc",
    "0BSD": r"0bsd|zero clause bsd|bsd zero clause",
    "BSD-2-Clause": r"bsd 2 clause|2 clause bsd|simplified bsd",
    "BSD-3-Clause": r"bsd 3 clause|3 clause bsd|new bsd|modified bsd",
    "Zlib": r"zlib",
    "BSL-1.0": r"boost software license(?: version)? 1 0|bsl 1 0",
    "MPL-1.1": r"mozilla public license(?: version| v)? ?1 1|mpl(?: v)? ?1 1",
    "MPL-2.0": r"mozilla public license(?: version| v)? ?2 0|mpl(?: v)? ?2 0",
    "EPL-1.0": r"eclipse public license(?: version| v)? ?1 0|epl(?: v)? ?1 0",
    "EPL-2.0": r"eclipse public license(?: version| v)? ?2 0|epl(?: v)? ?2 0",
    "Unlicense": r"unlicense",
    "CC0-1.0": r"cc0(?: 1 0)?(?: universal)?|creative commons zero(?: v1 0 universal)?",
}


def _patterns() -> list[tuple[str, str]]:
    """SPDX identifier and a pattern of normalised sentences that state the licence by themselves."""
    subject = r"(?:(?:(?:this|the) (?:(?!this )\w+ ){1,5}|\w+ )(?:is|are) )?(?:licensed|released|distributed|published|made available|available)"
    notice = subject + r" under (?:the )?(?:terms of (?:the )?)?(?:NAME)(?: licen[sc]e)?(?: (?:which|see) .*)?"
    found = [(name, notice.replace("NAME", names)) for name, names in NAMES.items()]
    found += [
        ("Apache-2.0", r"apache license version 2 0 january 2004(?: https? www apache org licenses)?"),
        ("MPL-1.1", r"mozilla public license version 1 1"),
        ("MPL-2.0", r"mozilla public license version 2 0"),
        ("EPL-1.0", r"eclipse public license v ?1 0"),
        ("EPL-2.0", r"eclipse public license v ?2 0"),
        ("CC0-1.0", r"(?:creative commons(?: legal code)? )?cc0 1 0 universal"),
        ("CC0-1.0", r"to the extent possible under law .+ waived all copyright and related or neighboring rights to .+"),
    ]
    terms = r"(?:(?:this|the) )?(?:(?!this )\w+ ){1,4}is free software you can redistribute it and or modify it under the terms of "
    fsf = r" as published by the free software foundation"
    for family, title, versions in GNU:
        for version in versions:
            number = version.removesuffix(".0").replace(".", " ") + ("(?: 0)?" if version.endswith(".0") else "")
            only, later = f"{family}-{version}-only", f"{family}-{version}-or-later"
            any_later = r" or at your option any later version"
            found += [
                (later, f"{terms}the {title}{fsf} (?:either )?version {number}(?: of the license)?{any_later}"),
                (later, f"{terms}(?:the {title} version {number}|version {number} of the {title}){fsf}{any_later}"),
                (only, f"{terms}the {title}{fsf} version {number}(?: of the license)?(?: only)?"),
                (only, f"{terms}(?:the {title} version {number}|version {number} of the {title})(?: only)?(?:{fsf})?"),
                (only, f"{title} version {number} (?:[0-9]+ )?[a-z]+ [0-9]{{4}}"),
                (later, f"{subject} under (?:the )?(?:terms of )?(?:the )?{title}(?: version| v)? ?{number} or (?:any )?later(?: version)?"),
                (only, f"{subject} under (?:the )?(?:terms of )?(?:the )?{title}(?: version| v)? ?{number}(?: only)?"),
            ]
    kinds = {"BY": "attribution", "BY-SA": "attribution sharealike", "BY-NC": "attribution noncommercial"}
    kinds |= {"BY-ND": "attribution noderivatives", "BY-NC-SA": "attribution noncommercial sharealike"}
    kinds |= {"BY-NC-ND": "attribution noncommercial noderivatives"}
    for kind, title in kinds.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            short, number = kind.lower().replace("-", " "), version.replace(".", " ")
            name = f"(?:cc {short} {number}|creative commons {title} {number}(?: international| unported| generic)?)"
            found.append((f"CC-{kind}-{version}", f"{subject} under (?:a |the )?{name}(?: licen[sc]e)?"))
            found.append((f"CC-{kind}-{version}", f"(?:creative commons )?{title} {number} (?:international|unported|generic)"))
    return found


#: Sentences of a longer rule in which a name varies.
VARIED = {
    "bsd-names": r"(?:neither the names? of .+ nor the names? of (?:its |their |any |other )*contributors may|the names? of .+ may not)"
    r" be used to endorse or promote products derived from this software without (?:specific )?prior written permission",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice this list of conditions and the following disclaimer",
}

#: SPDX identifier and the sentences that state the licence, in order.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-notice-long",)),
    ("Apache-2.0", ("apache-notice-long", "apache-copy", "apache-as-is", "apache-limits")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-licensed",)),
    ("MIT", ("mit-grant", "mit-notice-kept")),
    ("MIT", ("mit-grant", "mit-notice-kept", "mit-as-is")),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Unlicense", ("unlicense-release",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl3-redistribute",)),
    ("GPL-3.0-or-later", ("gpl3-redistribute", "gpl-no-warranty")),
    ("GPL-2.0-or-later", ("gpl2-redistribute",)),
    ("GPL-2.0-or-later", ("gpl2-redistribute", "gpl-no-warranty")),
    ("MPL-2.0", ("mpl-terms",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-4.0", ("cc-by-work",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-work",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-work",)),
)

#: Every known sentence holds one of these, so texts without them need no splitting.
CUES = ("licen", "permission", "permitted", "redistribut", "warrant", "public domain", "waived", "cc0", "free software")
CUES += ("following notices", *[f"{x} under" for x in ("released", "distributed", "published", "available")])

#: A full stop, unless it belongs to ``v.`` or to a company's name; the colon before conditions; an empty line.
SENTENCE_END = re.compile(
    r"(?<!\bv)[.!?](?!(?:(?<=\bInc\.)|(?<=\bLtd\.)|(?<=\bCorp\.)|(?<=\bCo\.))\s+[a-z])[\"')\]]*(?=\s|$)"
    r"|(?:(?<=\bare met)|(?<=\bfollowing conditions)):(?=\s)|\n[ \t\r]*(?=\n)"
)
COPYRIGHT = re.compile(r"^[ \t]*(?:copyright[ \t]*(?:\(c\)|©|<|\[|[0-9]{4})|\(c\)[ \t]*[0-9]{4}|©).*$", re.MULTILINE | re.IGNORECASE)
BANNER = re.compile(r"^[ \t]*+[-=*#_]{3}[^\n]*$", re.MULTILINE)
RULE_MARKS = frozenset("-=*#_")
LIST_MARK = re.compile(r"^[ \t]*(?:\(?(?:[0-9]|[a-h]|i{1,3}|iv)[.)]|[-•])(?=[ \t])", re.MULTILINE)
LINE = re.compile(r"[^\n]+")
COMMENT = re.compile(r"^[ \t]*(?:#+|//+|/?\*+/?|--|;+|%+|>+)[ \t]?", re.MULTILINE)
NOT_A_WORD = re.compile(r"[\W_]+")


def normalised(sentence: str) -> str:
    """Lower-case words joined by one space, without punctuation."""
    return NOT_A_WORD.sub(" ", sentence.lower()).strip()


@lru_cache(maxsize=1)
def _known() -> dict[str, str]:
    return {normalised(sentence): name for name, sentence in SENTENCES.items()}


@lru_cache(maxsize=1)
def _varied() -> tuple[re.Pattern, list[str]]:
    """One pattern for all sentences with a varying part, and the identifier of each of its groups."""
    both = [*VARIED.items(), *_patterns()]
    return re.compile("|".join(f"({pattern})" for _, pattern in both)), [name for name, _ in both]


@lru_cache(maxsize=1)
def _rules() -> dict[str, list[tuple[str | None, tuple[str, ...]]]]:
    """All rules by their first sentence. GNU texts end with a sample notice, which states nothing."""
    stated = dict.fromkeys(name for name, _ in _patterns())
    rules = [*RULES, *[(name, (name,)) for name in stated]]
    notices = [*[x for x in stated if "GPL" in x], "gpl3-redistribute", "gpl2-redistribute"]
    rules += [(None, (first, x)) for first in ("gnu-apply-program", "gnu-apply-library") for x in notices]
    found = {}
    for licence, rule in rules:
        found.setdefault(rule[0], []).append((licence, rule))
    return found


def _name(sentence: str) -> str | None:
    """The identifier of a known sentence."""
    plain = normalised(sentence)
    if name := _known().get(plain):
        return name
    pattern, names = _varied()
    match = pattern.fullmatch(plain)
    return match and names[match.lastindex - 1]


def _blanked(mark: re.Match) -> str:
    return " " * len(mark[0])


def _without_banner(line: re.Match) -> str:
    """Blank a line that begins with three marks of a ruled line if it ends with three more."""
    body = line[0].strip(" \t")
    return _blanked(line) if len(body) >= 6 and RULE_MARKS.issuperset(body[-3:]) else line[0]


def _sentences(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    for end in SENTENCE_END.finditer(text):
        yield at, end.end()
        at = end.end()
    yield at, len(text)


def identifiers(text: str) -> list[tuple[int, int, int, str]]:
    """Known sentences in order: number of the sentence, start, end, identifier.

    A notice may stand on a line of its own between lines that lack a full
    stop, and a sentence may run over several lines, also of comments. So each
    sentence is looked up whole, and if it is not known, line by line.
    """
    if not any(cue in text.lower() for cue in CUES):
        return []
    text = BANNER.sub(_without_banner, text)
    for marks in (COMMENT, COPYRIGHT, LIST_MARK):
        text = marks.sub(_blanked, text)
    number, found = 0, []
    for start, end in _sentences(text):
        if not normalised(text[start:end]):
            continue
        number += 1
        spans = [(start, end, _name(text[start:end]))]
        if not spans[0][2]:
            lines = [(start + x.start(), start + x.end()) for x in LINE.finditer(text[start:end])]
            spans = [(a, b, _name(text[a:b])) for a, b in lines]
        for a, b, name in spans:
            if name:
                a += len(text[a:b]) - len(text[a:b].lstrip())
                found.append((number, a, b, name))
    return found


def licences(text: str) -> list[tuple[str, int, int]]:
    """``licence, start, end`` of every licence stated in a text, in order."""
    sequence, found, at = identifiers(text), [], 0
    while at < len(sequence):
        best = None
        for licence, rule in _rules().get(sequence[at][3], ()):
            places = _fit(sequence, at, rule)
            if places and (best is None or len(rule) > len(best[1])):
                best = licence, rule, places
        if best:
            licence, _, places = best
            if licence:
                found.append((licence, sequence[at][1], sequence[places[-1]][2]))
            at = places[-1]
        at += 1
    return found


def _fit(sequence: list, at: int, rule: tuple[str, ...]) -> list[int] | None:
    """Where a rule's sentences stand if it begins at ``at``."""
    if sequence[at][3] != rule[0]:
        return None
    places = [at]
    for name in rule[1:]:
        number, place = sequence[places[-1]][0], places[-1] + 1
        while place < len(sequence) and sequence[place][3] != name and sequence[place][0] <= number + GAP:
            place += 1
        if place == len(sequence) or sequence[place][3] != name or sequence[place][0] > number + GAP + 1:
            return None
        places.append(place)
    return places


def scanned(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, licences`` for every row: licence, start and end of each statement, in code points.

    NULL and empty texts, and texts without a known licence, have an empty list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in words.pieces(batches):
            found = [
                [dict(zip(("licence", "start", "end"), x, strict=True)) for x in licences(text or "")]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "licences"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema[id].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, licences array<struct<licence:string,start:int,end:int>>")
