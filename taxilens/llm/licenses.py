"""Find licence notices in texts by patience alignment.

Words that occur once in the template and once in a stretch of text are
anchors; the longest increasing run of anchors is kept, and the gaps between
them are aligned in the same way.  The share of the template's words that the
alignment covers says how much of the notice is there.  Headings are aligned
too, but count only where they fill their lines.  SPDX tags name their
licences outright.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.license_texts import TEXTS

#: One-line notices and their like, by SPDX identifier.
NOTICES = {
    "MIT": ("Released under the MIT License.",),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
}
#: Titles that stand alone above a licence's text or in a list of licences.
HEADINGS = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD 2-Clause \"Simplified\" License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD 3-Clause \"New\" or \"Revised\" License"),
    "ISC": ("ISC License",),
    "Apache-2.0": ("Apache License 2.0", "Apache License Version 2.0", "Apache License Version 2.0, January 2004"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License Version 2.0"),
    "GPL-2.0": ("GNU General Public License Version 2", "GNU General Public License Version 2, June 1991"),
    "GPL-3.0": ("GNU General Public License Version 3", "GNU General Public License Version 3, 29 June 2007"),
    "LGPL-3.0": ("GNU Lesser General Public License Version 3", "GNU Lesser General Public License Version 3, 29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License Version 3", "GNU Affero General Public License Version 3, 19 November 2007"),
}
#: An SPDX tag with its licence expression, and one licence in it.
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[\w.+()-]+)*)")
TAGGED = re.compile(r"(WITH[ \t]+)?\b(?!(?:OR|AND|WITH)\b)(\w[\w.-]*\w)")
#: Endings that say which later versions may be chosen.
TAGGED_AS = re.compile(r"-(?:only|or-later)$")
#: All wordings that are searched for: one-line notices, full texts and file headers.
WORDINGS = {name: NOTICES.get(name, ()) + TEXTS.get(name, ()) for name in {**NOTICES, **TEXTS}}
#: Words that tell a licence from those with alike wordings; a notice is only found with all that its template has.
NAMING = frozenset(
    "mit bsd isc apache mozilla gnu general lesser affero cc creative nc sa nd attribution noncommercial sharealike "
    "noderivatives endorse appear 2 2.1 3 4".split()
)
#: Words that make it another licence when they are inserted next to a naming word.
QUALIFIERS = frozenset(
    "lesser library affero nc sa nd noncommercial commercial sharealike alike noderivatives noderivs derivatives derivs".split()
)
WORD = re.compile(r"[^\W_]+(?:\.\d+)*")


class Template(NamedTuple):
    """A licence's wording as words, where those stand that occur once, and its naming words."""

    name: str
    words: list[str]
    places: dict[str, int]
    naming: frozenset[str]
    heading: bool


def templates_of(notices: Mapping[str, tuple[str, ...]], heading: bool = False) -> list[Template]:
    """The wordings of all licences, ready to be searched for; headings count only on lines of their own."""
    found = []
    for name, wordings in notices.items():
        for words in (words_of(w)[0] for w in wordings):
            counts = Counter(words)
            found.append(Template(name, words, {w: j for j, w in enumerate(words) if counts[w] == 1}, NAMING & set(words), heading))
    return found


def words_of(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Lower-cased words with their places in the text; version numbers are one word."""
    found = [(_plain(m[0]), m.span()) for m in WORD.finditer(text)]
    return [w for w, _ in found], [s for _, s in found]


def _plain(word: str) -> str:
    """A word in lower case; version 3.0 is version 3."""
    return word.lower().removesuffix(".0")


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matching word positions of a text and a template, increasing in both."""
    pairs, open_ = [], [(0, len(text), 0, len(template))]
    while open_:
        a, b, c, d = open_.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        once, places = Counter(text[a:b]), {w: i for i, w in enumerate(template[c:d], c)}
        single = Counter(template[c:d])
        anchors = [(i, places[w]) for i, w in enumerate(text[a:b], a) if once[w] == 1 and single[w] == 1]
        kept = _longest_increasing(anchors)
        pairs += kept
        if kept:
            edges = [(a - 1, c - 1), *kept, (b, d)]
            open_ += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False) if k > i + 1 and m > j + 1]
    return sorted(pairs)


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs, given by increasing first number, whose second numbers increase too."""
    ends, last, before = [], [], [-1] * len(pairs)
    for i, (_, j) in enumerate(pairs):
        at = bisect_left(ends, j)
        before[i] = last[at - 1] if at else -1
        ends[at : at + 1], last[at : at + 1] = [j], [i]
    run, i = [], last[-1] if last else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def find_notices(text: str | None, templates: Sequence[Template], least: float) -> list[tuple[str, int, int, float]]:
    """Notices in a text as (licence, start, end, coverage), from left to right.

    A stretch of text is aligned wherever enough of a template's words stand
    in about its order.  Of overlapping finds the one that covers most words
    stays.  Each licence of an SPDX tag is a find of its own.
    """
    if not text:
        return []
    tags = [
        (TAGGED_AS.sub("", one[2]), tag.start(1) + one.start(2), tag.start(1) + one.end(2), 1.0)
        for tag in TAG.finditer(text)
        for one in TAGGED.finditer(tag[1])
        if not one[1]
    ]
    present = {_plain(w) for w in set(WORD.findall(text))}
    possible = [t for t in templates if _may_hold(present, t, least)]
    if not possible:
        return tags
    words, spans = words_of(text)
    found = []
    for name, template, places, naming, heading in possible:
        starts = np.sort([i - places[w] for i, w in enumerate(words) if w in places])  # where the notice would begin
        slack = max(2, int(len(template) * (1 - least)))
        enough = max(1, int(np.ceil(least * len(places) / 2)))
        done = -1
        for k in np.flatnonzero(starts[enough - 1 :] - starts[: len(starts) - enough + 1] <= slack) if len(starts) >= enough else ():
            first = max(0, int(starts[k]))
            if first <= done:
                continue
            done = first
            pairs = align(words[first : first + len(template) + slack], template)
            if pairs and pairs[0][0] != pairs[0][1]:  # the notice begins elsewhere, so a part may have been cut off
                first = max(0, first + pairs[0][0] - pairs[0][1])
                pairs = align(words[first : first + len(template) + slack], template)
            if len(pairs) >= least * len(template) and _names_it(words, first, pairs, naming):
                a, b = first + pairs[0][0], first + pairs[-1][0]
                if heading and not _fills_lines(text, spans, a, b):
                    continue
                found.append((len(pairs), name, spans[a][0], spans[b][1], len(pairs) / len(template)))
                done = b
    kept = [(start, end, name, 1.0) for name, start, end, _ in tags]
    for _, name, start, end, share in sorted(found, key=lambda f: (-f[0], -f[4], f[2])):
        at = bisect_left(kept, (start,))  # kept finds do not overlap, so only the neighbours can be in the way
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or kept[at][0] >= end):
            kept.insert(at, (start, end, name, share))
    return [(name, start, end, share) for start, end, name, share in kept]


def _fills_lines(text: str, spans: list[tuple[int, int]], a: int, b: int) -> bool:
    """Whether line breaks part the words from number ``a`` to ``b`` from those around them."""
    before = a == 0 or "\n" in text[spans[a - 1][1] : spans[a][0]]
    return before and (b + 1 == len(spans) or "\n" in text[spans[b][1] : spans[b + 1][0]])


def _names_it(words: list[str], first: int, pairs: list[tuple[int, int]], naming: frozenset[str]) -> bool:
    """Whether all naming words are aligned, and no word between the aligned ones makes it another licence.

    ``pairs`` count the words of the text from ``first``.
    """
    aligned = {first + i for i, _ in pairs}
    names = {i for i in aligned if words[i] in naming}
    between = (i for i in range(first + pairs[0][0], first + pairs[-1][0]) if i not in aligned and words[i] in QUALIFIERS)
    return {words[i] for i in names} == naming and not any(i - 1 in names or i + 1 in names for i in between)


def _may_hold(present: set[str], template: Template, least: float) -> bool:
    """Whether a text of these words has enough of the template's words."""
    return template.naming <= present and sum(w in present for w in template.words) >= least * len(template.words)


def license_notices(docs: DataFrame, notices: Mapping[str, tuple[str, ...]] = WORDINGS, least: float = 0.8) -> DataFrame:
    """All licence notices, headings and SPDX tags of all documents.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row for each notice that
    covers at least ``least`` of a template's words, its naming words among them: ``doc_id``, ``license``,
    ``start`` and ``end`` (in characters, end exclusive) and ``coverage``.
    Documents without a notice, and null texts, give no row.
    """
    templates = templates_of(notices) + templates_of(HEADINGS, heading=True)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *n) for i, t in enumerate(batch.column("text")) for n in find_notices(t.as_py(), templates, least)]
            rows, names, starts, ends, shares = zip(*found, strict=True) if found else ([],) * 5
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    "license": pa.array(names, pa.string()),
                    "start": pa.array(starts, pa.int64()),
                    "end": pa.array(ends, pa.int64()),
                    "coverage": pa.array(shares, pa.float64()),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, license string, start long, end long, coverage double"
    )
