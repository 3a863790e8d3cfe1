"""Boolean trigram queries that every match of a regular expression satisfies."""

from __future__ import annotations

from re import _constants as op
from re import _parser

#: Strings that one part of an expression may stand for; beyond that it counts as unknown.
MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives, one of which is wholly present in any text with a match.

    Each alternative is a set of lower-case trigrams.  An empty list means that
    the expression has no mandatory trigram, so texts have to be scanned fully.
    """
    runs = _runs(_parser.parse(pattern))
    best = max(runs, key=lambda run: min(map(len, run)), default={""})
    if min(map(len, best)) < 3:
        return []
    found = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in best}
    return sorted((a for a in found if not any(b < a for b in found)), key=sorted)


def _runs(nodes) -> list[set[str]]:
    """Consecutive parts of a sequence whose possible strings are known."""
    runs, run = [], {""}
    for node in nodes:
        strings, ends = _strings(node)
        if strings and len(run) * len(strings) <= MOST_STRINGS:
            run = {a + b for a in run for b in strings}
        else:
            runs.append(run)
            run = strings or {""}
        if ends:
            runs.append(run)
            run = {""}
    return [*runs, run]


def _strings(node) -> tuple[set[str] | None, bool]:
    """The strings that a part begins with (None: unknown), and whether more may follow them."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value)}, False
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}, False
    if kind is op.BRANCH:
        return _joined([_sequence(p) for p in value[1]])
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.MAX_REPEAT:
        least, most, part = value
        strings, more = _sequence(part)
        if strings and most == 1:
            return strings if least else strings | {""}, more
        if strings and least:
            return strings, True
    return None, True


def _sequence(nodes) -> tuple[set[str] | None, bool]:
    run = {""}
    for node in nodes:
        strings, more = _strings(node)
        if not strings or len(run) * len(strings) > MOST_STRINGS:
            return run, True
        run = {a + b for a in run for b in strings}
        if more:
            return run, True
    return run, False


def _joined(parts: list[tuple[set[str] | None, bool]]) -> tuple[set[str] | None, bool]:
    return set().union(*(strings or {""} for strings, _ in parts)), any(more for _, more in parts)
