"""Which trigrams a text must hold for a regular expression to match in it."""

from __future__ import annotations

import re
from itertools import product
from re import _constants as ops
from re import _parser as parser

import numpy as np

#: Longest lists of strings and of alternatives that are worked out; beyond them less is demanded of a text.
MOST_STRINGS, MOST_ALTERNATIVES = 64, 64

#: Alternative sets of trigrams, each of which must all be there. An empty set demands nothing.
Query = frozenset[frozenset[bytes]]
ANYTHING: Query = frozenset([frozenset()])


def _fold(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def _simplest(query: Query) -> Query:
    """Without alternatives that demand more than another one."""
    query = frozenset(a for a in query if not any(b < a for b in query))
    return query if len(query) <= MOST_ALTERNATIVES else ANYTHING


def _both(a: Query, b: Query) -> Query:
    if len(a) * len(b) > MOST_ALTERNATIVES**2:
        return min(a, b, key=len)
    joined = _simplest(frozenset(x | y for x, y in product(a, b)))
    return joined if joined != ANYTHING else (a if a != ANYTHING else b)


def _of_strings(strings: set[str]) -> Query:
    found = set()
    for s in strings:
        raw = _fold(s).encode()
        found.add(frozenset(raw[i : i + 3] for i in range(len(raw) - 2)))
    return _simplest(frozenset(found))


def _strings(op, value) -> set[str] | None:
    """All strings that a part of a pattern matches, or None if they are too many."""
    if op is ops.LITERAL:
        return {chr(value)}
    if op is ops.AT:
        return {""}
    if op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
        return {chr(c) for _, c in value}
    if op is ops.SUBPATTERN:
        return _sequence_strings(value[3])
    if op is ops.BRANCH:
        each = [_sequence_strings(branch) for branch in value[1]]
        return None if None in each else _bounded(set().union(*each))
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[1] is not ops.MAXREPEAT and value[1] <= 8:
        once = _sequence_strings(value[2])
        if once is None:
            return None
        out, last = ({""} if value[0] == 0 else set()), {""}
        for i in range(1, value[1] + 1):
            last = _bounded({a + b for a in last for b in once})
            if last is None:
                return None
            out |= last if i >= value[0] else set()
        return _bounded(out)
    return None


def _bounded(strings: set[str]) -> set[str] | None:
    return strings if len(strings) <= MOST_STRINGS else None


def _sequence_strings(sequence) -> set[str] | None:
    out: set[str] | None = {""}
    for op, value in sequence:
        part = _strings(op, value)
        out = None if part is None or out is None else _bounded({a + b for a in out for b in part})
        if out is None:
            return None
    return out


def _of_part(op, value) -> Query:
    if op is ops.SUBPATTERN:
        return _of_sequence(value[3])
    if op is ops.BRANCH:
        return _simplest(frozenset().union(*[_of_sequence(branch) for branch in value[1]]))
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] > 0:
        return _of_sequence(value[2])
    return ANYTHING


def _of_sequence(sequence) -> Query:
    query, run = ANYTHING, {""}
    for op, value in sequence:
        part = _strings(op, value)
        longer = None if part is None else _bounded({a + b for a in run for b in part})
        if longer is None:
            query = _both(query, _of_strings(run))
            query, run = (_both(query, _of_part(op, value)), {""}) if part is None else (query, part)
        else:
            run = longer
    return _both(query, _of_strings(run))


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, without which the pattern cannot match; ANYTHING if none are mandatory."""
    return _of_sequence(parser.parse(pattern, re.ASCII))


class TrigramIndex:
    """Postings of chosen trigrams over a block of texts: for each, the rows that hold it."""

    def __init__(self, trigrams: set[bytes]):
        self.trigrams = sorted(trigrams)
        self._number = np.zeros(1 << 24, np.uint16)
        for i, t in enumerate(self.trigrams):
            self._number[int.from_bytes(t, "big")] = i + 1
        self._fold = np.arange(256, dtype=np.uint32)
        self._fold[65:91] += 32

    def postings(self, data: np.ndarray, rows: np.ndarray) -> dict[bytes, np.ndarray]:
        """data: the texts' bytes end to end; rows: the offsets between them."""
        folded = self._fold[data]
        codes = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
        number = self._number[codes]
        at = np.flatnonzero(number)
        row = np.searchsorted(rows, at, side="right") - 1
        whole = at + 2 < rows[row + 1]
        pairs = np.unique(number[at[whole]].astype(np.int64) * len(rows) + row[whole])
        ends = np.searchsorted(pairs, np.arange(1, len(self.trigrams) + 2) * len(rows))
        return {t: pairs[ends[i] : ends[i + 1]] % len(rows) for i, t in enumerate(self.trigrams)}


def matching_rows(query: Query, postings: dict[bytes, np.ndarray], rows: int) -> np.ndarray:
    """Rows that hold all trigrams of at least one alternative."""
    if query == ANYTHING:
        return np.arange(rows)
    found = np.zeros(rows, bool)
    for alternative in query:
        held = sorted((postings[t] for t in alternative), key=len)
        common = held[0]
        for other in held[1:]:
            common = np.intersect1d(common, other, assume_unique=True)
        found[common] = True
    return np.flatnonzero(found)
