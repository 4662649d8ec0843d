"""Words of a text column as 64-bit hashes, found and hashed with array operations.

Word work on a corpus (shingles, n-gram counts, vocabulary lookups) needs the
identity of words, not their letters. These helpers read the UTF-8 bytes of an
Arrow string column directly, so no Python string is made per word. Two
different words share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the scratch arrays whatever the length of a text.
BLOCK_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def byte_classes(separators: bytes, other: bytes = b"") -> np.ndarray:
    """Class of each byte value: 0 separates words, 1 belongs to words, 2 forms runs of its own."""
    classes = np.ones(256, np.uint8)
    classes[np.frombuffer(separators, np.uint8)] = 0
    if other:
        classes[np.frombuffer(other, np.uint8)] = 2
    return classes


ASCII_SPACE = b" \t\n\x0b\x0c\r"
ASCII_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())

#: Words are what stands between ASCII white space.
SPACED = byte_classes(ASCII_SPACE)
#: Punctuation separates words too.
BARE = byte_classes(ASCII_SPACE + ASCII_PUNCTUATION)
#: Runs of punctuation are words of their own.
MARKED = byte_classes(ASCII_SPACE, ASCII_PUNCTUATION)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that any part of them is a usable hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_FOLDED, _PLAIN = _byte_values(True), _byte_values(False)


def _powers_of(base: int, count: int) -> np.ndarray:
    if len(_powers[base]) < count:
        steps = np.full(count, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def utf8_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows end to end, and the len + 1 offsets between rows. A null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(offsets), np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end."""
    kind = classes[data]
    starts = np.empty(len(data), bool)
    starts[:1] = True
    np.not_equal(kind[1:], kind[:-1], out=starts[1:])
    starts[rows[:-1][rows[:-1] < len(data)]] = True
    edges = np.flatnonzero(starts)
    ends = np.append(edges[1:], len(data))
    inside = kind[edges] > 0 if len(edges) else np.empty(0, bool)
    return edges[inside], ends[inside]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit hash of each span of bytes; A-Z count as a-z if fold_case."""
    out = np.empty(len(starts), np.uint64)
    values, done = _FOLDED if fold_case else _PLAIN, 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        high = ends[upto - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * _powers_of(_MULTIPLIER, high - low), out=sums[1:])
        first, last = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = (sums[last] - sums[first]) * _powers_of(_INVERSE, high - low)[first]
        done = upto
    return mix(out)


def word_hashes(column: pa.Array, classes: np.ndarray = SPACED, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the len + 1 offsets between the rows they belong to."""
    data, rows = utf8_rows(column)
    starts, ends = word_spans(data, rows, classes)
    return hash_spans(data, starts, ends, fold_case), np.searchsorted(starts, rows)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of size words within a row, and the offsets between rows.

    A row with fewer words, but at least one, has its whole sequence as the only run.
    """
    counts = np.diff(rows)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    firsts = np.arange(offsets[-1]) + np.repeat(rows[:-1] - offsets[:-1], runs)
    lengths = np.repeat(np.minimum(counts, size), runs)
    out = np.zeros(len(firsts), np.uint64)
    for i in range(size):
        there = lengths > i
        factor = np.uint64((_MULTIPLIER * (2 * i + 3)) % (1 << 64) | 1)
        if there.all():
            out += mix(words[firsts + i] + np.uint64(i)) * factor
        else:
            out[there] += mix(words[firsts[there] + i] + np.uint64(i)) * factor
    return mix(out), offsets
