"""Find benchmark items in documents, also where some words were changed.

Texts are strings of words. A random walk reads such a string: at each step it
writes down the word it stands on, and the word and the step's number decide
whether it moves on. Two strings that differ by a few edits send the same walk
over mostly the same words (the CGK embedding), so the words at a few sampled
steps are likely to agree. Several walks over every window of a document, each
with its own samples, lead to the items it may hold. Long items are entered by
windows of fifteen words, as a longer walk meets too many edits. The whole item
is then compared with the place by exact edit distance.

Each edit breaks at most two pairs of neighbouring words, so places that hold
too few of the items' pairs are left out before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitscope.llm.tables import SMALL_PIECE, cut_by_size
from profitscope.llm.wordhash import BARE, mix, word_hashes

#: Share of an item's words that may be inserted, deleted or replaced.
EDITS = 0.2
#: Items with fewer words are found word for word only: a changed one is an ordinary phrase.
LEAST_WORDS = 8
#: Words that a walk is meant for; the longest part of an item that is entered by itself.
WALKED_WORDS = 15
#: Walks over each window, and sampled steps of each. An item with all allowed edits is missed about once in a thousand times.
WALKS, SAMPLES = 40, 3
#: Words of benchmark items searched for in one pass over the documents; bounds what is sent to the workers.
WORDS_A_PASS = 500_000
#: Places looked at together, and words of their windows verified together; bound the scratch arrays.
PLACES, VERIFIED_WORDS = 1 << 18, 1 << 16


def run_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One hash for the run of size words from each start."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(size):
        out = mix(out ^ words[starts + i]) + np.uint64(i + 1)
    return out


@dataclass(frozen=True)
class Walk:
    """A random walk, of which the words at some steps are kept."""

    seed: int
    steps: tuple[int, ...]

    @classmethod
    def drawn(cls, seed: int, length: int) -> Walk:
        """Half of the steps move on, so twice as many as there are words would reach the end."""
        steps = np.random.default_rng([seed, length]).choice(max(SAMPLES, 2 * length - 6), SAMPLES, replace=False)
        return cls(seed, tuple(sorted(steps.tolist())))

    def keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One hash of the sampled words for the walk from each start."""
        at, out = starts.copy(), np.full(len(starts), self.seed, np.uint64)
        for step in range(self.steps[-1] + 1):
            word = words[np.minimum(at, len(words) - 1)]
            if step in self.steps:
                out = mix(out ^ word) + np.uint64(1)
            turn = np.uint64((0x9E3779B97F4A7C15 * (2 * (1000 * self.seed + step) + 1)) % (1 << 64))
            at += ((word ^ turn) * turn >> np.uint64(63)).astype(np.int64)
        return out


def edit_distances(items: np.ndarray, lengths: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Fewest word edits between each item and any part of its window. Rows are padded with different values."""
    columns = np.arange(windows.shape[1] + 1)
    row = np.zeros((len(items), windows.shape[1] + 1), np.int64)
    best = np.where(lengths == 0, 0, np.iinfo(np.int64).max)
    for i in range(items.shape[1]):
        replaced = row[:, :-1] + (windows != items[:, i : i + 1])
        row = np.concatenate([row[:, :1] + 1, np.minimum(replaced, row[:, 1:] + 1)], axis=1)
        row = np.minimum.accumulate(row - columns, axis=1) + columns
        best = np.where(lengths == i + 1, row.min(axis=1), best)
    return best


class BenchmarkIndex:
    """Items by the walks over their windows, for one pass over the documents."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids = np.array([item for item, _ in items])
        self.lengths = np.array([len(words) for _, words in items])
        self.edits = np.where(self.lengths < LEAST_WORDS, 0, np.floor(self.lengths * EDITS)).astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.lengths)])
        self.words = np.concatenate([words for _, words in items])
        self.vocabulary = np.unique(self.words)
        place = np.searchsorted(self.vocabulary, self.words)
        inside = np.ones(len(place), bool)
        inside[self.first[1:] - 1] = False
        before = np.flatnonzero(inside)
        self.pairs, pair = np.unique(place[before] * len(self.vocabulary) + place[before + 1], return_inverse=True)
        self.own_pairs = np.unique(np.repeat(np.arange(len(items)), self.lengths)[before] * len(self.pairs) + pair)
        #: Unchanged items by length, and windows by walk: sorted keys with their items and places there.
        self.whole, self.walks = [], []
        for size in np.unique(self.lengths[self.edits == 0]).tolist():
            members = np.flatnonzero((self.lengths == size) & (self.edits == 0))
            self.whole.append((size, *self._sorted(run_hashes(self.words, self.first[members], size), members, np.zeros_like(members))))
        walked = np.where(self.edits > 0, np.minimum(self.lengths, WALKED_WORDS), 0)
        for size in np.unique(walked[walked > 0]).tolist():
            members = np.flatnonzero(walked == size)
            offsets = [np.linspace(0, n - size, -(-n // size)).astype(np.int64) for n in self.lengths[members].tolist()]
            item, offset = np.repeat(members, [len(x) for x in offsets]), np.concatenate(offsets)
            for seed in range(WALKS):
                walk = Walk.drawn(seed, size)
                self.walks.append((size, walk, *self._sorted(walk.keys(self.words, self.first[item] + offset), item, offset)))

    @staticmethod
    def _sorted(keys: np.ndarray, item: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(keys, kind="stable")
        return keys[order], item[order], offset[order]

    def search(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Columns row, item, edits: each item found in each row, with the fewest edits."""
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == words
        row_end = np.repeat(rows[1:], np.diff(rows))
        pair = np.full(len(words), -1)
        maybe = np.flatnonzero(known[:-1] & known[1:] & (row_end[:-1] == row_end[1:]))
        if len(self.pairs):
            both = place[maybe] * len(self.vocabulary) + place[maybe + 1]
            at = np.minimum(np.searchsorted(self.pairs, both), len(self.pairs) - 1)
            pair[maybe] = np.where(self.pairs[at] == both, at, -1)
        paired = np.concatenate([[0], np.cumsum(pair >= 0)])
        found, places = [np.empty((0, 3), np.int64)], []
        for starts, hashes, keys, item, offset in self._keys(words, known, paired):
            low, high = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, side="right")
            starts, low, times = starts[high > low], low[high > low], (high - low)[high > low]
            upto = np.cumsum(times)
            for first in range(0, int(times.sum()), PLACES):
                hit = np.arange(first, min(first + PLACES, upto[-1]))
                run = np.searchsorted(upto, hit, side="right")
                entry = low[run] + hit - (upto - times)[run]
                row = np.searchsorted(rows, starts[run], side="right") - 1
                places.append(np.stack([row, item[entry], starts[run] - offset[entry]], axis=1))
                if sum(map(len, places)) >= PLACES:
                    found += self._verified(words, pair, paired, rows, *np.concatenate(places).T)
                    places = []
        if places:
            found += self._verified(words, pair, paired, rows, *np.concatenate(places).T)
        table = np.concatenate(found)
        table = table[np.lexsort(table.T[::-1])]
        new = np.ones(len(table), bool)
        new[1:] = (table[1:, :2] != table[:-1, :2]).any(axis=1)
        return table[new]

    def _keys(self, words: np.ndarray, known: np.ndarray, paired: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For each table of items: where to look in the words, the hashes there, and the table."""
        for size, *entries in self.whole:
            starts = np.flatnonzero(known[: max(0, len(words) - size + 1)])
            starts = starts[paired[starts + size - 1] - paired[starts] == size - 1]
            yield starts, run_hashes(words, starts, size), *entries
        before = 0
        for size, walk, *entries in self.walks:
            if size != before:
                # Some window of a changed item has at most so many edits, whatever the item's length.
                edits, before = int(size * EDITS) + 1, size
                ends = np.minimum(np.arange(len(words)) + size + edits, len(words))
                starts = np.flatnonzero(paired[ends] - paired[:-1] >= size - 1 - 2 * edits)
            yield starts, walk.keys(words, starts), *entries

    def _verified(self, words: np.ndarray, pair: np.ndarray, paired: np.ndarray, rows: np.ndarray, row: np.ndarray, item: np.ndarray, begin: np.ndarray) -> Iterator[np.ndarray]:
        """Items that are held where a window puts their beginning; neighbouring beginnings share a window."""
        whole = self.edits[item] == 0
        if whole.any():
            rows_items = np.unique(row[whole] * len(self.ids) + item[whole])
            yield np.stack([rows_items // len(self.ids), rows_items % len(self.ids), np.zeros_like(rows_items)], axis=1)
            row, item, begin = row[~whole], item[~whole], begin[~whole]
        step = self.edits[item] + 1
        row, item, begin = self._likely(paired, rows, row, item, begin // step * step)
        order = np.lexsort([begin, row, item, self.lengths[item]])
        row, item, begin = row[order], item[order], begin[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (begin[1:] != begin[:-1])
        row, item, begin = row[new], item[new], begin[new]
        done = 0
        while done < len(row):
            # Lengths ascend, so a block that starts with short items may get longer ones: halve it until it fits.
            upto = min(len(row), done + max(1, VERIFIED_WORDS // int(self.lengths[item[done]])))
            while upto > done + 1 and (upto - done) * self.lengths[item[upto - 1]] > 2 * VERIFIED_WORDS:
                upto = (done + upto + 1) // 2
            yield self._verify(words, pair, rows, row[done:upto], item[done:upto], begin[done:upto])
            done = upto

    def _window(self, rows: np.ndarray, row: np.ndarray, item: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where copies of the items start at the earliest and end at the latest."""
        edits = self.edits[item]
        return np.maximum(begin - edits, rows[row]), np.minimum(begin + self.lengths[item] + 2 * edits, rows[row + 1])

    def _likely(self, paired: np.ndarray, rows: np.ndarray, row: np.ndarray, item: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places with enough pairs of any items."""
        low, high = self._window(rows, row, item, begin)
        likely = paired[high] - paired[low] >= self.lengths[item] - 1 - 2 * self.edits[item]
        return row[likely], item[likely], begin[likely]

    def _verify(self, words: np.ndarray, pair: np.ndarray, rows: np.ndarray, row: np.ndarray, item: np.ndarray, begin: np.ndarray) -> np.ndarray:
        low, high = self._window(rows, row, item, begin)
        at = low[:, None] + np.arange((high - low).max())
        inside, at = at < high[:, None], np.minimum(at, len(words) - 1)
        if len(self.own_pairs):
            own = item[:, None] * len(self.pairs) + pair[at]
            held = inside & (pair[at] >= 0) & (self.own_pairs[np.minimum(np.searchsorted(self.own_pairs, own), len(self.own_pairs) - 1)] == own)
            likely = held.sum(axis=1) >= self.lengths[item] - 1 - 2 * self.edits[item]
            row, item, at, inside = row[likely], item[likely], at[likely], inside[likely]
        if not len(row):
            return np.empty((0, 3), np.int64)
        lengths = self.lengths[item]
        column = np.arange(lengths.max())
        items = np.where(column < lengths[:, None], self.words[np.minimum(self.first[item][:, None] + column, len(self.words) - 1)], np.uint64(0))
        distance = edit_distances(items, lengths, np.where(inside, words[at], np.uint64(1)))
        close = distance <= self.edits[item]
        return np.stack([row[close], item[close], distance[close]], axis=1)


def _passes(benchmark: DataFrame, item: str, text: str) -> Iterator[BenchmarkIndex]:
    """Indexes of bounded size over all items, one after the other."""
    block, held = [], 0
    for row in benchmark.select(F.col(item).alias("item"), F.col(text).alias("body")).where("item is not null").toLocalIterator():
        words = word_hashes(pa.array([row.body], pa.string()), BARE)[0]
        if len(words):
            block.append((row.item, words))
            held += len(words)
        if held >= WORDS_A_PASS:
            yield BenchmarkIndex(block)
            block, held = [], 0
    if block:
        yield BenchmarkIndex(block)


def _search(index: BenchmarkIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_by_size(batches, "body", SMALL_PIECE):
            row, item, edits = index.search(*word_hashes(batch["body"], BARE)).T
            if len(row):
                yield pa.RecordBatch.from_arrays([batch["record"].take(pa.array(row)), pa.array(index.ids[item], pa.int64()), pa.array(edits, pa.int32())], ["record", "item_id", "edits"])

    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds: the key, item_id and edits.

    Words are compared without case (A-Z) and punctuation. An item counts as
    held if a part of the document differs from it by at most a fifth of the
    item's words; items under eight words must be there unchanged. A changed item
    is missed with a small chance, see WALKS; what is reported is exact. Null and
    empty texts hold nothing. Item ids are whole numbers; items without one are left
    out. Repeated rows are reported each. Other columns are not read.

    The documents are read once per half a million words of the benchmark and
    never shuffled.
    """
    rows = docs.select(F.col(key).alias("record"), F.col(text).alias("body"))
    schema = f"record {dict(rows.dtypes)['record']}, item_id long, edits int"
    found = [rows.mapInArrow(_search(index), schema) for index in _passes(benchmark, item, item_text)]
    empty = docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionAll, found, empty).withColumnRenamed("record", key)
