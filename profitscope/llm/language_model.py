"""Interpolated modified Kneser-Ney model of runs of three words, and scores of texts under it.

Spark counts the runs. They are dealt over ranges by their middle word, so one
range holds all that comes before and after a word: how often each run occurs,
what follows its first two words, and how many different words precede its last
two. Runs around very frequent words are split over several ranges, and their
parts are added up afterwards. Each range becomes a sorted hash array in shared
storage. Workers map those files into memory, so a model may be much larger
than memory.

The probability of a word after two others is the run's discounted share of the
runs that start with those two, plus what the discounts left over times the
probability after the nearer word alone. That one is made the same way from the
number of distinct words before each pair, and falls back on the share of all
distinct pairs that end in the word; what discounts leave over there is spread
evenly over the vocabulary and one unknown word. A text starts after two start
marks and ends with an end mark, which counts as a word.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitscope.llm.tables import cut_by_size, shared_path, stored
from profitscope.llm.wordhash import mix, word_hashes

#: Words are known by this many bits of their hash.
WORD_BITS = 48
START, END = np.uint64(0x5DEECE66D), np.uint64(0xB5026F5AA966)
#: Text that fills one range on average; a task then holds about one and a half million runs.
RANGE_BYTES = 10 << 20
#: Runs, or different words, that a task holds before it hands them on.
HELD = 1_000_000
#: Frequent words have two-byte codes on their way through the shuffle; the last code stands for all others.
RARE = 65_535


def range_of(words: np.ndarray, ranges: int) -> np.ndarray:
    """Which of so many equal ranges each word falls in."""
    return ((words >> np.uint64(16)) * np.uint64(ranges) >> np.uint64(WORD_BITS - 16)).astype(np.int64)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first + np.uint64(1)) + second)


def squeezed(*columns: np.ndarray) -> bytes:
    """Columns of one length as compressed bytes: the first byte of all numbers, then the second, and so on."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns]
    return zstandard.compress(b"".join(planes), 3)


def unsqueezed(blobs: Iterator[bytes], *kinds: str) -> list[np.ndarray]:
    """The columns of several squeezed() results, one after the other."""
    sizes, out = [np.dtype(kind).itemsize for kind in kinds], [[np.empty(0, kind)] for kind in kinds]
    for blob in blobs:
        raw = np.frombuffer(zstandard.decompress(blob), np.uint8)
        count, at = len(raw) // sum(sizes), 0
        for column, kind, size in zip(out, kinds, sizes, strict=True):
            column.append(raw[at : at + count * size].reshape(size, count).T.copy().view(kind).ravel())
            at += count * size
    return [np.concatenate(column) for column in out]


class Groups:
    """Rows with equal keys, in the order of the keys."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys, kind="stable")
        keys = keys[self.order]
        self.starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        self.keys = keys[self.starts]

    def sums(self, column: np.ndarray) -> np.ndarray:
        return np.add.reduceat(column[self.order].astype(np.int64), self.starts) if len(self.starts) else np.empty(0, np.int64)

    def first(self, column: np.ndarray) -> np.ndarray:
        return column[self.order[self.starts]]

    def following(self, counts: np.ndarray) -> list[np.ndarray]:
        """Per group: the sum of its counts, and how many of them are 1, 2, and 3 or more."""
        return [self.sums(counts), self.sums(counts == 1), self.sums(counts == 2), self.sums(counts >= 3)]


def counts_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)]


# --------------------------------------------------------------------------- files


def local_path(path: str) -> str:
    """The mounted path of a folder; files are mapped into memory, so a remote store will not do."""
    if "://" in path and not path.startswith("file:"):
        raise ValueError(f"the model's folder must be mounted on all machines, not {path}")
    return "/" + path.removeprefix("file:").lstrip("/")


def save_table(folder: str, name: str, keys: np.ndarray, *columns: np.ndarray) -> str:
    """Write ascending 64-bit keys with their numbers; the name gets the task's attempt, so repeats never clash.

    Leading bits of the keys lead to a short stretch of the array, which holds
    the next 32 bits. Numbers take a byte each, and those from 255 on stand in a
    list at the end.
    """
    bits = max(1, min(16, len(keys).bit_length() - 4))
    starts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    large = [np.flatnonzero(column >= 255) for column in columns]
    arrays = [np.array([len(keys), bits, len(columns), *map(len, large)], "<i8"), starts.astype("<u4"), (keys >> np.uint64(32 - bits)).astype("<u4")]
    for column, at in zip(columns, large, strict=True):
        arrays += [np.minimum(column, 255).astype("<u1"), at.astype("<u4"), column[at].astype("<i8")]
    os.makedirs(folder, exist_ok=True)
    file = f"{folder}/{name}-{TaskContext.get().taskAttemptId()}"
    with open(file, "wb") as sink:
        for array in arrays:
            sink.write(array.tobytes())
    return file


class MappedTable:
    """A table file, mapped into memory."""

    def __init__(self, file: str):
        self.raw, self.at = np.memmap(file, np.uint8, "r"), 0
        self.entries, self.bits, columns = self._next(3, "<i8").tolist()
        large = self._next(columns, "<i8").tolist()
        self.starts, self.rests = self._next((1 << self.bits) + 1, "<u4"), self._next(self.entries, "<u4")
        self.columns = [(self._next(self.entries, "<u1"), self._next(n, "<u4"), self._next(n, "<i8")) for n in large]

    def _next(self, count: int, kind: str) -> np.ndarray:
        first, self.at = self.at, self.at + count * np.dtype(kind).itemsize
        return self.raw[first : self.at].view(kind)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """A row of numbers for each key; zeros where it is missing."""
        stretch, rest = (keys >> np.uint64(64 - self.bits)).astype(np.int64), (keys >> np.uint64(32 - self.bits)).astype("<u4")
        low, end = self.starts[stretch].astype(np.int64), self.starts[stretch + 1].astype(np.int64)
        high, last = end, self.entries - 1
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            right = open_ & (self.rests[np.minimum(middle, last)] < rest)
            low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
        there = np.flatnonzero(low < end)
        there = there[self.rests[low[there]] == rest[there]]
        found, out = low[there], np.zeros((len(keys), len(self.columns)), np.int64)
        for i, (small, places, values) in enumerate(self.columns):
            numbers = small[found].astype(np.int64)
            large = numbers == 255
            numbers[large] = values[np.searchsorted(places, found[large])]
            out[there, i] = numbers
        return out


_mapped = lru_cache(maxsize=20_000)(MappedTable)


def lookup(files: list[str | None], parts: np.ndarray, keys: np.ndarray, columns: int = 1) -> np.ndarray:
    """Numbers of each key from the file of its part."""
    out, order = np.zeros((len(keys), columns), np.int64), np.argsort(parts, kind="stable")
    ends = np.searchsorted(parts[order], np.arange(len(files) + 1))
    for file, a, b in zip(files, ends[:-1], ends[1:], strict=True):
        if file and b > a:
            out[order[a:b]] = _mapped(file).lookup(keys[order[a:b]])
    return out


# --------------------------------------------------------------------------- counting


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of all texts, each text closed by END, and the offsets between texts."""
    words, rows = word_hashes(texts)
    return np.insert(words >> np.uint64(64 - WORD_BITS), rows[1:], END), rows + np.arange(len(rows))


def contexts(tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The word before each token, or START."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[rows[:-1]] = START
    return before


@dataclass
class Spread:
    """Over how many ranges the runs around frequent words are dealt."""

    words: np.ndarray
    parts: np.ndarray
    ranges: int

    def of(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.ones(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.parts[at], 1)

    def part(self, first: np.ndarray, second: np.ndarray, third: np.ndarray | None = None) -> np.ndarray:
        """The range of a run: its middle word's, further on by its first word, and by its last if both others are frequent."""
        def draw(words: np.ndarray) -> np.ndarray:
            return (mix(words) >> np.uint64(32)).astype(np.int64)

        parts = self.of(second)
        shift = draw(first) % parts
        if third is not None:
            shift += draw(third) % np.minimum(parts, self.of(first))
        return (range_of(second, self.ranges) + shift) % self.ranges


@dataclass
class Codes:
    """Two-byte codes of the most frequent words: the words in order, their codes, and the words by code."""

    words: np.ndarray
    codes: np.ndarray
    by_code: np.ndarray

    def of(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.codes[at], RARE).astype("<u2")


def _dealt(parts: np.ndarray, ranges: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, with its rows in their order."""
    order = np.argsort(parts, kind="stable")
    ends = np.searchsorted(parts[order], np.arange(ranges + 1))
    return ((int(i), order[ends[i] : ends[i + 1]]) for i in np.flatnonzero(np.diff(ends)))


def _count_words(ranges: int):
    def dealt(words: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for part, rows in _dealt(range_of(words, ranges), ranges):
            yield pa.RecordBatch.from_pydict({"part": [part], "packed": [squeezed(np.diff(words[rows], prepend=np.uint64(0)), counts[rows].astype("<u4"))]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in cut_by_size(batches, "body"):
            more, times = np.unique(text_tokens(batch["body"])[0], return_counts=True)
            groups = Groups(np.concatenate([words, more]))
            words, counts = groups.keys, groups.sums(np.concatenate([counts, times]))
            if len(words) > HELD:
                yield from dealt(words, counts)
                words, counts = words[:0], counts[:0]
        yield from dealt(words, counts)

    return count


def _merge_words(folder: str, most: int):
    def merge(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        blobs = [unsqueezed([blob], "<u8", "<u4") for blob in group["packed"]]
        groups = Groups(np.concatenate([np.cumsum(steps, dtype=np.uint64) for steps, _ in blobs]))
        counts = groups.sums(np.concatenate([counts for _, counts in blobs]))
        hashed = Groups(mix(groups.keys))
        file = save_table(folder, f"words-{key[0]}", hashed.keys, hashed.first(counts))
        top = np.argsort(-counts, kind="stable")[:most]
        return pd.DataFrame({"part": [key[0]], "file": [file], "entries": [len(counts)], "total": [counts.sum()], "words": [groups.keys[top].astype(np.int64)], "counts": [counts[top]]})

    return merge


def _count_runs(spread: Spread, codes: Codes):
    def dealt(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> Iterator[pa.RecordBatch]:
        # Runs around one word come together, which makes them small.
        near = np.uint64(WORD_BITS // 2)
        order = np.argsort((second >> near << np.uint64(40)) | (mix(pair_keys(first, second) + third) >> np.uint64(24)))
        first, second, third = first[order], second[order], third[order]
        new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (third[1:] != third[:-1]))[: len(first)])
        counts = np.diff(np.append(new, len(first))).astype("<u4")
        runs = [column[new] for column in (second, first, third)]
        coded = [codes.of(column) for column in runs]
        for part, rows in _dealt(spread.part(runs[1], runs[0], runs[2]), spread.ranges):
            rare = np.concatenate([column[rows][code[rows] == RARE] for column, code in zip(runs, coded, strict=True)])
            yield pa.RecordBatch.from_pydict({"part": [part], "packed": [squeezed(*[code[rows] for code in coded], counts[rows])], "rare": [squeezed(rare)]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in cut_by_size(batches, "body"):
            tokens, rows = text_tokens(batch["body"])
            second = contexts(tokens, rows)
            held.append((contexts(second, rows), second, tokens))
            if sum(len(x[0]) for x in held) > HELD:
                yield from dealt(*map(np.concatenate, zip(*held, strict=True)))
                held = []
        if held:
            yield from dealt(*map(np.concatenate, zip(*held, strict=True)))

    return count


_ROWS = "part long, kind string, file string, numbers array<long>, packed binary"


def _rows(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame([dict.fromkeys(["part", "kind", "file", "numbers", "packed"]) | row for row in rows], columns=["part", "kind", "file", "numbers", "packed"], dtype=object)


def _follower_rows(words: np.ndarray, ranges: int) -> list[dict]:
    """How many pairs end in each word."""
    groups = Groups(words)
    counts = groups.sums(np.ones(len(words), np.int64)).astype("<u4")
    return [{"part": part, "kind": "followers", "packed": squeezed(groups.keys[rows], counts[rows])} for part, rows in _dealt(range_of(groups.keys, ranges), ranges)]


def _merge_runs(folder: str, spread: Spread, codes: Codes):
    def unpacked(packed: bytes, rare: bytes) -> list[np.ndarray]:
        *coded, counts = unsqueezed([packed], "<u2", "<u2", "<u2", "<u4")
        (others,), at, columns = unsqueezed([rare], "<u8"), 0, []
        for code in coded:
            there = np.flatnonzero(code == RARE)
            column = codes.by_code[np.minimum(code, len(codes.by_code) - 1)]
            column[there] = others[at : at + len(there)]
            columns.append(column)
            at += len(there)
        return [*columns, counts]

    def merge(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        part = int(key[0])
        second, first, third, counts = map(np.concatenate, zip(*[unpacked(*blobs) for blobs in zip(group["packed"], group["rare"], strict=True)], strict=True))
        runs = Groups(mix(pair_keys(first, second) + third))
        counts, first, second, third = runs.sums(counts), runs.first(first), runs.first(second), runs.first(third)
        rows = [{"part": part, "kind": "runs", "file": save_table(folder, f"runs-{part}", runs.keys, counts), "numbers": counts_of_counts(counts)}]
        frequent = spread.of(second) > 1
        split = frequent & (spread.of(first) > 1)
        # Two words followed once are in the table of pairs already.
        pairs = Groups(pair_keys(first[~split], second[~split]))
        numbers = pairs.following(counts[~split])
        kept = numbers[0] > 1
        rows.append({"part": part, "kind": "run_contexts", "file": save_table(folder, f"run-contexts-{part}", pairs.keys[kept], *[c[kept] for c in numbers])})
        pairs = Groups(pair_keys(first[split], second[split]))
        numbers = np.stack(pairs.following(counts[split]))
        rows += [{"part": i, "kind": "split_run_contexts", "packed": squeezed(pairs.keys[at], *numbers[:, at])} for i, at in _dealt(_key_range(pairs.keys, spread.ranges), spread.ranges)]
        rows += _pair_rows(folder, "pairs", part, second[~frequent], third[~frequent], np.ones((~frequent).sum(), np.int64), spread)
        pairs = Groups(pair_keys(second[frequent], third[frequent]))
        columns = [pairs.first(second[frequent]), pairs.first(third[frequent]), pairs.sums(np.ones(frequent.sum(), np.int64)).astype("<u4")]
        rows += [{"part": i, "kind": "split_pairs", "packed": squeezed(*[c[at] for c in columns])} for i, at in _dealt(_key_range(pairs.keys, spread.ranges), spread.ranges)]
        return _rows(rows)

    return merge


def _key_range(keys: np.ndarray, ranges: int) -> np.ndarray:
    return range_of(mix(keys) >> np.uint64(64 - WORD_BITS), ranges)


def _pair_rows(folder: str, kind: str, part: int, second: np.ndarray, third: np.ndarray, distinct: np.ndarray, spread: Spread) -> list[dict]:
    """Tables of pairs by the number of distinct words before them, and of what follows their first words."""
    pairs = Groups(pair_keys(second, third))
    counts, second, third = pairs.sums(distinct), pairs.first(second), pairs.first(third)
    rows = [{"part": part, "kind": kind, "file": save_table(folder, f"{kind}-{part}", pairs.keys, counts), "numbers": counts_of_counts(counts)}]
    words = Groups(mix(second))
    numbers = words.following(counts)
    if kind == "pairs":
        rows.append({"part": part, "kind": "contexts", "file": save_table(folder, f"contexts-{part}", words.keys, *numbers)})
    else:
        rows += [{"part": int(word), "kind": "split_contexts", "numbers": [int(c[i]) for c in numbers]} for i, word in enumerate(words.first(second))]
    return rows + _follower_rows(third, spread.ranges)


def _merge_split(folder: str, spread: Spread):
    def merge(key: tuple[int, str], group: pd.DataFrame) -> pd.DataFrame:
        part, kind = int(key[0]), key[1]
        if kind == "split_pairs":
            return _rows(_pair_rows(folder, kind, part, *unsqueezed(group["packed"], "<u8", "<u8", "<u4"), spread))
        keys, *numbers = unsqueezed(group["packed"], "<u8", "<i8", "<i8", "<i8", "<i8")
        pairs = Groups(keys)
        return _rows([{"part": part, "kind": kind, "file": save_table(folder, f"{kind}-{part}", pairs.keys, *map(pairs.sums, numbers))}])

    return merge


def _merge_followers(folder: str):
    def merge(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        words, counts = unsqueezed(group["packed"], "<u8", "<u4")
        words = Groups(mix(words))
        counts = words.sums(counts)
        numbers = [*counts_of_counts(counts), int(counts.sum()), len(counts)]
        return _rows([{"part": int(key[0]), "kind": "followers", "file": save_table(folder, f"followers-{key[0]}", words.keys, counts), "numbers": numbers}])

    return merge


# --------------------------------------------------------------------------- the model


def discounts(counts_of_counts: list[int]) -> np.ndarray:
    """What is taken off a count of 0, 1, 2, or 3 and more, from how many counts are 1, 2, 3 and 4."""
    n = [max(1, x) for x in counts_of_counts]
    share = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *[float(np.clip(k - (k + 1) * share * n[k] / n[k - 1], 0.1, k - 0.1)) for k in (1, 2, 3)]])


def interpolated(counts: np.ndarray, numbers: np.ndarray, taken: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted share of each count in its context, and the rest by the lower probability."""
    seen = np.maximum(numbers[:, 0], 1)
    passed_on = np.where(numbers[:, 0] > 0, numbers[:, 1:] @ taken[1:] / seen, 1.0)
    return np.maximum(counts - taken[np.minimum(counts, 3)], 0) / seen + passed_on * lower


@dataclass
class RunModel:
    """Where the counts are, and the few numbers that hold for the whole corpus.

    files has one file per range for each kind of table. What follows the
    frequent words themselves is in frequent_contexts, in the order of spread.
    """

    files: dict[str, list[str | None]]
    frequent_contexts: np.ndarray
    spread: Spread
    total: int
    vocabulary: int
    pair_discounts: np.ndarray
    run_discounts: np.ndarray
    follower_numbers: list[int]

    def pair_counts(self, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        keys, ranges = pair_keys(second, third), self.spread.ranges
        parts = np.where(self.spread.of(second) > 1, ranges + _key_range(keys, ranges), range_of(second, ranges))
        return lookup(self.files["pairs"] + self.files["split_pairs"], parts, keys)[:, 0]

    def after_word(self, words: np.ndarray) -> np.ndarray:
        """What follows each word."""
        numbers = lookup(self.files["contexts"], range_of(words, self.spread.ranges), mix(words), 4)
        frequent = self.spread.of(words) > 1
        numbers[frequent] = self.frequent_contexts[np.searchsorted(self.spread.words, words[frequent])]
        return numbers

    def after_pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """What follows each two words."""
        keys, ranges = pair_keys(first, second), self.spread.ranges
        split = (self.spread.of(first) > 1) & (self.spread.of(second) > 1)
        parts = np.where(split, ranges + _key_range(keys, ranges), self.spread.part(first, second))
        numbers = lookup(self.files["run_contexts"] + self.files["split_run_contexts"], parts, keys, 4)
        unknown = np.flatnonzero(numbers[:, 0] == 0)
        once = (self.pair_counts(first[unknown], second[unknown]) > 0) | ((second[unknown] == START) & (self.total > 0))
        numbers[unknown[once]] = [1, 1, 0, 0]
        return numbers

    def token_scores(self, tokens: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count in the corpus and its log10 probability after the two tokens before it."""
        second = contexts(tokens, rows)
        first = contexts(second, rows)
        words, which = np.unique(tokens, return_inverse=True)
        count, ends = (lookup(self.files[kind], range_of(words, self.spread.ranges), mix(words))[:, 0] for kind in ("words", "followers"))
        *leading, last, known = self.follower_numbers
        taken = discounts(leading)
        left = taken[1:] @ [leading[0], leading[1], known - leading[0] - leading[1]]
        alone = (np.maximum(ends - taken[np.minimum(ends, 3)], 0) + left / (self.vocabulary + 1)) / last if last else np.full(len(words), 1 / (self.vocabulary + 1))
        known, context = np.unique(second, return_inverse=True)
        after_one = interpolated(self.pair_counts(second, tokens), self.after_word(known)[context], self.pair_discounts, alone[which])
        keys = pair_keys(first, second)
        _, at, context = np.unique(keys, return_index=True, return_inverse=True)
        runs = lookup(self.files["runs"], self.spread.part(first, second, tokens), mix(keys + tokens))[:, 0]
        return count[which], np.log10(interpolated(runs, self.after_pair(first[at], second[at])[context], self.run_discounts, after_one))


def _frequent(rows: list, total: int, ranges: int) -> tuple[Spread, Codes]:
    """The words whose runs are split, and those with codes of their own, from each range's most frequent words."""
    counted = {word: n for row in rows for word, n in zip(row["words"], row["counts"], strict=True)}
    # There are as many start marks as end marks.
    counted[int(START)] = counted.get(int(END), 0)
    top = sorted(counted, key=lambda word: (-counted[word], word))[:RARE]
    parts = {word: min(ranges, 1 + 2 * counted[word] * ranges // max(1, total)) for word in top}
    split = sorted(word for word in top if parts[word] > 1)
    by_code = np.array(top, np.uint64)
    order = np.argsort(by_code)
    return Spread(np.array(split, np.uint64), np.array([parts[word] for word in split], np.int64), ranges), Codes(by_code[order], order.astype("<u2"), by_code)


def train(docs: DataFrame, text: str = "text", folder: str | None = None, range_bytes: int = RANGE_BYTES) -> RunModel:
    """Count the texts of docs into a model whose files lie in a new folder of shared storage."""
    folder = local_path(folder or shared_path(docs.sparkSession, "language_model"))
    texts = docs.select(F.col(text).alias("body"))
    ranges = 1 + (texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // range_bytes
    sums = texts.mapInArrow(_count_words(ranges), "part long, packed binary")
    merged = sums.groupBy("part").applyInPandas(_merge_words(folder, max(4, RARE // ranges)), "part long, file string, entries long, total long, words array<long>, counts array<long>")
    word_rows = stored(merged, "model_words").collect()
    total = sum(row.total for row in word_rows)
    spread, codes = _frequent(word_rows, total, ranges)
    runs = texts.mapInArrow(_count_runs(spread, codes), "part long, packed binary, rare binary")
    run_rows = stored(runs.groupBy("part").applyInPandas(_merge_runs(folder, spread, codes), _ROWS), "model_runs")
    split = run_rows.where("kind in ('split_pairs', 'split_run_contexts')").groupBy("part", "kind")
    split_rows = stored(split.applyInPandas(_merge_split(folder, spread), _ROWS), "model_split_runs")
    followers = run_rows.unionAll(split_rows).where("kind = 'followers'").groupBy("part")
    follower_rows = stored(followers.applyInPandas(_merge_followers(folder), _ROWS), "model_followers")
    files: dict[str, list[str | None]] = defaultdict(lambda: [None] * ranges)
    numbers: dict[str, list[list[int]]] = defaultdict(list)
    for row in word_rows:
        files["words"][row.part] = row.file
    for row in run_rows.unionAll(split_rows).unionAll(follower_rows).where("file is not null").select("part", "kind", "file", "numbers").collect():
        files[row.kind][row.part] = row.file
        numbers[row.kind].append(row.numbers)
    # One row for each frequent word.
    after = split_rows.where("kind = 'split_contexts'").groupBy("part").agg(*[F.sum(F.col("numbers")[i]).alias(f"n{i}") for i in range(4)])
    frequent_contexts = np.zeros((len(spread.words), 4), np.int64)
    for word, *following in after.collect():
        frequent_contexts[np.searchsorted(spread.words, np.uint64(word))] = following

    def summed(*kinds: str, count: int = 4) -> list[int]:
        return [sum(row[i] for kind in kinds for row in numbers[kind]) for i in range(count)]

    return RunModel(
        files={kind: files[kind] for kind in ("words", "followers", "contexts", "pairs", "split_pairs", "run_contexts", "split_run_contexts", "runs")},
        frequent_contexts=frequent_contexts,
        spread=spread,
        total=total,
        vocabulary=sum(row.entries for row in word_rows),
        pair_discounts=discounts(summed("pairs", "split_pairs")),
        run_discounts=discounts(summed("runs")),
        follower_numbers=summed("followers", count=6),
    )


def _score(model: RunModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_by_size(batches, "body"):
            tokens, rows = text_tokens(batch["body"])
            counts, scores = model.token_scores(tokens, rows)
            plain = np.log10((counts + 1) / (model.total + model.vocabulary + 1))
            columns = [np.diff(rows), np.add.reduceat((counts > 0).astype(np.int64), rows[:-1]), np.add.reduceat(plain, rows[:-1]), np.add.reduceat(scores, rows[:-1])]
            yield pa.RecordBatch.from_arrays([batch["record"], *map(pa.array, columns)], ["record", "n_tokens", "n_known", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, learn: Column | str = "true", key: str = "doc_id", text: str = "text", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Log10 probabilities of all texts under a model of those for which learn holds.

    Returns the key, n_tokens (words and the end mark), n_known (tokens seen in
    training), train_tokens, base_score (single words with add-one smoothing)
    and score (the model of three words). Words stand between ASCII white space, A-Z count
    as a-z. A null or empty text is an end mark alone. Repeated rows count and
    are scored each. Without any training text all tokens are unknown. Other
    columns are not read. An empty table gives an empty result.
    """
    model = train(docs.where(learn), text, range_bytes=range_bytes)
    rows = docs.select(F.col(key).alias("record"), F.col(text).alias("body"))
    schema = f"record {dict(rows.dtypes)['record']}, n_tokens long, n_known long, base_score double, score double"
    return rows.mapInArrow(_score(model), schema).withColumn("train_tokens", F.lit(model.total).cast("long")).withColumnRenamed("record", key)
