"""A quality classifier for documents: word vectors by random indexing, then a small network.

Every word gets a fixed random vector. A word's context vector is the sum of
the random vectors of the words around it in the whole corpus, which brings
words of similar use close together; its own random vector is added so that
words stay apart. Words are counted in a fixed number of buckets, so the table
of vectors has the same size for any corpus. A document is the mean of its
words' vectors. A network with one hidden layer turns it into a probability,
which a temperature fitted on rows set aside makes honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitscope.llm.tables import SMALL_PIECE, cut_by_size, stored
from profitscope.llm.wordhash import MARKED, mix, word_hashes

#: Buckets of words, length of their vectors, entries of a random vector, words looked at on each side.
BUCKETS, SIZE, ENTRIES, REACH = 4096, 32, 2, 2
#: Most labelled documents the network learns from; chosen by a hash of their ids if there are more.
MOST_LABELLED = 20_000
#: Words whose vectors are held at a time while texts are pooled.
WORDS_AT_ONCE = 1 << 15
HIDDEN, EPOCHS, LEARNING_RATE, DECAY = 24, 600, 0.02, 1e-4
#: One labelled document in so many is set aside to fit the temperature.
SET_ASIDE = 5

_COLUMNS = [f"v{i}" for i in range(SIZE)]


def _random_entries() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of each bucket's random vector."""
    random = np.random.default_rng(1)
    return random.integers(0, SIZE, (BUCKETS, ENTRIES)), random.choice([-1, 1], (BUCKETS, ENTRIES))


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word; runs of punctuation are words, and case counts."""
    words, rows = word_hashes(texts, MARKED, fold_case=False)
    return (words % np.uint64(BUCKETS)).astype(np.int64), rows


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = _random_entries()
    sums = np.zeros(BUCKETS * SIZE, np.int64)
    for batch in cut_by_size(batches, "body", SMALL_PIECE):
        bucket, rows = _buckets(batch["body"])
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        for distance in range(1, REACH + 1):
            same = row[distance:] == row[:-distance]
            left, right = bucket[:-distance][same], bucket[distance:][same]
            for word, near in ((left, right), (right, left)):
                for e in range(ENTRIES):
                    sums += np.bincount(word * SIZE + places[near, e], signs[near, e], BUCKETS * SIZE).astype(np.int64)
    table = sums.reshape(BUCKETS, SIZE)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *[pa.array(np.ascontiguousarray(c)) for c in table.T]], ["bucket", *_COLUMNS])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """A vector of length one per bucket of words, learned from all documents, plus its random vector."""
    sums = docs.select(F.col(text).alias("body")).mapInArrow(_context_sums, "bucket long, " + ", ".join(f"{c} long" for c in _COLUMNS))
    rows = sums.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in _COLUMNS]).collect()
    table = np.zeros((BUCKETS, SIZE))
    for row in rows:
        table[row[0]] = row[1:]
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    places, signs = _random_entries()
    np.add.at(table, (np.arange(BUCKETS)[:, None], places), signs)
    return table.astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text; zeros for a text without words."""
    bucket, rows = _buckets(texts)
    out = np.zeros((len(rows) - 1, SIZE), np.float32)
    filled = np.flatnonzero(np.diff(rows))
    for first in range(0, len(bucket), WORDS_AT_ONCE):
        part = bucket[first : first + WORDS_AT_ONCE]
        there = filled[np.searchsorted(rows[filled + 1], first, side="right") : np.searchsorted(rows[filled], first + len(part))]
        out[there] += np.add.reduceat(vectors[part], np.maximum(rows[there] - first, 0), axis=0)
    out[filled] /= np.diff(rows)[filled, None]
    return out


@dataclass
class QualityModel:
    """Word vectors, the network's weights and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def probabilities(self, pooled_vectors: np.ndarray) -> np.ndarray:
        return _sigmoid(_forward(self.layers, (pooled_vectors - self.centre) / self.spread)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(layers: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def train_network(x: np.ndarray, y: np.ndarray, seed: int = 0) -> tuple[tuple[np.ndarray, ...], float]:
    """Weights of the two layers by full-batch Adam, and the temperature from the rows set aside."""
    random = np.random.default_rng(seed)
    aside = np.arange(len(y)) % SET_ASIDE == 0 if len(y) >= 2 * SET_ASIDE else np.zeros(len(y), bool)
    a, b = x[~aside], y[~aside]
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, EPOCHS + 1):
        hidden, out = _forward(layers, a)
        error = (_sigmoid(out) - b) / max(1, len(b))
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        for i, slope in enumerate((a.T @ back + DECAY * layers[0], back.sum(axis=0), hidden.T @ error + DECAY * layers[2], error.sum(keepdims=True))):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            layers[i] = layers[i] - LEARNING_RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    held, told = _forward(layers, x[aside])[1], y[aside]
    choices = np.geomspace(0.25, 8, 60)
    losses = [np.mean(np.logaddexp(0, held / t) - told * held / t) for t in choices] if len(told) else [0 if abs(t - 1) < 0.05 else 1 for t in choices]
    return tuple(layers), float(choices[int(np.argmin(losses))])


def _pool(vectors: np.ndarray):
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_by_size(batches, "body"):
            values = pooled(batch["body"], vectors).ravel()
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * SIZE)
            yield pa.RecordBatch.from_arrays([batch["record"], pa.ListArray.from_arrays(offsets, pa.array(values))], ["record", "vector"])

    return pool


def pooled_documents(docs: DataFrame, vectors: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns record (the key) and vector (the text's mean word vector)."""
    rows = docs.select(F.col(key).alias("record"), F.col(text).alias("body"))
    return rows.mapInArrow(_pool(vectors), f"record {dict(rows.dtypes)['record']}, vector array<float>")


def fit(pooled_docs: DataFrame, labels: DataFrame, vectors: np.ndarray, key: str = "doc_id", label: str = "quality") -> QualityModel:
    """Learn from the documents that labels marks 0 or 1. Rows without a key or label are left out.

    With no labelled documents at all every score is one half.
    """
    marked = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("record"), F.col(label).alias("mark"))
    rows = stored(pooled_docs.join(marked, "record"), "labelled_vectors").withColumn("drawn", F.xxhash64("record"))
    part = min(1.0, MOST_LABELLED / max(1, rows.count()))
    table = rows.where(F.pmod("drawn", F.lit(1_000_000)) < part * 1_000_000).orderBy("drawn", "mark").select("vector", "mark").toPandas()
    x = np.array(table["vector"].tolist(), np.float64).reshape(-1, SIZE)
    y = table["mark"].to_numpy(np.float64)
    if not len(y):
        return QualityModel(vectors, np.zeros(SIZE), np.ones(SIZE), (np.zeros((SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)), 1.0)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    layers, temperature = train_network((x - centre) / spread, y)
    return QualityModel(vectors, centre, spread, layers, temperature)


def _score(model: QualityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
            yield pa.RecordBatch.from_arrays([batch["record"], pa.array(model.probabilities(x), pa.float64())], ["record", "score"])

    return score


def _good(model: QualityModel, text: str, threshold: float):
    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_by_size(batches, text):
            yield batch.filter(pa.array(model.probabilities(pooled(batch[text], model.vectors)) >= threshold))

    return good


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """The rows of docs whose text scores at least the threshold, with all their columns.

    Scores are those of score_documents. Texts are read once more instead of
    being joined with their scores, so they are not shuffled.
    """
    vectors = word_vectors(docs, text)
    model = fit(stored(pooled_documents(docs, vectors, key, text), "pooled"), labels, vectors, key, label)
    return docs.mapInArrow(_good(model, text, threshold), docs.schema)


def score_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """One row per document: the key and score, the chance that its label would be 1.

    Word vectors come from all documents, the network from those in labels.
    Nothing but the text enters a score. A null or empty text is scored as a
    document without words. Repeated rows are scored each. Other columns are
    not read. An empty table gives an empty result.
    """
    vectors = word_vectors(docs, text)
    documents = stored(pooled_documents(docs, vectors, key, text), "pooled")
    model = fit(documents, labels, vectors, key, label)
    return documents.mapInArrow(_score(model), f"record {dict(documents.dtypes)['record']}, score double").withColumnRenamed("record", key)


def quality_marks(scores: DataFrame, threshold: Column | float) -> DataFrame:
    """Adds predicted: 1 for a score of at least the threshold, else 0."""
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
