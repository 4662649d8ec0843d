"""Token ids in compressed files that can be read one document at a time.

A file holds whole documents in ascending order of their ids:

* data frames: independent zstandard frames of little-endian unsigned 32-bit
  token ids, each with one or more whole documents;
* a skippable frame with the document table: compressed arrays of document ids,
  token counts and documents per frame;
* a skippable frame with the seek table: compressed size, uncompressed size and
  checksum (low half of XXH64) of every frame before it, then their number.

Any zstandard program restores the plain ids, and a reader that wants one
document loads both tables and the single frame that holds it.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profitscope.llm.tables import cut_by_size, shared_path, stored

#: Bytes of ids after which a frame is closed; a longer document has a frame of its own.
FRAME_BYTES = 1 << 18
#: Words whose ids a worker remembers at most.
REMEMBERED_WORDS = 1_000_000
#: Text looked up at a time: the more, the fewer words are met again in the next lot.
ENCODED_BYTES = 8 << 20
#: New words given to the tokenizer at a time, and how many of them stand in one text.
ENCODED_WORDS, WORDS_A_TEXT = 10_000, 100
#: Stands between new words in one text.
SEPARATOR = "|"

_DOCUMENT_TABLE, _SEEK_TABLE, _SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Stands for a missing document id in files.
_NO_ID = np.iinfo(np.int64).min


class WordEncoder:
    """Token ids of texts, looked up word by word.

    Only for tokenizers that never join characters across a space and drop
    white space, so that a text's ids are those of its words in a row.
    """

    def __init__(self, definition: str):
        # Spark runs a task per core; threads of the library's own only cost time then. It reads the setting at each call.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.separator = self._encode([SEPARATOR])[0]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", encoded.ids).tobytes() for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words not met before. Each call on a text costs the tokenizer about as much as a word, so many words share one text.

        Words that have the separator's id among their own are found by its number in the text; their text's words are then encoded one by one.
        """
        if len(self.separator) != 4:
            return self._encode(words)
        runs = [words[i : i + WORDS_A_TEXT] for i in range(0, len(words), WORDS_A_TEXT)]
        found = []
        for run, ids in zip(runs, self._encode([f" {SEPARATOR} ".join(run) for run in runs]), strict=True):
            ends = 4 * np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.separator, "<u4"))
            if len(ends) == len(run) - 1:
                found += [ids[a:b] for a, b in zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(ids)], strict=True)]
            else:
                found += self._encode(run)
        return found

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, four bytes each. Words not met for a while are forgotten, so memory stays bounded."""
        if len(self.recent) + len(words) > REMEMBERED_WORDS // 2:
            self.older, self.recent = self.recent, {}
        known = [self.recent.get(word) or self.older.get(word) for word in words]
        new = [i for i, ids in enumerate(known) if ids is None]
        for some in (new[i : i + ENCODED_WORDS] for i in range(0, len(new), ENCODED_WORDS)):
            for i, ids in zip(some, self._new_ids([words[i] for i in some]), strict=True):
                known[i] = ids
        self.recent.update(zip(words, known, strict=True))
        return known

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the offsets between texts."""
        lines = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        split = pc.split_pattern(lines, " ")
        words = split.flatten().dictionary_encode()
        ids = self._ids(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        which = words.indices.to_numpy()
        starts, times = (np.cumsum(sizes) - sizes)[which], sizes[which]
        ends = np.concatenate([[0], np.cumsum(times)])
        texts_end = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]
        place = np.repeat((starts - ends[:-1]).astype(np.int32), times)
        place += np.arange(ends[-1], dtype=np.int32)
        return flat[place], texts_end


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """The encoder of this worker, with the words it already knows."""
    return WordEncoder(definition)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes one file; documents come in ascending order."""

    def __init__(self, sink):
        self.sink, self.table = sink, []
        self.ids: list[int] = []
        self.counts: list[int] = []
        self.per_frame: list[int] = []
        self.held: list[np.ndarray] = []
        self.held_bytes = 0

    def add(self, document: int | None, tokens: np.ndarray) -> None:
        self.held.append(tokens)
        self.held_bytes += tokens.nbytes
        self.ids.append(_NO_ID if document is None else document)
        self.counts.append(len(tokens))
        if self.held_bytes >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.held:
            raw = np.concatenate(self.held).tobytes()
            self._write(zstandard.ZstdCompressor(level=3).compress(raw), raw)
            self.per_frame.append(len(self.held))
            self.held, self.held_bytes = [], 0

    def _write(self, frame: bytes, raw: bytes) -> None:
        self.sink.write(frame)
        self.table.append(struct.pack("<III", len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))

    def close(self) -> None:
        self._close_frame()
        arrays = np.array(self.ids, "<i8").tobytes() + np.array(self.counts, "<u4").tobytes() + np.array(self.per_frame, "<u4").tobytes()
        packed = struct.pack("<II", len(self.ids), len(self.per_frame)) + zstandard.ZstdCompressor(level=3).compress(arrays)
        self._write(struct.pack("<II", _DOCUMENT_TABLE, len(packed)) + packed, b"")
        seek = b"".join(self.table) + struct.pack("<IBI", len(self.table), 0x80, _SEEK_END)
        self.sink.write(struct.pack("<II", _SEEK_TABLE, len(seek)) + seek)


class TokenFileReader:
    """Reads single documents or frames of one file."""

    def __init__(self, source):
        self.source, size = source, source.size()
        frames, _, end = struct.unpack("<IBI", self._bytes(size - 9, 9))
        if end != _SEEK_END:
            raise ValueError("not a token file, or cut short")
        start = size - 9 - 12 * frames
        table = np.frombuffer(self._bytes(start, 12 * frames), "<u4").reshape(frames, 3)
        self.sizes, self.raw_sizes, self.checksums = table.T
        self.starts = np.concatenate([[0], np.cumsum(self.sizes, dtype=np.int64)])
        packed = self._bytes(int(self.starts[-2]) + 8, int(self.sizes[-1]) - 8)
        documents, frames = struct.unpack("<II", packed[:8])
        arrays = zstandard.ZstdDecompressor().decompress(packed[8:], max_output_size=12 * documents + 4 * frames)
        self.documents = np.frombuffer(arrays, "<i8", documents)
        self.counts = np.frombuffer(arrays, "<u4", documents, 8 * documents).astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(np.frombuffer(arrays, "<u4", frames, 12 * documents), dtype=np.int64)])

    def _bytes(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def frame(self, number: int) -> np.ndarray:
        """All ids of one frame, after its checksum was tested."""
        raw = zstandard.ZstdDecompressor().decompress(self._bytes(int(self.starts[number]), int(self.sizes[number])), max_output_size=int(self.raw_sizes[number]))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.checksums[number]:
            raise ValueError(f"frame {number} is damaged")
        return np.frombuffer(raw, "<u4")

    def frame_documents(self, number: int) -> Iterator[tuple[int | None, np.ndarray]]:
        ids, at = self.frame(number), 0
        for i in range(self.first[number], self.first[number + 1]):
            yield (None if self.documents[i] == _NO_ID else int(self.documents[i])), ids[at : at + self.counts[i]]
            at += self.counts[i]

    def tokens(self, document: int) -> np.ndarray:
        """The ids of one document; only its frame is read."""
        i = int(np.searchsorted(self.documents, document))
        if i == len(self.documents) or self.documents[i] != document:
            raise KeyError(document)
        number = int(np.searchsorted(self.first, i, side="right")) - 1
        return self.frame(number)[(skip := self.counts[self.first[number] : i].sum()) : skip + self.counts[i]]


def _write(folder: str, definition: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sink = TaskContext.get(), None
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.tokens.zst"
        system, path = open_folder(folder)
        for batch in cut_by_size(batches, "body", ENCODED_BYTES, 4096):
            if sink is None:
                system.create_dir(path, recursive=True)
                sink = system.open_output_stream(f"{path}/{name}", compression=None)
                writer = TokenFileWriter(sink)
            ids, ends = encoder(definition).encode(batch["body"])
            for document, a, b in zip(batch["record"].to_pylist(), ends[:-1], ends[1:], strict=True):
                writer.add(document, np.append(ids[a:b], np.uint32(end_id)).astype("<u4"))
        if sink is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "file": [f"{folder}/{name}"], "documents": [len(writer.counts)], "tokens": [sum(writer.counts)]})

    return write


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize documents into files in ascending order of their keys; returns the table of files.

    tokenizer is the JSON definition of a word-wise tokenizer (see WordEncoder);
    end_id closes every document. The table has part (the files' order), file,
    documents, tokens and start (ids in all files before). Only files in the
    table count: a repeated task leaves its first, unlisted file behind. folder
    must be storage that all executors share and defaults to a new one under the
    checkpoint folder. Keys are whole numbers; rows without one come first. A
    null text counts as empty, repeated rows are written each. Other columns are
    not read. An empty table gives no files.
    """
    spark = docs.sparkSession
    folder = folder or shared_path(spark, "tokens")
    rows = docs.select(F.col(key).cast("long").alias("record"), F.col(text).alias("body"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(ranges, "record").sortWithinPartitions("record")
    files = stored(ordered.mapInArrow(_write(folder, tokenizer, end_id), "part long, file string, documents long, tokens long"), "token_files")
    # One small row per file, so numbering them in one task is cheap.
    return files.withColumn("start", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
            system, path = open_folder(file)
            with system.open_input_file(path) as source:
                reader = TokenFileReader(source)
                for number in range(len(reader.first) - 1):
                    documents, ids = zip(*reader.frame_documents(number), strict=True)
                    counts = np.array([len(x) for x in ids])
                    starts = start + np.cumsum(counts) - counts
                    start += int(counts.sum())
                    yield pa.RecordBatch.from_arrays([pa.array(documents, pa.int64()), pa.array(starts, pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())], ["record", "start", "ids"])


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """All documents in a table of files: the key, start (ids before it) and ids (little-endian, 4 bytes each)."""
    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(_read, "record long, start long, ids binary").withColumnRenamed("record", key)
