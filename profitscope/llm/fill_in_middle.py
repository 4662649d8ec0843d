"""Training examples in which a model fills in the middle of a text.

A text is cut twice, each part gets a mark, and the middle moves to the end:
prefix, suffix, middle. Some examples start with the suffix instead. The parts
change places within one buffer: reversing two neighbours one by one and then
both together exchanges them, and the same three steps put them back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitscope.llm.tables import cut_by_size

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


@dataclass(frozen=True)
class Marks:
    """The strings that open each part."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        # Then no text can form a mark together with the mark next to it.
        if not all(astuple(self)) or any(a[0] in b[1:] for a in astuple(self) for b in astuple(self)):
            raise ValueError("the first character of a mark must not occur later in any mark")


def exchange(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Swap buffer[start:border] and buffer[border:end] by three reversals."""
    for a, b in ((start, border), (border, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearranged(text: str, prefix_chars: int, middle_chars: int, form: str, marks: Marks) -> str:
    """The text with its marks and parts in the order of the form."""
    if form == PLAIN:
        return text
    prefix, suffix, middle = (mark.encode() for mark in astuple(marks))
    buffer = bytearray(text.encode())
    first = len(text[:prefix_chars].encode())
    second = first + len(text[prefix_chars : prefix_chars + middle_chars].encode())
    for place, mark in ((second, suffix), (first, middle), (0, prefix)):
        buffer[place:place] = mark
    first += len(prefix)
    second += len(prefix) + len(middle)
    suffix_bytes = len(buffer) - second
    exchange(buffer, first, second, len(buffer))
    if form == SUFFIX_FIRST:
        exchange(buffer, 0, first, first + suffix_bytes)
    return buffer.decode()


def restored(output: str, form: str, marks: Marks) -> str:
    """The text that an example was made from."""
    if form == PLAIN:
        return output
    prefix, suffix, middle = (mark.encode() for mark in astuple(marks))
    buffer = bytearray(output.encode())
    last = buffer.index(middle)
    if form == SUFFIX_FIRST:
        exchange(buffer, 0, buffer.index(prefix), last)
    first = buffer.index(suffix)
    exchange(buffer, first, last, len(buffer))
    second = first + len(buffer) - last
    for place, mark in ((second, suffix), (first, middle), (0, prefix)):
        del buffer[place : place + len(mark)]
    return buffer.decode()


def _rearrange(marks: Marks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in cut_by_size([batch], "body"):
                columns = [part[name].to_pylist() for name in ("body", "prefix_chars", "middle_chars", "form")]
                output = [rearranged(*row, marks) for row in zip(*columns, strict=True)]
                yield part.drop_columns("body").append_column("output", pa.array(output, pa.string()))

    return run


def _restore(marks: Marks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in cut_by_size([batch], "output"):
                texts = [restored(*row, marks) for row in zip(part["output"].to_pylist(), part["form"].to_pylist(), strict=True)]
                yield part.append_column("restored", pa.array(texts, pa.string()))

    return run


def draws(key: Column, text: Column, seed: int) -> list[Column]:
    """Four whole numbers that depend on the record's key and the seed alone, or on its text if it has no key."""
    name = F.coalesce(key.cast("string"), F.concat(F.lit("text:"), F.sha2(text, 256)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), name), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 90, suffix_first_percent: int = 20, seed: int = 1, marks: Marks = Marks()) -> DataFrame:
    """One example per document: the key, n, form, prefix_chars, middle_chars and output.

    n counts the text's code points. About percent of 100 texts are rearranged,
    suffix_first_percent of 100 of these with the suffix first (form spm, else
    psm). Both cuts fall anywhere in the text, so parts may be empty. Empty
    texts and texts that hold a mark stay as they are: form plain, no cuts. A
    null text counts as empty. Repeated rows give equal examples. Other columns
    are not read. An empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    first, second, whether, order = draws(F.col(key), body, seed)
    n = F.char_length(body).cast("long")
    plain = (n == 0) | (F.pmod(whether, F.lit(100)) >= percent)
    for mark in astuple(marks):
        plain = plain | F.contains(body, F.lit(mark))
    cuts = [F.pmod(draw, n + 1) for draw in (first, second)]
    form = F.when(plain, PLAIN).when(F.pmod(order, F.lit(100)) < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    planned = docs.select(
        F.col(key).alias("record"),
        n.alias("n"),
        form.alias("form"),
        F.when(~plain, F.least(*cuts)).alias("prefix_chars"),
        F.when(~plain, F.greatest(*cuts) - F.least(*cuts)).alias("middle_chars"),
        body.alias("body"),
    )
    schema = f"record {dict(planned.dtypes)['record']}, n long, form string, prefix_chars long, middle_chars long, output string"
    return planned.mapInArrow(_rearrange(marks), schema).withColumnRenamed("record", key)


def with_restored_text(examples: DataFrame, marks: Marks = Marks()) -> DataFrame:
    """The examples, which need output and form, with the text that each was made from in the column restored."""
    schema = ", ".join(f"`{name}` {kind}" for name, kind in examples.dtypes)
    return examples.mapInArrow(_restore(marks), f"{schema}, restored string")
