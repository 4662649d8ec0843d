"""Find credentials in texts with a trigram index in front of the patterns.

Each rule's pattern yields a Boolean query over trigrams. Every block of texts
gets an inverted index of the trigrams that some rule asks for; intersecting
its postings leaves the few texts in which the pattern itself is then run. A
rule without mandatory trigrams runs over all texts. Blocks are independent, so
there is no shuffle and a lost task repeats only its own blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitscope.llm.tables import cut_by_size
from profitscope.llm.trigrams import TrigramIndex, matching_rows, trigram_query
from profitscope.llm.wordhash import utf8_rows


@dataclass(frozen=True)
class Rule:
    """A kind of credential: matches of pattern whose given group has at least so many characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Kinds of credentials, in the order in which spans that start together are listed.
RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _scan(rules: Sequence[Rule]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [re.compile(rule.pattern) for rule in rules]
        queries = [trigram_query(rule.pattern) for rule in rules]
        index = TrigramIndex({t for query in queries for alternative in query for t in alternative})
        for batch in cut_by_size(batches, "body"):
            postings = index.postings(*utf8_rows(batch["body"]))
            texts = batch["body"].to_pylist()
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries, strict=True)):
                for row in matching_rows(query, postings, len(texts)):
                    for match in pattern.finditer(texts[row] or ""):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            found[row].append((match.start(), order, match.end()))
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(row)] for row in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["record"], pa.array(spans, kind)], ["record", "spans"])

    return scan


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key and spans, an array of (kind, start, end).

    Positions count characters, the end is exclusive. Matches of one kind are
    the leftmost that do not overlap; those with too short a value are dropped
    after matching. Spans are ordered by start, then by the order of the rules.
    A null or empty text has no spans. Repeated rows are scanned each. Other
    columns are not read.
    """
    rows = docs.select(F.col(key).alias("record"), F.col(text).alias("body"))
    kind = dict(rows.dtypes)["record"]
    return rows.mapInArrow(_scan(rules), f"record {kind}, spans array<struct<kind:string,start:int,end:int>>").withColumnRenamed("record", key)
