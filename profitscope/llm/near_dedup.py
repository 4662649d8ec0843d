"""Near-duplicate documents by SuperMinHash.

Each document becomes a set of five-word shingles and a short signature of it.
Documents whose signatures agree in a whole band may be similar; connected by
such bands they form candidate groups. Inside a group documents are compared on
the full sets, and the links found are joined up by a distributed union-find.
Texts are read again only for documents in groups.

A group larger than a block is dealt into blocks first. Every block is compared
by itself, then one document of each linked set goes on to a next round of
blocks, so a large group of near copies costs time in proportion to its size.
Only documents that this leaves outside the largest linked part of their group are
then compared with the whole group.

Documents with equal sets share one representative until the end, so any number
of exact copies costs no more than one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitscope.llm.components import components
from profitscope.llm.superminhash import band_keys, signatures
from profitscope.llm.tables import SMALL_PIECE, cut_by_size, stored
from profitscope.llm.wordhash import mix, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
#: 36 bands of 8 registers find a pair of similarity 0.85 with a chance of 0.99999.
BANDS, BAND_WIDTH = 36, 8
#: The smallest prime with room for all bands.
REGISTERS = 293
#: Documents of a candidate group compared in one go, and about how many shingles they may have together.
BLOCK, BLOCK_SHINGLES = 96, 1 << 21
#: Shingles held at a time as a matrix while sets are compared.
MATRIX_SHINGLES = 1 << 14


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and the offsets between texts."""
    shingles, rows = shingle_hashes(*word_hashes(texts), SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(rows)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in cut_by_size(batches, "body", SMALL_PIECE):
        sets, rows = shingle_sets(batch["body"])
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(salt)))]) for salt in (1, 2)]
        low, high = ((s[rows[1:]] - s[rows[:-1]]).view(np.int64) for s in sums)
        keys = band_keys(signatures(sets, rows, REGISTERS), BANDS, BAND_WIDTH)
        bands = pa.ListArray.from_arrays(pa.array(np.arange(len(rows), dtype=np.int32) * BANDS), pa.array(keys.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch["record"], pa.array(np.diff(rows)), pa.array(low), pa.array(high), bands], ["record", "n_shingles", "set_low", "set_high", "bands"])


def _linked(sets: np.ndarray, rows: np.ndarray, percent: int) -> np.ndarray:
    """Matrix that tells which pairs of sets have a Jaccard similarity of percent / 100 or more."""
    sizes = np.diff(rows)
    values, column, times = np.unique(sets, return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sizes)), sizes), times[column] > 1
    owner, column = owner[shared], np.cumsum(times > 1)[column[shared]] - 1
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sizes), len(sizes)), np.int64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_SHINGLES):
        a, b = np.searchsorted(column, [first, first + MATRIX_SHINGLES])
        there = np.zeros((len(sizes), min(MATRIX_SHINGLES, int(column[-1]) + 1 - first)), np.float32)
        there[owner[a:b], column[a:b] - first] = 1
        common += (there @ there.T).astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row it is connected with."""
    label = np.arange(len(linked))
    while True:
        lower = np.where(linked, label[None, :], len(label)).min(axis=1, initial=len(label))
        lower = np.minimum(label, lower)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _compare(percent: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        linked = _linked(*shingle_sets(pa.array(group["body"], pa.string())), percent)
        label = _forest(linked)
        joined = label != np.arange(len(label))
        node = group["node"].to_numpy()
        return pd.DataFrame({"a": node[joined], "b": node[label[joined]]})

    return compare


def _blocks(members: Column, shingles: Column) -> Column:
    """Blocks for so many documents with so many shingles."""
    return F.ceil(F.greatest(members / BLOCK, shingles / BLOCK_SHINGLES))


def _block_of(blocks: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), blocks)


def _links(dealt: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents of the same component, low and high; b is the smallest document that a is connected with there."""
    return dealt.select("node", "component", "low", "high", "body").groupBy("component", "low", "high").applyInPandas(_compare(percent), "a long, b long")


def _representatives(group: DataFrame, links: DataFrame) -> DataFrame:
    """The documents that no link has joined to a smaller one."""
    return group.join(links.select(F.col("a").alias("node")), "node", "left_anti")


def _links_of_representatives(large: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """links with those between representatives, in rounds of new blocks for as long as a round halves their number."""
    apart = stored(_representatives(large, links), "apart")
    before, now = None, apart.count()
    while now and (before is None or 2 * now <= before):
        sizes = apart.groupBy("component").agg(F.count("*").alias("members"), _blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
        dealt = apart.join(sizes.where("members > 1"), "component").withColumns({"low": _block_of(F.col("blocks"), now), "high": F.lit(0)})
        found = stored(_links(dealt, percent), "links")
        links = links.union(found)
        apart = stored(_representatives(apart, found), "apart")
        before, now = now, apart.count()
    return links


def _links_between_parts(large: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one group that the links so far leave apart.

    All documents outside the group's largest part are compared with the whole
    group, block against block.
    """
    parts = components(links.join(large.select(F.col("node").alias("a")), "a", "left_semi")).withColumnRenamed("component", "part")
    members = large.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    split = members.groupBy("component").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")
    members = stored(members.join(split.select("component"), "component", "left_semi"), "split_groups")
    sizes = members.groupBy("component", "part").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"))
    sizes = sizes.groupBy("component").agg(F.sum("members").alias("members"), F.sum("shingles").alias("shingles"), F.max(F.struct("members", "part", "shingles")).alias("main"))
    sizes = sizes.select(
        "component",
        F.col("main.part").alias("main"),
        _blocks(F.col("main.members"), F.col("main.shingles")).alias("main_blocks"),
        _blocks(F.col("members") - F.col("main.members"), F.col("shingles") - F.col("main.shingles")).alias("blocks"),
    )
    in_main = F.col("part") == F.col("main")
    block = F.when(in_main, F.col("blocks") + _block_of(F.col("main_blocks"))).otherwise(_block_of(F.col("blocks")))
    others = F.when(in_main, F.col("blocks")).otherwise(F.col("blocks") + F.col("main_blocks"))
    dealt = members.join(sizes, "component").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
    return _links(dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}), percent)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """One row per document with its group of near-duplicates.

    Words stand between ASCII white space, A-Z count as a-z. Two documents are
    linked if their sets of distinct five-word shingles have a Jaccard
    similarity of percent / 100 or more; a text of one to four words is one
    shingle. Returns the key (a whole number), n_shingles (size of the set),
    component_id (smallest key reachable over links) and kept (the document is
    that one). A text that is null or has no words is linked with nothing.
    Rows that share a key count as one document, by the first of their texts in
    alphabetical order. Rows without a key are linked
    with nothing, have no component_id and are kept. Other columns are not read.
    """
    rows = docs.select(F.col(key).cast("long").alias("record"), F.col(text).alias("body"))
    sketches = stored(rows.mapInArrow(_sketch, "record long, n_shingles long, set_low long, set_high long, bands array<long>"), "sketches")
    classes = stored(
        sketches.where("n_shingles > 0 and record is not null").groupBy("set_low", "set_high").agg(F.min("record").alias("node"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles")),
        "shingle_sets",
    )
    banded = classes.select("node", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("members")).where("members > 1")
    stars = banded.join(leaders, "band").where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    groups = stored(components(stars).join(classes.select("node", "n_shingles"), "node"), "candidate_groups")
    sizes = groups.groupBy("component").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    texts = rows.join(groups.select("node"), rows["record"] == F.col("node"), "left_semi").groupBy(F.col("record").alias("node")).agg(F.min("body").alias("body"))
    dealt = groups.join(sizes, "component").join(texts, "node").withColumns({"low": _block_of(F.col("blocks")), "high": F.lit(0)})
    links = stored(_links(dealt, percent), "links")
    large = stored(dealt.where("blocks > 1").select("node", "component", "n_shingles", "body"), "large_groups")
    if not large.isEmpty():
        links = _links_of_representatives(large, links, percent)
        links = links.union(_links_between_parts(large, links, percent))
    linked = classes.select("set_low", "set_high", "node").join(components(links), "node", "left")
    # Written first, so that Spark can cut the rows of a set that very many documents share into several tasks.
    linked = stored(linked.select("set_low", "set_high", F.coalesce("component", "node").alias("component")), "set_components")
    joined = sketches.join(linked, ["set_low", "set_high"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("record").isNotNull(), F.col("component")).otherwise(F.col("record"))
    return joined.select(F.col("record").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(F.col("record") == component, F.lit(True)).alias("kept"))
