"""A Merkle manifest of a dataset, and proofs that single records belong to it.

Every record is a leaf, and the leaves of a group (say, a source) form a tree in
which three neighbours share a parent. The groups' roots are in turn the leaves
of one last tree, whose root stands for the whole dataset.

Proofs are made for many leaves at once. Leaves that lie next to each other need
mostly the same nodes, and most of those follow from the leaves themselves. So
each block of leaves first lists the few nodes that it can't work out, all lists
are looked up in one join, and each block then derives the rest once and cuts
the proofs of its leaves from it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profitscope.llm.tables import stored

#: Children of a node.
RUN = 3
#: Levels worked out in one task; a block has RUN to this power of leaves.
LEVELS = 7

PROOF = "array<struct<before: string, after: string>>"


def field(value: Column) -> Column:
    """A value with its length in bytes, so that neighbouring values can't run into each other; - if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(values: Iterable[Column]) -> Column:
    """The digest of a record."""
    return F.sha2(F.concat(*map(field, values)), 256)


def parents_of(nodes: dict[int, str], count: int) -> dict[int, str]:
    """The next level, as far as it follows from these of a level's count nodes."""
    parents = {}
    for place in {node // RUN for node in nodes}:
        run = range(place * RUN, min(place * RUN + RUN, count))
        parents[place] = sha256("".join(nodes[node] for node in run).encode()).hexdigest()
    return parents


def levels_above(count: int) -> Iterator[int]:
    """The number of nodes on each level that has a parent level, from count leaves up."""
    while count > 1:
        yield count
        count = -(-count // RUN)


def missing_nodes(leaves: Iterable[int], count: int) -> list[tuple[int, int]]:
    """The fewest (level, place) that prove all these leaves of a tree, besides the leaves."""
    known, missing = set(leaves), []
    for level, width in enumerate(levels_above(count)):
        parents = {node // RUN for node in known}
        missing += [(level, node) for parent in sorted(parents) for node in range(parent * RUN, min(parent * RUN + RUN, width)) if node not in known]
        known = parents
    return missing


def proofs_of(leaves: dict[int, str], fetched: dict[tuple[int, int], str], count: int) -> tuple[dict[int, list[dict[str, str]]], str]:
    """Each leaf's siblings, level by level, and the tree's root."""
    steps, known = [], leaves
    for level, width in enumerate(levels_above(count)):
        nodes = known | {place: digest for (at, place), digest in fetched.items() if at == level}
        siblings = {}
        for place in known:
            first = place - place % RUN
            siblings[place] = {
                "before": "".join(nodes[node] for node in range(first, place)),
                "after": "".join(nodes[node] for node in range(place + 1, min(first + RUN, width))),
            }
        steps.append(siblings)
        known = parents_of(nodes, width)
    return {leaf: [siblings[leaf // RUN**level] for level, siblings in enumerate(steps)] for leaf in leaves}, next(iter(known.values()))


def _grow(levels: int):
    def grow(table: pa.Table) -> pa.Table:
        tree, level, count = (table[name][0].as_py() for name in ("tree", "level", "count"))
        nodes, rows = dict(zip(table["place"].to_pylist(), table["digest"].to_pylist(), strict=True)), []
        for _, width in zip(range(levels), levels_above(count), strict=False):
            nodes, level, count = parents_of(nodes, width), level + 1, -(-width // RUN)
            rows += [{"tree": tree, "level": level, "count": count, "place": place, "digest": digest} for place, digest in nodes.items()]
        return pa.Table.from_pylist(rows, pa.schema([("tree", pa.string()), ("level", pa.int32()), ("count", pa.int64()), ("place", pa.int64()), ("digest", pa.string())]))

    return grow


def _list_missing(table: pa.Table) -> pa.Table:
    tree, block, count = (table[name][0].as_py() for name in ("tree", "block", "count"))
    rows = [{"tree": tree, "block": block, "level": level, "place": place} for level, place in missing_nodes(table["place"].to_pylist(), count)]
    return pa.Table.from_pylist(rows, pa.schema([("tree", pa.string()), ("block", pa.int64()), ("level", pa.int32()), ("place", pa.int64())]))


_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    places, rows = leaves["place"].to_pylist(), fetched.to_pylist()
    above = [step for row in rows for step in row["above"] or []]
    nodes = {(row["level"], row["place"]): row["digest"] for row in rows if row["digest"]}
    proofs, root = proofs_of(dict(zip(places, leaves["leaf"].to_pylist(), strict=True)), nodes, leaves["count"][0].as_py())
    columns = [pa.array([root] * len(places), pa.string()), pa.array([proofs[place] + above for place in places], _STEPS)]
    return pa.table([leaves["record"], leaves["leaf"], leaves["held"], *columns], ["record", "leaf", "held", "root", "proof"])


@dataclass
class Forest:
    """Trees whose nodes lie in shared storage.

    leaves has tree, place, count (leaves of the tree), record, leaf (its
    digest) and held; nodes has tree, level, count (nodes of that level), place
    and digest, and includes the leaves as level 0.
    """

    leaves: DataFrame
    nodes: DataFrame
    levels: int

    def roots(self) -> DataFrame:
        """The root of each tree."""
        return self.nodes.where("count = 1").select("tree", "digest")

    def proofs(self, wanted: Column | str = "true", above: DataFrame | None = None) -> DataFrame:
        """record, leaf, held, root (of its tree) and proof of the wanted leaves.

        A proof has a step for each level below the root: the digests that stand
        before and after the leaf's own branch. above has further steps for all
        leaves of a tree.
        """
        blocks = self.leaves.where(wanted).withColumn("block", F.floor(F.col("place") / RUN**self.levels))
        missing = blocks.select("tree", "block", "count", "place").groupBy("tree", "block").applyInArrow(_list_missing, "tree string, block long, level int, place long")
        fetched = missing.join(self.nodes, ["tree", "level", "place"]).select("tree", "block", "level", "place", "digest", F.lit(None).cast(PROOF).alias("above"))
        if above is not None:
            steps = blocks.select("tree", "block").distinct().join(above, "tree")
            fetched = fetched.unionByName(steps, allowMissingColumns=True)
        schema = f"record {dict(blocks.dtypes)['record']}, leaf string, held string, root string, proof {PROOF}"
        return blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_expand, schema)


def plant(leaves: DataFrame, levels: int = LEVELS) -> Forest:
    """Grow a tree over the leaves of each tree, in the order of their records.

    Takes tree, record, leaf and held. Places are counted in two steps: within
    ranges of the sorted leaves, and by adding up the ranges before, so a tree
    may be far larger than a task. Levels grow in blocks, several at a time.
    """
    ranged = stored(leaves.repartitionByRange("tree", "record", "leaf").withColumn("range", F.spark_partition_id()), "sorted_leaves")
    tree = Window.partitionBy("tree")
    ranges = (
        ranged.groupBy("tree", "range")
        .agg(F.count("*").alias("here"))
        .select("tree", "range", (F.sum("here").over(tree.orderBy("range")) - F.col("here")).alias("before"), F.sum("here").over(tree).alias("count"))
    )
    within = Window.partitionBy("tree", "range").orderBy("record", "leaf")
    placed = ranged.withColumn("nth", F.row_number().over(within) - 1).join(ranges, ["tree", "range"])
    placed = stored(placed.select("tree", (F.col("before") + F.col("nth")).alias("place"), "count", "record", "leaf", "held"), "placed_leaves")
    top = placed.select("tree", F.lit(0).alias("level"), "count", "place", F.col("leaf").alias("digest"))
    nodes, height, largest = top, 0, placed.agg(F.max("count")).first()[0] or 0
    schema = "tree string, level int, count long, place long, digest string"
    while largest > 1:
        block = F.floor(F.col("place") / RUN**levels)
        grown = stored(top.where("count > 1").groupBy("tree", block).applyInArrow(_grow(levels), schema), "tree_nodes")
        nodes, height, largest = nodes.unionAll(grown), height + levels, -(-largest // RUN**levels)
        top = grown.where(F.col("level") == height)
    return Forest(placed, nodes, levels)


def prove_records(
    docs: DataFrame,
    fields: Iterable[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    key: str = "doc_id",
    group: str = "source",
    held: Column | None = None,
    wanted: Column | str = "true",
    levels: int = LEVELS,
) -> DataFrame:
    """The key, leaf, subroot (of its group), root (of the dataset), proof and held of each wanted record.

    A leaf is the digest of the record's fields. held is carried along as it is,
    for example the digest of another copy of the record; see folded(). In
    wanted, a condition, record is the key and leaf the digest. Records of a
    group go by key, nulls first, then by leaf; groups by name in byte order,
    the records without one first. Repeated rows are leaves of their own. Other
    columns are not read. An empty table gives an empty result.
    """
    # A plus before each name keeps the records without a group first and apart from an empty name.
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaf = leaf_hash(F.col(name) for name in fields)
    groups = plant(docs.select(tree.alias("tree"), F.col(key).alias("record"), leaf.alias("leaf"), (F.lit(None) if held is None else held).cast("string").alias("held")), levels)
    whole = plant(groups.roots().select(F.lit("").alias("tree"), F.col("tree").alias("record"), F.col("digest").alias("leaf"), F.lit(None).cast("string").alias("held")), levels)
    root = whole.roots().first()
    above = whole.proofs().select(F.col("record").alias("tree"), F.col("proof").alias("above"))
    return groups.proofs(wanted, above).select(F.col("record").alias(key), "leaf", F.col("root").alias("subroot"), F.lit(root and root["digest"]).cast("string").alias("root"), "proof", "held")


def folded(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that follows from a record's digest and its proof; any change to the record changes it."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings(proof: Column | str = "proof") -> Column:
    """All digests of a proof end to end."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")
