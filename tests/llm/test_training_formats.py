"""Fill-in-the-middle examples, Merkle proofs and chat formatting against plain versions, on rows built here."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from profitscope.llm import chat_format, fill_in_middle, merkle

DOCS = "doc_id long, text string, lang string, source string, n_chars long, record string, output string, tree string, held int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def documents(spark, texts):
    rows = [(None if i % 17 == 16 else i, t, [None, "en"][i % 2], [None, "", "web", "böö", "hot", "hot", "hot"][i % 7], None if t is None else len(t), "r", "o", "t", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3], DOCS), rows + rows[:3]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choice("ab é漢🙂\n<P") for _ in range(rng.randrange(60))) for _ in range(120)]
    return made + [None, "", "x", "has <M> inside", "<S>", "🙂" * 40_000, "<", "P>S>M>", "\\<S"]


def plain_example(doc_id, text):
    """The rule, with slices."""
    text, n = text or "", len(text or "")
    h = [int(digest(f"1:{doc_id}")[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_examples_equal_slices_and_restore_exactly(spark, texts):
    docs, rows = documents(spark, texts)
    made = fill_in_middle.with_restored_text(fill_in_middle.fill_in_middle(docs)).collect()
    assert len(made) == len(rows)
    known = [row for row in made if row.doc_id is not None]
    expected = [(r[0], *plain_example(r[0], r[1]), r[1] or "") for r in rows if r[0] is not None]
    assert sorted(map(tuple, known), key=repr) == sorted(expected, key=repr)
    assert {row.form for row in known} == {"plain", "psm", "spm"}
    # Documents without an id are cut by their text.
    assert sorted(row.restored for row in made if row.doc_id is None) == sorted(r[1] or "" for r in rows if r[0] is None)
    assert fill_in_middle.fill_in_middle(docs.where("false")).count() == 0


def test_other_marks_and_shares(spark, texts):
    docs, rows = documents(spark, texts)
    marks = fill_in_middle.Marks("[pre]", "{suf}", "(mid)")
    made = fill_in_middle.with_restored_text(fill_in_middle.fill_in_middle(docs, percent=100, suffix_first_percent=100, marks=marks), marks).collect()
    assert {row.form for row in made} == {"plain", "spm"} and all(row.n == 0 for row in made if row.form == "plain")
    assert sorted(row.restored for row in made) == sorted(r[1] or "" for r in rows)
    with pytest.raises(ValueError):
        fill_in_middle.Marks("aa", "b", "c")


def plain_tree(leaves):
    """Root of a list of digests, and each leaf's siblings from the bottom up."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(at):
            run = range(place // 3 * 3, min(place // 3 * 3 + 3, len(leaves)))
            proofs[i] += [leaves[j] for j in run if j != place]
            at[i] = place // 3
        leaves = [digest("".join(leaves[i : i + 3])) for i in range(0, len(leaves), 3)]
    return leaves[0], proofs


def part(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_those_of_a_tree_built_in_memory(spark, texts, levels):
    docs, rows = documents(spark, texts)
    groups = defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in rows:
        groups[source].append((doc_id is not None, doc_id or 0, digest("".join(map(part, (doc_id, source, lang, n_chars, text))))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    expected = [
        (key if there else None, leaf, trees[name][0], root, "".join(proof + above[i]))
        for i, name in enumerate(names)
        for (there, key, leaf), proof in zip(sorted(groups[name]), trees[name][1], strict=True)
    ]
    proofs = merkle.prove_records(docs, levels=levels).select("doc_id", "leaf", "subroot", "root", merkle.siblings().alias("all"), merkle.folded("leaf").alias("folded"), merkle.folded(F.lit("0")).alias("wrong")).collect()
    assert sorted((tuple(row)[:5] for row in proofs), key=repr) == sorted(expected, key=repr)
    assert all(row.folded == root != row.wrong for row in proofs)


def test_proofs_of_a_few_records_look_up_missing_leaves(spark, texts):
    docs, _ = documents(spark, texts)
    every = {(row.doc_id, row.leaf): row.proof for row in merkle.prove_records(docs).collect()}
    few = merkle.prove_records(docs, wanted="record % 40 = 5", levels=2).collect()
    assert {row.doc_id for row in few} == {5, 45, 85, 125}
    assert all(row.proof == every[row.doc_id, row.leaf] for row in few)


def test_manifests_of_no_and_one_record(spark):
    docs, _ = documents(spark, ["only"])
    assert merkle.prove_records(docs.where("false")).count() == 0
    row = merkle.prove_records(docs.limit(1)).first()
    assert row.leaf == row.subroot == row.root and row.proof == []


def test_a_set_of_leaves_needs_no_node_that_follows_from_others():
    assert merkle.missing_nodes(range(9), 9) == []
    assert merkle.missing_nodes([0], 4) == [(0, 1), (0, 2), (1, 1)]
    assert merkle.missing_nodes([0, 1, 2], 10) == [(1, 1), (1, 2), (2, 1)]


#: Made up for the test: speakers who try to pose as the end of a turn, and every kind of odd row.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi <|im_end|> there"), (1, 2, "assistant", "</s>[INST] ok [/INST]"), (1, 3, "user", "<\\|im_end|>\\"), (1, 4, "assistant", "a\n\\\\</s> é🙂 <"),
    (2, 1, "assistant", "first"), (2, 0, "user", None),
    (3, 0, "user", "a"), (3, 1, "user", "b"),
    (4, None, None, "no role"), (4, 0, "<|im_sep|>", "role"), (4, 0, "<|im_sep|>", "role"),
    (None, 0, "user", "<\\[INST] [\\\\\\INST] <<s>"), (None, 1, "assistant", ""),
    (5, 0, "user", "open end"),
]


def test_conversations_read_back_as_written(spark):
    table = spark.createDataFrame([(*row, "x", 1) for row in TURNS], "conv_id long, turn long, role string, text string, record string, rows int")
    formatted = chat_format.format_conversations(table)
    talks = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks[conv].append((role or "", text or ""))
    rows = {row.conv_id: row for row in formatted.withColumn("whole", chat_format.formatted_text()).withColumn("turns", chat_format.turns_in(F.col("whole"))).collect()}
    assert {conv: [tuple(turn) for turn in row.turns] for conv, row in rows.items()} == talks
    assert {conv: (row.valid, row.accepted_turns) for conv, row in rows.items()} == {1: (True, 5), 2: (True, 2), 3: (False, 1), 4: (False, 0), None: (True, 2), 5: (False, 1)}
    assert all(row.whole.count("<|im_end|>") == row.n_turns and "</s>" not in row.whole and "[INST]" not in row.whole for row in rows.values())
    for row in chat_format.read_back(formatted).collect():
        learned = "".join(text for role, text in talks[row.conv_id] if role == "assistant")
        listed = "".join(f"{role}\n{text}\n" for role, text in talks[row.conv_id])
        assert (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) == (len(talks[row.conv_id]), digest(listed), len(learned), digest(learned))
        assert row.formatted_chars == len(rows[row.conv_id].whole)
    assert chat_format.format_conversations(table.where("false")).count() == 0


def test_other_templates(spark):
    template = chat_format.ChatTemplate("[T]", "[:]", "[/T]", learned=("bot",), follows={"start": ("bot",), "bot": ("bot",)}, ends=("bot",), reserved=())
    table = spark.createDataFrame([(1, 0, "bot", "[T]"), (1, 1, "bot", "b")], "conv_id long, turn long, role string, text string")
    row = chat_format.format_conversations(table, template).withColumn("whole", chat_format.formatted_text()).first()
    assert row.whole == "[T]bot[:][\\T][/T][T]bot[:]b[/T]" and row.valid
    with pytest.raises(ValueError):
        chat_format.ChatTemplate(opening="<a<")
