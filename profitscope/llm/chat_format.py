"""Format conversations as training text, with the parts a model should learn to write.

A template says which strings open and close a turn, which roles may follow each
other and whose texts count for the loss. Walking through a conversation's roles
tells whether its order is allowed. Control strings inside texts get a backslash
after their first character, so that no text can pose as a turn; reading back
takes it off again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, REJECTED = "start", "rejected"


@dataclass(frozen=True)
class ChatTemplate:
    """Turns as opening, role, border, text and closing.

    follows names the roles that may come after each role (after "start": that
    may open a conversation); ends are the roles that may close one. reserved
    are further control strings that tokenizers would take for marks of their
    own. A control string's first character must not occur later in any control
    string, and its second must not be a backslash.
    """

    opening: str = "<|im_start|>"
    border: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        controls = self.controls
        if any(len(c) < 2 or c[1] == "\\" for c in controls) or any(a[0] in b[1:] for a in controls for b in controls):
            raise ValueError("the first character of a control string must not occur later in any of them")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.border, self.closing, *self.reserved)

    def _pattern(self, before: str, between: str) -> str:
        """Control strings by their first character: a match of before, ahead of between and the rest of the string."""
        rests: dict[str, list[str]] = {}
        for control in self.controls:
            rests.setdefault(control[0], []).append(re.escape(control[1:]))
        return "|".join(f"{before.format(re.escape(first))}(?={between}(?:{'|'.join(rest)}))" for first, rest in rests.items())

    def escaped(self, text: Column) -> Column:
        """The text with one more backslash in everything that reads like a control string."""
        return F.regexp_replace(text, self._pattern(r"{}\\*+", ""), r"$0\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"(?<={})\\", r"\\*+"), "")


def _joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def accepted_turns(roles: Column, template: ChatTemplate) -> Column:
    """The state after the last turn, and how many turns were in an allowed order."""
    moves = F.create_map(*[F.lit(x) for before, roles_after in template.follows.items() for role in roles_after for x in (f"{before}>{role}", role)])
    start = F.struct(F.lit(START).alias("state"), F.lit(0).alias("accepted"))

    def step(at: Column, role: Column) -> Column:
        state = F.coalesce(F.try_element_at(moves, F.concat(at["state"], F.lit(">"), role)), F.lit(REJECTED))
        return F.struct(state.alias("state"), (at["accepted"] + (state != REJECTED).cast("int")).alias("accepted"))

    return F.aggregate(roles, start, step)


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate(), key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: the key, n_turns, valid, accepted_turns and segments.

    segments are the pieces of the formatted text in order, each with a loss
    flag; set end to end they are the training text. Only texts of the
    template's learned roles are flagged, without any marks. Turns in no allowed
    order are formatted too; valid is false there, and accepted_turns says how
    many turns came before the first wrong one. Rows of one conversation go by
    turn, then role, then text, nulls first; repeated rows stay. Null roles and
    texts count as empty, and rows with a null key make up one conversation.
    Other columns are not read. An empty table gives an empty result.

    A conversation is one training example, so its turns meet in one row.
    """
    turns = conversations.select(
        F.col(key).alias("record"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("row"),
    )
    ordered = turns.groupBy("record").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def segment(piece: Column, loss: Column) -> Column:
        return F.struct(piece.alias("text"), loss.alias("loss"))

    def segments_of(row: Column) -> Column:
        head = F.concat(F.lit(template.opening), template.escaped(row["role"]), F.lit(template.border))
        return F.array(
            segment(head, F.lit(False)),
            segment(template.escaped(row["text"]), row["role"].isin(*template.learned)),
            segment(F.lit(template.closing), F.lit(False)),
        )

    walked = ordered.withColumn("walk", accepted_turns(F.col("rows.role"), template))
    return walked.select(
        F.col("record").alias(key),
        F.size("rows").cast("long").alias("n_turns"),
        (F.col("walk.state").isin(*template.ends)).alias("valid"),
        F.col("walk.accepted").cast("long").alias("accepted_turns"),
        F.flatten(F.transform("rows", segments_of)).alias("segments"),
    )


def formatted_text(segments: Column | str = "segments") -> Column:
    """The whole training text."""
    return _joined(F.transform(segments, lambda s: s["text"]))


def turns_in(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted text holds."""
    # What follows the last closing mark is no turn.
    pieces = F.split(formatted, re.escape(template.closing))
    whole = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        halves = F.split(F.substring(piece, len(template.opening) + 1, 1 << 30), re.escape(template.border))
        return F.struct(template.unescaped(halves[0]).alias("role"), template.unescaped(halves[1]).alias("text"))

    return F.transform(whole, turn)


def learned_text(segments: Column | str = "segments", template: ChatTemplate = ChatTemplate()) -> Column:
    """All that the loss flags cover, as the speakers wrote it."""
    return _joined(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescaped(s["text"])))


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate(), key: str = "conv_id") -> DataFrame:
    """Sizes and digests of what formatted conversations hold, read from their segments alone.

    turns_sha256 is over role, line break, text and line break of each turn,
    loss_sha256 and loss_chars over all learned text end to end.
    """
    turns = turns_in(F.col("whole"), template)
    read = formatted.select(F.col(key), formatted_text().alias("whole"), learned_text("segments", template).alias("learned")).withColumn("turns", turns)
    listed = _joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("whole").cast("long").alias("formatted_chars"),
    )
