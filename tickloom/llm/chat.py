"""Format conversations for supervised training, validating role order with a finite-state machine.

The state is the role of the previous turn. A template defines the allowed role transitions, the turn delimiters,
and which roles contribute to the loss. Conversations are split into chunks that each cover a bounded range of
turns. Only a chunk's final state carries over to the next, so conversations can be arbitrarily long.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import text_or_empty

START_STATE = None
TURNS_PER_CHUNK = 256
_ESCAPE = "\\"
_LAST_TURN = 2**63 - 1


def _default_role_transitions() -> dict[str | None, tuple[str, ...]]:
    return {
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``divider``, text, ``closing``.

    Roles and texts are escaped: backslashes are doubled, and the three delimiters and the ``reserved`` strings are
    replaced by a backslash and their index in ``controls``. Escaping is reversible and prevents a text from
    injecting a turn or a special token.
    """

    opening: str = "<turn>"
    divider: str = "<says>"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    transitions: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=_default_role_transitions
    )
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing: bool = False

    def __post_init__(self):
        for control in self.controls:
            others = [other for other in self.controls if other is not control]
            overlaps = any(
                other.startswith(control[start:])
                for other in self.controls
                for start in range(1, len(control))
            )
            if (
                not re.fullmatch(r"[^\\0-9][^\\]*", control)
                or overlaps
                or any(control in other for other in others)
            ):
                raise ValueError(
                    f"{control!r} cannot be told from an escape or from another control string"
                )
        if not len(set(self.controls)) == len(self.controls) <= 10:
            raise ValueError(
                "a template has at most ten control strings, all different"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.divider, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        for code, control in ((_ESCAPE, _ESCAPE), *enumerate(self.controls)):
            text = F.replace(text, F.lit(control), F.lit(f"{_ESCAPE}{code}"))
        return text

    def unescape(self, text: str) -> str:
        return re.sub(
            r"\\([\\0-9])",
            lambda match: (
                _ESCAPE if match[1] == _ESCAPE else self.controls[int(match[1])]
            ),
            text,
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn in ``formatted``."""
        for turn in formatted.split(self.closing)[:-1]:
            role, text = turn.removeprefix(self.opening).split(self.divider)
            yield self.unescape(role), self.unescape(text)

    def accepts(self, state: Column, role: Column) -> Column:
        conditions = (
            state.eqNullSafe(F.lit(prev_role)) & role.isin(*roles)
            for prev_role, roles in self.transitions.items()
        )
        return reduce(or_, conditions, F.lit(False))

    def segments(self, role: Column, text: Column) -> Column:
        is_trained_role = role.isin(*self.trained_roles)
        parts = [
            (
                F.concat(F.lit(self.opening), self.escape(role), F.lit(self.divider)),
                F.lit(False),
            ),
            (self.escape(text), is_trained_role),
            (F.lit(self.closing), is_trained_role & F.lit(self.train_on_closing)),
        ]
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )


def format_turns(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Return each turn's ``conv_id``, ``turn``, ``role``, text ``segments`` with loss flags, and ``in_order``.

    Concatenating the segments ordered by ``part`` and ``place`` gives a conversation's text. ``in_order`` indicates
    whether the role transition is valid; an invalid turn is still formatted, and its role becomes the next state.
    A null role or text is treated as empty, null turns sort last, and rows with a null ``conv_id`` form one
    conversation. Rows with the same turn number, including duplicates, are all retained and ordered by role and
    then text. Other columns are ignored.
    """
    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit(_LAST_TURN))
    turns = conversations.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        turn_number.alias("number"),
        F.floor(turn_number / part_turns).alias("part"),
    )
    chunk_key = F.struct("conv_id", "part").alias("part_key")
    final_states = turns.groupBy("conv_id", "part").agg(
        F.max(F.struct("number", "role"))["role"].alias("role")
    )
    initial_states = final_states.select(
        chunk_key,
        F.lag("role")
        .over(Window.partitionBy("conv_id").orderBy("part"))
        .alias("entry"),
    )
    chunk_window = Window.partitionBy("part_key").orderBy("number", "role", "text")
    state = F.coalesce(F.lag("role").over(chunk_window), "entry")
    return (
        turns.select("*", chunk_key)
        .join(initial_states.filter(F.col("entry").isNotNull()), "part_key", "left")
        .select(
            "conv_id",
            "part",
            F.row_number().over(chunk_window).alias("place"),
            "turn",
            "role",
            template.accepts(state, F.col("role")).alias("in_order"),
            template.segments(F.col("role"), F.col("text")).alias("segments"),
        )
    )


def formatted_text() -> Column:
    """Concatenate the text of a turn's segments."""
    return F.array_join(F.col("segments")["text"], "")


def filter_valid_conversations(turns: DataFrame) -> DataFrame:
    """Keep only the formatted turns of conversations in which every role transition is valid."""
    invalid_ids = (
        turns.filter(~F.col("in_order"))
        .select(F.col("conv_id").alias("faulty"))
        .distinct()
    )
    return turns.join(
        invalid_ids, F.col("conv_id").eqNullSafe(F.col("faulty")), "left_anti"
    )
