"""Format conversations for training, using a template-driven state machine over roles."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    create_map,
    expr,
    floor,
    lag,
    lit,
    regexp_replace,
    replace,
    row_number,
    struct,
    try_element_at,
    when,
)

from riskloom.llm.documents import text_or_empty
from riskloom.workspace import checkpoint

ESCAPE = "\\"


class Role(NamedTuple):
    """A state in the state machine: a role's turn delimiters and allowed transitions."""

    opening: str
    closing: str
    followers: tuple[str, ...]
    learned: bool = False
    may_end: bool = True


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the roles, the valid initial roles and the control strings around a conversation.

    A turn with an unknown role is rendered as ``other[0]``, the role, ``other[1]``, the text and
    ``other[2]``, so that even an invalid conversation can be parsed back.
    """

    roles: Mapping[str, Role]
    first_roles: tuple[str, ...]
    begin: str = "<s>"
    end: str = "</s>"
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def __post_init__(self) -> None:
        referenced_roles = {
            *self.first_roles,
            *(name for role in self.roles.values() for name in role.followers),
        }
        if not referenced_roles <= set(self.roles):
            raise ValueError(
                f"undefined roles: {sorted(referenced_roles - set(self.roles))}"
            )
        if any(len(control) < 2 or ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for (left_idx, left), (right_idx, right) in product(
            enumerate(self.controls), repeat=2
        ):
            overlaps = any(
                right.startswith(left[start:]) for start in range(1, len(left))
            )
            if overlaps or left_idx != right_idx and left in right:
                raise ValueError(
                    f"the control strings {left!r} and {right!r} can overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings reserved by this template."""
        delimiters = (
            delimiter
            for role in self.roles.values()
            for delimiter in (role.opening, role.closing)
        )
        return (self.begin, self.end, *self.other, *delimiters)


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("[SYS]", "[/SYS]", followers=("user",), may_end=False),
        "user": Role("[INST]", "[/INST]", followers=("assistant",)),
        "assistant": Role("[REPLY]", "[/REPLY]", followers=("user",), learned=True),
    },
    first_roles=("system", "user"),
)


def _control_pattern(template: ChatTemplate) -> str:
    return "|".join(map(re.escape, template.controls))


def escape_control_strings(text: Column, template: ChatTemplate) -> Column:
    """Double each backslash, and insert one after the first character of each control string."""
    backslash_escaped = replace(text, lit(ESCAPE), lit(ESCAPE * 2))
    return regexp_replace(
        backslash_escaped, f"(?s)(?={_control_pattern(template)})(.)", r"$1\\"
    )


def unescape(text: str) -> str:
    """Reverse ``escape_control_strings`` to recover the original text."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def parse_turns(formatted: str, template: ChatTemplate) -> Iterator[tuple[str, str]]:
    """Parse a string of complete formatted turns into ``(role, text)`` pairs."""
    parts = re.split(f"({_control_pattern(template)})", formatted)
    role_by_delimiter = {role.opening: name for name, role in template.roles.items()}
    for control, content in zip(parts[1::2], map(unescape, parts[2::2]), strict=True):
        if control == template.other[0]:
            role_by_delimiter[template.other[1]] = content
        elif control in role_by_delimiter:
            yield role_by_delimiter[control], content


def _with_turn_order(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """Add each turn's ``position``, preceding ``state`` and its conversation's ``n_turns``.

    The state is just the previous role, so a long conversation is partitioned into chunks by turn
    number, and only a row count and the last role are carried over between chunks.
    """
    chunk = struct(col("turn").isNull(), floor(col("turn") / chunk_turns)).alias(
        "chunk"
    )
    turns = turns.withColumn("part", struct("conv_id", chunk))
    conversation_window = Window.partitionBy("part.conv_id").orderBy("part.chunk")
    chunk_stats = turns.groupBy("part").agg(
        count("*").alias("size"),
        F.max(struct("turn", "role"))["role"].alias("last_role"),
    )
    chunk_context = chunk_stats.select(
        "part",
        (F.sum("size").over(conversation_window) - col("size")).alias("offset"),
        F.sum("size").over(Window.partitionBy("part.conv_id")).alias("n_turns"),
        lag("last_role").over(conversation_window).alias("entry_state"),
    )
    chunk_window = Window.partitionBy("part").orderBy("turn", "role", "text")
    return turns.join(checkpoint(chunk_context), "part").withColumns(
        {
            "position": col("offset") + row_number().over(chunk_window) - 1,
            "state": coalesce(lag("role").over(chunk_window), "entry_state"),
        }
    )


def _rejection_reason(template: ChatTemplate) -> Column:
    """Return the reason the state machine rejects a turn, or null if the turn is valid."""
    role, state = col("role"), col("state")
    is_valid_transition = when(state.isNull(), role.isin(*template.first_roles))
    for name, spec in template.roles.items():
        is_valid_transition = is_valid_transition.when(
            state == name, role.isin(*spec.followers)
        )
    terminal_roles = [name for name, spec in template.roles.items() if spec.may_end]
    return (
        when(~role.isin(*template.roles), "unknown_role")
        .when(~is_valid_transition.otherwise(False), "unexpected_role")
        .when(expr("position = n_turns - 1") & ~role.isin(terminal_roles), "unfinished")
    )


def _segments(template: ChatTemplate) -> Column:
    """Build a turn's segments: opening delimiters, escaped text and closing delimiters."""

    def lookup_role_field(field: str, default: Column) -> Column:
        pairs = ((name, getattr(spec, field)) for name, spec in template.roles.items())
        value_by_role = create_map(*(lit(value) for pair in pairs for value in pair))
        return coalesce(try_element_at(value_by_role, "role"), default)

    def make_segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.alias("loss"))

    role_prefix, text_prefix, text_suffix = map(lit, template.other)
    fallback_opening = concat(
        role_prefix, escape_control_strings(col("role"), template), text_prefix
    )
    begin = when(expr("position = 0"), template.begin).otherwise("")
    end = when(expr("position = n_turns - 1"), template.end).otherwise("")
    return array(
        make_segment(
            concat(begin, lookup_role_field("opening", fallback_opening)), lit(False)
        ),
        make_segment(
            escape_control_strings(col("text"), template),
            lookup_role_field("learned", lit(False)),
        ),
        make_segment(
            concat(lookup_role_field("closing", text_suffix), end), lit(False)
        ),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    chunk_turns: int = 256,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training segments.

    Returns one row per turn with ``conv_id``, ``position``, ``segments`` of ``(text, loss)`` and a
    ``fault`` if the role sequence is invalid at that turn. Concatenating the segments by position
    gives the conversation's text. Invalid conversations are still formatted, so the caller decides
    whether to filter them out.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored.
    """
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    turn = col("turn").cast("long")
    text = text_or_empty().alias("text")
    return _with_turn_order(
        turns.select("conv_id", turn, role, text), chunk_turns
    ).select(
        "conv_id",
        "position",
        _segments(template).alias("segments"),
        _rejection_reason(template).alias("fault"),
    )
