r"""Chat formatting with round-trip validation, using only DataFrame operations.

    conversation = turn*
    turn         = opening, role, separator, text, closing

The role and text must not contain a control string (the opening or closing marker stripped of
whitespace), and the role ends at the first separator. In both fields, `\uXXXX` encodes a backslash or
the first character of a marker; any other backslash is literal.

Each turn is rendered, parsed and compared with its source. On a mismatch, the escape level is raised
until the turn round-trips. Safe text, such as code with backslashes, therefore reaches the model
unchanged, while text containing a marker cannot inject a turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a turn. They must not start with a backslash, letter or digit, as escapes use those."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"

    def __post_init__(self):
        if not self.separator or not all(self.controls):
            raise ValueError(
                "A template needs a separator, and an opening and a closing that are not blank"
            )
        if any(char == _ESCAPE or char.isalnum() for char in self._initials):
            raise ValueError(
                "A marker must not begin with a backslash, a letter or a digit"
            )

    @property
    def controls(self) -> tuple[str, str]:
        """Control strings that must not appear in a formatted role or text."""
        return self.opening.strip(), self.closing.strip()

    def render(self, turn: Column) -> Column:
        """Render a turn with its markers. Its `role` and `text` must already be escaped."""
        return F.concat(
            F.lit(self.opening),
            turn["role"],
            F.lit(self.separator),
            turn["text"],
            F.lit(self.closing),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a conversation into an array of unescaped (`role`, `text`) structs, with null for malformed turns."""
        # Splitting leaves a trailing part after the last closing marker, which must be empty.
        return _let(
            F.split(formatted, re.escape(self.closing)),
            lambda parts: F.transform(
                F.filter(
                    parts, lambda part, idx: (idx < F.size(parts) - 1) | (part != "")
                ),
                lambda part, idx: F.when(
                    idx < F.size(parts) - 1, self._parse_turn(part)
                ),
            ),
        )

    def escape(self, role: Column, text: Column) -> Column:
        """Escape a turn at the lowest level that round-trips, returning a (`role`, `text`, `level`) struct.

        Level 0 escapes nothing, 1 escapes control strings, 2 also escapes backslashes, and 3 also escapes
        every character that could start a marker. Returns null if no level round-trips.
        """
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))

        def keep_if_round_trips(turn: Column) -> Column:
            return F.when(self.parse(self.render(turn)) == expected, turn)

        def escape_at_level(level: int) -> Column:
            return F.struct(
                self._escape(role, level, (*self.controls, self.separator)).alias(
                    "role"
                ),
                self._escape(text, level, self.controls).alias("text"),
                F.lit(level).alias("level"),
            )

        return F.coalesce(
            *[_let(escape_at_level(level), keep_if_round_trips) for level in range(4)]
        )

    def unescape(self, content: Column) -> Column:
        """Restore an escaped role or text to its original value."""
        for char in (*self._initials, _ESCAPE):
            content = F.replace(content, F.lit(_unicode_escape(char)), F.lit(char))
        return content

    @property
    def _initials(self) -> list[str]:
        return sorted(
            {marker[0] for marker in (*self.controls, self.separator, self.closing)}
        )

    def _parse_turn(self, part: Column) -> Column:
        body = F.substr(part, F.lit(len(self.opening) + 1))
        role = F.substring_index(body, self.separator, 1)
        text = F.substr(body, F.length(role) + len(self.separator) + 1)
        control_matches = [
            content.contains(control)
            for content in (role, text)
            for control in self.controls
        ]
        is_well_formed = (
            part.startswith(self.opening)
            & body.contains(self.separator)
            & ~reduce(or_, control_matches)
        )
        return F.when(
            is_well_formed,
            F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def _escape(self, content: Column, level: int, reserved: Sequence[str]) -> Column:
        targets = [(), reserved, (_ESCAPE, *reserved), (_ESCAPE, *self._initials)][
            level
        ]
        for target in targets:
            first_char_pattern = f"{re.escape(target[0])}(?={re.escape(target[1:])})"
            content = F.regexp_replace(
                content, first_char_pattern, _ESCAPE + _unicode_escape(target[0])
            )
        return content


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`) as one training example per conversation, in one shuffle.

    Returns `conv_id`, `part`, the `formatted` text, an `escaped_turns` count, and `loss_spans`: the
    zero-based `start` and `length`, in UTF-8 bytes, of each formatted text whose role is in `loss_roles`.
    Each example is a single row and must fit in task memory. For unbounded conversations, set
    `turns_per_part` to emit one example per range of that many turn numbers; otherwise `part` is 0.

    Null roles and texts are treated as empty strings, and rows with a null `conv_id` form one conversation.
    Turns are ordered by number (nulls last), then role and text. Duplicate rows are kept and text is never
    truncated. Empty input produces no examples. Other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    round_trip_error = F.raise_error(
        "The chat template's own markers run into each other"
    )
    escaped_df = turns_df.select(
        "conv_id",
        (
            F.floor(F.col("turn") / turns_per_part)
            if turns_per_part
            else F.lit(0).cast("long")
        ).alias("part"),
        "turn",
        role.isin(*loss_roles).alias("in_loss"),
        F.coalesce(template.escape(role, text), round_trip_error).alias("escaped"),
    )

    turn = F.col("escaped")
    sort_keys = (
        F.asc_nulls_last("turn"),
        template.unescape(turn["role"]),
        template.unescape(turn["text"]),
    )
    window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = escaped_df.withColumn(
        "end", F.sum(F.octet_length(template.render(turn))).over(window)
    )
    length = F.octet_length(turn["text"])
    start = (F.col("end") - len(template.closing.encode()) - length).cast("int")
    span = F.when(
        F.col("in_loss"), F.struct(start.alias("start"), length.alias("length"))
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", template.render(turn).alias("rendered")))
    )
    return offsets_df.groupBy("conv_id", "part").agg(
        F.array_join(sorted_turns["rendered"], "").alias("formatted"),
        F.count_if(turn["level"] > 0).alias("escaped_turns"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )


def audit_chats(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted examples and compute checksums for reconciliation with the source conversations.

    `turns_sha256` hashes the role and text, each followed by a newline, of all `n_turns` parsed turns.
    `loss_chars` and `loss_sha256` are the length and hash of the concatenated, unescaped loss span texts.
    """

    def extract_loss_text(encoded: Column) -> Column:
        texts = F.transform(
            "loss_spans",
            lambda span: F.substr(encoded, span["start"] + 1, span["length"]),
        )
        return F.array_join(
            F.transform(texts, lambda text: template.unescape(text.cast("string"))), ""
        )

    parsed_df = examples_df.withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "loss": _let(F.col("formatted").cast("binary"), extract_loss_text),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "part",
        "escaped_turns",
    )


def _unicode_escape(char: str) -> str:
    return f"{_ESCAPE}u{ord(char):04x}"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is referenced multiple times."""
    return F.transform(F.array(value), lambda x: func(x))[0]
