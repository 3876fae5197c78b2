"""Conversations as training text that provably reads back as the turns it was made from.

A text that holds the template's control strings could close its turn or forge another. So each turn is
rendered, parsed and compared with its source, and escaped more thoroughly until the two are the same.
Only built-in functions are used.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERBATIM, CONTROL_STRINGS, EVERYTHING = ESCAPE_LEVELS = range(3)

_ROLES = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASST]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar ``begin turn*``, where a turn is a text between the two markers of its role.

    Any other role is spelled out between the first two ``other`` markers, and its text between the last
    two. Content is escaped by writing characters as references: ``</s>`` becomes ``&#60;/s>``.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_ROLES.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        if any(
            not marker or marker[0] in "&#;0123456789"
            for marker in self.control_strings
        ):
            raise ValueError(
                "a marker must not be empty or start like part of a character reference"
            )
        openers = [self.other[0], *(opener for opener, _ in self.roles.values())]
        if sum(one.startswith(another) for one in openers for another in openers) > len(
            openers
        ):
            raise ValueError("no role's opening marker may start with another's")

    @property
    def control_strings(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.other,
                *(marker for pair in self.roles.values() for marker in pair),
            }
        )

    @property
    def _leads(self) -> list[str]:
        return sorted({marker[0] for marker in self.control_strings})

    @property
    def _any_control(self) -> str:
        return "|".join(map(re.escape, self.control_strings))

    def escape(self, text: Column, level: int) -> Column:
        """Escape nothing, the first character of each control string, or all such characters and ``&``."""
        if level == CONTROL_STRINGS:
            for lead in self._leads:
                text = F.regexp_replace(
                    text,
                    f"(?={self._any_control}){re.escape(lead)}",
                    _char_reference(lead),
                )
        elif level == EVERYTHING:
            for character in ["&", *self._leads]:
                text = F.replace(
                    text, F.lit(character), F.lit(_char_reference(character))
                )
        return text

    def unescape(self, text: Column) -> Column:
        """Undo ``escape`` of any level."""
        for character in [*self._leads, "&"]:
            text = F.replace(text, F.lit(_char_reference(character)), F.lit(character))
        return text

    def render(self, role: Column, text: Column, level: int) -> Column:
        """A turn as three strings: what opens it, its text, and what closes it."""
        named, says, closer = map(F.lit, self.other)
        opener = F.concat(named, self.escape(role, level), says)
        for name, markers in self.roles.items():
            opener, closer = (
                F.when(role == name, marker).otherwise(rest)
                for marker, rest in zip(markers, (opener, closer))
            )
        return F.array(opener, self.escape(text, level), closer)

    def parse(self, formatted: Column) -> Column:
        """The ``(role, text)`` turns of a conversation, or null if it lacks its beginning.

        The parser never backs up. Where the grammar is broken, a null stands for all the rest.
        """
        leads = re.escape("".join(self._leads))
        content = f"(?:[^{leads}]++|(?!{self._any_control}).)*+"
        forms = (
            content.join(map(re.escape, markers))
            for markers in (*self.roles.values(), self.other)
        )
        body = F.substr(formatted, F.lit(len(self.begin) + 1))
        turns = F.regexp_extract_all(body, F.lit(f"(?s)({'|'.join(forms)})|.++"), 1)
        return F.when(
            formatted.startswith(self.begin),
            F.transform(turns, lambda turn: self._read_turn(turn)),
        )

    def _read_turn(self, turn: Column) -> Column:
        def between(opener: str, closer: str) -> Column:
            return F.substr(
                turn, F.lit(len(opener) + 1), F.length(turn) - len(opener) - len(closer)
            )

        named, says, closer = self.other
        role, text = (
            F.split_part(between(named, closer), F.lit(says), F.lit(part))
            for part in (1, 2)
        )
        read = F.when(
            turn.startswith(named), _turn(self.unescape(role), self.unescape(text))
        )
        for name, markers in self.roles.items():
            read = read.when(
                turn.startswith(markers[0]),
                _turn(F.lit(name), self.unescape(between(*markers))),
            )
        return read


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """One training sample for each conversation in a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the ``formatted`` text, ``n_escaped_turns`` and the loss mask as
    ``segments``: the same text cut into ``(text, loss)`` pieces, where ``loss`` marks exactly what the
    trained role says. Each finished sample is parsed once more, and the job fails if it differs.

    Rows are ordered by turn, null turns last, and ties by role and text. Repeated rows are all turns. A null
    role or text is empty, rows without a ``conv_id`` form one conversation, other columns are ignored, and
    an empty table gives no rows.

    A sample is one string and must fit in a task. For endless conversations, ``turns_per_part`` makes a
    sample of each run of so many turn numbers, and these are spread over the cluster; else ``part`` is 0.
    """
    if turns_per_part is not None and turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    part = (
        F.lit(0) if turns_per_part is None else F.floor(F.col("turn") / turns_per_part)
    )
    filled = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select("conv_id", part.cast("bigint").alias("part"), "turn", *filled)

    level = _min_escape_level(template, F.col("role"), F.col("text")).alias("level")
    entry = F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", "role", "text", level
    )
    grouped = (
        rows.select("conv_id", "part", entry.alias("entry"))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("entry")).alias("turns"))
    )

    def segments_of(turn: Column) -> Column:
        pieces = F.coalesce(
            *(
                F.when(turn.level == n, template.render(turn.role, turn.text, n))
                for n in ESCAPE_LEVELS
            )
        )
        return F.transform(
            pieces,
            lambda piece, n: _segment(piece, (n == 1) & (turn.role == trained_role)),
        )

    opening = F.array(_segment(F.lit(template.begin), F.lit(False)))
    rendered = grouped.withColumn(
        "segments", F.concat(opening, F.flatten(F.transform("turns", segments_of)))
    )
    joined = rendered.withColumn("formatted", F.array_join("segments.text", ""))

    source = F.transform("turns", lambda turn: _turn(turn.role, turn.text))
    fault = F.raise_error(
        F.format_string(
            "conversation %s does not read back under this template", "conv_id"
        )
    )
    verified = F.when(
        template.parse(F.col("formatted")) == source, F.col("formatted")
    ).otherwise(fault)
    escaped = F.size(F.filter("turns", lambda turn: turn.level != VERBATIM)).cast(
        "bigint"
    )
    return joined.select(
        "conv_id",
        "part",
        verified.alias("formatted"),
        escaped.alias("n_escaped_turns"),
        "segments",
    )


def loss_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing in between."""
    trained = F.filter(segments, lambda segment: segment.loss)
    return F.array_join(
        F.transform(trained, lambda segment: template.unescape(segment.text)), ""
    )


def _min_escape_level(template: ChatTemplate, role: Column, text: Column) -> Column:
    """The first level at which a turn reads back as itself."""

    def reads_back(level: int) -> Column:
        alone = F.concat(
            F.lit(template.begin), F.array_join(template.render(role, text, level), "")
        )
        return template.parse(alone) == F.array(_turn(role, text))

    return reduce(
        lambda later, level: F.when(reads_back(level), level).otherwise(later),
        (CONTROL_STRINGS, VERBATIM),
        F.lit(EVERYTHING),
    )


def _char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))
