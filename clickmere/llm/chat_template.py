"""Declarative chat templates that define role headers, loss masking and valid turn order."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    regexp_replace,
    struct,
    when,
)


@dataclass(frozen=True)
class Role:
    """A state in the turn-order state machine: its header, allowed next roles and loss flag."""

    header: str
    followers: tuple[str, ...]
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as a role header, the escaped text, the ``end`` marker and the ``gap``.

    ``openers`` lists the roles that may start a conversation. ``end_loss`` applies the content's
    loss flag to the end marker too, so that a model learns to stop. An undeclared role is written
    as ``other_header``, its escaped name and the end marker, so that it can still be parsed.

    Escaping inserts a backslash after every backslash and after the first character of every
    match of ``control_strings``. Escaped text contains no control strings, and ``unescape``
    restores the original exactly.
    """

    roles: Mapping[str, Role]
    openers: tuple[str, ...]
    end: str
    control_strings: tuple[str, ...]
    other_header: str
    gap: str = "\n"
    end_loss: bool = False

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "A control string needs two characters and may hold no backslash."
            )
        if any(
            self.end.startswith(self.end[offset:]) for offset in range(1, len(self.end))
        ):
            raise ValueError("The end marker may not overlap itself.")
        headers = sorted(
            [self.other_header, *(role.header for role in self.roles.values())]
        )
        if any(map(str.startswith, headers[1:], headers)):
            raise ValueError("No header may be the beginning of another.")

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.end, *self.control_strings)

    def allows(self, is_first: Column, previous_role: Column, role: Column) -> Column:
        """Return whether the transition to ``role`` is valid; false for a null or unknown role."""
        allowed = when(is_first, role.isin(*self.openers))
        for name, state in self.roles.items():
            allowed = allowed.when(previous_role == name, role.isin(*state.followers))
        return coalesce(allowed, lit(False))

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's segments as an array of ``(kind, text, loss)`` structs."""
        header = concat(lit(self.other_header), self.escape(role), lit(self.end))
        for name, state in self.roles.items():
            header = when(role == name, state.header).otherwise(header)
        loss = role.isin(*(name for name, state in self.roles.items() if state.loss))

        def build_segment(kind: str, content: Column, flag: Column) -> Column:
            return struct(
                lit(kind).alias("kind"), content.alias("text"), flag.alias("loss")
            )

        return array(
            build_segment("header", header, lit(False)),
            build_segment("content", self.escape(text), loss),
            build_segment("end", lit(self.end), loss & lit(self.end_loss)),
            build_segment("gap", lit(self.gap), lit(False)),
        )

    def escape(self, text: Column) -> Column:
        """Escape all backslashes and control strings in ``text``."""
        patterns = (
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self._controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Restore text that was escaped with ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn. Raise ``ValueError`` on malformed input."""
        role_names = {role.header: name for name, role in self.roles.items()}
        pos = 0
        while pos < len(formatted):
            turn = self._turn_pattern.match(formatted, pos)
            if not turn:
                raise ValueError(f"No turn starts at character {pos}.")
            role = (
                role_names[turn["header"]]
                if turn["header"]
                else self.unescape(turn["role"])
            )
            yield role, self.unescape(turn["text"])
            pos = turn.end()

    @cached_property
    def _turn_pattern(self) -> re.Pattern:
        headers = "|".join(re.escape(role.header) for role in self.roles.values())
        other_header, end, gap = map(re.escape, (self.other_header, self.end, self.gap))
        header_pattern = f"(?P<header>{headers})|{other_header}(?P<role>.*?){end}"
        return re.compile(f"(?s)(?:{header_pattern})(?P<text>.*?){end}{gap}")


PLAIN_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("### System: ", followers=("user",)),
        "user": Role("### User: ", followers=("assistant",)),
        "assistant": Role("### Assistant: ", followers=("user", "tool"), loss=True),
        "tool": Role("### Tool: ", followers=("assistant", "tool")),
    },
    openers=("system", "user"),
    end="</turn>",
    control_strings=("###",),
    other_header="### Role: ",
)
