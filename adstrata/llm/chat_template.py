"""Chat templates: the control strings that delimit each turn, and reversible escaping of them within its text."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby, permutations
from operator import itemgetter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)


@dataclass(frozen=True)
class Template:
    """The prefix and suffix that delimit a turn for each role.

    Any other role is rendered with the three ``other`` strings: before the role, before the text and after the
    text. ``reserved`` lists the tokenizer's additional special tokens.

    A control string inside a text is escaped by inserting a backslash after its first character, even if it already
    has backslashes there: ``[INST]`` becomes ``[\\INST]``. All other text, including other backslashes, is unchanged.
    """

    turns: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        """Reject overlapping control strings, since the end of a text and the next delimiter could form another."""
        forbidden_chars = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need a first character that occurs nowhere else, and no backslash"
            )
        if any(
            longer.startswith(shorter)
            for longer, shorter in permutations(self.controls, 2)
        ):
            raise ValueError("no control string may begin with another")
        prefixes = [*(prefix for prefix, _ in self.turns.values()), *self.other[:2]]
        if len(set(prefixes) - self._closers) < len(prefixes):
            raise ValueError("a string that opens a turn may be used for nothing else")

    @property
    def controls(self) -> list[str]:
        """All control strings, sorted."""
        return sorted(
            {
                *(control for pair in self.turns.values() for control in pair),
                *self.other,
                *self.reserved,
            }
        )

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return regexp_replace(
            text, f"({self._control_starts(least_backslashes=0)})", r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        """Restore the original text; the inverse of `escape`."""
        return regexp_replace(
            text, rf"({self._control_starts(least_backslashes=1)})\\", "$1"
        )

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn by wrapping its escaped text in the role's control strings."""
        before_role, before_text, after_text = map(lit, self.other)
        prefix = concat(before_role, self.escape(role), before_text)
        suffix = after_text
        for role_name, (role_prefix, role_suffix) in self.turns.items():
            prefix = when(role == role_name, role_prefix).otherwise(prefix)
            suffix = when(role == role_name, role_suffix).otherwise(suffix)
        return concat(prefix, self.escape(text), suffix)

    def parse(self, rendered: Column) -> Column:
        """Parse zero or more rendered turns into an array of structs with ``role`` and ``text``."""
        turns = F.filter(
            split(rendered, "|".join(map(re.escape, sorted(self._closers)))),
            lambda turn: turn != "",
        )
        return transform(turns, self._parse_turn)

    def _parse_turn(self, turn: Column) -> Column:
        before_role, before_text, _ = self.other
        role = substr(substring_index(turn, before_text, 1), lit(len(before_role) + 1))
        text = substring_index(turn, before_text, -1)
        for role_name, (prefix, _) in self.turns.items():
            role = when(turn.startswith(prefix), self.escape(lit(role_name))).otherwise(
                role
            )
            text = when(
                turn.startswith(prefix), substr(turn, lit(len(prefix) + 1))
            ).otherwise(text)
        return struct(
            self.unescape(role).alias("role"), self.unescape(text).alias("text")
        )

    @property
    def _closers(self) -> set[str]:
        return {*(suffix for _, suffix in self.turns.values()), self.other[2]}

    def _control_starts(self, least_backslashes: int) -> str:
        """Build a regex for the first character of a control string with at least this many backslashes after it."""
        patterns = []
        for first_char, controls in groupby(self.controls, itemgetter(0)):
            tail_pattern = "|".join(re.escape(control[1:]) for control in controls)
            patterns.append(
                rf"{re.escape(first_char)}(?=\\{{{least_backslashes},}}+(?:{tail_pattern}))"
            )
        return "|".join(patterns)


INSTRUCTION_TEMPLATE = Template(
    turns={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[TEXT]", "[/TEXT]"),
    reserved=("<s>",),
)
