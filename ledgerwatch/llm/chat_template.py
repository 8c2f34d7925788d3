"""Chat template that renders conversation turns as text and parses them back losslessly."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``start``, role, ``separator``, text, ``end`` and a newline.

    Within roles and texts, these delimiters and the ``reserved`` strings are escaped by inserting
    a backslash after their first character, in addition to any already there. All other text is
    unchanged.
    """

    start: str = "<s>"
    separator: str = "<sep>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or first_chars & {*control[1:]}
            for control in self._controls
        ):
            raise ValueError(
                "a control string's first character may not occur within any of them"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def _first_characters(self, suffix: str) -> re.Pattern:
        patterns = (
            rf"{re.escape(c[0])}{suffix}(?=\\*+{re.escape(c[1:])})"
            for c in self._controls
        )
        return re.compile("|".join(patterns))

    @cached_property
    def _plain(self) -> re.Pattern:
        return self._first_characters("")

    @cached_property
    def _escaped(self) -> re.Pattern:
        return self._first_characters(r"\\")

    def escape(self, text: str) -> str:
        return self._plain.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(self, role: str, text: str) -> tuple[str, int, int]:
        """Return the rendered turn and the start and end offsets of its escaped text."""
        header = f"{self.start}{self.escape(role)}{self.separator}"
        body = self.escape(text)
        return f"{header}{body}{self.end}\n", len(header), len(header) + len(body)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse rendered turns into (role, text) pairs."""
        turns = formatted.split(f"{self.end}\n")[:-1]
        parts = (turn.removeprefix(self.start).split(self.separator) for turn in turns)
        return [(self.unescape(role), self.unescape(text)) for role, text in parts]
