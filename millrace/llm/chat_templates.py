"""A ChatML chat template and its parser, with escaping so that text is never mistaken for a turn marker."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

# A template renders a conversation's (role, text) turns as a single string.
Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_OPENING = re.compile(r"<(\\*\|)")
_ESCAPED_OPENING = re.compile(r"<\\(\\*\|)")
_ROLE_ESCAPE = re.compile(r"\\([\\n])")


def chatml(turns: Sequence[Turn]) -> str:
    """Render each turn as ChatML: start marker, escaped role, newline, escaped text, end marker, newline."""
    return "".join(
        [
            f"{TURN_START}{_escape_role(role)}\n{escape(text)}{TURN_END}\n"
            for role, text in turns
        ]
    )


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse a string rendered by :func:`chatml` back into turns."""
    turns = (
        block.removeprefix(TURN_START).split("\n", 1)
        for block in formatted.split(f"{TURN_END}\n")[:-1]
    )
    return [(_unescape_role(role), unescape(text)) for role, text in turns]


def escape(text: str) -> str:
    """Insert a backslash into each ``<|``, including already escaped ones. All other text is unchanged."""
    return _OPENING.sub(r"<\\\1", text) if "<" in text else text


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED_OPENING.sub(r"<\1", text) if "<" in text else text


def _escape_role(role: str) -> str:
    return (
        role
        if role.isalpha()
        else escape(role.replace("\\", r"\\").replace("\n", r"\n"))
    )


def _unescape_role(role: str) -> str:
    return (
        role
        if role.isalpha()
        else _ROLE_ESCAPE.sub(lambda match: match[1].replace("n", "\n"), unescape(role))
    )
