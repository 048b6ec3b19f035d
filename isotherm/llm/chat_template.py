"""A chat template that delimits every turn so that its output can be parsed losslessly."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


#: Any function that renders a conversation's turns as text.
Template = Callable[[Sequence[Turn]], str]

BOS_TOKEN = "<s>"
#: Opening and closing markers by role. Other roles embed their name in the opening marker.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
_CUSTOM_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *_CUSTOM_ROLE_MARKERS,
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)")
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each control string."""
    text = text.replace("\\", "\\\\")
    if "[" not in text and "<" not in text:
        return text
    return _CONTROL_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def instruct_template(turns: Sequence[Turn]) -> str:
    """Wrap each turn in its role markers, escaping text and roles to prevent marker injection."""
    role_marker, text_marker, end_marker = _CUSTOM_ROLE_MARKERS
    rendered = [BOS_TOKEN]
    for role, text in turns:
        markers = ROLE_MARKERS.get(role) or (
            role_marker + escape(role) + text_marker,
            end_marker,
        )
        rendered.append(escape(text).join(markers))
    return "".join(rendered)


def parse_turns(rendered: str) -> list[Turn]:
    """Parse the output of :func:`instruct_template` back into turns."""
    role_marker, text_marker, _ = _CUSTOM_ROLE_MARKERS
    fields = _CONTROL_PATTERN.split(rendered)
    turns = []
    custom_role = ""
    for marker, content in zip(fields[1::2], map(unescape, fields[2::2])):
        if marker == role_marker:
            custom_role = content
        elif marker == text_marker or marker in _ROLE_BY_MARKER:
            turns.append(Turn(_ROLE_BY_MARKER.get(marker, custom_role), content))
    return turns
