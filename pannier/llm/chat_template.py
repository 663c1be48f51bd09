"""The chat template: turn delimiters, escaping and parsing."""

from __future__ import annotations

import re
from collections.abc import Iterator

BOS_TOKEN = "<s>"
# Opening and closing delimiters by role. Any other role name is written between the first two
# CUSTOM_ROLE_DELIMITERS.
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(delimiter for pair in TURN_DELIMITERS.values() for delimiter in pair),
    *CUSTOM_ROLE_DELIMITERS,
    *PLACEHOLDERS.values(),
)

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_NEEDS_ESCAPE = re.compile(rf"(?={_CONTROL_PATTERN}|.\\)[<\[]")
_ESCAPED = re.compile(r"([<\[])\\")
_ROLE_BY_DELIMITER = {prefix: role for role, (prefix, _) in TURN_DELIMITERS.items()}
_TURN_PATTERN = re.compile(
    "(?:({openings})|{before_role}(.*?){after_role})(.*?)(?:{closings})".format(
        openings="|".join(map(re.escape, _ROLE_BY_DELIMITER)),
        before_role=re.escape(CUSTOM_ROLE_DELIMITERS[0]),
        after_role=re.escape(CUSTOM_ROLE_DELIMITERS[1]),
        closings="|".join(
            re.escape(delimiters[-1])
            for delimiters in (*TURN_DELIMITERS.values(), CUSTOM_ROLE_DELIMITERS)
        ),
    ),
    re.DOTALL,
)


def escape(text: str) -> str:
    """Escape control strings by inserting a backslash after their first character.

    An existing backslash after ``<`` or ``[`` is doubled, so ``unescape`` round-trips exactly.
    """
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    """Remove the backslashes inserted by ``escape``."""
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def get_turn_delimiters(role: str) -> tuple[list[str], str]:
    """Return the opening strings and the closing delimiter for a turn with this role."""
    if role in TURN_DELIMITERS:
        prefix, suffix = TURN_DELIMITERS[role]
        return [prefix], suffix
    return [
        CUSTOM_ROLE_DELIMITERS[0],
        escape(role),
        CUSTOM_ROLE_DELIMITERS[1],
    ], CUSTOM_ROLE_DELIMITERS[2]


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in a formatted text."""
    for match in _TURN_PATTERN.finditer(formatted):
        prefix, role, content = match.groups()
        yield _ROLE_BY_DELIMITER[prefix] if prefix else unescape(role), unescape(
            content
        )
