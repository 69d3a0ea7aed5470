"""A chat template that round-trips losslessly for any message content.

<s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello[/INST][ANSWER]Hi.</s>
"""

import re
from collections.abc import Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    """One message of a conversation."""

    role: str
    text: str


# Control tokens: beginning of sequence, a delimiter pair for each known role, and three tokens for any other role.
BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE = "[ROLE]"
SAYS = "[SAYS]"
ROLE_END = "[/ROLE]"

_CONTROL_TOKENS = (
    BOS_TOKEN,
    *(token for pair in ROLE_DELIMITERS.values() for token in pair),
    ROLE,
    SAYS,
    ROLE_END,
)
_CONTROL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, _CONTROL_TOKENS))})")
# Matches a control token with zero or more backslashes after its first character.
_ESCAPABLE_TOKEN_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(token[0])}\\*{re.escape(token[1:])}" for token in _CONTROL_TOKENS
    )
)
_ROLE_BY_OPENING_TOKEN = {
    opening: role for role, (opening, _) in ROLE_DELIMITERS.items()
}


def escape(text: str) -> str:
    """Insert a backslash into each control token, even if it is already escaped. Other text is unchanged."""
    return (
        _ESCAPABLE_TOKEN_PATTERN.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text
        )
        if "<" in text or "[" in text
        else text
    )


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPABLE_TOKEN_PATTERN.sub(
        lambda match: match[0].replace("\\", "", 1), text
    )


def render(turns: Sequence[Turn]) -> str:
    """Render a conversation as a single string."""
    parts = [BOS_TOKEN]
    for role, text in turns:
        opening, closing = ROLE_DELIMITERS.get(role) or (
            f"{ROLE}{escape(role)}{SAYS}",
            ROLE_END,
        )
        parts += [opening, escape(text), closing]
    return "".join(parts)


def parse(formatted: str) -> list[Turn]:
    """Parse turns from the output of ``render``, or from a substring of it containing only complete turns."""
    _, *parts = _CONTROL_TOKEN_PATTERN.split(formatted)
    turns, custom_role = [], ""
    for token, text in zip(parts[::2], map(unescape, parts[1::2])):
        if token == ROLE:
            custom_role = text
        elif token == SAYS or token in _ROLE_BY_OPENING_TOKEN:
            turns.append(Turn(_ROLE_BY_OPENING_TOKEN.get(token, custom_role), text))
    return turns
