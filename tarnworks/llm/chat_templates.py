"""Chat templates for rendering turns as training text and parsing that text back into turns."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders turns as text. ``escape`` is applied to each turn before ``render``.

    ``turnwise`` declares that the output equals the concatenation of the individually rendered turns.
    """

    render: Callable[[Sequence[Turn]], str]
    escape: Callable[[Turn], Turn] = lambda turn: turn
    turnwise: bool = False


END_OF_TURN = "</turn>\n"


def _render_marked(turns: Sequence[Turn]) -> str:
    return "".join([f"### {role}: {text}{END_OF_TURN}" for role, text in turns])


def _escape_text(text: str) -> str:
    return re.sub(
        r"#(?=#)", r"#\\", text.replace("\\", "\\\\").replace("</turn>", "<\\/turn>")
    )


def _escape_marked(turn: Turn) -> Turn:
    return Turn(_escape_text(turn.role).replace(":", "\\:"), _escape_text(turn.text))


# Renders each turn as "### role: text</turn>\n". Delimiters inside a role or text are backslash-escaped.
MARKED_TURNS = ChatTemplate(_render_marked, _escape_marked, turnwise=True)


def unescape_marked(text: str) -> str:
    """Unescape a role or text escaped by ``MARKED_TURNS``."""
    return re.sub(r"\\(.)", r"\1", text)


def parse_marked(formatted: str) -> list[Turn]:
    """Parse text in the ``MARKED_TURNS`` format back into the original turns."""
    turns = re.findall(
        rf"### ((?:[^\\:]|\\.)*+): (.*?){END_OF_TURN}", formatted, re.DOTALL
    )
    return [Turn(unescape_marked(role), unescape_marked(text)) for role, text in turns]
