"""Format conversations as training text with loss masks, treating the chat template as a black box.

The template renders the first turn, then the first two, and so on. Each turn's span is the text added since the
previous rendering. If a rendering changes earlier text, the template is detected as rewriting history.
"""

from collections.abc import Collection, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tarnworks.llm.chat_templates import MARKED_TURNS, ChatTemplate, Turn
from tarnworks.llm.tasks import map_rows, sanitize_text
from tarnworks.operators.joins import lookup_join
from tarnworks.operators.ordered import assign_range_blocks, with_running_sums
from tarnworks.storage import materialize

# Cap the part size: rendering every prefix is quadratic in the turn count, and one task holds an entire part.
TURNS_PER_PART = 512

_SCHEMA = (
    "conv_id bigint, part bigint, example int, text string, "
    "spans array<struct<role: string, start: int, text_start: int, text_end: int, end: int, loss: boolean>>, "
    "rewrites_history boolean"
)


class TurnSpan(NamedTuple):
    """Zero-based code point offsets of a turn and its content within the formatted text."""

    role: str
    start: int
    text_start: int
    text_end: int
    end: int
    loss: bool


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = MARKED_TURNS,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples, ignoring other columns.

    Returns ``conv_id``, ``part``, ``example``, the formatted ``text``, the per-turn ``spans`` and
    ``rewrites_history``. The loss mask covers ``text_start`` to ``text_end`` of each span where ``loss`` is true.

    Most conversations produce one row. With a ``turnwise`` template, long conversations are split into parts of
    ``turns_per_part`` turns and distributed across tasks; concatenating the parts gives the full text. An error is
    raised if a part shows that the template is not actually turnwise. Other templates render each turn with its
    full history, in a single task and in quadratic time. If a new turn causes earlier turns to be rewritten, the
    previous rendering is emitted as an example, and the next example's spans start at the new turn. In both cases
    each turn has exactly one span.

    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort first, ties are broken by role and text, and duplicate rows are kept as separate turns.
    """
    turns_df = turns_df.select(
        col("conv_id").cast("bigint"), "turn", sanitize_text("role"), sanitize_text()
    )
    parts_df = (
        _assign_parts(turns_df, turns_per_part)
        if template.turnwise
        else turns_df.withColumn("part", lit(0))
    )
    sorted_df = (
        parts_df.repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", "turn", "role", "text")
        .select("conv_id", "part", "role", "text")
    )
    max_turns = turns_per_part if template.turnwise else None

    def generate_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        # Duplicate turn numbers can push a part over the size limit, so read it in chunks.
        while chunk := [
            Turn(role, text) for _, _, role, text in islice(rows, max_turns)
        ]:
            if template.turnwise:
                _validate_turnwise(chunk, template)
            rendered = render_incrementally(chunk, template, loss_roles)
            lookahead = list(islice(rendered, 2))
            yield from (
                (text, spans, len(lookahead) > 1)
                for text, spans in chain(lookahead, rendered)
            )

    def format_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, part_rows in groupby(rows, itemgetter(0, 1)):
            yield from (
                (*key, index, *example)
                for index, example in enumerate(generate_examples(part_rows))
            )

    return map_rows(sorted_df, format_parts, _SCHEMA)


def find_long_conversations(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` of each conversation with more than ``turns_per_part`` turns."""
    return (
        turns_df.groupBy("conv_id")
        .count()
        .filter(col("count") > turns_per_part)
        .select("conv_id")
    )


def _assign_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` column based on each turn's rank, sorting only the turn numbers of long conversations."""
    long_convs_df = materialize(
        find_long_conversations(turns_df, turns_per_part), "long-conversations"
    )
    if long_convs_df.isEmpty():
        return turns_df.withColumn("part", lit(0))
    turn_counts_df = (
        lookup_join(turns_df, long_convs_df, ["conv_id"], "left_semi", null_safe=True)
        .groupBy("conv_id", "turn")
        .count()
    )
    ranked_df = with_running_sums(
        assign_range_blocks(turn_counts_df, ["conv_id"], ["turn"]),
        ["conv_id"],
        ["turn"],
        {"up_to": "count"},
    )
    parts_df = ranked_df.select(
        "conv_id", "turn", expr(f"(up_to - count) div {turns_per_part}").alias("part")
    )
    later_parts_df = materialize(parts_df.filter("part > 0"), "later-parts")
    return lookup_join(
        turns_df, later_parts_df, ["conv_id", "turn"], null_safe=True
    ).fillna(0, "part")


def _validate_turnwise(turns: Sequence[Turn], template: ChatTemplate) -> None:
    escaped = list(map(template.escape, turns))
    if template.render(escaped) != "".join(template.render([turn]) for turn in escaped):
        raise ValueError(
            "The template is declared turnwise, but its turns do not join to the whole rendering."
        )


def render_incrementally(
    turns: Sequence[Turn], template: ChatTemplate, loss_roles: Collection[str]
) -> Iterator[tuple[str, list[TurnSpan]]]:
    """Yield a ``(text, spans)`` pair before each history rewrite, then one for the final rendering.

    Replacing the suffix after the last turn's content, such as an end marker, does not count as rewriting history.
    """
    history: list[Turn] = []
    previous, spans = "", []
    for turn in turns:
        escaped = template.escape(turn)
        current = template.render([*history, escaped])
        text_start, text_end = _locate_text(current, history, escaped.role, template)
        start = min(_common_prefix_length(previous, current), text_start)
        if spans and start < spans[-1].text_end:
            yield previous, spans
            start, spans = text_start, []
        elif spans:
            spans[-1] = spans[-1]._replace(end=start)
        spans.append(
            TurnSpan(
                turn.role,
                start,
                text_start,
                text_end,
                len(current),
                turn.role in loss_roles,
            )
        )
        history.append(escaped)
        previous = current
    yield previous, spans


def _locate_text(
    rendered: str, history: Sequence[Turn], role: str, template: ChatTemplate
) -> tuple[int, int]:
    """Return the offsets of the last turn's content by comparing against two placeholder renderings.

    The prefix and suffix common to all three renderings come from the template rather than the content.
    """
    probes = [
        template.render([*history, Turn(role, placeholder)]) for placeholder in "01"
    ]
    start = min(_common_prefix_length(probe, rendered) for probe in probes)
    suffix_length = min(
        _common_prefix_length(probe[start:][::-1], rendered[start:][::-1])
        for probe in probes
    )
    return start, len(rendered) - suffix_length


def _common_prefix_length(first: str, second: str) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        mid = (low + high + 1) // 2
        if second.startswith(first[low:mid], low):
            low = mid
        else:
            high = mid - 1
    return low
