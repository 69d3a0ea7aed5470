"""Format conversations with any chat template and compute turn offsets, treating the template as a black box.

A template is a function from turns to text. It is applied to successive prefixes of a conversation, and the text
each output appends to the previous one is that turn's span. If an output does not start with the previous one, the
template rewrites history, for example by dropping the reasoning from earlier answers.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
)

from malthouse.llm import chat_template
from malthouse.llm.chat_template import Turn
from malthouse.llm.corpus import or_empty
from malthouse.llm.streams import map_sorted_groups
from malthouse.operators.joins import lookup_join
from malthouse.operators.ordered import number_rows

Template = Callable[[Sequence[Turn]], str]

_FORMATTED_SCHEMA = """
    conv_id bigint, segment bigint, text string, rewrites_history boolean,
    turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean>>
"""
# Two placeholders for a turn's text. Their rendered outputs differ only where that text is inserted.
_PROBES = ("0", "1")


class TurnSpan(NamedTuple):
    """Zero-based code point offsets of a turn, with and without its markup. End offsets are exclusive."""

    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    """Rendered text and the span of each turn."""

    text: str
    spans: list[TurnSpan]
    rewrites_history: bool


def format_conversations(
    conversations: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = 128,
    context_turns: int = 2,
) -> DataFrame:
    """Return each conversation's rendered ``text``, a ``rewrites_history`` flag, and its ``turns``.

    Each turn has its ``role``, the ``TurnSpan`` fields, and a ``loss`` flag marking text to train on.

    A conversation with more than ``segment_turns`` turns is split into rows numbered by ``segment``, so no task
    has to hold all of it. Each segment is rendered with the preceding ``context_turns`` as context. Concatenating
    the segments gives the full text, provided the template looks no further back and does not rewrite history.

    Null texts and roles become empty strings, and text is never truncated. Rows are ordered by ``turn`` (nulls
    last), then role and text; duplicate rows count as separate turns. Rows with a null id form one conversation.
    Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < context_turns <= segment_turns:
        raise ValueError(
            "The context must have at least one turn, and no more than a segment."
        )

    def format_segment(rows: Iterator[dict]) -> dict:
        rows = list(rows)
        turns = [Turn(row["role"], row["text"]) for row in rows]
        n_context = sum(row["is_context"] for row in rows)
        text, spans, rewrites_history = locate_turns(template, turns, n_context)
        turn_records = [
            {"role": turn.role, **span._asdict(), "loss": turn.role in loss_roles}
            for turn, span in zip(turns[n_context:], spans)
        ]
        return {
            "text": text,
            "rewrites_history": rewrites_history,
            "turns": turn_records,
        }

    segments = _assign_segments(conversations, segment_turns, context_turns)
    order = [desc("is_context"), *_turn_order()]
    return map_sorted_groups(
        segments, ["conv_id", "segment"], order, format_segment, _FORMATTED_SCHEMA
    )


def locate_turns(
    template: Template, turns: Sequence[Turn], n_context: int = 0
) -> Rendering:
    """Render turns and find their spans. The first ``n_context`` turns are passed to the template but not returned."""
    previous = prefix = template(turns[:n_context]) if n_context else ""
    spans = []
    for index in range(n_context, len(turns)):
        current = template(turns[: index + 1])
        if not current.startswith(previous):
            return _locate_in_full_render(template, turns, n_context)
        text_start, text_end = _find_text_span(
            template, turns[: index + 1], index, current
        )
        spans.append(
            TurnSpan(
                *(
                    pos - len(prefix)
                    for pos in (len(previous), len(current), text_start, text_end)
                )
            )
        )
        previous = current
    return Rendering(previous[len(prefix) :], spans, False)


def _locate_in_full_render(
    template: Template, turns: Sequence[Turn], n_context: int
) -> Rendering:
    """Render without context and locate each turn in the final text. Used for templates that rewrite history.

    Markup cannot be attributed to a turn here, so each span runs from the end of the previous turn's text to the
    end of its own.
    """
    target_turns = turns[n_context:]
    text, spans, start = template(target_turns), [], 0
    for index in range(len(target_turns)):
        text_start, text_end = _find_text_span(template, target_turns, index, text)
        if text_start == text_end:
            text_start = text_end = start
        spans.append(TurnSpan(min(start, text_start), text_end, text_start, text_end))
        start = text_end
    return Rendering(text, spans, True)


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, rendered: str
) -> tuple[int, int]:
    """Return the span of ``rendered`` that depends on one turn's text, or an empty span if there is none."""
    first, second = (
        template([*turns[:index], Turn(turns[index].role, text), *turns[index + 1 :]])
        for text in _PROBES
    )
    start = min(
        _common_prefix_length(first, second), _common_prefix_length(first, rendered)
    )
    suffix_len = min(
        _common_prefix_length(first[::-1], second[::-1]),
        _common_prefix_length(first[::-1], rendered[::-1]),
    )
    return start, max(start, len(rendered) - suffix_len)


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix of two strings, using binary search."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text"]


def _assign_segments(
    conversations: DataFrame, segment_turns: int, context_turns: int
) -> DataFrame:
    """Assign each row a ``segment``. A segment's trailing rows are copied to the next, flagged as ``is_context``."""
    turns = conversations.select(
        col("conv_id").cast("long"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    long_conversations = (
        turns.groupBy("conv_id").count().filter(col("count") > segment_turns)
    )
    joined = lookup_join(turns, long_conversations, ["conv_id"], spread="turn")
    unsplit = joined.filter(col("count").isNull()).withColumns(
        {"segment": lit(0), "is_context": lit(False)}
    )

    primary_segment = floor((col("turn_no") - 1) / segment_turns)
    last_segment = floor(
        (least(col("turn_no") + context_turns, "count") - 1) / segment_turns
    )
    segmented = (
        number_rows(
            joined.filter(col("count").isNotNull()),
            ["conv_id"],
            _turn_order(),
            "turn_no",
        )
        .withColumn("segment", explode(sequence(primary_segment, last_segment)))
        .withColumn("is_context", col("segment") != primary_segment)
    )
    return unsplit.unionByName(segmented.drop("turn_no")).drop("count")
