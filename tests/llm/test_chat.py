"""Formatting conversations and reading them back. All turns are made up for the tests."""

import re
from hashlib import sha256
from random import Random

from malthouse.llm import chat_template
from malthouse.llm.chat import format_conversations, locate_turns
from malthouse.llm.chat_audit import compute_conversation_digests
from malthouse.llm.chat_template import Turn, escape, parse, render, unescape
from malthouse.llm.corpus import SCHEMAS
from tests.llm.support import with_colliding_columns
from tests.support import frame, collect_sorted_rows

FRAGMENTS = [
    *chat_template._CONTROL_TOKENS,
    "<\\/s>",
    "[\\\\INST]",
    "\\",
    "[",
    "<",
    "/s>",
    "INST]",
    "0",
    "1",
    " ",
    "\n",
    "🍺",
]


def generate_adversarial_turns(seed: int, count: int) -> list[Turn]:
    rng = Random(seed)
    roles = ["user", "assistant", "assistant", "system", "tool", "", "[SAYS]"]
    return [
        Turn(rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=rng.randrange(6))))
        for _ in range(count)
    ]


def conversations(rows):
    return frame(rows, SCHEMAS["conversations"])


def expected_digest_row(conv_id: int | None, turns: list[Turn]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    ]
    return (
        conv_id,
        len(turns),
        digests[0],
        len(assistant_text),
        digests[1],
        len(render(turns)),
        False,
    )


def test_adversarial_text_round_trips_through_template_and_spans():
    for seed in range(300):
        turns = generate_adversarial_turns(seed, 6)
        text, spans, rewrites_history = locate_turns(render, turns)
        assert parse(text) == turns and not rewrites_history
        assert [unescape(text[span.text_start : span.text_end]) for span in spans] == [
            turn.text for turn in turns
        ]
        assert [parse(text[span.start : span.end]) for span in spans] == [
            [turn] for turn in turns
        ]


def test_escapes_only_control_tokens():
    assert escape("a[0] <b> \\n </s>") == "a[0] <b> \\n <\\/s>"


def test_locates_spans_in_custom_template_that_transforms_text():
    def render_numbered(turns):
        return "".join(
            f"## {n} {role}\n{text.strip().upper()}\n"
            for n, (role, text) in enumerate(turns)
        )

    text, spans, rewrites_history = locate_turns(
        render_numbered,
        [Turn("user", " user "), Turn("assistant", "\n"), Turn("user", "0")],
    )
    assert [text[span.text_start : span.text_end] for span in spans] == [
        "USER",
        "",
        "0",
    ] and not rewrites_history
    assert text[spans[1].start : spans[1].end] == "## 1 assistant\n\n"


def test_detects_history_rewrite_and_aligns_loss_mask_with_final_text():
    def render_without_prior_reasoning(turns):
        history = [
            f"{role}: {re.sub('<think>.*</think>', '', text)}\n"
            for role, text in turns[:-1]
        ]
        return "".join(history) + f"{turns[-1].role}: {turns[-1].text}\n"

    messages = [
        ("user", "a?"),
        ("assistant", "<think>hm</think>b"),
        ("user", "c?"),
        ("assistant", "<think>so</think>d"),
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id in (2, 4)
        for turn, message in enumerate(messages[:conv_id])
    ]
    actual = {
        row.conv_id: (
            row.rewrites_history,
            [
                row.text[span.text_start : span.text_end]
                for span in row.turns
                if span.loss
            ],
        )
        for row in format_conversations(
            conversations(rows), render_without_prior_reasoning
        ).collect()
    }
    assert actual == {
        2: (False, ["<think>hm</think>b"]),
        4: (True, ["b", "<think>so</think>d"]),
    }


def test_segments_concatenate_to_full_conversation(either_size):
    turns_by_id = {
        length: generate_adversarial_turns(length, length)
        for length in (1, 8, 9, 16, 300)
    }
    rows = [
        (conv_id, 10 * turn - 50, *message)
        for conv_id, turns in turns_by_id.items()
        for turn, message in enumerate(turns)
    ]
    formatted_df = format_conversations(
        conversations(Random(1).sample(rows, len(rows))), segment_turns=8
    )

    segments = collect_sorted_rows(
        formatted_df.filter("conv_id = 300").select("segment", "text")
    )
    assert len(segments) == 38 and "".join(text for _, text in segments) == render(
        turns_by_id[300]
    )
    assert collect_sorted_rows(compute_conversation_digests(formatted_df)) == [
        expected_digest_row(conv_id, turns) for conv_id, turns in turns_by_id.items()
    ]


def test_handles_edge_case_rows():
    long_text = "[INST] é " * 200_000
    tied_rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")]
    rows = [
        (1, None, None, "last"),
        (1, 1, "assistant", None),
        *tied_rows,
        (2, 0, "assistant", long_text),
        (None, 0, "user", ""),
    ]
    expected_turns = [
        Turn("user", "a"),
        Turn("user", "a"),
        Turn("user", "b"),
        Turn("assistant", ""),
        Turn("", "last"),
    ]
    assert collect_sorted_rows(
        compute_conversation_digests(
            format_conversations(with_colliding_columns(conversations(rows)))
        )
    ) == [
        expected_digest_row(None, [Turn("user", "")]),
        expected_digest_row(1, expected_turns),
        expected_digest_row(2, [Turn("assistant", long_text)]),
    ]
    assert compute_conversation_digests(
        format_conversations(conversations([]))
    ).isEmpty()
