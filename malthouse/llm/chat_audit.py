"""Parse formatted conversations to verify that no turn was lost and that the loss mask covers the right text."""

from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import DataFrame

from malthouse.llm.chat_template import parse, unescape
from malthouse.llm.streams import map_sorted_groups

_DIGEST_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, rewrites_history boolean
"""


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation checksums of ``format_conversations`` output rendered with the built-in template.

    ``turns_sha256`` covers the role and text of each turn parsed from the formatted text, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text selected by the loss mask. Hashing is
    order-dependent, so a conversation's segments stream through a single task, a few at a time.
    """
    return map_sorted_groups(
        formatted, ["conv_id"], ["segment"], _hash_segments, _DIGEST_SCHEMA
    )


def _hash_segments(segments: Iterator[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    stats = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for segment in segments:
        text = segment["text"]
        turns = parse(text)
        loss_text = "".join(
            unescape(text[t["text_start"] : t["text_end"]])
            for t in segment["turns"]
            if t["loss"]
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        stats["n_turns"] += len(turns)
        stats["loss_chars"] += len(loss_text)
        stats["formatted_chars"] += len(text)
        stats["rewrites_history"] |= segment["rewrites_history"]
    return stats | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
