"""Tests for benchmark decontamination, checked against brute-force alignment. All test data is synthetic."""

from random import Random

import numpy as np
import pytest

from malthouse.llm import decontamination, qgrams
from malthouse.llm.corpus import SCHEMAS
from malthouse.llm.decontamination import (
    flag_contaminated,
    drop_contaminated,
    find_leaks,
)
from malthouse.llm.qgrams import MatchOptions, PassageIndex
from tests.llm.support import documents, prose, with_colliding_columns
from tests.support import frame, get_physical_plan, collect_sorted_rows

BENCHMARK_ITEMS = {
    10: prose("first item", 50),
    20: prose("second item", 50),
    30: "Which river runs through Ys?",
}


def benchmark(rows=BENCHMARK_ITEMS.items()):
    return frame(rows, SCHEMAS["benchmark"])


def apply_random_edits(rng: Random, text: str, num_edits: int, alphabet: str) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from ``passage`` to any substring of ``text``, using the full DP matrix."""
    chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        candidate_costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (chars != char))
        )
        costs = np.minimum.accumulate(candidate_costs - positions) + positions
    return costs.min()


@pytest.mark.parametrize(
    ("alphabet", "at_once"), [("ab", 1 << 16), ("abcé", 1 << 16), ("abc", 50)]
)
def test_qgram_filter_and_banded_alignment_match_brute_force(
    monkeypatch, alphabet, at_once
):
    for limit_name in ("_CHARACTERS", "_HITS", "_ALIGNMENTS"):
        monkeypatch.setattr(qgrams, limit_name, at_once)
    rng = Random(7)
    options = MatchOptions(error_rate=0.14, passage=30, stride=12, shortest=14, q=5)
    items = [
        "".join(rng.choices(alphabet, k=length)) for length in (14, 29, 30, 31, 54, 61)
    ]
    texts = []
    for _ in range(90):
        prefix, suffix = (
            "".join(rng.choices(alphabet, k=rng.choice([0, 1, 30]))) for _ in range(2)
        )
        texts.append(
            prefix
            + apply_random_edits(rng, rng.choice(items), rng.randrange(11), alphabet)
            + suffix
        )

    expected = {}
    for item_index, item in enumerate(items):
        length = min(len(item), options.passage)
        starts = [*range(0, len(item) - length, options.stride), len(item) - length]
        for text_index, text in enumerate(texts):
            edits = min(
                min_substring_edit_distance(item[start : start + length], text)
                for start in starts
            )
            expected |= (
                {(text_index, item_index): edits}
                if edits <= options.edits(length)
                else {}
            )

    matches = sorted(
        PassageIndex(items, options).search(texts), key=lambda match: -match.edits
    )
    assert {(match.text, match.item): match.edits for match in matches} == expected
    assert set(expected.values()) == {0, 1, 2, 3, 4}


@pytest.mark.parametrize("block_chars", [100, 1_000_000])
def test_finds_fuzzy_and_partial_leaks_regardless_of_block_size(
    monkeypatch, block_chars
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    cases = [
        (BENCHMARK_ITEMS[10], [10]),
        (BENCHMARK_ITEMS[10].upper().replace(" ", ",\n  "), [10]),
        (apply_random_edits(Random(8), BENCHMARK_ITEMS[20], 15, "xyz"), [20]),
        (BENCHMARK_ITEMS[20][70:200], [20]),
        (
            f"{BENCHMARK_ITEMS[20]} which River runs thruogh Ys {BENCHMARK_ITEMS[30]}",
            [20, 30],
        ),
        (BENCHMARK_ITEMS[10][:60], []),
        (" ".join(reversed(BENCHMARK_ITEMS[10].split())), []),
    ]
    corpus = documents(
        (doc_id, f"{prose(doc_id)} {text} {prose(-doc_id)}")
        for doc_id, (text, _) in enumerate(cases)
    )
    leaks = find_leaks(corpus, benchmark())
    assert collect_sorted_rows(flag_contaminated(corpus, leaks)) == [
        (n, bool(ids), ids) for n, (_, ids) in enumerate(cases)
    ]
    assert "Exchange" not in get_physical_plan(leaks)


def test_spans_are_code_point_offsets_into_original_text():
    leak = BENCHMARK_ITEMS[10].title().replace(" ", " -- ")
    text = f"🍺🍺 İ...  {leak}!  {prose(1)} ({leak})"
    spans = find_leaks(documents([(0, "ÀÀ"), (1, text)]), benchmark()).collect()
    assert [(text[span.start : span.end], span.edits) for span in spans] == [
        (leak, 0)
    ] * 2


def test_handles_edge_case_rows():
    midpoint = len(BENCHMARK_ITEMS[30]) // 2
    long_text = f"{prose(5, 400_000)} {BENCHMARK_ITEMS[30]}"
    texts = [
        None,
        "",
        "?!",
        BENCHMARK_ITEMS[30][:midpoint],
        BENCHMARK_ITEMS[30][midpoint:],
        long_text,
        "a" * 5000,
        "short",
    ]
    rows = [
        *enumerate(texts),
        *[(8, BENCHMARK_ITEMS[30])] * 2,
        (8, "clean"),
        (None, BENCHMARK_ITEMS[10]),
        (None, "clean"),
    ]
    corpus = with_colliding_columns(documents(rows))
    items = [
        *BENCHMARK_ITEMS.items(),
        *BENCHMARK_ITEMS.items(),
        (31, BENCHMARK_ITEMS[30]),
        (1, None),
        (2, ""),
        (3, "short"),
        (None, "a" * 150),
    ]
    leaks = find_leaks(corpus, with_colliding_columns(benchmark(items)))

    contaminated_df = (
        flag_contaminated(corpus, leaks).filter("contaminated").drop("contaminated")
    )
    assert collect_sorted_rows(contaminated_df) == [
        (None, [10]),
        (5, [30, 31]),
        (6, []),
        (8, [30, 31]),
        (8, [30, 31]),
    ]
    clean_df = drop_contaminated(corpus, leaks)
    assert clean_df.columns == corpus.columns
    assert [doc_id for doc_id, in collect_sorted_rows(clean_df.select("doc_id"))] == [
        None,
        0,
        1,
        2,
        3,
        4,
        7,
        8,
    ]


def test_handles_empty_tables():
    assert find_leaks(documents([]), benchmark()).isEmpty()
    assert find_leaks(documents([(1, BENCHMARK_ITEMS[10])]), benchmark([])).isEmpty()
