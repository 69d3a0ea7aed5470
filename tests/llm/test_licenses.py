"""Tests for detecting license notices injected into synthetic text."""

import re
from random import Random

import pytest

from malthouse.llm import licenses
from malthouse.llm.license_notices import NOTICES, LicenseNotice
from malthouse.llm.licenses import ScanSettings, scan_licenses
from tests.llm.support import documents, prose, with_colliding_columns, words
from tests.support import get_physical_plan, collect_sorted_rows

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def shingles(text: str) -> set[tuple]:
    tokens = re.findall(r"[^\W_]+", text.lower())
    return set(zip(tokens, tokens[1:], tokens[2:]))


def test_detects_every_notice_at_each_offset_without_matching_related_licenses():
    cases = [(notice, offset) for notice in NOTICES for offset in (0, 21, 22, 23, 24)]
    texts = [
        " ".join(
            [
                prose(doc_id, offset),
                notice.text.replace(" ", "\n# "),
                prose(-doc_id, offset),
            ]
        )
        for doc_id, (notice, offset) in enumerate(cases)
    ]
    matches = collect_sorted_rows(scan_licenses(documents(enumerate(texts))))
    assert [row[:3] for row in matches] == [
        (doc_id, notice.license, 1.0) for doc_id, (notice, _) in enumerate(cases)
    ]
    assert all(abs(row[3] - offset) <= 6 for row, (_, offset) in zip(matches, cases))


@pytest.mark.parametrize(
    "settings",
    [ScanSettings(), ScanSettings(min_containment=0.6, band_rows=2, window=8)],
)
def test_edited_notices_match_brute_force_containment(settings):
    rng = Random(2)
    notices = [
        LicenseNotice(f"L{n}", f"F{n}", prose(f"notice {n}", 20 + 15 * n))
        for n in range(4)
    ]
    texts = []
    for doc_id in range(120):
        edited_words = rng.choice(notices).text.split()
        for _ in range(rng.randrange(7)):
            position = rng.randrange(len(edited_words))
            edited_words[position : position + rng.randrange(2)] = [
                "changed"
            ] * rng.randrange(2)
        texts.append(
            " ".join(words(doc_id, doc_id) + edited_words + words(-doc_id, 30))
        )

    containments = [
        (
            doc_id,
            notice.license,
            len(shingles(notice.text) & shingles(text)) / len(shingles(notice.text)),
        )
        for doc_id, text in enumerate(texts)
        for notice in notices
    ]
    expected = [row for row in containments if row[2] >= settings.min_containment]
    assert 60 < len(expected) < 120
    assert (
        collect_sorted_rows(
            scan_licenses(documents(enumerate(texts)), notices, settings).drop(
                "near_word"
            )
        )
        == expected
    )


def test_band_count_is_minimal_for_target_miss_probability():
    settings = ScanSettings()
    for length in (1, 2, 4, 30, 500):
        band_miss_prob = 1 - settings.least_similarity(length)
        assert (
            band_miss_prob ** settings.bands(length)
            <= settings.miss_probability
            < band_miss_prob ** (settings.bands(length) - 1)
        )


def test_edge_case_rows():
    rows = [
        *enumerate(
            [
                None,
                "",
                "rights reserved",
                "All the rights are reserved",
                "ALL RIGHTS... reserved!",
            ]
        ),
        (
            5,
            f"{prose(5, 150_000)} Released under the MIT License. All rights reserved.",
        ),
        *[(6, "Licensed under CC BY-NC 4.0.")] * 2,
        (None, "All rights reserved"),
    ]
    matches_df = scan_licenses(with_colliding_columns(documents(rows))).select(
        "doc_id", "license"
    )
    assert collect_sorted_rows(matches_df) == [
        (None, ALL_RIGHTS_RESERVED),
        (4, ALL_RIGHTS_RESERVED),
        (5, ALL_RIGHTS_RESERVED),
        (5, "MIT"),
        (6, "CC-BY-NC-4.0"),
    ]
    assert scan_licenses(documents([])).isEmpty()


def test_only_matches_are_shuffled():
    plan = get_physical_plan(scan_licenses(documents([(1, "text")])))
    assert "Join" not in plan.rpartition("Exchange hashpartitioning")[0]


def test_rejects_short_notices_and_oversized_index(monkeypatch):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents([]), [LicenseNotice("X", "X", "too short")])
    monkeypatch.setattr(licenses, "MAX_INDEX_ROWS", 100)
    with pytest.raises(ValueError, match="too many"):
        scan_licenses(documents([]))
