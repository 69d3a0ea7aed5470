"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations
from math import comb
from random import Random

import numpy as np
import pytest

from malthouse.llm import crowds, jaccard_join
from malthouse.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from malthouse.llm.minhash import SimilaritySettings
from malthouse.storage.scratch import scratch_table
from tests.llm.support import (
    documents,
    prose,
    split_words,
    with_colliding_columns,
    words,
)
from tests.support import get_physical_plan, collect_sorted_rows


def brute_force_jaccard_clusters(rows: list[tuple]) -> list[tuple]:
    def shingles(text: str) -> set[tuple]:
        tokens = [word.lower() for word in split_words(text)]
        return {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        }

    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    degrees, clusters = dict.fromkeys(shingle_sets, 0), {
        doc_id: {doc_id} for doc_id in shingle_sets
    }
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees[left] += 1
            degrees[right] += 1
            if clusters[left] is not clusters[right]:
                merged = clusters[left] | clusters[right]
                clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingle_sets
    )


def variants(seed: str, length: int, count: int, max_changes: int) -> list[str]:
    rng, texts = Random(seed), []
    for _ in range(count):
        tokens = words(seed, length)
        for position in rng.sample(range(length), rng.randint(0, max_changes)):
            tokens[position] = f"other{rng.randrange(10**6)}"
        texts.append(" ".join(tokens))
    return texts


def make_mixed_corpus() -> list[tuple]:
    chain_words = words("chain", 400)
    passage = prose("passage", 90)
    texts = [
        *variants("crowd", 150, 160, 4),
        *(
            text
            for family in range(25)
            for text in variants(f"family {family}", 30 + 8 * family, 5, 3)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{passage} {prose(i, 15 + i)}" for i in range(60)),
        *(prose("edge", length) for length in (83, 84, 104)),
    ]
    return list(zip(Random(3).sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize(("block_texts", "crowd"), [(1024, 512), (16, 20), (50, 2)])
def test_clusters_and_degrees_match_brute_force_across_block_sizes(
    monkeypatch, block_texts, crowd
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", block_texts)
    monkeypatch.setattr(jaccard_join, "CROWD", crowd)
    monkeypatch.setattr(crowds, "LANE_SHINGLES", 5000)
    rows = make_mixed_corpus()
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(rows))
    ) == brute_force_jaccard_clusters(rows)


@pytest.mark.parametrize(
    ("own_words", "linked"), [(4, True), (50, False), (150, False)]
)
def test_hot_buckets_from_shared_template_skip_pairwise_comparison(
    monkeypatch, own_words, linked
):
    original_compare = jaccard_join._compare
    tile_row_counts = []

    def count_and_compare(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_compare", count_and_compare)
    # At production scale, every bucket of the template exceeds the hot-bucket threshold.
    monkeypatch.setattr(jaccard_join, "CROWD", 32)
    template = prose("template", 300)
    rows = [
        (doc_id, f"{template} {doc_id} {prose(doc_id, own_words)}")
        for doc_id in range(5000)
    ]
    expected = [
        (doc_id, 0, 4999) if linked else (doc_id, doc_id, 0) for doc_id in range(5000)
    ]
    assert collect_sorted_rows(cluster_near_duplicates(documents(rows))) == expected
    assert tile_row_counts[0] < 250


@pytest.fixture
def pairs_in_tiles(monkeypatch):
    """Record the number of candidate pairs in the tiles of each join."""
    original_compare = jaccard_join._compare
    pair_counts = []

    def count_and_compare(tiles, *args):
        tiles = scratch_table(tiles)
        side_counts = (
            tiles.groupBy("tile").pivot("side", [-1, 0, 1]).count().fillna(0).collect()
        )
        pair_counts.append(
            sum(
                left * right + comb(within, 2) for _, left, within, right in side_counts
            )
        )
        return original_compare(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_compare", count_and_compare)
    monkeypatch.setattr(jaccard_join, "CROWD", 2)
    return pair_counts


def make_near_duplicates(edit_counts: list[int]) -> list[tuple]:
    """Return (doc_id, text) variants of a 204-word text, one per edit count. Each edit changes 5 shingles."""
    rng, rows = Random(5), []
    for doc_id, edit_count in enumerate(edit_counts):
        tokens = words("original", 204)
        for position in rng.sample(range(4, 200, 5), edit_count):
            tokens[position] = f"own{doc_id}"
        rows.append((doc_id, " ".join(tokens)))
    return rows


def test_outliers_are_not_compared_with_core_cluster_and_do_not_split_it(
    pairs_in_tiles,
):
    rows = make_near_duplicates([7] * 1000 + [2] * 1000)
    expected = [
        (doc_id, doc_id, 0) if doc_id < 1000 else (doc_id, 1000, 999)
        for doc_id in range(2000)
    ]
    assert collect_sorted_rows(cluster_near_duplicates(documents(rows))) == expected
    assert pairs_in_tiles[0] < 5 * len(rows)


def test_no_table_is_auto_broadcast(monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return scratch_table(df)

    monkeypatch.setattr(jaccard_join, "scratch_table", record_plan_and_materialize)
    monkeypatch.setattr(jaccard_join, "CROWD", 20)
    rows = list(
        enumerate([*variants("crowd", 150, 40, 4), *variants("family", 150, 5, 3)])
    )
    clusters_df = record_plan_and_materialize(cluster_near_duplicates(documents(rows)))
    assert collect_sorted_rows(clusters_df) == brute_force_jaccard_clusters(rows)
    assert not [plan for plan in plans if "BroadcastExchange" in plan]


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches in (5, 20, 26, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        assert SimilaritySettings().posteriors(32)[matches] == pytest.approx(
            density[grid > 0.8].sum() / density.sum(), 1e-4
        )


@pytest.mark.parametrize(
    ("shared_words", "least", "most"), [(60, 0, 3), (93, 200, 200)]
)
def test_pruning_drops_dissimilar_candidates_and_keeps_those_at_threshold(
    shared_words, least, most
):
    settings = SimilaritySettings(bands=160, band_rows=1)
    texts = [
        f"{prose(pair, shared_words)} {prose((pair, side), 104 - shared_words)}".encode()
        for pair in range(200)
        for side in range(2)
    ]
    signatures = [signature for _, signature in settings.signatures(texts)]
    candidates = list(
        settings.survivors(
            signatures, np.zeros(len(texts), int), settings.least_agreements()
        )
    )
    assert least <= len(candidates) <= most


def test_edge_case_rows():
    large_text = prose("huge", 120_000)
    texts = [
        None,
        None,
        "",
        " ",
        "two words",
        "TWO\t words\n",
        "two wörds",
        large_text,
        f"{large_text} more",
        "twin",
        "É",
        "é",
    ]
    input_df = with_colliding_columns(
        documents([*enumerate(texts), (9, "twin"), (None, "two words"), (None, None)])
    )
    singletons = [(doc_id, doc_id, 0) for doc_id in (0, 1, 2, 3, 6, 10, 11)]
    duplicates = [(4, 4, 1), (5, 4, 1), (7, 7, 1), (8, 7, 1), (9, 9, 1), (9, 9, 1)]
    assert collect_sorted_rows(cluster_near_duplicates(input_df)) == [
        (None, None, 0)
    ] * 2 + sorted(singletons + duplicates)

    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert [doc_id for doc_id, in collect_sorted_rows(deduped_df.select("doc_id"))] == [
        None,
        None,
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        9,
        9,
        10,
        11,
    ]


def test_empty_input():
    assert cluster_near_duplicates(documents([])).isEmpty()
