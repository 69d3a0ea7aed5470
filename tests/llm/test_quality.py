"""Document statistics, boosted trees and the verdicts built on them. The junk is made up for the tests."""

from collections import Counter
from random import Random

import numpy as np

from malthouse.llm.boosting import BoostingParams, fit_forest
from malthouse.llm.corpus import SCHEMAS
from malthouse.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    compute_text_counts,
)
from tests.llm.support import documents, prose, split_words, with_colliding_columns
from tests.support import frame, get_physical_plan, collect_sorted_rows

TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.replace(" ", " | "),
    str.upper,
]


def labels(rows):
    return frame(rows, SCHEMAS["labels"])


def test_text_counts_match_reference():
    rng, fragments = Random(9), [
        "a ",
        "a ",
        "b ",
        "É\xa0",
        "#|",
        "\n",
        "\n",
        "\r",
        "\x0b",
    ]
    for _ in range(300):
        text = "".join(rng.choices(fragments, k=rng.randrange(90)))
        words, lines = split_words(text), text.split("\n")
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngrams.count(ngram) > 1
            for offset in range(5)
        }
        expected = {
            "n_words": len(words),
            "word_chars": sum(len(word.decode()) for word in words),
            "n_symbols": text.count("#") + text.count("|"),
            "n_dup_lines": sum(
                bool(split_words(line)) and line in lines[:i]
                for i, line in enumerate(lines)
            ),
            "n_repeat_words": len(repeated_positions),
        }
        assert (
            dict(zip(COUNT_COLUMNS, compute_text_counts(text.encode()))).items()
            >= expected.items()
        )


def test_trees_generalize_feature_interaction_to_held_out_rows():
    features = np.random.default_rng(1).random((4000, 3))
    targets = (features[:, 0] > 0.3) & (np.abs(features[:, 1] - 0.5) < 0.25)
    forest = fit_forest(features[:3000], targets[:3000].astype(float), [1, 0, 0])
    assert np.mean((forest.probability(features[3000:]) > 0.5) == targets[3000:]) > 0.98


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(2)
    features = rng.random((2000, 3))
    targets = (
        features[:, 0] - features[:, 1] + 0.4 * np.sin(14 * features).sum(axis=1) > 0
    )

    def compute_slopes(constraints: list[int], feature_index: int) -> np.ndarray:
        forest = fit_forest(
            features, targets.astype(float), constraints, BoostingParams(depth=4)
        )
        grid = np.repeat(features[:100], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 50), 100)
        return np.diff(forest.probability(grid).reshape(100, 50))

    assert compute_slopes([0, 0, 0], 0).min() < -0.01
    increasing = compute_slopes([1, -1, 0], 0)
    decreasing = compute_slopes([1, -1, 0], 1)
    assert (
        increasing.min() >= -1e-12
        and increasing.max() > 0.01
        and decreasing.max() <= 1e-12
        and decreasing.min() < -0.01
    )


def test_model_trained_on_bounded_sample_classifies_unlabelled_documents():
    texts = [prose(i, 15 + i % 200) for i in range(900)]
    rows = [
        (n, TEXT_CORRUPTIONS[n % 3](text) if n % 4 == 0 else text)
        for n, text in enumerate(texts)
    ]
    corpus_df = documents(rows)
    model = fit_quality_model(
        corpus_df,
        labels((n, int(n % 4 > 0)) for n in range(-500, 500)),
        max_examples=200,
    )
    scored_df = score_quality(corpus_df.filter("doc_id >= 500"), model)
    assert collect_sorted_rows(scored_df.select("doc_id", "kept")) == [
        (n, n % 4 > 0) for n in range(500, 900)
    ]
    assert "Exchange" not in get_physical_plan(scored_df)


def test_base_rules_apply_to_edge_case_rows_without_usable_labels():
    def make_text_with_repeated_ngram(length: int) -> str:
        return " ".join(["a b c d e", *map(str, range(length - 10)), "a b c d e"])

    large_text = " ".join(map(str, range(300_000)))
    texts = [
        None,
        "",
        prose(2, 9),
        prose(3, 10),
        make_text_with_repeated_ngram(49),
        make_text_with_repeated_ngram(50),
        large_text,
    ]
    input_df = with_colliding_columns(
        documents([*enumerate(texts), *[(7, prose(7))] * 2, (None, prose(8))])
    )
    model = fit_quality_model(
        input_df, with_colliding_columns(labels([(3, None), (None, 0), (99, 0)]))
    )
    expected = [
        (None, True),
        *enumerate([False, False, False, True, False, True, True]),
        (7, True),
        (7, True),
    ]
    assert (
        collect_sorted_rows(score_quality(input_df, model).select("doc_id", "kept"))
        == expected
    )

    filtered_df = drop_low_quality(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        None: 1,
        3: 1,
        5: 1,
        6: 1,
        7: 2,
    }


def test_duplicate_ids_with_conflicting_labels_yield_one_example_with_min_label():
    duplicate_ids_df = documents([(1, prose(1)), (1, prose(2))])
    assert fit_quality_model(
        duplicate_ids_df, labels([(1, 1), (1, 0), (1, 1)])
    ).bias == np.log(1 / 2)


def test_empty_input():
    assert score_quality(
        documents([]), fit_quality_model(documents([]), labels([]))
    ).isEmpty()
