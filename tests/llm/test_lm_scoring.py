"""Tests for lattice likelihoods and word counts against brute-force reference implementations."""

import math
import os
from collections import Counter
from collections.abc import Iterator
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from malthouse.llm import lm_scoring
from malthouse.llm.lattice import Lattice, Vocabulary
from malthouse.llm.lm_scoring import score_documents
from malthouse.llm.queries import VOCABULARY_FILE
from tests.llm.support import documents, prose, split_words, with_colliding_columns
from tests.support import nulls_first, collect_sorted_rows

WEIGHTS = {
    b" ": 4,
    b"a": 9,
    b"b": 5,
    b" a": 7,
    b"ab": 6,
    b"ba": 2,
    b"aba": 3,
    b" abab": 2,
    "é".encode(): 1,
}
ALL_WEIGHTS = {bytes([byte]): 1 for byte in range(256)} | WEIGHTS
PIECE_PROBABILITIES = {
    piece: weight / sum(ALL_WEIGHTS.values()) for piece, weight in ALL_WEIGHTS.items()
}
VOCABULARY = Vocabulary.of(
    {piece: math.log(weight) for piece, weight in WEIGHTS.items()}
)


def segmentations(text: bytes) -> Iterator[list[bytes]]:
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        if text[:length] in PIECE_PROBABILITIES:
            yield from ([text[:length], *rest] for rest in segmentations(text[length:]))


def word_probability(word: bytes, continue_prob: float = 1.0) -> float:
    return sum(
        math.prod(PIECE_PROBABILITIES[piece] * continue_prob for piece in path)
        for path in segmentations(b" " + word)
    )


def random_short_words(count: int) -> list[bytes]:
    rng = Random(4)
    return [
        "".join(rng.choices("aaabbéz", k=rng.randint(1, 8))).encode()
        for _ in range(count)
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    words = random_short_words(200)
    assert Lattice(VOCABULARY, words).log_probabilities() == pytest.approx(
        [math.log(word_probability(word)) for word in words]
    )


def test_expected_counts_weight_segmentations_by_probability():
    words = random_short_words(50)
    expected = Counter()
    for frequency, word in enumerate(words):
        for path in segmentations(b" " + word):
            for piece in path:
                expected[piece] += (
                    frequency
                    * math.prod(map(PIECE_PROBABILITIES.get, path))
                    / word_probability(word)
                )
    assert Lattice(VOCABULARY, words).expected_counts(np.arange(50)) == pytest.approx(
        [expected[key] for key in PIECE_PROBABILITIES]
    )


def test_score_is_log_product_of_word_and_eos_probabilities():
    texts = [" ABA\tb ", "ab é ab", None]
    scored_df = score_documents(
        documents(enumerate(texts)), VOCABULARY, lit(False), passes=0
    )
    eos_prob = (3 + 1) / (3 + 5 + 2)
    expected = [
        eos_prob
        * math.prod(
            word_probability(word.lower(), 1 - eos_prob) for word in split_words(text)
        )
        for text in texts
    ]
    assert [
        score for _, score in collect_sorted_rows(scored_df.select("doc_id", "score"))
    ] == pytest.approx(np.log10(expected), 1e-12)


def reference_lm_scores(rows: list[tuple]) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [word.lower() for word in split_words(text)] + [None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if (doc_id or 0) % 5 != 1
        for token in tokens
    )
    total = counts.total()
    result = [
        (
            doc_id,
            (doc_id or 0) % 5 == 1,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]
    return [pytest.approx(row) for row in sorted(result, key=nulls_first)]


def test_edge_case_scores_match_for_broadcast_and_joined_words(monkeypatch):
    texts = [
        None,
        "",
        " \n",
        "É é\xa0é </s>",
        "z" * 20_000,
        "y" * 33 + " " + "Y" * 33,
        prose("huge", 100_000),
    ]
    rows = [
        *enumerate(texts + [prose(i) for i in range(30)]),
        (8, "ka ka"),
        (8, "ka ka"),
        (None, "lo"),
    ]
    results = []
    for common_words in (1, 60, 1 << 20):
        monkeypatch.setattr(lm_scoring, "COMMON_WORDS", common_words)
        scored_rows = collect_sorted_rows(
            score_documents(
                with_colliding_columns(documents(rows)),
                VOCABULARY,
                col("doc_id") % 5 == 1,
            )
        )
        assert [row[:-1] for row in scored_rows] == reference_lm_scores(rows)
        results.append([row[-1] for row in scored_rows])
    assert all(-math.inf < score < 0 for score in results[0])
    assert results[0] == pytest.approx(results[1]) and results[0] == pytest.approx(
        results[2]
    )


def test_empty_training_set_and_empty_input():
    (row,) = score_documents(documents([(1, "ab")]), VOCABULARY, lit(True)).collect()
    assert (row.n_known, row.train_tokens, 10**row.score) == (
        0,
        0,
        pytest.approx(word_probability(b"ab", 0.5) / 2),
    )
    assert score_documents(documents([]), VOCABULARY, lit(False)).isEmpty()


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabulary files"
)
def test_fitting_real_vocabulary_scores_held_out_prose_above_noise():
    vocabulary = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    held_out_text = prose("unseen", 200)
    noise = "".join(Random(5).sample(held_out_text, len(held_out_text)))
    corpus_df = documents(
        [
            (-2, held_out_text),
            (-1, noise),
            *((doc_id, prose(doc_id)) for doc_id in range(100)),
        ]
    )
    baseline_scores, fitted_scores = (
        dict(
            collect_sorted_rows(
                score_documents(
                    corpus_df, vocabulary, col("doc_id") < 0, passes
                ).select("doc_id", "score")
            )
        )
        for passes in (0, 1)
    )
    assert (
        fitted_scores[-2] > 0.75 * baseline_scores[-2]
        and fitted_scores[-2] > 0.6 * fitted_scores[-1]
    )
