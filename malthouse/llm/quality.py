"""Filter low-quality text using two heuristic rules and gradient-boosted trees over document statistics."""

from collections import Counter
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from malthouse.llm.boosting import BoostingParams, Forest, fit_forest
from malthouse.llm.corpus import encode_utf8
from malthouse.operators.frames import first_per_key

# Heuristic rules: a minimum word count, and a maximum percentage of words covered by repeated n-grams.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_NGRAM_SIZE = 5

# ASCII character classes to count, keyed by output column.
_CHAR_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_letters": ascii_letters,
    "n_capitals": ascii_uppercase,
    "n_digits": digits,
    "n_stops": ".",
    "n_shouts": "!?",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
    "n_short_words",
    *_CHAR_CLASSES,
)
# Each feature is (numerator, optional denominator, monotonic constraint). With a constraint of 1, a higher value
# never lowers the score; with -1, it never raises it; 0 is unconstrained.
FEATURES = (
    ("n_words", None, 1),
    ("n_symbols", "word_chars", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_capitals", "n_letters", -1),
    ("n_shouts", "n_words", -1),
    ("n_top_word", "n_words", -1),
    ("n_digits", "word_chars", -1),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_stops", "n_words", 0),
)


def compute_text_counts(text: bytes) -> list[int]:
    """Compute the ``COUNT_COLUMNS`` values for one UTF-8 text. Blank lines are not counted."""
    words = text.split()
    frequencies = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_bytes = b"".join(words)
    return [
        len(words),
        len(word_bytes.decode(errors="replace")),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(frequencies),
        max(frequencies.values(), default=0),
        sum(count for word, count in frequencies.items() if len(word) <= 3),
        *(
            len(word_bytes) - len(word_bytes.translate(None, chars.encode()))
            for chars in _CHAR_CLASSES.values()
        ),
    ]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a classifier for ``labels.quality`` on up to ``max_examples`` labelled documents, sampled by id hash.

    Only the sample's ids, labels and counts are collected to the driver. Null labels are dropped, and conflicting
    labels resolve to the minimum. With no examples the model accepts every text, so only the heuristic rules apply.
    """
    deduped_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = deduped_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )

    @arrow_udf("array<bigint>")
    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_text_counts(text.as_py()) for text in texts], pa.list_(pa.int64())
        )

    labelled_docs = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    labelled_docs = labelled_docs.select(
        "doc_id", "quality", compute_counts(encode_utf8("text")).alias("counts")
    )
    examples = (
        first_per_key(labelled_docs, ["doc_id"], ["counts"]).toArrow().sort_by("doc_id")
    )
    is_positive = examples["quality"].to_numpy() > 0
    constraints = [constraint for _, _, constraint in FEATURES]
    return fit_forest(
        features(_counts_to_columns(examples["counts"].to_pylist())),
        is_positive.astype(float),
        constraints,
        params,
    )


def score_quality(
    documents: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, the model's ``score`` and ``kept`` for each row.

    A text is kept if it passes the heuristic rules and its probability of high quality is at least ``min_score``.

    A null or empty text has no words and fails the rules. Texts are never truncated. Each row is scored on its
    text alone, so ids may be null or duplicated. Other columns are ignored, no shuffle is needed, and empty
    input gives an empty result.
    """
    return documents.select(
        "doc_id", _build_quality_column(model, min_score).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    documents: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, preserving all input columns."""
    return documents.filter(_build_quality_column(model, min_score)["kept"])


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build the feature matrix, with one row per text and one column per entry in ``FEATURES``."""
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _counts_to_columns(counts: list[list[int]]) -> dict[str, np.ndarray]:
    return dict(
        zip(COUNT_COLUMNS, np.array(counts, np.int64).reshape(-1, len(COUNT_COLUMNS)).T)
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once."""
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_NGRAM_SIZE))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    frequencies = Counter(ngrams)
    is_repeated = [frequencies[ngram] > 1 for ngram in ngrams]
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_NGRAM_SIZE))))


def _build_quality_column(model: Forest, min_score: float) -> Column:
    fields = [
        *(f"{name} bigint" for name in COUNT_COLUMNS),
        "base_failed boolean",
        "score double",
        "kept boolean",
    ]

    @arrow_udf(", ".join(fields))
    def score_texts(texts: pa.Array) -> pa.Array:
        counts = _counts_to_columns(
            [compute_text_counts(text.as_py()) for text in texts]
        )
        fails_rules = counts["n_words"] < MIN_WORDS
        fails_rules |= (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        score = model.probability(features(counts))
        results = {
            "base_failed": fails_rules,
            "score": score,
            "kept": ~fails_rules & (score >= min_score),
        }
        return pa.record_batch(counts | results).to_struct_array()

    return score_texts(encode_utf8("text"))
