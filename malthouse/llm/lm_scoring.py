"""Score documents by their likelihood under a unigram subword language model.

The model generates a text piece by piece until it emits the end-of-sequence (EOS) token. A text's probability is
the sum over all its segmentations. Pieces never cross word boundaries, so the sum factorises over words, and each
distinct word's lattice is evaluated only once.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from malthouse.llm.corpus import or_empty, slice_by_size
from malthouse.llm.lattice import Lattice, Vocabulary
from malthouse.storage.scratch import scratch_table

# EOS token appended to every text. Words are never empty, so it cannot collide with one.
END = ""
# Broadcast words with a relative frequency of at least 1 / COMMON_WORDS, so at most this many qualify.
# The remaining words go through a join, and none of them is frequent enough to cause skew.
COMMON_WORDS = 1 << 20
# Longer words use their digest as the join key, which also bounds the broadcast size in bytes.
KEY_BYTES = 32
# Prior strength: the vocabulary's existing scores count as this many observed pieces during fitting.
PRIOR_PIECES = 1000.0

# Chunk sizes within a task. Intermediate arrays use roughly 20 times the size of the text.
_TEXT_BYTES, _LATTICE_BYTES = 1 << 22, 1 << 17
_SUMS = ("n_known", "base_score", "score")


def score_documents(
    documents: DataFrame, vocabulary: Vocabulary, held_out: Column, passes: int = 1
) -> DataFrame:
    """Fit the vocabulary's probabilities on the rows that are not ``held_out``, then score every row.

    Fitting runs ``passes`` expectation-maximisation (EM) steps and does not change the set of pieces. With 0, the
    given scores are used. Tokens are the ASCII-lowercased words plus one EOS token. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, the number of those seen in training (``n_known``), the total training token count
    (``train_tokens``), and two log10 probabilities: ``base_score``, a word-count baseline with add-0.5 smoothing,
    and the model's ``score``.

    A null or empty text has only the EOS token. Texts and words are never truncated. Every row is counted and
    returned, including duplicates and rows with a null id; a null ``held_out`` is treated as false. Without
    training rows the given scores are used. Other columns are ignored, and empty input gives an empty result.
    """
    texts = documents.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        or_empty("text").alias("text"),
    )
    partial_counts = texts.drop("doc_id").mapInArrow(
        _count_tokens, "word string, seen bigint, trained bigint"
    )
    word_counts = scratch_table(
        partial_counts.groupBy("word").agg(
            F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
        )
    )
    totals = word_counts.agg(
        F.sum("seen").alias("seen"),
        F.sum("trained").alias("trained"),
        count_if(col("trained") > 0).alias("distinct"),
        F.sum(when(col("word") == END, col("trained"))).alias("ends"),
    )
    totals = totals.fillna(0).first()

    n_pieces = totals.trained - totals.ends
    for _ in range(passes):
        vocabulary, n_pieces = _run_em_step(vocabulary, word_counts)
    eos_probability = (totals.ends + 1) / (totals.ends + n_pieces + 2)

    token_scores = word_counts.select(
        _token_join_key(col("word")).alias("key"),
        (col("seen") >= totals.seen / COMMON_WORDS).alias("common"),
        (col("trained") > 0).cast("long").alias("n_known"),
        log10(
            (col("trained") + 0.5) / (totals.trained + 0.5 * (totals.distinct + 1))
        ).alias("base_score"),
        _log10_probability(col("word"), vocabulary, eos_probability).alias("score"),
    )
    return _sum_over_tokens(texts, scratch_table(token_scores)).select(
        "doc_id",
        "held_out",
        "n_tokens",
        col("n_known").cast("long"),
        lit(totals.trained).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, pa.Array]]:
    """Yield chunks of rows with each token's row index, each token's id, and the distinct tokens indexed by id."""
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES
        ):
            rows = batch[chunk]
            word_lists = pc.ascii_split_whitespace(pc.ascii_lower(rows["text"]))
            is_word = pc.not_equal(word_lists.flatten(), END)
            eos_tokens = pa.repeat(END, len(rows)).cast(rows["text"].type)
            tokens = pa.concat_arrays(
                [word_lists.flatten().filter(is_word), eos_tokens]
            )
            row_indices = np.append(
                pc.list_parent_indices(word_lists).filter(is_word), np.arange(len(rows))
            )
            encoded = tokens.dictionary_encode()
            yield rows, row_indices, encoded.indices.to_numpy(), encoded.dictionary


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, row_indices, token_ids, distinct_tokens in _tokenise_batches(batches):
        in_training = ~rows["held_out"].to_numpy(zero_copy_only=False)[row_indices]
        train_counts = np.bincount(
            token_ids[in_training], minlength=len(distinct_tokens)
        )
        yield pa.record_batch(
            {
                "word": distinct_tokens,
                "seen": np.bincount(token_ids),
                "trained": train_counts,
            }
        )


def _build_lattices(
    vocabulary: Vocabulary, words: pa.Array
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in slice_by_size(pc.binary_length(words).to_numpy() + 1, _LATTICE_BYTES):
        yield chunk, Lattice(vocabulary, words[chunk].cast(pa.binary()).to_pylist())


def _run_em_step(
    vocabulary: Vocabulary, word_counts: DataFrame
) -> tuple[Vocabulary, float]:
    """Run one EM step and return the updated vocabulary and the expected piece count of the training text."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary.scores))
        for batch in batches:
            for chunk, lattice in _build_lattices(vocabulary, batch["word"]):
                counts += lattice.expected_counts(batch["trained"].to_numpy()[chunk])
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    train_words = word_counts.filter(
        (col("trained") > 0) & (col("word") != END)
    ).select("word", "trained")
    piece_counts = (
        train_words.mapInArrow(compute_expected_counts, "piece bigint, uses double")
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
    )
    piece_counts = piece_counts.toArrow()
    counts = PRIOR_PIECES * np.exp(vocabulary.scores)
    counts[piece_counts["piece"].to_numpy()] += piece_counts["uses"].to_numpy()
    return replace(vocabulary, scores=np.log(counts / counts.sum())), float(
        piece_counts["uses"].to_numpy().sum()
    )


def _log10_probability(
    token: Column, vocabulary: Vocabulary, eos_probability: float
) -> Column:
    scaled_vocabulary = replace(
        vocabulary, scores=vocabulary.scores + math.log1p(-eos_probability)
    )

    @arrow_udf("double")
    def log_marginal(words: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    lattice.log_probabilities()
                    for _, lattice in _build_lattices(scaled_vocabulary, words)
                ]
            )
        )

    return when(token == END, math.log(eos_probability)).otherwise(
        log_marginal(token)
    ) / math.log(10)


def _token_join_key(word: Column) -> Column:
    return when(
        octet_length(word) > KEY_BYTES, concat(lit(" "), F.md5(word))
    ).otherwise(word)


def _token_join_keys_arrow(words: pa.Array) -> pa.Array:
    """Compute the same join keys as ``_token_join_key`` for an Arrow array inside a task."""
    is_long = pc.greater(pc.binary_length(words), KEY_BYTES)
    digests = [
        " " + md5(word).hexdigest()
        for word in words.filter(is_long).cast(pa.binary()).to_pylist()
    ]
    return pc.replace_with_mask(words, is_long, pa.array(digests, words.type))


def _sum_over_tokens(texts: DataFrame, token_scores: DataFrame) -> DataFrame:
    """Sum ``_SUMS`` over each row's tokens, using a broadcast lookup for common tokens and a join for rare ones."""
    common_scores = texts.sparkSession.sparkContext.broadcast(
        token_scores.filter("common").drop("common").toArrow()
    )

    def sum_common_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, row_indices, token_ids, distinct_tokens in _tokenise_batches(batches):
            keys = _token_join_keys_arrow(distinct_tokens)
            matched = common_scores.value.take(
                pc.index_in(keys, common_scores.value["key"])
            )
            sums = {
                name: np.bincount(
                    row_indices, matched[name].fill_null(0).to_numpy()[token_ids]
                )
                for name in _SUMS
            }
            rare_indices = np.flatnonzero(
                matched["key"].is_null().to_numpy()[token_ids]
            )
            rare_indices = rare_indices[
                np.argsort(row_indices[rare_indices], kind="stable")
            ]
            offsets = np.searchsorted(
                row_indices[rare_indices], np.arange(len(rows) + 1)
            )
            doc_columns = {
                "doc_id": rows["doc_id"],
                "held_out": rows["held_out"],
                "n_tokens": np.bincount(row_indices),
            }
            rare_keys = pa.ListArray.from_arrays(
                offsets, keys.take(token_ids[rare_indices])
            )
            yield pa.record_batch({**doc_columns, **sums, "rare": rare_keys})

    sum_fields = ", ".join(f"{name} double" for name in _SUMS)
    schema = f"doc_id bigint, held_out boolean, n_tokens bigint, {sum_fields}, rare array<string>"
    common_sums = scratch_table(
        texts.mapInArrow(sum_common_tokens, schema).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    rare_sums = (
        common_sums.select("row_no", explode("rare").alias("key"))
        .join(token_scores.filter(~col("common")), "key")
        .groupBy("row_no")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUMS))
    )
    totals = {name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in _SUMS}
    return (
        common_sums.drop("rare").join(rare_sums, "row_no", "left").withColumns(totals)
    )
