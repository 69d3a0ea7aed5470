"""Deduplicate lines that repeat across documents, such as menus and footers. No Python runs on the executors."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from malthouse.llm.corpus import WHITE_SPACE, digest, or_empty
from malthouse.llm.line_index import LineIndex
from malthouse.operators.frames import union_all
from malthouse.operators.joins import null_safe_join, salted_join
from malthouse.storage.scratch import scratch_folder, scratch_table


def drop_repeated_lines(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original line count ``n_lines`` and ``n_dropped``.

    Lines are keyed by their trimmed, ASCII-lowercased text. If a key has at least ``min_length`` code points and
    appears in at least ``min_documents`` documents, it is removed from all but the one with the largest id, which
    keeps every occurrence. Documents are added to a ``LineIndex`` in ``batches`` batches by descending id, so
    each key is first indexed under that document. The result does not depend on ``batches``.

    A null or empty text counts as one empty line, and texts are never truncated. Rows with the same id count as
    one document but are returned separately; null ids sort lowest. Other columns are ignored, and empty input
    returns an empty result.
    """
    texts = documents.select(
        "doc_id", or_empty("text").alias("text"), xxhash64("text").alias("text_hash")
    )
    occurrences = scratch_table(_extract_line_occurrences(texts, min_length))

    index = LineIndex(
        documents.sparkSession, scratch_folder(documents.sparkSession, "line-index")
    )
    new_entries = [
        index.add(batch_no, occurrences.filter(predicate))
        for batch_no, predicate in enumerate(_build_batch_filters(texts, batches))
    ]
    duplicates = null_safe_join(
        occurrences, union_all(new_entries), ["line_hash", "doc_id"], "left_anti"
    )

    lines_to_drop = (
        _filter_by_document_frequency(scratch_table(duplicates), min_documents - 1)
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("line_no").alias("dropped"))
    )
    return _remove_flagged_lines(
        null_safe_join(texts, lines_to_drop, ["doc_id", "text_hash"], "left")
    )


def _extract_line_occurrences(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the position and key hash of every line whose trimmed length is at least ``min_length``."""
    lines = texts.select(
        "doc_id", "text_hash", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    key = translate(stripped, ascii_uppercase, ascii_lowercase)
    return (
        lines.filter(length(stripped) >= min_length)
        .withColumn("line_hash", digest(key))
        .drop("line")
    )


def _build_batch_filters(texts: DataFrame, n_batches: int) -> list[Column]:
    """Build predicates that split the ids into up to ``n_batches`` similarly sized ranges, in descending order."""
    percentiles = [i / n_batches for i in range(n_batches)]
    boundaries = sorted(
        set(texts.agg(percentile_approx("doc_id", percentiles)).first()[0] or [])
    )[1:]
    batch_index = sum(
        (when(col("doc_id") >= boundary, 0).otherwise(1) for boundary in boundaries),
        lit(0),
    )
    return [batch_index == i for i in range(len(boundaries) + 1)]


def _filter_by_document_frequency(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Keep lines found in at least ``min_documents`` documents. Salted, since one line may be in most documents."""
    doc_counts = (
        occurrences.select("line_hash", "doc_id")
        .distinct()
        .groupBy("line_hash")
        .count()
    )
    return salted_join(
        occurrences,
        doc_counts.filter(col("count") >= min_documents),
        ["line_hash"],
        "left_semi",
        spread="doc_id",
    )


def _remove_flagged_lines(texts: DataFrame) -> DataFrame:
    with_lines = texts.select(
        "doc_id",
        split("text", "\n").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return with_lines.select(
        "doc_id",
        array_join(
            transform(retained_indices, lambda line_no: get("lines", line_no)), "\n"
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
    )
