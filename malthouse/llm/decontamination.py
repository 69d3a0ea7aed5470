"""Detect full or partial benchmark items in a corpus, tolerating differences in case, punctuation and spelling."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    floor,
    length,
    sort_array,
    struct,
    xxhash64,
)

from malthouse.llm.corpus import or_empty, slice_by_size, exclude_documents
from malthouse.llm.qgrams import MatchOptions, PassageMatch, PassageIndex
from malthouse.operators.frames import union_all
from malthouse.operators.joins import null_safe_join
from malthouse.operators.ordered import running_total

# The benchmark is indexed and broadcast in blocks of this many characters, at about 40 bytes per character.
# The corpus is scanned once per block.
BLOCK_CHARS = 2_000_000
# Target number of text bytes that a task searches at once.
_SLICE_BYTES = 1 << 21

_LEAKS = "doc_id bigint, row_hash bigint, item_id bigint, start bigint, end bigint, edits bigint"


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, options: MatchOptions = MatchOptions()
) -> DataFrame:
    """Return one row per document span that matches a benchmark item. Document text is not shuffled.

    The columns are ``doc_id``, a ``row_hash`` of id and text, ``item_id``, the code point offsets ``start`` and
    ``end`` (exclusive), and the minimum ``edits`` among the span's passages. ``start`` may be off by the edit count.

    Null or empty texts and items never match, and texts of any length are searched in full. Duplicate rows are
    each reported, as are identical items with different ids; null ids are preserved. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    texts = documents.select(
        col("doc_id").cast("long"),
        _row_hash(documents).alias("row_hash"),
        or_empty("text").alias("text"),
    )
    return union_all(
        _find_item_matches(texts, items, options)
        for items in _iter_benchmark_blocks(benchmark)
    )


def flag_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and the matching benchmark ``item_ids``."""
    matches = leaks.groupBy("doc_id", "row_hash").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    document_keys = documents.select("doc_id", _row_hash(documents).alias("row_hash"))
    return null_safe_join(
        document_keys, matches, ["doc_id", "row_hash"], "left"
    ).select(
        "doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows that contain a benchmark leak, preserving all columns."""
    key = struct(
        documents["doc_id"].cast("long").alias("doc_id"),
        _row_hash(documents).alias("row_hash"),
    )
    return exclude_documents(
        documents, leaks.select(struct("doc_id", "row_hash").alias("key")), key
    )


def _row_hash(documents: DataFrame) -> Column:
    return xxhash64(documents["doc_id"], documents["text"])


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[list[Row]]:
    """Yield items in blocks that exceed ``BLOCK_CHARS`` by at most one item. Always yields at least one block."""
    items = benchmark.select("item_id", "text").filter(length("text") > 0).distinct()
    with_totals = running_total(items, [], ["item_id", "text"], length("text"))
    block_col = floor((col("running_total") - length("text")) / BLOCK_CHARS)
    for block_id in range((with_totals.agg(F.max(block_col)).first()[0] or 0) + 1):
        yield with_totals.filter(block_col == block_id).select(
            "item_id", "text"
        ).collect()


def _find_item_matches(
    texts: DataFrame, items: Sequence[Row], options: MatchOptions
) -> DataFrame:
    index = PassageIndex([item.text for item in items], options)
    item_ids = pa.array([item.item_id for item in items], pa.int64())

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
            ):
                if matches := _merge_overlapping(
                    index.search(batch["text"][chunk].to_pylist())
                ):
                    row_indices, item_indices, starts, ends, edits = map(
                        list, zip(*matches)
                    )
                    keys = {
                        name: batch[name][chunk].take(row_indices)
                        for name in ("doc_id", "row_hash")
                    }
                    yield pa.record_batch(
                        {
                            **keys,
                            "item_id": item_ids.take(item_indices),
                            "start": starts,
                            "end": ends,
                            "edits": edits,
                        }
                    )

    return texts.mapInArrow(search_batches, _LEAKS)


def _merge_overlapping(matches: Iterable[PassageMatch]) -> list[PassageMatch]:
    """Merge overlapping matches of the same item in the same text."""
    merged: list[PassageMatch] = []
    for match in sorted(set(matches)):
        last = merged[-1] if merged else None
        if (
            last
            and (last.text, last.item) == (match.text, match.item)
            and match.start <= last.end
        ):
            merged[-1] = last._replace(
                end=max(last.end, match.end), edits=min(last.edits, match.edits)
            )
        else:
            merged.append(match)
    return merged
