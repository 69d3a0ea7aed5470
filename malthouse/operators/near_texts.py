"""Exact search for each string's closest match within edit distance two, without an all-pairs comparison.

Strings are compared only within small buckets. A small block is a single bucket, so its rows are shuffled once.

When a string is split into three segments, two edits leave at least one intact, shifted by a bounded
offset (Li et al., "Pass-Join", 2011). Large blocks are therefore bucketed by segment, which replicates
each row up to twelve times.

Real names share segments such as " brewing company", which skews the buckets. Strings in skewed buckets
are grouped by edit pattern instead. A string matches everything indexed under a pattern that it probes,
so it only needs to be joined to the top two candidates, one of which may be itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    struct,
    substr,
    when,
    xxhash64,
)

from malthouse.operators.edit_patterns import find_shared_patterns
from malthouse.operators.frames import first_per_key, top_n_per_key
from malthouse.operators.joins import lookup_join, hint_shuffle_join
from malthouse.storage.scratch import checkpoint

MAX_EDITS = 2
PIECES = MAX_EDITS + 1
# Maximum bucket size for direct pairwise comparison. Comparison cost is quadratic in string
# length, so a long string counts as one entry per USUAL_LENGTH characters.
CROWD = 256
USUAL_LENGTH = 50


def find_fuzzy_pairs(
    rows: DataFrame,
    block_keys: Sequence[str],
    text: str,
    prefer: Sequence[Column | str],
    edit_limit: Column | None = None,
) -> DataFrame:
    """Return row pairs, as structs ``one`` and ``other``, that share ``block_keys`` and are one or two ``edits`` apart.

    A row is eligible as ``other`` only up to its ``edit_limit``. Each row's matches always include the top eligible
    row by ``prefer`` within one edit, and the top within two. Other matches and duplicate pairs may also be
    returned. ``text`` must be unique within each block, and ``rows`` is scanned multiple times.
    """
    pairs = _find_pairs(
        rows.withColumn("_reach", lit(MAX_EDITS) if edit_limit is None else edit_limit),
        block_keys,
        text,
        prefer,
    )
    eligible_pairs = pairs.filter(col("edits") <= col("other._reach"))
    return eligible_pairs.withColumns(
        {side: col(side).dropFields("_reach") for side in ("one", "other")}
    )


def _find_pairs(
    rows: DataFrame,
    block_keys: Sequence[str],
    text: str,
    prefer: Sequence[Column | str],
) -> DataFrame:
    """Compare strings directly within small blocks, and fall back to segment bucketing for large blocks."""
    unskewed_entries, skewed_rows = _split_skewed_buckets(
        _bucket_by_block(rows, block_keys, text), text
    )
    pairs = _match_within_buckets(unskewed_entries, block_keys, text)
    if skewed_rows is None:
        return pairs
    return pairs.unionByName(
        _find_pairs_by_segments(checkpoint(skewed_rows), block_keys, text, prefer)
    )


def _find_pairs_by_segments(
    rows: DataFrame,
    block_keys: Sequence[str],
    text: str,
    prefer: Sequence[Column | str],
) -> DataFrame:
    unskewed_entries, skewed_rows = _split_skewed_buckets(
        _bucket_by_segments(rows, block_keys, text), text
    )
    pairs = _match_within_buckets(unskewed_entries, block_keys, text)
    if skewed_rows is None:
        return pairs
    return pairs.unionByName(
        _find_preferred_matches(
            skewed_rows.distinct(), block_keys, text, [*prefer, text]
        )
    )


def _split_skewed_buckets(
    entries: DataFrame, text: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the entries of small buckets and the source rows of skewed buckets (None if no bucket is skewed)."""
    weight = F.sum(greatest(length(col("row")[text]) / USUAL_LENGTH, lit(1))).alias(
        "weight"
    )
    skewed_buckets = checkpoint(
        entries.groupBy("bucket").agg(weight).filter(col("weight") > CROWD)
    )
    if skewed_buckets.isEmpty():
        return entries, None

    joined = lookup_join(entries, skewed_buckets, ["bucket"], spread="row")
    is_skewed = col("weight").isNotNull()
    return joined.filter(~is_skewed), joined.filter(is_skewed).select("row.*")


def _bucket_by_block(
    rows: DataFrame, block_keys: Sequence[str], text: str
) -> DataFrame:
    """Assign each ``row`` to the single ``bucket`` of its block as an indexed (``findable``) entry."""
    return rows.select(
        xxhash64(lit(0), *block_keys).alias("bucket"),
        struct("*").alias("row"),
        _letters(text).alias("letters"),
        lit(True).alias("findable"),
    )


def _bucket_by_segments(
    rows: DataFrame, block_keys: Sequence[str], text: str
) -> DataFrame:
    """Assign each ``row`` to the ``bucket`` of each of its segments as an indexed (``findable``) entry.

    The row also probes every bucket where a string up to two characters shorter (``surplus``) could have
    an intact segment.
    """
    value = col("row")[text]
    length_diff = col("surplus")
    segment = col("piece")
    shift = col("shift")
    shifts = [(0, 0), (1, -1), (1, 0), (1, 1), (2, length_diff)]
    positions = array(
        *(
            struct(lit(i).alias("piece"), lit(offset).alias("shift"))
            for i, offset in shifts
        )
    )
    target_len = length(value) - length_diff
    start, end = (
        (target_len * (segment + step) / PIECES).cast("int") + shift for step in (0, 1)
    )
    # The middle segment is needed only when there is one edit on each side of it.
    is_needed = (segment != 1) | (length_diff - shift <= 1)
    keys = [
        *(col("row")[name] for name in block_keys),
        target_len,
        segment,
        substr(value, start + 1, end - start),
    ]
    is_indexed = (length_diff == 0) & (shift == 0)
    return (
        rows.select(struct("*").alias("row"), _letters(text).alias("letters"))
        .withColumn("surplus", explode(lit(list(range(MAX_EDITS + 1)))))
        .select("*", inline(positions))
        .filter(is_needed & (target_len >= 0) & (start >= 0) & (end <= length(value)))
        .select(
            xxhash64(*keys).alias("bucket"),
            "row",
            "letters",
            is_indexed.alias("findable"),
        )
    )


def _letters(text: str) -> Column:
    """Return a 64-bit mask of the characters in a string. One edit flips at most two bits."""
    return expr(
        f"aggregate(split(`{text}`, ''), 0L, (bits, letter) -> bits | shiftleft(1L, ascii(letter) % 64))"
    )


def _match_within_buckets(
    entries: DataFrame, block_keys: Sequence[str], text: str
) -> DataFrame:
    def alias_side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            "bucket", col("row").alias(name), col("letters").alias(f"{name}_letters")
        )

    left, right = col("one"), col("other")
    has_similar_chars = (
        bit_count(col("one_letters").bitwiseXOR(col("other_letters"))) <= 2 * MAX_EDITS
    )
    # Strings of equal length join in both directions, so only one direction needs comparing.
    is_ordered = (length(left[text]) > length(right[text])) | (left[text] > right[text])
    # When every entry is indexed, both sides are identical and reuse one shuffle.
    candidates = alias_side(entries, "one").join(
        hint_shuffle_join(alias_side(entries.filter("findable"), "other")), "bucket"
    )
    for name in block_keys:
        candidates = candidates.filter(left[name].eqNullSafe(right[name]))
    # If the cheap checks were separate filters, Spark would apply them only after computing the edit distance.
    edit_distance = when(
        has_similar_chars & is_ordered, levenshtein(left[text], right[text], MAX_EDITS)
    )
    matches = candidates.withColumn("edits", edit_distance).filter(col("edits") > 0)
    symmetric_pairs = array(
        struct(left, right), struct(right.alias("one"), left.alias("other"))
    )
    return matches.select(inline(symmetric_pairs), "edits")


def _find_preferred_matches(
    rows: DataFrame,
    block_keys: Sequence[str],
    text: str,
    prefer: Sequence[Column | str],
) -> DataFrame:
    """Find each row's top match within one edit and within two, using edit patterns instead of string comparison."""
    numbered = checkpoint(rows.withColumn("row_no", monotonically_increasing_id()))
    patterns = checkpoint(find_shared_patterns(numbered, block_keys, text).distinct())

    indexed = (
        patterns.filter(~col("seeks"))
        .join(numbered, "row_no")
        .filter(col("pattern.holes") <= col("_reach"))
    )
    top_two = (
        top_n_per_key(indexed, ["pattern"], prefer, 2)
        .groupBy("pattern")
        .agg(collect_list("row_no").alias("top"))
    )
    candidates = lookup_join(
        patterns.filter("seeks"), top_two, ["pattern"], "inner", spread="row_no"
    ).select(
        col("row_no").alias("seeker"),
        col("pattern.holes").alias("edits"),
        explode("top").alias("row_no"),
    )
    matches = candidates.filter(col("seeker") != col("row_no")).distinct()
    best = first_per_key(
        lookup_join(matches, numbered, ["row_no"], "inner", spread="seeker"),
        ["seeker", "edits"],
        prefer,
    )

    # If the top match within two edits is only one edit away, it is also the top match within one.
    row = struct(*rows.columns)
    pairs = first_per_key(best, ["seeker", "row_no"], ["edits"]).select(
        "seeker", row.alias("other"), "edits"
    )
    return pairs.join(
        numbered.select(col("row_no").alias("seeker"), row.alias("one")), "seeker"
    ).drop("seeker")
