"""Edit patterns that match strings within edit distance two without pairwise comparison.

Two such strings differ only at the end of their common prefix and the start of their common suffix. Each of these
positions is a branch point in a trie of the strings, read forwards or backwards. A string that leaves the majority
branch is edited there by deleting its character, substituting the majority character or inserting it. With at most
one edit from each end, both strings reduce to the same variant.

A minority branch holds at most half the strings at its branch point, so a string of any length takes at most log2(n).
See Cole, Gottlieb and Lewenstein, "Dictionary Matching and Indexing with Errors and Don't Cares" (2004).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    inline,
    least,
    left,
    length,
    lit,
    md5,
    posexplode,
    reverse,
    right,
    sequence,
    struct,
    substr,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from malthouse.operators.joins import lookup_join
from malthouse.storage.scratch import checkpoint

# Edit labels encode position and edit type, starting at 1. These sentinels mean "no edit" and "any edit".
_NONE, _ANY = 0, -1
_NUM_EDIT_TYPES = 5
# Prefixes are hashed in segments of this length, so that few of them need to be hashed in full.
_SEGMENT_LENGTH = 64
# Skew threshold: the rows of a variant are co-located in one task only up to this count.
MAX_ROWS_PER_VARIANT = 256


def find_shared_patterns(
    df: DataFrame, block_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return each ``pattern`` that a row probes (``seeks`` is true) or is indexed under. ``row_no`` must be unique.

    A pattern's ``holes`` field is its edit budget. Two rows of a block are within that many edits if and only if one
    probes such a pattern and the other is indexed under it. Patterns that match no pair of rows may be omitted.
    """
    with_branches = df.join(
        _find_minority_branches(df, block_keys, text_col), "row_no", "left"
    )
    # A short hash is enough to prune unshared variants. Collisions are harmless, as patterns carry the full hash.
    variants = checkpoint(
        _generate_variants(with_branches, block_keys, text_col)
    ).withColumn("tag", xxhash64("variant"))
    is_shared = (F.min("row_no") < F.max("row_no")).alias("shared")
    shared = (
        variants.groupBy("tag")
        .agg(count("*").alias("holders"), is_shared)
        .filter("shared")
        .drop("shared")
    )
    return _filter_matching_patterns(
        lookup_join(variants, shared, ["tag"], "inner", spread="row_no")
    )


def _filter_matching_patterns(variants: DataFrame) -> DataFrame:
    """Keep patterns that match two rows, filtering within each variant's partition to avoid shuffling the rest.

    A skewed variant (many ``holders``) is salted across all tasks instead, and keeps all its patterns.
    """
    salt = when(col("holders") > MAX_ROWS_PER_VARIANT, col("row_no"))
    patterns = _with_patterns(
        variants.withColumn("lane", salt).repartition("tag", "lane")
    )
    window = Window.partitionBy("tag", "lane", "pattern")
    is_shared, has_both_roles = (
        F.min(name).over(window) < F.max(name).over(window)
        for name in ("row_no", "seeks")
    )
    matched = patterns.withColumn("met", is_shared & has_both_roles).filter(
        col("met") | col("lane").isNotNull()
    )
    return matched.select("row_no", "seeks", "pattern")


def _find_minority_branches(
    df: DataFrame, block_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Find each row's prefix and suffix branch points where it differs from the majority (``usual``) character."""
    directions = posexplode(array(text_col, reverse(text_col))).alias(
        "backwards", "reading"
    )
    segments = (
        df.select("row_no", xxhash64(lit(0), *block_keys).alias("block"), directions)
        .withColumn(
            "start", explode(sequence(lit(0), length("reading"), lit(_SEGMENT_LENGTH)))
        )
        .withColumn("before", xxhash64("block", "backwards", left("reading", "start")))
        .withColumn(
            "stretch", substr("reading", col("start") + 1, lit(_SEGMENT_LENGTH))
        )
        .withColumn(
            "step",
            explode(
                sequence(lit(0), least(length("stretch"), lit(_SEGMENT_LENGTH - 1)))
            ),
        )
    )
    prefixes = segments.select(
        "row_no",
        "backwards",
        (col("start") + col("step")).alias("depth"),
        xxhash64("before", left("stretch", "step")).alias("stem"),
        substr("stretch", col("step") + 1, lit(1)).alias("next"),
    )
    branches = prefixes.groupBy("stem", "next").count().groupBy("stem")
    trie_nodes = branches.agg(
        F.max(struct("count", "next"))["next"].alias("usual"), count("*").alias("ways")
    )
    branch_points = lookup_join(
        prefixes, trie_nodes.filter(col("ways") > 1), ["stem"], "inner", spread="row_no"
    )
    agg_exprs = [
        collect_list(
            when(col("backwards") == direction, struct("depth", "usual"))
        ).alias(name)
        for direction, name in enumerate(("head_forks", "tail_forks"))
    ]
    return (
        branch_points.filter(col("next") != col("usual"))
        .groupBy("row_no")
        .agg(*agg_exprs)
    )


def _candidate_edits(branches_col: str, text_col: str, doubles: bool) -> Column:
    """List all edits at the branch points, plus a no-op. Each swaps ``taken`` characters at ``depth`` for ``put``."""

    def make_edit(
        label: Column,
        depth: Column,
        num_deleted: int,
        inserted: Column,
        is_double: bool,
    ) -> Column:
        fields = {
            "label": label,
            "depth": depth,
            "taken": lit(num_deleted),
            "put": inserted,
            "double": lit(is_double),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def make_node_edits(node: Column) -> Column:
        ops = [(1, lit(""), False), (1, node.usual, False), (0, node.usual, False)]
        if doubles:
            # Two extra characters inside a repeated sequence make the common prefix and suffix overlap. Both are
            # then edited in one step, and the second is always the character before the branch point.
            ops += [
                (2, lit(""), True),
                (0, concat(node.usual, substr(text_col, node.depth, lit(1))), True),
            ]
        return array(
            *(
                make_edit(node.depth * _NUM_EDIT_TYPES + n, node.depth, *op)
                for n, op in enumerate(ops, 1)
            )
        )

    edits = flatten(transform(coalesce(branches_col, array()), make_node_edits))
    return array_append(edits, make_edit(lit(_NONE), lit(0), 0, lit(""), False))


def _generate_variants(
    df: DataFrame, block_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Generate each row's ``variant`` hashes, with the labels of the ``head`` and ``tail`` edits applied."""
    head, tail = col("_head"), col("_tail")
    start = head.depth + head.taken
    middle_len = length(text_col) - head.depth - head.taken - tail.depth - tail.taken
    middle = substr(text_col, start + 1, middle_len)
    edited_text = concat(
        left(text_col, head.depth),
        head.put,
        middle,
        tail.put,
        right(text_col, tail.depth),
    )
    return (
        df.withColumn(
            "_head", explode(_candidate_edits("head_forks", text_col, doubles=True))
        )
        .withColumn(
            "_tail", explode(_candidate_edits("tail_forks", text_col, doubles=False))
        )
        .filter((middle_len >= 0) & (~head.double | (tail.label == _NONE)))
        .select(
            "row_no",
            unhex(md5(concat(to_json(struct(lit(0), *block_keys)), edited_text))).alias(
                "variant"
            ),
            head.label.alias("head"),
            when(head.double, head.label).otherwise(tail.label).alias("tail"),
        )
    )


def _with_patterns(variants: DataFrame) -> DataFrame:
    """Explode each variant into its probe and index patterns.

    At each end, two rows are at most one edit apart if they have the same edit there or one of them has none.
    """

    def make_pattern(
        is_probe: bool, max_edits: int, head: Column, tail: Column
    ) -> Column:
        pattern = struct(
            col("variant"),
            lit(max_edits).alias("holes"),
            head.alias("head"),
            tail.alias("tail"),
        )
        return struct(lit(is_probe).alias("seeks"), pattern.alias("pattern"))

    def get_labels(side: str, is_probe: bool) -> list[Column]:
        edit_label = col(side)
        if is_probe:
            return [
                when(edit_label == _NONE, _ANY).otherwise(label)
                for label in (edit_label, lit(_NONE))
            ]
        return [edit_label, lit(_ANY)]

    patterns = []
    for is_probe in (True, False):
        for head in get_labels("head", is_probe):
            patterns += [
                make_pattern(is_probe, 2, head, tail)
                for tail in get_labels("tail", is_probe)
            ]
            patterns.append(
                when(col("tail") == _NONE, make_pattern(is_probe, 1, head, lit(_NONE)))
            )
    return variants.select("*", inline(array_distinct(array_compact(array(*patterns)))))
