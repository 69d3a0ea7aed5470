"""Self-join a corpus on the Jaccard similarity of word shingles, without materializing a row per pair.

1. Exact duplicates are collapsed into one node with a copy count.
2. Nodes that share a MinHash band are grouped into cells by leader: the lowest node they share a band with,
   or their hot bucket leader. Cells are split into blocks of bounded size.
3. Two blocks that share a band form a tile, which is compared in a single task. Candidates are pruned on their
   compact signatures, and texts are fetched only to verify the rest exactly. A tile emits one row per node.
4. Hot buckets are first pruned with the bounds from ``crowds``. These identify a core, whose nodes are all
   linked and only need counting, and a rim, whose nodes cannot link to each other. Tiles skip comparisons
   within either zone.

All intermediate tables grow with the corpus, and duplicates make them deceptively small on disk, so joins use
``hint_shuffle_join`` to avoid a broadcast.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from malthouse.llm.corpus import digest, encode_utf8, exclude_documents
from malthouse.llm.crowds import (
    flag_core_nodes,
    assign_hot_bucket_leaders,
    filter_linkable_entries,
    compute_shared_shingle_ratios,
)
from malthouse.llm.minhash import Pairs, SimilaritySettings
from malthouse.operators.components import connected_components
from malthouse.operators.frames import first_per_key
from malthouse.operators.joins import salted_join, hint_shuffle_join
from malthouse.storage.scratch import scratch_table

# Approximate block size limits, in texts and in shingles. Whichever is reached first applies.
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 1 << 19
# Minimum number of nodes in a hot bucket.
CROWD = 512

# Each leader's nodes are partitioned into these zones, with one cell per zone.
_CORE, _BETWEEN, _RIM = _ZONES = range(3)


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_links`` to other rows, and ``class_id``, the lowest id in its cluster.

    Two rows are linked if the exact Jaccard similarity of their shingles meets the threshold. Texts are tokenized
    on whitespace, ASCII-lowercased and never truncated.

    Rows with null, empty or blank text have no links. Rows with a null id have no links and a null ``class_id``.
    Duplicate rows count as ordinary copies, and different texts with the same id merge their clusters. Other
    columns are ignored, and empty input returns an empty result.
    """
    sketches = scratch_table(_compute_sketches(documents, similarity))
    nodes = scratch_table(
        sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    shared_buckets = scratch_table(_find_shared_buckets(nodes, similarity))
    candidates = shared_buckets.groupBy("node").agg(bool_or("crowded").alias("crowded"))
    members = scratch_table(
        _with_texts(nodes.join(hint_shuffle_join(candidates), "node"), documents)
    )

    shingle_ratios = scratch_table(
        compute_shared_shingle_ratios(members.filter("crowded"), similarity)
    )
    hot_entries = scratch_table(
        filter_linkable_entries(
            shared_buckets.filter("crowded"), shingle_ratios, similarity
        )
    )
    shared_buckets = shared_buckets.filter("NOT crowded").unionByName(hot_entries)
    node_blocks = scratch_table(
        _assign_blocks(
            _assign_cells(shared_buckets, members, shingle_ratios, similarity)
        )
    )
    matches = scratch_table(
        _compare(
            _assign_tiles(shared_buckets, node_blocks), members, similarity
        ).unionByName(_build_core_links(node_blocks))
    )
    return _assign_clusters_to_rows(sketches, nodes, matches)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the rows with the lowest id in each cluster and the rows with a null id, preserving all columns."""
    duplicates = cluster_near_duplicates(documents, similarity).filter(
        col("doc_id") != col("class_id")
    )
    return exclude_documents(
        documents, duplicates.select(col("doc_id").alias("key")), documents["doc_id"]
    )


def _compute_sketches(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    @arrow_udf("n_shingles int, signature binary")
    def sketch(texts: pa.Array) -> pa.Array:
        sketch_type = pa.struct({"n_shingles": pa.int32(), "signature": pa.binary()})
        return pa.array(
            similarity.signatures(text.as_py() for text in texts), sketch_type
        )

    sketches = documents.select(
        "doc_id",
        digest(encode_utf8("text")).alias("digest"),
        sketch(encode_utf8("text")).alias("sketch"),
    )
    return sketches.select("doc_id", "digest", "sketch.*")


def _find_shared_buckets(nodes: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return one row per ``node`` and LSH ``bucket`` it shares with other nodes, with bucket statistics."""
    band_bytes = 2 * similarity.band_rows
    node_bands = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    entries = node_bands.select("node", "n_shingles", bucket.alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("lowest"),
        count("*").alias("nodes"),
        F.min("n_shingles").alias("shortest"),
    )
    buckets = bucket_stats.filter(col("nodes") > 1).withColumn(
        "crowded", col("nodes") >= CROWD
    )
    return salted_join(
        entries.drop("n_shingles"), buckets, ["bucket"], "inner", spread="node"
    )


def _with_texts(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    texts = documents.select(
        col("doc_id").alias("first_id"), encode_utf8("text").alias("text")
    )
    texts = texts.withColumn("digest", digest(col("text")))
    return first_per_key(
        nodes.join(hint_shuffle_join(texts), ["first_id", "digest"]),
        ["first_id", "digest"],
        ["node"],
    )


def _assign_cells(
    shared_buckets: DataFrame,
    members: DataFrame,
    shingle_ratios: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Assign a ``leader`` and ``cell`` to each node that still shares a bucket."""
    leaders = shared_buckets.groupBy("node").agg(F.min("lowest").alias("leader"))
    leaders = scratch_table(
        leaders.join(
            hint_shuffle_join(
                assign_hot_bucket_leaders(shared_buckets.filter("crowded"), leaders)
            ),
            "node",
            "left",
        )
    )
    with_leaders = members.join(hint_shuffle_join(leaders), "node").withColumn(
        "leader", coalesce("crowd_leader", "leader")
    )
    core_flags = flag_core_nodes(
        with_leaders.filter("crowded AND crowd_leader IS NOT NULL"), similarity
    )
    with_bounds = with_leaders.join(hint_shuffle_join(core_flags), "node", "left").join(
        hint_shuffle_join(shingle_ratios.drop("n_shingles")), "node", "left"
    )

    # This is the minimum Dice coefficient of a linked pair, so one node's shared shingle ratio must reach it.
    min_shared_ratio = 2 * similarity.threshold / (1 + similarity.threshold) - 1e-9
    zone = (
        when(col("in_core"), _CORE)
        .when(col("share") < min_shared_ratio, _RIM)
        .otherwise(_BETWEEN)
    )
    node_cells = with_bounds.withColumn("cell", _cell_id(col("leader"), zone))
    return scratch_table(
        node_cells.select("node", "first_id", "copies", "n_shingles", "leader", "cell")
    )


def _cell_id(leader: Column, zone: Column) -> Column:
    return leader * len(_ZONES) + zone


def _is_in_zone(zone: int) -> Column:
    return col("cell") % len(_ZONES) == zone


def _assign_blocks(node_cells: DataFrame) -> DataFrame:
    """Add each node's ``block`` and cell statistics."""
    blocks_needed = greatest(
        count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES
    )
    cell_stats = node_cells.groupBy("cell").agg(
        least(ceil(blocks_needed), count("*")).alias("blocks"),
        F.sum("copies").alias("cell_copies"),
        F.min("first_id").alias("cell_first_id"),
    )
    with_stats = salted_join(node_cells, cell_stats, ["cell"], "inner", spread="node")
    return with_stats.withColumn("block", pmod(F.hash("node"), "blocks"))


def _assign_tiles(shared_buckets: DataFrame, node_blocks: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``tile`` in which it may have a match, with its ``side`` of the tile."""
    entries = shared_buckets.join(hint_shuffle_join(node_blocks), "node")
    block_counts = [
        F.max(when(_is_in_zone(zone), col("blocks")).otherwise(0)).alias(
            f"blocks_{zone}"
        )
        for zone in _ZONES
    ]
    bucket_leaders = entries.groupBy("bucket", col("leader").alias("other_leader")).agg(
        *block_counts
    )

    def get_candidate_blocks(zone: int) -> Column:
        cell = _cell_id(col("other_leader"), lit(zone))
        can_skip = {
            _CORE: col("cell") == cell,
            _BETWEEN: lit(False),
            _RIM: _is_in_zone(_RIM),
        }[zone]
        n_blocks = when(can_skip, 0).otherwise(col(f"blocks_{zone}")).cast("int")
        return transform(
            array_repeat(cell, n_blocks),
            lambda other_cell, block: array(other_cell, block),
        )

    comparisons = (
        salted_join(entries, bucket_leaders, ["bucket"], "inner", spread="node")
        .groupBy("node", "cell", "block", "other_leader")
        .agg(*(F.max(f"blocks_{zone}").alias(f"blocks_{zone}") for zone in _ZONES))
        .withColumn("other", explode(concat(*map(get_candidate_blocks, _ZONES))))
    )
    own_block = array("cell", "block")
    other_block = col("other")
    tile = concat(least(own_block, other_block), greatest(own_block, other_block))
    side = (
        when(own_block < other_block, -1).when(own_block > other_block, 1).otherwise(0)
    )
    return comparisons.select(tile.alias("tile"), "node", side.alias("side"))


def _compare(
    tiles: DataFrame, members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each linked node's link count (``links``) and lowest connected id (``root``) within each tile."""
    min_agreements = similarity.least_agreements()

    def find_candidate_pairs(tile: pa.Table) -> Pairs:
        return similarity.survivors(
            tile["signature"].to_pylist(), tile["side"].to_numpy(), min_agreements
        )

    def prune(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for i, neighbors in find_candidate_pairs(tile):
            is_candidate[i] = is_candidate[neighbors] = True
        return tile.select(["tile", "node", "side"]).filter(is_candidate)

    def verify(tile: pa.Table) -> pa.Table:
        copies = tile["copies"].to_numpy()
        roots = tile["first_id"].to_numpy().copy()
        link_counts = np.zeros(len(tile), np.int64)
        for i, neighbors in similarity.links(
            tile["text"].to_pylist(), find_candidate_pairs(tile)
        ):
            link_counts[i] += copies[neighbors].sum()
            link_counts[neighbors] += copies[i]
            linked_roots = np.append(roots[neighbors], roots[i])
            if linked_roots.min() < linked_roots.max():
                roots[np.isin(roots, linked_roots)] = linked_roots.min()
        matches = pa.table(
            {
                "node": tile["node"],
                "first_id": tile["first_id"],
                "links": link_counts,
                "root": roots,
            }
        )
        return matches.filter(link_counts > 0)

    with_signatures = tiles.join(
        hint_shuffle_join(members.select("node", "signature")), "node"
    )
    candidates = with_signatures.groupBy("tile").applyInArrow(
        prune, "tile array<bigint>, node bigint, side int"
    )
    with_texts = candidates.join(
        hint_shuffle_join(
            members.select("node", "first_id", "copies", "signature", "text")
        ),
        "node",
    )
    return with_texts.groupBy("tile").applyInArrow(
        verify, "node bigint, first_id bigint, links bigint, root bigint"
    )


def _build_core_links(node_blocks: DataFrame) -> DataFrame:
    link_count = (col("cell_copies") - col("copies")).alias("links")
    return node_blocks.filter(_is_in_zone(_CORE)).select(
        "node", "first_id", link_count, col("cell_first_id").alias("root")
    )


def _assign_clusters_to_rows(
    rows: DataFrame, nodes: DataFrame, matches: DataFrame
) -> DataFrame:
    roots = connected_components(matches, "first_id", "root").withColumnRenamed(
        "node", "first_id"
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = (
        nodes.join(hint_shuffle_join(link_counts), "node", "left")
        .join(hint_shuffle_join(roots), "first_id", "left")
        .select(
            "digest",
            coalesce("root", "first_id").alias("class_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    doc_digests = rows.select(
        "doc_id", when(col("doc_id").isNotNull(), col("digest")).alias("digest")
    )
    return salted_join(
        doc_digests, clusters, ["digest"], "left", spread="doc_id"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
