"""Tests for the corpus queries on the sample tables."""

import re
from collections import Counter

import duckdb
import pytest

from malthouse.llm import queries
from malthouse.llm.sql import LINE_DEDUP
from tests.llm.support import split_words
from tests.llm.test_jaccard_join import brute_force_jaccard_clusters
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def texts(sample_data) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_data, "documents")
    }


def test_line_dedup_matches_sql_without_python_udfs(spark, sample_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_data}/documents.parquet").create_view("documents")
        expected = conn.sql(LINE_DEDUP).to_arrow_table()
    result_df = queries.line_dedup(spark, sample_data)
    assert_same_rows(result_df, expected)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_license_scan_finds_license_mentions_without_python_udfs(
    spark, sample_data, texts
):
    result_df = queries.license_scan(spark, sample_data)
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)license|rights reserved", text)
    }
    assert {row.doc_id for row in result_df.collect()} == expected_ids
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_source_mix_approximately_preserves_total_word_count(spark, sample_data, texts):
    rows = queries.source_mix(spark, sample_data).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.02
    )
    assert all(
        row.taken == row.size * len(row.positions) <= 3 * row.size for row in rows
    )


def test_jaccard_join_matches_brute_force(spark, sample_data, texts):
    assert collect_sorted_rows(
        queries.jaccard_join(spark, sample_data)
    ) == brute_force_jaccard_clusters(list(texts.items()))


def test_lm_scores_are_higher_for_high_quality_held_out_documents(spark, sample_data):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_data, "labels")
    }
    score_totals, token_counts = Counter(), Counter()
    for row in queries.lm_scores(spark, sample_data).where("held_out").collect():
        score_totals[quality_by_id.get(row.doc_id)] += row.score
        token_counts[quality_by_id.get(row.doc_id)] += row.n_tokens
    assert score_totals[1] / token_counts[1] > score_totals[0] / token_counts[0] + 1


def test_shard_plan_balances_bytes(spark, sample_data):
    sizes = dict(
        collect_sorted_rows(
            queries.shard_plan(spark, sample_data).groupBy("shard").sum("size")
        )
    )
    assert list(sizes) == list(range(16)) and max(sizes.values()) < 1.03 * min(
        sizes.values()
    )


def test_benchmark_leaks_flags_documents_containing_benchmark_items(
    spark, sample_data, texts
):
    items = {
        row["item_id"]: row["text"].lower()
        for row in read_table_rows(sample_data, "benchmark")
    }
    item_ids_by_doc = {
        doc_id: sorted(item_id for item_id in items if items[item_id] in text.lower())
        for doc_id, text in texts.items()
    }
    expected = sorted(
        (doc_id, bool(item_ids), item_ids)
        for doc_id, item_ids in item_ids_by_doc.items()
    )
    assert collect_sorted_rows(queries.benchmark_leaks(spark, sample_data)) == expected


def test_quality_verdicts_match_labels_when_base_rules_pass(spark, sample_data):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_data, "labels")
    }
    predictions = (
        queries.quality_verdicts(spark, sample_data).where("NOT base_failed").collect()
    )
    assert all(
        row.kept == quality_by_id[row.doc_id]
        for row in predictions
        if row.doc_id in quality_by_id
    )
