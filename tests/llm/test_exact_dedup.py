"""Tests for radix-partitioned exact deduplication against a group-by on the full text."""

from collections import Counter

from starloom.llm import exact_dedup
from tests.compare import assert_results_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_filtered,
    sort_rows,
    create_documents_df,
    run_duckdb_query,
    create_edge_case_documents_df,
)


def test_duplicate_groups_match_sql_on_edge_case_rows(spark, odd_corpus_folder):
    expected = run_duckdb_query(
        odd_corpus_folder, "documents", exact_dedup.EXACT_DUPLICATES_SQL
    )
    assert_results_equal(
        exact_dedup.run_exact_dedup(spark, odd_corpus_folder), expected
    )


def test_distinguishes_texts_that_differ_at_radix_digit_boundaries(spark):
    offsets = [0, 63, 64, 65, 1087, 1088, 1089, 17_471, 17_472, 19_999]
    modified = ["a" * offset + "b" + "a" * (19_999 - offset) for offset in offsets]
    truncated = ["a" * offset for offset in offsets]
    texts = [
        *modified,
        *modified[::2],
        *truncated,
        *truncated,
        *["a" * 20_000] * 40,
        "é",
        "é",
    ]
    max_ids = {text: i for i, text in enumerate(texts)}
    counts = Counter(texts)
    expected = [
        (i, max_ids[text], counts[text], i == max_ids[text])
        for i, text in enumerate(texts)
    ]
    assert sort_rows(
        exact_dedup.find_exact_duplicates(create_documents_df(spark, texts))
    ) == sort_rows(expected)


def test_deduplication_keeps_largest_id_and_preserves_columns(spark):
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0] or 0)
    )
    expected_by_text = {row[1] or "": row for row in sorted_rows}
    assert_filtered(
        exact_dedup.drop_exact_duplicates(create_edge_case_documents_df(spark)),
        expected_by_text.values(),
    )


def test_handles_empty_corpus(spark):
    assert exact_dedup.find_exact_duplicates(
        create_edge_case_documents_df(spark, [])
    ).isEmpty()
