"""Tests for suffix array and suffix tree deduplication, and their sharding, against brute force."""

import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from starloom.llm import repeats, suffix_array, suffix_tree
from starloom.llm.suffix_array import (
    DIFFERENCE_COVER,
    PERIOD,
    BlockwiseSuffixArray,
    remove_repeated_bytes,
)
from starloom.llm.suffix_tree import partition_by_prefix, remove_repeated_words
from tests.compare import assert_results_equal
from tests.llm.brute_force import (
    flag_duplicate_windows,
    remove_spans,
    find_duplicate_spans,
    tokenize,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    sort_rows,
    create_documents_df,
    run_duckdb_query,
    sort_in_corpus_order,
    create_edge_case_documents_df,
    generate_text,
    sha256,
)


def texts_strategy(*fragments):
    text = st.lists(st.sampled_from(fragments), min_size=1, max_size=30).map(b"".join)
    return st.lists(text, min_size=1, max_size=5)


BYTE_TEXTS = texts_strategy(
    b"a", b"b", b"\0", b"\xff", b"ab" * 17, b"a" * 45, b"\0" * 40
)
WORD_TEXTS = texts_strategy(b"a ", b"b\n", b"ab  ", b"a b " * 6, b"a " * 11)


def expected_rows(ids, sequences, window, detokenize):
    return [
        (
            doc_id,
            len(tokens),
            sum(end - start for start, end in spans),
            spans,
            detokenize(remove_spans(tokens, spans)),
        )
        for doc_id, tokens, spans in zip(
            ids, sequences, find_duplicate_spans(sequences, window)
        )
    ]


def assert_bytes_removed(result, ids, texts, window=100):
    actual = [
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept))
        for row in result.collect()
    ]
    sequences = [(text or "").encode() for text in texts]
    assert sort_rows(actual) == sort_rows(expected_rows(ids, sequences, window, bytes))


def assert_words_removed(result, ids, texts, window=20):
    actual = [
        (*row[:3], list(map(tuple, row.spans)), row.text) for row in result.collect()
    ]
    sequences = [tokenize(text or "") for text in texts]
    assert sort_rows(actual) == sort_rows(
        expected_rows(ids, sequences, window, " ".join)
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(BYTE_TEXTS, st.sampled_from([1, 7, 33, 100, 150]), st.sampled_from([16, 1000]))
def test_buckets_form_a_sorted_suffix_array(texts, depth, bucket_size):
    index = BlockwiseSuffixArray(texts, depth)
    offsets = [
        offset for bucket in index.sorted_buckets(bucket_size) for offset in bucket
    ]
    actual = [index.data[offset : offset + depth] for offset in offsets]
    assert actual == sorted(
        t[i : i + depth] for t in texts for i in range(len(t) - depth + 1)
    )


@settings(deadline=None)
@given(BYTE_TEXTS, st.sampled_from([1, 7, 33, 100]))
@example([b"a"], 100)
def test_suffix_array_flags_duplicate_windows(texts, window):
    assert suffix_array.later_windows(texts, window).tolist() == sum(
        flag_duplicate_windows(texts, window), []
    )


@settings(deadline=None)
@given(WORD_TEXTS, st.sampled_from([1, 3, 20]), st.sampled_from([2, 9, 1000]))
def test_suffix_tree_flags_duplicate_windows(texts, window, max_leaves):
    expected = sum(
        flag_duplicate_windows([tuple(text.split()) for text in texts], window), []
    )
    assert suffix_tree.later_windows(texts, window, max_leaves).tolist() == expected


def test_frequent_words_get_longer_prefixes_to_limit_group_size():
    symbols = np.random.default_rng(3).zipf(2, 20_020)
    groups = list(partition_by_prefix(symbols, np.arange(20_000), 20, 500))
    assert sorted(np.concatenate([group.leaves for group in groups])) == list(
        range(20_000)
    )
    assert max(len(group.leaves) for group in groups) < 1000
    assert len({group.depth for group in groups}) > 4


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_handles_edge_case_rows_and_empty_corpus(spark, rows):
    ids, texts = ([row[i] for row in sort_in_corpus_order(rows)] for i in (0, 1))
    assert_bytes_removed(
        remove_repeated_bytes(create_edge_case_documents_df(spark, rows)), ids, texts
    )
    assert_words_removed(
        remove_repeated_words(create_edge_case_documents_df(spark, rows)), ids, texts
    )


@pytest.mark.parametrize(
    "remove, window, group_size, assert_removed",
    [
        (remove_repeated_bytes, 100, 3000, assert_bytes_removed),
        (remove_repeated_words, 20, 600, assert_words_removed),
    ],
)
def test_skewed_anchor_is_salted_without_missing_duplicates(
    spark, remove, window, group_size, assert_removed
):
    rng = random.Random(4)
    duplicate_text = generate_text(rng, 40)
    phrase = generate_text(rng, 13)
    contexts = [generate_text(rng, 7) for _ in range(9)]
    texts = [duplicate_text] * 60 + [
        " ".join([a, phrase, b]) for a in contexts for b in contexts
    ]
    rng.shuffle(texts)
    with patch.object(
        repeats, "_shared_pieces", wraps=repeats._shared_pieces
    ) as shared_pieces_spy:
        result_df = remove(create_documents_df(spark, texts), window, group_size)
    assert shared_pieces_spy.call_count > 1
    assert_removed(result_df, range(len(texts)), texts)


def test_run_suffix_array_dedup_matches_brute_force(spark, corpus_folder, corpus_texts):
    sequences = [text.encode() for text in corpus_texts]
    expected = expected_rows(range(len(sequences)), sequences, 100, bytes)
    summary = [(*row[:3], len(row[3]), sha256(row[4])) for row in expected]
    assert sort_rows(
        suffix_array.run_suffix_array_dedup(spark, corpus_folder)
    ) == sort_rows(summary)


def test_run_substring_dedup_matches_sql(spark, odd_corpus_folder):
    expected = run_duckdb_query(
        odd_corpus_folder, "documents", suffix_tree.REPEATED_WORDS_SQL
    )
    assert_results_equal(
        suffix_tree.run_substring_dedup(spark, odd_corpus_folder), expected
    )
