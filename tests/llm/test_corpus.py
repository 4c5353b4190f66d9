"""Tests for the row numbering, block processing and tokenization shared by all operators."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import corpus as corpus_module
from starloom.llm.blocks import map_blocks, values
from starloom.llm.corpus import Corpus
from starloom.llm.tokens import WordTokens, shingle_hashes, shingles
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    sort_rows,
    create_documents_df,
    sort_in_corpus_order,
    create_edge_case_documents_df,
)
from tests.plans import LARGE_SCALE_CONF, get_physical_plan, settings
from tests.samples import create_df

TEXT_FRAGMENTS = [
    b"a",
    b"b",
    b"\0",
    b" ",
    b"\n",
    b"\x0b",
    b"\x85",
    b"\x1c",
    b"aaaaaaaa",
    b"a" * 31,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map(b"".join), max_size=6
)


def test_unique_integer_ids_are_reused_as_row_numbers(spark):
    corpus = Corpus.of(
        create_df(spark, "text string, doc_id int", [("a", 7), (None, -2)])
    )
    assert not corpus.renumbered
    assert sort_rows(corpus.texts) == [(-2, ""), (7, "a")]


def test_null_and_duplicate_ids_are_numbered_in_corpus_order(spark):
    corpus = Corpus.of(create_edge_case_documents_df(spark))
    numbered_rows = (
        corpus.rows.orderBy("row").select("row", corpus.id, corpus.text).collect()
    )
    expected = [
        (i, row[0], row[1] or "")
        for i, row in enumerate(sort_in_corpus_order(EDGE_CASE_ROWS), 1)
    ]
    assert list(map(tuple, numbered_rows)) == expected


def test_supports_string_ids(spark):
    corpus = Corpus.of(
        create_df(spark, "doc_id string, text string", [("b", "x"), ("a", "y")])
    )
    assert sort_rows(corpus.with_ids(corpus.texts.filter("row = 1"), "row")) == [
        ("a", "y")
    ]


@pytest.mark.parametrize("limit, broadcast", [(2, True), (1, False)])
def test_row_numbers_are_broadcast_only_up_to_the_limit(
    spark, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(corpus_module, "BROADCAST_ROWS", limit)
    corpus = Corpus.of(create_documents_df(spark, "abc"))
    row_numbers_df = create_df(spark, "row bigint", [(0,), (2,)])
    with settings(spark, LARGE_SCALE_CONF):
        matched_df = corpus.with_texts(row_numbers_df)
        unmatched_df = corpus.without(row_numbers_df)
        assert [
            "Broadcast" in get_physical_plan(df) for df in (matched_df, unmatched_df)
        ] == [broadcast] * 2
        assert (sort_rows(matched_df), sort_rows(unmatched_df)) == (
            [(0, "a"), (2, "c")],
            [(1, "b")],
        )


def test_blocks_keep_groups_intact_across_arrow_batches(spark):
    rng = random.Random(2)
    groups = sorted(rng.choices(range(40), k=600))
    df = create_df(
        spark, "group bigint, text string", [(group, "x" * 84) for group in groups]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "700b"}):
        blocks = map_blocks(
            df.coalesce(1),
            lambda block: {"groups": [values(block, "group")]},
            "groups array<long>",
            block_bytes=3000,
            together="group",
        ).collect()
    assert [group for block in blocks for group in block.groups] == groups
    assert sum(len(set(block.groups)) for block in blocks) == len(set(groups))
    assert len(blocks) > 10


@given(TEXTS)
def test_hashes_and_symbols_map_one_to_one_to_words(texts):
    tokens = WordTokens([*texts, b"z"])
    expected = b" ".join([*texts, b"z"]).split()
    for token_ids in (tokens.hashes(), tokens.symbols()):
        assert len(token_ids) == len(expected)
        assert (
            len(set(zip(token_ids, expected)))
            == len(set(token_ids))
            == len(set(expected))
        )


@given(TEXTS, st.integers(1, 6))
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed_sets = [set(hashes.tolist()) for hashes in shingle_hashes(texts, width)]
    raw_sets = [shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed_sets, raw_sets)
    )
    assert actual == expected
