"""Tests for decontamination against the exact containment of every item in every document."""

import random
import re

import pyarrow.parquet as pq
import pytest

from starloom.llm import decontamination
from starloom.llm.decontamination import detect_contamination, drop_contaminated
from tests.llm.brute_force import shingle_set, tokenize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_filtered,
    sort_rows,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
    perturb_text,
)
from tests.samples import create_df

ITEM_COLUMNS = "item_id bigint, text string"


def normalize_text(text):
    return re.sub(r"[!-/:-@\[-`{-~]", " ", (text or "").lower())


def share_a_passage(*texts):
    """Check for a shared 13-gram. One text may skip a word, or both may at the same offset."""
    tokenized_texts = [tokenize(normalize_text(text)) for text in texts]
    for gap in range(1, 13):
        a, b = (
            {tokens[i : i + 13] for i in range(len(tokens) - 12)}
            | {
                tokens[i : i + gap] + tokens[i + gap + 1 : i + 14]
                for i in range(len(tokens) - 13)
            }
            for tokens in tokenized_texts
        )
        if a & b:
            return True
    return False


def expected_findings(docs, items, passages=True):
    def get_shingles(text):
        return shingle_set(normalize_text(text))

    shingled_items = [
        (item_id, get_shingles(text), text)
        for item_id, text in items
        if get_shingles(text)
    ]
    findings = []
    for doc_id, text, *_ in docs:
        doc_shingles = get_shingles(text)
        scores = [
            (item_id, len(shingles & doc_shingles) / len(shingles), item_text)
            for item_id, shingles, item_text in shingled_items
        ]
        matches = [
            (item_id, containment)
            for item_id, containment, item_text in scores
            if containment >= 0.75
            or (passages and containment and share_a_passage(text, item_text))
        ]
        item_ids = sorted({item_id for item_id, _ in matches} - {None})
        findings.append(
            (
                doc_id,
                bool(matches),
                item_ids,
                max((s for _, s in matches), default=None),
            )
        )
    return findings


@pytest.mark.parametrize(
    "bitmap_words", [1, 2**20], ids=["full bitmap", "sparse bitmap"]
)
def test_detects_items_of_all_sizes_at_or_above_threshold(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(decontamination, "_MAX_BITMAP_WORDS", bitmap_words)
    rng = random.Random(10)
    items = [
        generate_text(rng, size) for size in (5, 8, 12, 19, 20, 35, 36, 60, 140, 700)
    ]
    texts = [f"{generate_text(rng, 20_000)} {items[0].upper()}! {items[3]}"]
    for item in items:
        words = item.split()
        texts += [
            " ".join(words[: len(words) * pct // 100]) for pct in (60, 75, 78, 82, 90)
        ]
        texts += [
            perturb_text(rng, item, rng.randint(0, len(words) // 14)) for _ in range(6)
        ]
        texts.append(
            " ".join(
                [*words[len(words) // 2 :], "apart", *words[: len(words) // 2 + 4]]
            )
        )
    texts = [
        f"{generate_text(rng, 50)}\n{text}\n{generate_text(rng, 300)}" for text in texts
    ]
    expected = expected_findings(
        enumerate(texts), list(enumerate(items)), passages=False
    )
    assert 40 < sum(row[1] for row in expected) < len(texts) - 20
    docs_df = create_documents_df(spark, texts)
    benchmark_df = create_df(spark, ITEM_COLUMNS, enumerate(items))
    assert sort_rows(
        detect_contamination(docs_df, benchmark_df, passage_words=None)
    ) == sort_rows(expected)
    expected_with_passages = expected_findings(enumerate(texts), list(enumerate(items)))
    assert sort_rows(detect_contamination(docs_df, benchmark_df)) == sort_rows(
        expected_with_passages
    )


def test_item_excerpts_and_single_word_edits_count_as_contamination(spark):
    rng = random.Random(23)
    long_item = generate_text(rng, 60).split()
    short_item = generate_text(rng, 15).split()
    # Synthetic test data, deliberately truncated and corrupted.
    clean = [
        long_item[20:32],
        [*long_item[:6], "other", *long_item[7:13]],
        [*long_item[:7], "x", "y", *long_item[9:16]],
    ]
    contaminated = [long_item[:13], long_item[20:33], long_item[-13:], long_item[10:43]]
    for i in range(len(short_item)):
        for replacement in ([], ["other"], ["other", short_item[i]]):
            contaminated.append([*short_item[:i], *replacement, *short_item[i + 1 :]])
    texts = [f"before {' '.join(passage)} after" for passage in clean + contaminated]
    benchmark_df = create_df(
        spark, ITEM_COLUMNS, enumerate(map(" ".join, (long_item, short_item)))
    )
    clean_df = drop_contaminated(create_documents_df(spark, texts), benchmark_df)
    assert sort_rows(clean_df) == sort_rows(enumerate(texts[: len(clean)]))


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    article = EDGE_CASE_ROWS[0][1]
    other_text = EDGE_CASE_ROWS[6][1]
    items = [
        (1, article),
        (1, article),
        (2, None),
        (3, " "),
        (4, "One."),
        (5, "la"),
        (None, other_text),
    ]
    docs_df = create_edge_case_documents_df(spark)
    benchmark_df = create_df(spark, ITEM_COLUMNS, items)
    expected = expected_findings(EDGE_CASE_ROWS, items)
    assert sort_rows(detect_contamination(docs_df, benchmark_df)) == sort_rows(expected)
    clean_rows = [
        row for row, finding in zip(EDGE_CASE_ROWS, expected) if not finding[1]
    ]
    assert_filtered(drop_contaminated(docs_df, benchmark_df), clean_rows)


@pytest.mark.parametrize(
    "texts, items", [([], [(1, "a b c d e")]), (["a b c d e"], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, texts, items):
    result_df = detect_contamination(
        create_documents_df(spark, texts), create_df(spark, ITEM_COLUMNS, items)
    )
    assert sort_rows(result_df) == [(0, False, [], None)] * len(texts)


def test_run_decontamination_matches_brute_force(spark, corpus_folder, corpus_texts):
    items = list(
        zip(*pq.read_table(f"{corpus_folder}/benchmark.parquet").to_pydict().values())
    )
    expected = expected_findings(enumerate(corpus_texts), items)
    assert any(row[1] for row in expected)
    assert sort_rows(
        decontamination.run_decontamination(spark, corpus_folder)
    ) == sort_rows(expected)
