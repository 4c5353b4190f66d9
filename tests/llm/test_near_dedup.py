"""Tests for HyperMinHash and near-duplicate grouping against exact pairwise Jaccard similarity."""

import random
from dataclasses import replace

import numpy as np
import pytest

from starloom.llm import hyperminhash, near_dedup
from tests.llm.brute_force import shingle_set, similar_pairs, connected_components
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_filtered,
    sort_rows,
    create_documents_df,
    sort_in_corpus_order,
    create_edge_case_documents_df,
    generate_text,
    perturb_text,
)
from tests.plans import measure_shuffle


def expected_groups(ids, texts):
    shingle_sets = [shingle_set(text or "") for text in texts]
    roots = connected_components(len(shingle_sets), similar_pairs(shingle_sets))
    return [
        (ids[i], len(shingle_sets[i]), ids[root], i == root)
        for i, root in enumerate(roots)
    ]


def generate_sketch_pairs(num_pairs, num_shared, num_unique):
    """Sketch random set pairs with ``num_shared`` common hashes and ``num_unique`` more per set."""
    hashes = np.random.default_rng(6).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
    )
    sides = hashes[:, : num_shared + num_unique], hashes[:, num_unique:]
    return (hyperminhash.sketches(list(np.sort(side))) for side in sides)


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    hashes = np.array([3 << 56 | 0b11011 << 48, 3 << 56 | 1 << 55], np.uint64)
    registers = hyperminhash.sketches([hashes])["registers"][0]
    assert dict(zip(*np.nonzero(registers), registers[registers > 0])) == {
        3: 4 << 10 | 0b1011 << 6
    }


@pytest.mark.parametrize(
    "common, own", [(6, 1), (60, 10), (600, 100), (6000, 1000), (500, 750)]
)
def test_jaccard_estimates_are_unbiased(common, own):
    estimates = np.diag(
        hyperminhash.estimate_jaccard(*generate_sketch_pairs(200, common, own))[0]
    )
    assert estimates.mean() == pytest.approx(common / (common + 2 * own), abs=0.01)
    assert estimates.std() < 0.04


def test_jaccard_estimates_correct_for_register_collisions():
    left, right = generate_sketch_pairs(200, 0, 3000)
    collision_rate = (left["registers"][:, None] == right["registers"][None]).mean()
    assert (
        abs(hyperminhash.estimate_jaccard(left, right)[0].mean()) < 0.1 * collision_rate
    )


@pytest.mark.parametrize("own", [1, 5, 50, 500])
def test_pairs_at_threshold_share_an_lsh_band(own):
    rows_per_band = near_dedup.rows_per_band(0.75)
    a, b = (
        hyperminhash.band_keys(s["registers"], rows_per_band)
        for s in generate_sketch_pairs(1000, 6 * own, own)
    )
    assert (a == b).any(axis=1).all()


def test_groups_transitive_near_duplicates_around_threshold(spark):
    rng, texts = random.Random(7), []
    for size in (12, 40, 120, 400):
        variants = [generate_text(rng, size)]
        for _ in range(25):
            num_edits = rng.randint(0, 1 + size // 20)
            variants.append(perturb_text(rng, rng.choice(variants), num_edits))
        texts += variants
    # Sharing 3 of 4 shingles is exactly at the threshold; 2 of 3 is below it.
    texts += [
        "a b c d e f g",
        "A b c d e f\tg h",
        "n o p q r s",
        "n o p q r s t",
        "É x",
        "é x",
    ]
    rng.shuffle(texts)
    expected = expected_groups(range(len(texts)), texts)
    assert sort_rows(
        near_dedup.find_near_duplicates(create_documents_df(spark, texts))
    ) == sort_rows(expected)


def test_avoids_pairwise_verification_of_variants_just_below_threshold(
    spark, monkeypatch
):
    confirm_calls = spark.sparkContext.accumulator(0)
    matcher = near_dedup._matcher(0.75, 5)

    def confirm_spy(a, b):
        confirm_calls.add(1)
        return matcher.confirm(a, b)

    monkeypatch.setattr(
        near_dedup, "_matcher", lambda *_: replace(matcher, confirm=confirm_spy)
    )
    # With 20-word suffixes, pairs share 120 of 160 shingles (the threshold); 21 words fall below.
    prefix = [f"w{i}" for i in range(124)]
    suffixes = [[f"e{n}x{i}" for i in range(21 if n % 20 else 20)] for n in range(100)]
    texts = [" ".join(prefix + suffix) for suffix in suffixes] + [None, ""]
    expected = expected_groups(range(len(texts)), texts)
    assert sum(not is_canonical for *_, is_canonical in expected) == 4
    assert sort_rows(
        near_dedup.find_near_duplicates(create_documents_df(spark, texts))
    ) == sort_rows(expected)
    assert confirm_calls.value < 15 * len(texts)


def test_singleton_bands_are_shuffled_once(spark):
    texts = [" ".join(f"d{n}x{i}" for i in range(30)) for n in range(300)]
    docs_df = create_documents_df(spark, [*texts, texts[0] + " more"])
    num_bands = hyperminhash.BUCKETS // near_dedup.rows_per_band(0.75)
    shuffle_metrics = measure_shuffle(
        spark, lambda: near_dedup.find_near_duplicates(docs_df)
    )
    assert shuffle_metrics.rows < 1.5 * num_bands * len(texts)


def test_run_near_dedup_matches_brute_force(spark, corpus_folder, corpus_texts):
    expected = expected_groups(range(len(corpus_texts)), corpus_texts)
    assert sort_rows(near_dedup.run_near_dedup(spark, corpus_folder)) == sort_rows(
        expected
    )


def test_handles_edge_case_rows(spark):
    sorted_rows = sort_in_corpus_order(EDGE_CASE_ROWS)
    ids, texts, _ = zip(*sorted_rows)
    expected = expected_groups(ids, texts)
    assert sort_rows(
        near_dedup.find_near_duplicates(create_edge_case_documents_df(spark))
    ) == sort_rows(expected)
    deduplicated_rows = [
        row for row, assignment in zip(sorted_rows, expected) if assignment[-1]
    ]
    assert_filtered(
        near_dedup.drop_near_duplicates(create_edge_case_documents_df(spark)),
        deduplicated_rows,
    )


def test_handles_empty_corpus(spark):
    assert near_dedup.find_near_duplicates(
        create_edge_case_documents_df(spark, [])
    ).isEmpty()
