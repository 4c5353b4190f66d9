"""Tests for source mixing: targets against exact fractions, thresholds against a sort by hash."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from starloom.llm.mixing import build_mix_plan, mix_sources, run_source_mixing
from tests.llm.brute_force import tokenize
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    sort_rows,
    create_edge_case_documents_df,
)
from tests.samples import create_df


def create_sized_documents_df(spark, sources_and_sizes):
    rows = [
        (i, "w " * size, source) for i, (source, size) in enumerate(sources_and_sizes)
    ]
    return create_df(spark, "doc_id bigint, text string, source string", rows)


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle([1, 2, 3]))), {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: float(weight * scale) for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [*{row.target for row in rows}] == [pytest.approx(target)]
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3 for row in rows
        )


def test_run_source_mixing_meets_targets(spark, corpus_folder, corpus_texts):
    plan = run_source_mixing(spark, corpus_folder).orderBy("doc_id").collect()
    assert [row.size for row in plan] == [len(tokenize(text)) for text in corpus_texts]
    assert_meets_targets(plan)


def test_samples_match_hash_order_and_are_nested_across_budgets(spark):
    rng = random.Random(11)
    budgets = (0.001, 0.3, 0.31, 1.7, 9)
    docs_df = create_sized_documents_df(
        spark, [("hot", rng.randint(1, 9)) for _ in range(40_000)]
    )
    hash_sorted_df = docs_df.orderBy(shiftrightunsigned(xxhash64("doc_id", lit(0)), 4))
    ids, sizes = zip(
        *hash_sorted_df.selectExpr("doc_id", "length(text) div 2").collect()
    )
    prefix_sums = list(accumulate(sizes, initial=0))

    plan = build_mix_plan(docs_df, {"hot": 1}, budgets).toPandas()
    copies = plan.pivot(index="doc_id", columns="budget", values="copies").loc[
        list(ids)
    ]
    for budget in budgets:
        epochs, remainder = divmod(
            round(min(budget, 3) * prefix_sums[-1]), prefix_sums[-1]
        )
        cutoff = min(
            range(len(prefix_sums)), key=lambda i: abs(prefix_sums[i] - remainder)
        )
        assert copies[budget].tolist() == [epochs + 1] * cutoff + [epochs] * (
            len(ids) - cutoff
        )
    assert (copies.diff(axis=1).fillna(0) >= 0).all(axis=None)


def test_explicit_weights_exclude_unlisted_sources_regardless_of_partitioning(spark):
    docs_df = create_sized_documents_df(
        spark, [(source, 10) for source in ["a", "b", None] * 40]
    )
    mixes = [
        sort_rows(mix_sources(docs_df.repartition(n), {"a": 3, None: 1}))
        for n in (1, 5)
    ]
    assert mixes[0] == mixes[1]
    assert Counter(source for *_, source in mixes[0]) == {"a": 90, None: 30}


def test_handles_edge_case_rows(spark):
    plan = build_mix_plan(create_edge_case_documents_df(spark)).collect()
    expected_sizes = [
        (doc_id, len(tokenize(text or "")), source)
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    assert sort_rows((row.doc_id, row.size, row.source) for row in plan) == sort_rows(
        expected_sizes
    )
    assert_meets_targets(plan)

    mixed_df = mix_sources(create_edge_case_documents_df(spark))
    extra_values = [f"own {name}" for name in CONFLICTING_COLUMNS]
    expected = [
        (row.doc_id, row.source, *extra_values)
        for row in plan
        for _ in range(row.copies)
    ]
    assert sort_rows(mixed_df.drop("text")) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None, "web")]], ids=["no rows", "no words"])
def test_handles_empty_corpus_or_null_text(spark, rows):
    plan_df = build_mix_plan(create_edge_case_documents_df(spark, rows)).select(
        "size", "target", "taken", "copies"
    )
    assert sort_rows(plan_df) == [(0, 0.0, 0, 0)] * len(rows)
