"""Tests for pivot- and tile-based linking against an all-pairs comparison within each bucket."""

import random
from itertools import combinations

import numpy as np

from starloom.llm import linking
from starloom.llm.linking import Matcher, find_linked_components
from tests.llm.brute_force import connected_components
from tests.llm.samples import sort_rows
from tests.samples import create_df


def cluster_numbers(spark, numbers, buckets, tile_members):
    """Link nodes whose numbers differ by at most 2; return their roots and the comparison count."""
    num_comparisons = spark.sparkContext.accumulator(0)

    def counting_prefilter(left, right):
        num_comparisons.add(len(left) * len(right))
        return np.ones((len(left), len(right)), bool)

    items_df = create_df(
        spark, "node bigint, text string", enumerate(map(str, numbers))
    )
    members = [
        (bucket_id, node) for bucket_id, bucket in enumerate(buckets) for node in bucket
    ]
    roots_df = find_linked_components(
        create_df(spark, "bucket bigint, node bigint", members),
        lambda nodes_df: items_df.join(nodes_df, "node").selectExpr(
            "*", "binary('') AS sketch"
        ),
        Matcher(counting_prefilter, int, lambda a, b: abs(a - b) <= 2),
        tile_members,
    )
    return sort_rows(roots_df), num_comparisons.value


def test_finds_links_between_non_pivot_nodes(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 25)
    rng = random.Random(5)
    numbers = rng.choices([*range(900), *[450] * 200], k=300)
    buckets = [rng.sample(range(300), size) for size in (150, 90, 30, 3, 3, 2, 2, 1)]
    pairs = (pair for bucket in buckets for pair in combinations(bucket, 2))
    roots = connected_components(
        300, ((a, b) for a, b in pairs if abs(numbers[a] - numbers[b]) <= 2)
    )
    actual, _ = cluster_numbers(spark, numbers, [*buckets, buckets[1]], tile_members=8)
    assert actual == sort_rows(
        (node, root) for node, root in enumerate(roots) if node != root
    )


def test_comparison_count_is_linear_in_group_size(spark):
    size = 5000
    numbers = [0, *[2] * size, 4, 1000]
    actual, num_comparisons = cluster_numbers(
        spark, numbers, [range(len(numbers))], tile_members=64
    )
    assert actual == sort_rows((node, 0) for node in range(1, size + 2))
    assert num_comparisons < 5 * size


def test_comparison_count_stays_linear_when_smallest_id_is_unmatched(spark):
    size = 5000
    numbers = [1000, *[2] * size]
    actual, num_comparisons = cluster_numbers(
        spark, numbers, [range(len(numbers))], tile_members=64
    )
    assert actual == sort_rows((node, 1) for node in range(2, size + 1))
    assert num_comparisons < 5 * size
