"""Compare generic operators with brute-force results on random data with nulls and duplicates."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, permutations

import pytest
from pyspark.sql.functions import asc, desc

from starloom.functions.money import to_cents
from starloom.operators.baskets import Baskets
from starloom.operators.components import find_connected_components
from starloom.operators.joins import broadcast_if_small, left_join_skewed, skew_join
from starloom.operators.ranking import rank_globally, rank_within_group
from tests.compare import assert_results_equal, rows
from tests.plans import LARGE_SCALE_CONF, get_physical_plan, settings
from tests.samples import create_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_standard_join(spark, how, nulls_match):
    rng = random.Random(1)
    left, right = (
        create_df(
            spark,
            f"a string, b string, {id_col} int",
            [(*rng.choices([None, "", "x", "X", "x "], k=2), i) for i in range(30)],
        )
        for id_col in ("left_row", "right_row")
    )
    conditions = [
        left[k].eqNullSafe(right[k]) if nulls_match else left[k] == right[k]
        for k in "ab"
    ]
    expected = left.join(right, conditions, how).drop(right.a, right.b)
    assert_results_equal(skew_join(left, right, ["a", "b"], how, nulls_match), expected)


@pytest.mark.parametrize("crowded_rows", [2, 100])
def test_left_join_with_isolated_hot_keys_matches_standard_join(spark, crowded_rows):
    left = create_df(
        spark, "left_row int, id string", enumerate([None, "a", "a", "b", "unmatched"])
    )
    right = create_df(
        spark, "right_row int, id string", enumerate([*"aaaabccc", None, None, None])
    )
    expected = left.join(right, "id", "left").select("left_row", "id", "right_row")
    assert_results_equal(left_join_skewed(left, right, "id", crowded_rows), expected)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_broadcasts_only_within_row_limit(spark):
    with settings(spark, LARGE_SCALE_CONF):
        for max_rows, expected in ((10, True), (9, False)):
            joined_df = spark.range(100).join(
                broadcast_if_small(spark.range(10), max_rows), "id"
            )
            assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == expected


def test_to_cents_rounds_half_away_from_zero(spark):
    amounts = {
        None: 0,
        0.125: 13,
        -0.125: -13,
        1.005: 101,
        19.99: 1999,
        0.004: 0,
        1e12: 10**14,
    }
    df = create_df(spark, "amount double", [(amount,) for amount in amounts])
    assert dict(df.select("amount", to_cents("amount")).collect()) == amounts


def test_ranks_are_consecutive_across_partitions(spark):
    rng = random.Random(2)
    records = [
        (i, rng.choice([None, "a", "b"]), rng.randint(-5, 20)) for i in range(900)
    ]
    df = create_df(spark, "id int, kind string, amount bigint", records)
    order_by = [desc("amount"), asc("id")]
    expected = sorted(records, key=lambda row: -row[2])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ranked_rows = (
            rank_globally(df, order_by, "amount").orderBy("position").collect()
        )
        rank_by_id = dict(
            rank_within_group(df, "kind", order_by).select("id", "place").collect()
        )
    assert [(row.position, row[:3]) for row in ranked_rows] == list(
        enumerate(expected, 1)
    )
    assert [row.running_total for row in ranked_rows] == list(
        accumulate(row[2] for row in expected)
    )
    assert {row.grand_total for row in ranked_rows} == {ranked_rows[-1].running_total}
    for kind in (None, "a", "b"):
        group_ranks = [rank_by_id[row[0]] for row in expected if row[1] == kind]
        assert group_ranks == list(range(1, len(group_ranks) + 1))


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = random.Random(3).sample(range(100), 100)
    star = [(500, leaf) for leaf in range(200, 260)]
    edges = [
        *pairwise(chain),
        *star,
        (301, 300),
        (302, 301),
        (300, 302),
        (400, 400),
        (401, None),
    ]
    roots = dict(
        find_connected_components(create_df(spark, "a int, b int", edges * 2)).collect()
    )
    components = [chain, [500, *range(200, 260)], [300, 301, 302]]
    assert roots == {
        node: min(nodes) for nodes in components for node in nodes if node != min(nodes)
    }


@pytest.fixture(scope="module")
def contents():
    """Return small baskets and large overlapping baskets, two of which are identical."""
    rng = random.Random(4)
    products = [f"p{i:02}" for i in range(40)]
    baskets = [
        set(rng.sample(products, size)) for size in [30, 25, 12, *[1, 2, 3, 4] * 12]
    ]
    return [*baskets, baskets[1], {"alone"}]


@pytest.fixture(scope="module")
def baskets(spark, contents):
    items = [
        (f"b{i}", product) for i, basket in enumerate(contents) for product in basket
    ]
    records = [*items, *items[:50], (None, "p00"), (None, "p01"), ("b0", None)]
    return Baskets(
        create_df(spark, "order_id string, product_id string", records), "order_id", 4
    )


@pytest.fixture(scope="module")
def shared(contents):
    return Counter(pair for basket in contents for pair in permutations(basket, 2))


def collect_metric_by_product(baskets, metrics_df, column):
    return dict(
        baskets.products.join(metrics_df, "product")
        .select("product_id", column)
        .collect()
    )


def test_repeated_pairs(baskets, contents, shared):
    order_counts = Counter(product for basket in contents for product in basket)
    expected = [
        (a, b, n, order_counts[a], order_counts[b])
        for (a, b), n in shared.items()
        if a < b and n > 1
    ]
    assert rows(baskets.repeated_pairs()) == sorted(expected)


def test_neighbour_counts(baskets, shared):
    actual = collect_metric_by_product(
        baskets, baskets.neighbour_counts(), "neighbour_count"
    )
    assert actual == Counter(a for a, _ in shared)


def test_page_rank(baskets, shared):
    weights = Counter(a for a, _ in shared.elements())
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(7):
        contributions = defaultdict(float)
        for (a, b), weight in shared.items():
            contributions[b] += scores[a] * weight / weights[a]
        scores = {
            product: 0.2 / len(weights) + 0.8 * total
            for product, total in contributions.items()
        }
    assert collect_metric_by_product(
        baskets, baskets.page_rank(7, 0.8), "score"
    ) == pytest.approx(scores)
