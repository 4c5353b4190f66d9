"""Tests comparing approximate aggregates with exact results."""

import pytest

from starloom.plans import summaries
from starloom.quality import profile
from starloom.reports import estimates
from tests.compare import run_duckdb_query, rows
from tests.samples import item, create_star_schema

DISTINCT_COUNTS = {
    estimates.run_approx_active_buyers: estimates.EXACT_ACTIVE_BUYERS_SQL,
    summaries.run_approx_order_count_rollup: summaries.EXACT_ORDER_COUNT_ROLLUP_SQL,
    profile.run_raw_column_profile: profile.EXACT_COLUMN_PROFILE_SQL,
}


@pytest.fixture(params=["large", "odd", "empty"])
def folder(request, data_root, odd_folder, empty_folder):
    data_dirs = {
        "large": str(data_root / "sf0.1"),
        "odd": odd_folder,
        "empty": empty_folder,
    }
    return data_dirs[request.param]


@pytest.mark.parametrize("job", DISTINCT_COUNTS)
def test_distinct_counts_are_within_five_percent(spark, folder, job):
    estimated = rows(job(spark, folder))
    exact = rows(run_duckdb_query(folder, DISTINCT_COUNTS[job]))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.05
    )


def test_includes_frequent_products_and_excludes_rare_products(spark, folder):
    exact = dict(rows(run_duckdb_query(folder, estimates.EXACT_PRODUCT_UNITS_SQL)))
    estimated = dict(rows(estimates.run_approx_frequent_products(spark, folder)))
    total = sum(exact.values())
    assert {product for product, units in exact.items() if units >= total / 500} <= set(
        estimated
    )
    for product, units in estimated.items():
        assert exact[product] >= total / 1000 >= abs(units - exact[product])


def test_frequent_product_is_not_evicted_by_many_rare_products(spark):
    frequent_items = [item("o1", "early")] * 2000
    rare_items = [item("o1", f"rare-{i}") for i in range(18_000)]
    star = create_star_schema(spark, order_items=frequent_items + rare_items)
    ((product, units),) = rows(estimates.approx_frequent_products(star, one_in=10))
    assert product == "early"
    assert units == pytest.approx(2000, abs=1000)
