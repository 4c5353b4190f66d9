"""Reports return the same rows from the stored marts as from the raw tables."""

import pytest

from starloom.operators.star import StarSchema, StoredStarSchema
from starloom.plans import build, summaries
from starloom.quality import gates, links
from starloom.reports import buyers, dashboard, estimates, revenue
from starloom.sources.schemas import RAW_TABLES
from tests.compare import assert_results_equal


@pytest.fixture(scope="module")
def stored(spark, odd_folder):
    warehouse = build.create_staging_warehouse(spark, odd_folder, *RAW_TABLES)
    build.rebuild_marts(warehouse)
    return StoredStarSchema(warehouse)


@pytest.mark.parametrize(
    "report",
    [
        dashboard.kpi_cards,
        dashboard.fact_with_dims,
        summaries.dashboard_cube,
        revenue.daily_revenue_calendar,
        buyers.buyer_lifetime_value,
        buyers.cohort_retention,
        estimates.approx_delivery_percentiles,
        gates.star_checks,
        links.orphan_keys,
    ],
)
def test_report_from_marts_matches_report_from_raw_tables(
    spark, odd_folder, stored, report
):
    assert_results_equal(
        report(stored), report(StarSchema.from_folder(spark, odd_folder))
    )
