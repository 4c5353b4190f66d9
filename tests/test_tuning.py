"""Clustering, layout statistics, result caching and the benchmarks that measure them."""

import random
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from starloom.operators.marts import FACT
from starloom.plans import build, layout, tuning
from starloom.plans.results import serve_revenue_by_customer
from starloom.reports.revenue import REVENUE_BY_CUSTOMER_SQL
from tests.compare import assert_results_equal, run_duckdb_query, rows
from tests.samples import load_raw_tables, item, order


def get_file_stats(df):
    by_file = df.groupBy("_metadata.file_path")
    return rows(
        by_file.agg(F.min("order_date"), F.max("order_date"), F.count("*")).drop(
            "file_path"
        )
    )


def test_clustering_preserves_rows_and_separates_file_date_ranges(spark, odd_folder):
    warehouse = build.create_fact_warehouse(spark, odd_folder)
    unclustered_df = warehouse.snapshot(FACT)
    layout.cluster_fact(warehouse)
    assert_results_equal(warehouse.snapshot(FACT), unclustered_df)
    file_stats = get_file_stats(warehouse.snapshot(FACT))
    assert (
        0 <= len(file_stats) - len(warehouse.stored(FACT).partitions) < layout.MIN_FILES
    )
    non_null_stats = [stats for stats in file_stats if stats[0]]
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(non_null_stats))


def test_clustering_distributes_identical_rows_across_files(warehouse):
    load_raw_tables(warehouse, orders=[order("o1")], order_items=[item("o1")] * 2000)
    build.rebuild_fact(warehouse)
    layout.cluster_fact(warehouse, rows_per_file=200)
    assert max(count for _, _, count in get_file_stats(warehouse.snapshot(FACT))) < 400


@pytest.mark.parametrize("folder", ["odd_folder", "empty_folder"])
def test_layout_reports_cover_all_fact_rows(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = run_duckdb_query(folder, layout.FACTS_BY_DATE_SQL)
    by_date_df = layout.run_fact_cluster_by_date(spark, folder)
    assert_results_equal(
        by_date_df.filter("file_count >= 1").drop("file_count"), expected
    )

    dates = expected["order_date"].drop_null().to_pylist() or [None]
    totals = (sum(expected["item_count"].to_pylist()), min(dates), max(dates))
    stats = rows(layout.run_fact_layout_stats(spark, folder))
    assert [row[:4] for row in stats] == [("clustered", *totals), ("plain", *totals)]


def test_overlap_stats_match_brute_force_comparison(spark, tmp_path):
    rng = random.Random(5)
    days = [date(2017, 6, 1) + timedelta(days=offset) for offset in range(12)]
    ranges = [sorted(rng.choices(days, k=2)) for _ in range(15)]
    records = [
        (file_id, day) for file_id, bounds in enumerate(ranges) for day in bounds
    ]
    fact_df = spark.createDataFrame(
        [*records, (0, None), (-1, None)], "file int, order_date date"
    )
    fact_df.coalesce(1).write.partitionBy("file").parquet(str(tmp_path / "fact"))

    stats = layout.compute_layout_stats(
        spark.read.parquet(str(tmp_path / "fact"))
    ).first()
    overlap_count = sum(
        a[0] <= b[1] and b[0] <= a[1] for a in ranges for b in ranges
    ) - len(ranges)
    assert (stats.row_count, stats.file_count) == (32, 16)
    assert stats.average_overlaps == pytest.approx(overlap_count / len(ranges))
    assert stats.max_depth == max(
        sum(low <= day <= high for low, high in ranges) for day in days
    )


def test_repeated_query_uses_result_cache_until_fact_changes(warehouse):
    load_raw_tables(warehouse, orders=[order("o1")], order_items=[item("o1")])
    build.rebuild_fact(warehouse)
    fact_files = set(warehouse.snapshot(FACT).inputFiles())
    assert (
        set(serve_revenue_by_customer(warehouse, reuse=False).inputFiles())
        == fact_files
    )
    assert not warehouse.names("results")

    first_df, cached_df = (serve_revenue_by_customer(warehouse) for _ in range(2))
    assert cached_df.inputFiles() == first_df.inputFiles()
    assert fact_files.isdisjoint(cached_df.inputFiles())
    assert rows(cached_df) == [("c1", 10.0)]
    assert serve_revenue_by_customer(
        warehouse, date(2018, 1, 1), date(2018, 1, 31)
    ).isEmpty()

    load_raw_tables(warehouse, order_items=[item("o1", price=25.0)])
    build.rebuild_fact(warehouse)
    assert not warehouse.names("results")
    assert rows(serve_revenue_by_customer(warehouse)) == [("c1", 25.0)]


def test_all_variants_match_and_each_optimization_scans_fewer_rows(spark, odd_folder):
    expected = run_duckdb_query(odd_folder, REVENUE_BY_CUSTOMER_SQL)
    results = tuning.run_revenue_tuning_study(spark, odd_folder).collect()
    for row in results:
        assert row.customer_count == expected.num_rows
        assert row.revenue == pytest.approx(
            sum(expected["revenue"].drop_null().to_pylist())
        )
        assert row.elapsed_ms > 0
    rows_scanned = {row.variant: row.rows_scanned for row in results}
    assert (
        rows_scanned["plain"]
        > 3 * rows_scanned["clustered"]
        > rows_scanned["cached"]
        == 0
    )


def test_tuning_study_reports_no_revenue_for_empty_fact(spark, empty_folder):
    study_df = tuning.run_revenue_tuning_study(spark, empty_folder)
    assert rows(study_df.select("customer_count", "revenue")) == [(0, None)] * 3
