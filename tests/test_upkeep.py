"""A clustered fact table stays clustered, and maintenance jobs preserve earlier changes."""

from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from starloom.operators.marts import FACT
from starloom.plans import build
from starloom.plans.incremental import apply_deliveries, backfill
from starloom.plans.layout import cluster_fact
from starloom.plans.loading import append_raw
from starloom.plans.merges import merge_fact
from starloom.plans.publish import publish_gated
from starloom.plans.upkeep import FACTS_BY_PHASE_SQL, run_fact_clustering_upkeep
from starloom.sources.warehouse import Warehouse
from tests.compare import assert_results_equal, run_duckdb_query, rows
from tests.history import HISTORY_ORDERS, populate_history
from tests.plans import measure_shuffle
from tests.samples import (
    SECOND,
    customer,
    load_raw_tables,
    item,
    create_lines_df,
    order,
    product,
    staged,
)


def assert_clustered(warehouse):
    by_file = warehouse.snapshot(FACT).groupBy("_metadata.file_path")
    ranges = rows(
        by_file.agg(F.min("order_date"), F.max("order_date")).drop("file_path")
    )
    assert all(
        prev_max <= next_min for (_, prev_max), (next_min, _) in pairwise(ranges)
    )
    assert warehouse.stored(FACT).cluster_by == "order_date"


@pytest.mark.parametrize("tables", ["odd_folder", "empty_folder"])
def test_each_maintenance_phase_matches_reference_query(spark, request, tables):
    folder = request.getfixturevalue(tables)
    phases_df = run_fact_clustering_upkeep(spark, folder)
    assert_results_equal(
        phases_df.drop("file_count"), run_duckdb_query(folder, FACTS_BY_PHASE_SQL)
    )


def test_writes_to_reopened_warehouse_preserve_clustering(spark, warehouse):
    days = [
        "2017-05-10 12:00:00",
        *(f"2017-06-{day} 12:00:00" for day in range(10, 30)),
    ]
    orders = [order(day, bought=day) for day in days]
    load_raw_tables(warehouse, orders=orders, order_items=list(map(item, days)))
    load_raw_tables(warehouse, customers=[customer("c1")], products=[product("p1")])
    build.rebuild_fact(warehouse)
    cluster_fact(warehouse)
    may_partition = warehouse.stored(FACT).partitions["2017-05-01"]

    reopened = Warehouse(spark, warehouse.location.uri, f"later_{warehouse.prefix}")
    duplicate_items = staged("order_items", item(days[1]), item(days[-1]))
    apply_deliveries(reopened, create_lines_df(spark, duplicate_items))
    assert_clustered(reopened)
    append_raw(
        reopened,
        create_lines_df(spark, staged("orders", orders[1], at=SECOND)),
        ["orders"],
    )
    merge_fact(reopened)
    assert_clustered(reopened)
    merged_version = reopened.stored(FACT)
    assert reopened.read(merged_version).count() == len(days) + 2
    assert merged_version.partitions["2017-05-01"] == may_partition

    merge_fact(reopened)
    assert reopened.stored(FACT) == merged_version
    backfill(reopened, date(2017, 6, 1), date(2017, 6, 30))
    assert_clustered(reopened)
    assert_results_equal(reopened.snapshot(FACT), reopened.read(merged_version))
    for rebuild in (publish_gated, build.rebuild_fact):
        rebuild(reopened)
        assert_clustered(reopened)


def test_backfill_after_merge_shuffles_only_orders_in_date_range(spark, warehouse):
    populate_history(warehouse)
    build.rebuild_fact(warehouse, clustered=True)
    updated_orders = staged(
        "orders", order("o0", bought="2017-08-10 12:00:00"), order("o1")
    )
    append_raw(warehouse, create_lines_df(spark, updated_orders), ["orders"])
    merge_fact(warehouse)
    merged_df = warehouse.snapshot(FACT)
    shuffle = measure_shuffle(
        spark, lambda: backfill(warehouse, date(2017, 6, 1), date(2017, 6, 30))
    )
    assert 0 < shuffle.rows < HISTORY_ORDERS / 10
    assert_results_equal(warehouse.snapshot(FACT), merged_df)
    assert rows(merged_df.filter("month(order_date) = 6").select("order_id")) == [
        ("o1",)
    ]
