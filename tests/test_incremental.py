"""Incremental appends, merges and backfills: write scope, idempotency and failure recovery."""

from datetime import date

import pytest

from starloom.operators.marts import DIM_CUSTOMER, FACT
from starloom.plans import build
from starloom.plans.dimensions import (
    PRODUCT_HISTORY,
    rebuild_product_history,
    upsert_customers,
)
from starloom.plans.incremental import apply_deliveries, backfill, extend_fact
from starloom.plans.layout import cluster_fact
from starloom.plans.loading import append_raw
from starloom.plans.merges import CURRENT_ORDERS, merge_fact, upsert_orders
from starloom.plans.publish import publish_gated
from starloom.quality.drift import detect_fact_drift
from starloom.sources.warehouse import Warehouse
from tests.compare import assert_results_equal, rows
from tests.history import HISTORY_ORDERS, populate_history
from tests.plans import measure_shuffle
from tests.samples import (
    JULY,
    SECOND,
    THIRD,
    customer,
    load_raw_tables,
    item,
    create_lines_df,
    order,
    product,
    staged,
)
from tests.stops import Stopped, FaultInjectingWarehouse

MAY = "2017-05-10 12:00:00"
JUNE_DATE_RANGE = date(2017, 6, 1), date(2017, 6, 30)


@pytest.fixture
def shop(warehouse):
    orders = [order("may", bought=MAY), order("june"), order("undated", bought=None)]
    items = [item("may"), item("june"), item("undated"), item("early-item")]
    load_raw_tables(warehouse, orders=orders, order_items=items)
    build.rebuild_fact(warehouse)
    return warehouse


@pytest.fixture
def first(spark):
    orders = staged("orders", order("june", status="shipped"), order("early-item"))
    return create_lines_df(spark, orders, staged("order_items", item("new", price=1.0)))


@pytest.fixture
def second(spark):
    updated_order = order("june", bought=JULY, status="delivered")
    orders = staged("orders", updated_order, order("new", bought=JULY), at=SECOND)
    return create_lines_df(
        spark, orders, staged("order_items", item("new", price=2.0), at=SECOND)
    )


@pytest.mark.parametrize("stop_at", ["raw.order_items", FACT])
def test_extend_matches_full_rebuild_after_failure_and_replay(
    shop, first, second, stop_at
):
    original_files = set(shop.snapshot(FACT).inputFiles())
    with pytest.raises(Stopped):
        apply_deliveries(FaultInjectingWarehouse(shop, stop_at), first)
    apply_deliveries(shop, first.union(second))
    apply_deliveries(shop, first)
    assert_results_equal(shop.snapshot(FACT), build.build_staged_facts(shop))
    assert shop.table(FACT).count() == 8
    assert original_files < set(shop.snapshot(FACT).inputFiles())


def test_rebuild_includes_rows_loaded_by_another_session(shop, first):
    other_warehouse = Warehouse(shop.spark, shop.location.uri, f"other_{shop.prefix}")
    append_raw(other_warehouse, first, build.FACT_SOURCES)
    build.rebuild_fact(shop)
    extend_fact(shop)
    assert_results_equal(
        other_warehouse.table(FACT).drop("month_part"),
        build.build_staged_facts(other_warehouse),
    )
    assert shop.table(FACT).count() == 5


def test_extend_after_raw_reload_replaces_fact_table(shop):
    load_raw_tables(shop, order_items=[item("may", price=5.0)])
    extend_fact(shop)
    assert rows(shop.table(FACT).select("order_id", "price")) == [("may", 5.0)]


def test_merge_keeps_latest_versions_regardless_of_delivery_order(shop, first, second):
    may_partition = shop.stored(FACT).partitions["2017-05-01"]
    append_raw(shop, second, build.FACT_SOURCES)
    with pytest.raises(Stopped):
        merge_fact(FaultInjectingWarehouse(shop, FACT))
    assert shop.table(FACT).count() == 3
    for delivery in (second, first, first):
        append_raw(shop, delivery, build.FACT_SOURCES)
        merge_fact(shop)
    assert rows(
        shop.table(FACT).select("order_id", "month_part", "order_status", "price")
    ) == [
        ("early-item", "2017-06-01", "placed", 10.0),
        ("june", "2017-07-01", "delivered", 10.0),
        ("may", "2017-05-01", "placed", 10.0),
        ("new", "2017-07-01", "placed", 2.0),
        ("undated", "undated", "placed", 10.0),
    ]
    assert shop.stored(FACT).partitions["2017-05-01"] == may_partition


def test_merge_without_existing_fact_table_publishes_only_merged_result(
    shop, first, second
):
    append_raw(shop, first.union(second), build.FACT_SOURCES)
    merge_fact(shop)
    merged_df = shop.snapshot(FACT)
    shop.drop(FACT)
    with pytest.raises(Stopped):
        merge_fact(FaultInjectingWarehouse(shop, FACT, after=True))
    assert_results_equal(shop.snapshot(FACT), merged_df)


def test_backfill_overwrites_only_requested_date_range(spark, shop):
    late_orders = [
        order("may", bought=MAY),
        order("june"),
        order("june", bought="2017-06-20 23:59:59"),
    ]
    append_raw(shop, create_lines_df(spark, staged("orders", *late_orders)), ["orders"])
    before = shop.stored(FACT).partitions
    for _ in range(2):
        backfill(shop, date(2017, 6, 15), date(2017, 6, 20))
    order_dates = [
        day for (day,) in rows(shop.table(FACT).selectExpr("string(order_date)"))
    ]
    assert order_dates == [None, "2017-05-10", "2017-06-10", "2017-06-20"]
    after = shop.stored(FACT).partitions
    assert [month for month in before if before[month] != after[month]] == [
        "2017-06-01"
    ]


@pytest.mark.parametrize("writer", [build.rebuild_fact, publish_gated, cluster_fact])
def test_writers_produce_sorted_month_partitions_that_backfill_preserves(
    warehouse, writer
):
    timestamps = [
        f"2017-0{month}-{day} 12:00:00" for day in (20, 10, 25, 15) for month in (5, 6)
    ]
    orders = [order(ts, bought=ts) for ts in timestamps]
    items = list(map(item, timestamps))
    load_raw_tables(warehouse, orders=orders, order_items=items)
    load_raw_tables(warehouse, customers=[customer("c1")], products=[product("p1")])
    build.rebuild_fact(warehouse)
    writer(warehouse)
    files = set(warehouse.snapshot(FACT).inputFiles())
    for file in files:
        dates = warehouse.spark.read.parquet(file).select("order_date").collect()
        assert dates == sorted(dates)
    backfill(warehouse, *JUNE_DATE_RANGE)
    retained_files = files & set(warehouse.snapshot(FACT).inputFiles())
    assert retained_files and retained_files == {
        file for file in files if "=2017-05-01" in file
    }


def test_extend_without_new_data_is_noop_after_gated_publish_or_backfill(shop):
    load_raw_tables(shop, order_items=[item("may"), item("may", "unlisted")])
    load_raw_tables(shop, customers=[customer("c1")], products=[product("p1")])
    for job in (publish_gated, lambda warehouse: backfill(warehouse, *JUNE_DATE_RANGE)):
        job(shop)
        published = shop.stored(FACT)
        extend_fact(shop)
        assert shop.stored(FACT) == published
    assert shop.table(FACT).count() == 1


def test_extend_after_backfill_adds_no_duplicates_and_preserves_other_partitions(
    shop, first, second
):
    may_partition = shop.stored(FACT).partitions["2017-05-01"]
    append_raw(shop, first, build.FACT_SOURCES)
    backfill(shop, *JUNE_DATE_RANGE)
    june_delivery = create_lines_df(
        shop.spark, staged("order_items", item("june", position=2), at=THIRD)
    )
    apply_deliveries(shop, second.union(june_delivery))
    assert_results_equal(shop.snapshot(FACT), build.build_staged_facts(shop))
    assert shop.stored(FACT).partitions["2017-05-01"] == may_partition

    backfill(shop, date(2017, 7, 1), date(2017, 7, 31))
    assert_results_equal(shop.snapshot(FACT), build.build_staged_facts(shop))
    assert not any("+" in partition for partition in shop.stored(FACT).partitions)


def test_backfill_and_extend_do_not_restore_rows_superseded_by_merge(
    shop, first, second
):
    append_raw(shop, first, build.FACT_SOURCES)
    merge_fact(shop)
    merged_df = shop.snapshot(FACT)
    cluster_fact(shop)
    backfill(shop, *JUNE_DATE_RANGE)
    with pytest.raises(ValueError, match="latest versions"):
        apply_deliveries(shop, second)
    assert_results_equal(shop.snapshot(FACT), merged_df)


def test_late_arriving_file_in_existing_delivery_is_loaded_once(spark, shop):
    # Rows passed as plain strings are intentionally malformed.
    early_file = staged("orders", order("early"), "spoiled", name="early.csv")
    late_file = staged("orders", order("late"), "spoiled", name="late.csv")
    malformed_file = staged("orders", "spoiled", name="useless.csv")
    append_raw(shop, create_lines_df(spark, early_file), ["orders"])
    delivery = create_lines_df(spark, early_file, late_file, malformed_file)
    with pytest.raises(Stopped):
        append_raw(FaultInjectingWarehouse(shop, "raw.orders"), delivery, ["orders"])
    for _ in range(2):
        append_raw(shop, delivery, ["orders"])
    loaded_df = shop.table("raw.orders").filter("file_name IS NOT NULL")
    assert rows(loaded_df.select("order_id")) == [("early",), ("late",)]
    assert shop.table("quarantine.orders").count() == 3


def test_backfill_rejects_start_date_after_end_date(shop):
    with pytest.raises(ValueError, match="after"):
        backfill(shop, date(2017, 6, 30), date(2017, 6, 1))


def test_upsert_does_not_overwrite_newer_rows_with_stale_delivery(shop, first, second):
    upsert_orders(shop, second)
    stored_rows = rows(shop.table(CURRENT_ORDERS))
    with pytest.raises(Stopped):
        upsert_orders(FaultInjectingWarehouse(shop, CURRENT_ORDERS), first)
    assert rows(shop.table(CURRENT_ORDERS)) == stored_rows
    for delivery in (first, second):
        upsert_orders(shop, delivery)
        assert rows(shop.table(CURRENT_ORDERS).select("order_id", "order_status")) == [
            ("early-item", "placed"),
            ("june", "delivered"),
            ("may", "placed"),
            ("new", "placed"),
            ("undated", "placed"),
        ]


def test_customer_upsert_reports_outcomes_and_ignores_stale_updates(spark, warehouse):
    existing = [
        *map(customer, ["same", "moved", "split", "left"]),
        customer("split", city="Birch"),
    ]
    load_raw_tables(warehouse, customers=existing)
    build.rebuild_dimension(warehouse, DIM_CUSTOMER)
    incoming = [*map(customer, ["same", "split", "new"]), customer("moved", city=None)]
    lines = create_lines_df(spark, staged("customers", *incoming, at=SECOND))
    assert dict(
        upsert_customers(warehouse, lines).select("customer_id", "outcome").collect()
    ) == {
        "same": "unchanged",
        "moved": "updated",
        "split": "updated",
        "left": "untouched",
        "new": "inserted",
    }
    dimension_rows = rows(warehouse.table(DIM_CUSTOMER))
    stale_delivery = create_lines_df(
        spark, staged("customers", customer("moved", city="Cedar"))
    )
    upsert_customers(warehouse, stale_delivery)
    assert rows(warehouse.table(DIM_CUSTOMER)) == dimension_rows


def test_replayed_delivery_adds_no_product_version(spark, warehouse):
    load_raw_tables(warehouse, products=[product("p1", "toys")])
    files = [
        staged("products", product("p1", "books"), product("p1", None)),
        staged("products", product("p1", "unknown"), at=SECOND),
        staged("products", product("p1", "toys"), at=THIRD),
    ]
    for batch in (files, files[:1]):
        append_raw(warehouse, create_lines_df(spark, *batch), ["products"])
        rebuild_product_history(warehouse)
        versions_df = warehouse.table(PRODUCT_HISTORY).selectExpr(
            "version", "product_category_name", "month(valid_from)", "month(valid_to)"
        )
        assert rows(versions_df) == [
            (1, "toys", None, 8),
            (2, "unknown", 8, 10),
            (3, "toys", 10, None),
        ]


def test_detects_value_drift_when_row_counts_match(shop):
    stored_df = shop.snapshot(FACT)
    assert detect_fact_drift(stored_df, build.build_staged_facts(shop)).isEmpty()
    changed_df = stored_df.replace({"june": "other"}, subset=["order_id"])
    assert rows(detect_fact_drift(stored_df, changed_df)) == [(date(2017, 6, 1), 1, 1)]


def test_merge_shuffles_only_affected_orders(spark, warehouse):
    populate_history(warehouse)
    build.rebuild_fact(warehouse)
    updated_orders = staged("orders", order("o0", status="shipped"))
    lines = create_lines_df(
        spark, updated_orders, staged("order_items", item("o0", position=2))
    )
    append_raw(warehouse, lines, ["orders", "order_items"])
    shuffle = measure_shuffle(spark, lambda: merge_fact(warehouse))
    assert 0 < shuffle.rows < HISTORY_ORDERS / 10
    status_counts = warehouse.table(FACT).groupBy("order_status").count()
    assert rows(status_counts) == [("placed", HISTORY_ORDERS - 1), ("shipped", 2)]
