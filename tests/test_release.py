"""Quarantine and release of facts with late-arriving dimensions, across failures and replays."""

import pytest

from starloom.operators.marts import DIM_CUSTOMER, DIM_PRODUCT, FACT
from starloom.plans.compaction import compact_raw
from starloom.plans.publish import ORPHANED_FACTS
from starloom.plans.release import get_fact_outcomes, release_deliveries, release_facts
from starloom.quality.gates import count_orphans
from tests.compare import rows
from tests.history import HISTORY_ORDERS, populate_history
from tests.plans import count_rows_read, measure_shuffle
from tests.samples import (
    FIRST,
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


@pytest.mark.parametrize("stop_at", [FACT, ORPHANED_FACTS])
def test_facts_are_released_exactly_once_and_orphans_are_never_published(
    spark, warehouse, stop_at
):
    load_raw_tables(
        warehouse,
        orders=[order("sound"), order("waits", "c2"), order("never", None)],
        order_items=[item("sound"), item("waits"), item("waits", "p2"), item("never")],
        customers=[customer("c1")],
        products=[product("p1")],
    )
    release_facts(warehouse)
    customers = staged(
        "customers", customer("c1"), customer("c2"), customer("c2", city="Birch")
    )
    products = staged("products", product("p2"), at=SECOND)
    lines = create_lines_df(
        spark, customers, products, staged("order_items", item("sound"), at=SECOND)
    )
    with pytest.raises(Stopped):
        release_deliveries(FaultInjectingWarehouse(warehouse, stop_at), lines)
    dimensions = {
        "customer": warehouse.table(DIM_CUSTOMER),
        "product": warehouse.table(DIM_PRODUCT),
    }
    assert count_orphans(warehouse.table(FACT), dimensions).first()[1:] == (0, 0)

    release_deliveries(warehouse, lines)
    select_exprs = ["order_id", "month(formed_at)", "month(published_at)", "outcome"]
    assert rows(get_fact_outcomes(warehouse).selectExpr(*select_exprs)) == [
        ("never", None, None, "quarantined"),
        ("sound", None, None, "direct"),
        ("sound", 9, 9, "direct"),
        ("waits", None, 8, "released"),
        ("waits", None, 9, "released"),
    ]

    compact_raw(warehouse)
    output_tables = (FACT, ORPHANED_FACTS, DIM_CUSTOMER, DIM_PRODUCT)
    published = list(map(warehouse.stored, output_tables))
    release_deliveries(warehouse, create_lines_df(spark, customers))
    assert list(map(warehouse.stored, output_tables)) == published


def test_small_delivery_does_not_shuffle_historical_data(spark, warehouse):
    populate_history(warehouse)
    release_facts(warehouse)
    lines = create_lines_df(
        spark,
        staged("orders", order("new", "new")),
        staged(
            "order_items", item("new", "p5"), item("o7", "p7"), item("o8", "unlisted")
        ),
        staged("customers", customer("new"), customer("c1"), customer("c2", city=None)),
    )
    shuffle = measure_shuffle(spark, lambda: release_deliveries(warehouse, lines))
    assert 0 < shuffle.rows < HISTORY_ORDERS / 10
    counts = [
        warehouse.table(name).count() for name in (FACT, DIM_CUSTOMER, ORPHANED_FACTS)
    ]
    assert counts == [HISTORY_ORDERS + 2, HISTORY_ORDERS + 2, 1]

    warehouse.replace(DIM_CUSTOMER, warehouse.snapshot(DIM_CUSTOMER).limit(1))
    release_facts(warehouse)
    assert warehouse.table(DIM_CUSTOMER).count() == HISTORY_ORDERS + 2


def test_multiple_deliveries_scan_historical_orders_and_items_once(spark, warehouse):
    order_ids = [f"o{i}" for i in range(HISTORY_ORDERS)]
    load_raw_tables(
        warehouse,
        orders=list(map(order, order_ids)),
        order_items=list(map(item, order_ids)),
        customers=[customer("c1")],
        products=[product("p1")],
    )
    release_facts(warehouse)
    files = []
    for ts, resent_order_id, item_order_id in (
        (FIRST, "o1", "o2"),
        (SECOND, "o2", "o3"),
    ):
        files.append(staged("orders", order(resent_order_id), at=ts))
        files.append(staged("order_items", item(item_order_id), at=ts))
    rows_read = count_rows_read(
        spark, lambda: release_deliveries(warehouse, create_lines_df(spark, *files))
    )
    assert 2 * HISTORY_ORDERS <= rows_read < 3 * HISTORY_ORDERS
    new_facts_df = (
        get_fact_outcomes(warehouse).selectExpr("order_id", "month(formed_at)").dropna()
    )
    assert rows(new_facts_df) == [("o1", 8), ("o2", 8), ("o2", 9), ("o2", 9), ("o3", 9)]


def test_edge_case_deliveries_are_written_together_but_committed_sequentially(
    spark, warehouse
):
    load_raw_tables(
        warehouse,
        orders=[order("twice"), order("twice"), order("untouched"), order(None)],
        order_items=[item("untouched"), item("early"), item(None)],
        customers=[customer("c1"), customer(None)],
        products=[product("p1")],
    )
    release_deliveries(warehouse, create_lines_df(spark))
    assert warehouse.definition(FACT) is None

    lines = create_lines_df(
        spark,
        staged("orders", order(None)),
        staged("order_items", item(None), item("twice", None)),
        staged("orders", order("early"), "", "too,short", at=THIRD),
        staged("order_items", item("twice"), at=THIRD),
    )
    with pytest.raises(Stopped):
        release_deliveries(
            FaultInjectingWarehouse(warehouse, ORPHANED_FACTS, after=True), lines
        )
    tables = (
        "raw.orders",
        "raw.order_items",
        "quarantine.orders",
        FACT,
        ORPHANED_FACTS,
    )
    assert [warehouse.table(name).count() for name in tables] == [5, 5, 0, 1, 2]

    late_file = staged("order_items", item("early"), name="late.csv")
    undated_file = staged(
        "order_items", item("twice"), at=None, name="of_no_delivery.csv"
    )
    release_deliveries(
        warehouse, lines.union(create_lines_df(spark, late_file, undated_file))
    )
    assert [warehouse.table(name).count() for name in tables] == [6, 7, 1, 5, 2]
    latest_folders = warehouse.stored("raw.order_items").folders[-2:]
    assert len({folder.rpartition("/")[0] for folder in latest_folders}) == 1
