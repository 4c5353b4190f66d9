"""Daily refresh and gated publish: task dependencies, quality gates, retries and restarts."""

import pytest

from starloom.operators import joins, staging
from starloom.operators.marts import DIM_CUSTOMER, DIM_DATE, FACT
from starloom.plans import runs
from starloom.plans.publish import ORPHANED_FACTS, publish_gated
from starloom.plans.refresh import refresh
from starloom.plans.runs import Run, RunFailed, run_history
from starloom.quality.gates import QualityGateFailed
from tests.compare import rows
from tests.history import HISTORY_ORDERS, populate_history
from tests.plans import measure_shuffle
from tests.samples import customer, load_raw_tables, item, order, payment, product
from tests.stops import Stopped, FaultInjectingWarehouse

DQ_CHECK_TASKS = (
    "dq_check_row_count",
    "dq_check_orphaned_customers",
    "dq_check_orphaned_products",
)


@pytest.fixture
def shop(warehouse):
    load_raw_tables(
        warehouse,
        orders=[order("o1")],
        order_items=[item("o1"), item("o1", position=2)],
        customers=[customer("c1")],
        products=[product("p1")],
        payments=[payment("o1")],
    )
    return warehouse


def get_unsuccessful_tasks(run):
    return {
        row.task: row.status for row in run.tasks().collect() if row.status != "success"
    }


def test_valid_data_passes_all_tasks_in_every_run(shop):
    raw_orders = shop.stored("raw.orders")
    for _ in range(2):
        refresh(shop)
        assert shop.table(FACT).count() == 2
    history = run_history(shop).collect()
    assert len(history) == 22
    assert all(row.status == "success" and row.duration_seconds > 0 for row in history)
    assert shop.stored("raw.orders") == raw_orders
    assert shop.definition(DIM_DATE) is None


def test_failed_dq_check_retries_after_two_minutes_and_reports_orphan_count(
    shop, monkeypatch
):
    retry_delays = []
    monkeypatch.setattr(runs, "sleep", retry_delays.append)
    load_raw_tables(
        shop, order_items=[item("o1"), item("o1", "unlisted"), item("o1", None)]
    )
    run = Run(shop)
    with pytest.raises(RunFailed, match="2 facts have a product_id"):
        refresh(shop, run)
    assert retry_delays == [120]
    assert get_unsuccessful_tasks(run) == {"dq_check_orphaned_products": "failed"}
    assert shop.table(FACT).count() == 3


def test_empty_fact_table_skips_orphan_checks(shop):
    load_raw_tables(shop, order_items=[])
    run = Run(shop, retry_delay=0)
    with pytest.raises(RunFailed, match="0 rows"):
        refresh(shop, run)
    assert get_unsuccessful_tasks(run) == dict(
        zip(DQ_CHECK_TASKS, ["failed", "skipped", "skipped"])
    )


def test_payments_view_failure_does_not_block_other_tasks(shop):
    shop.drop("raw.payments")
    run = Run(shop, retry_delay=0)
    with pytest.raises(RunFailed, match="refresh_stg_payments"):
        refresh(shop, run)
    assert get_unsuccessful_tasks(run) == {"refresh_stg_payments": "failed"}


def test_resumed_run_executes_only_unfinished_tasks(shop):
    run = Run(shop, "monday", retry_delay=0)
    with pytest.raises(RunFailed):
        refresh(FaultInjectingWarehouse(shop, FACT), run)
    assert get_unsuccessful_tasks(run) == {
        "rebuild_fact_orders": "failed"
    } | dict.fromkeys(DQ_CHECK_TASKS, "skipped")
    dimension = shop.stored(DIM_CUSTOMER)

    resumed_run = refresh(shop, Run(shop, "monday"))
    retried_df = resumed_run.tasks().filter("attempts <> 1").select("task", "attempts")
    assert rows(retried_df) == [("rebuild_fact_orders", 3)]
    assert shop.stored(DIM_CUSTOMER) == dimension
    assert shop.table(FACT).count() == 2


def test_warehouse_opens_despite_broken_view(shop):
    shop.drop("raw.payments")
    reopened = type(shop)(shop.spark, shop.location.uri, f"again_{shop.prefix}")
    assert reopened.table(staging.ORDERS.name).count() == 1


def test_run_id_rejects_path_traversal(warehouse):
    with pytest.raises(ValueError, match="run id"):
        Run(warehouse, "../elsewhere")


def test_published_fact_table_is_unchanged_after_dq_or_write_failure(shop):
    publish_gated(shop)
    published = rows(shop.table(FACT))
    assert len(published) == 2

    load_raw_tables(shop, order_items=[item("o1", "unlisted")])
    with pytest.raises(QualityGateFailed):
        publish_gated(shop)
    assert rows(shop.table(FACT)) == published
    assert rows(shop.table(ORPHANED_FACTS).select("product_id")) == [("unlisted",)]

    load_raw_tables(shop, order_items=[item("o1", price=99.0)])
    with pytest.raises(Stopped):
        publish_gated(FaultInjectingWarehouse(shop, FACT))
    assert rows(shop.table(FACT)) == published


def test_failure_between_table_swaps_leaves_tables_intact_and_rerun_completes(shop):
    publish_gated(shop)
    load_raw_tables(shop, orders=[order("o1", "c2")], customers=[customer("c2")])
    with pytest.raises(Stopped):
        publish_gated(FaultInjectingWarehouse(shop, DIM_CUSTOMER, after=True))
    assert rows(shop.table(DIM_CUSTOMER).select("customer_id")) == [("c2",)]
    assert rows(shop.table(FACT).select("customer_id")) == [("c1",)] * 2
    publish_gated(shop)
    assert rows(shop.table(FACT).select("customer_id")) == [("c2",)] * 2


def test_flagging_few_orphans_adds_no_fact_shuffle(spark, warehouse, monkeypatch):
    populate_history(warehouse, items_each=20)
    load_raw_tables(
        warehouse, products=[product(f"p{i}") for i in range(2, HISTORY_ORDERS)]
    )
    fact_count = 20 * HISTORY_ORDERS
    shuffle = measure_shuffle(spark, lambda: publish_gated(warehouse))
    # Expect two fact shuffles: one to join with orders and one to partition by month.
    assert 2 * fact_count < shuffle.rows < 3 * fact_count
    quarantined = rows(warehouse.snapshot(ORPHANED_FACTS))
    assert (len(quarantined), warehouse.table(FACT).count()) == (40, fact_count - 40)

    monkeypatch.setattr(joins, "FEW_ROWS", 1)
    publish_gated(warehouse)
    assert rows(warehouse.snapshot(ORPHANED_FACTS)) == quarantined
