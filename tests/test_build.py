"""Tests for building the star schema from staged CSV files, with hand-computed expected results."""

from datetime import date

import pytest

from starloom.operators import marts
from starloom.operators.marts import DIM_CUSTOMER, DIM_PRODUCT, FACT
from starloom.plans import loading
from starloom.plans.build import full_build
from starloom.sources.catalog import LAYERS
from tests.compare import assert_results_equal, run_duckdb_query, rows
from tests.samples import (
    customer,
    item,
    create_lines_df,
    order,
    product,
    staged,
    write_csv,
)
from tests.stops import Stopped, FaultInjectingWarehouse

# Synthetic input files; rows given as strings are deliberately malformed.
FILES = {
    "orders": [
        order("night", bought="2017-06-01 23:00:00", delivered="2017-06-02 01:00:00"),
        order("backwards", "nobody", delivered="2017-06-08 12:00:00"),
        *[order("twice")] * 2,
        order("no-items"),
        order(""),
        "bad,c1,placed,yesterday,,,,",
    ],
    "order_items": [
        item("night"),
        item("backwards", None),
        item("twice"),
        item("no-order"),
    ],
    "customers": [
        customer("c1"),
        customer("c1", zip_prefix="9"),
        customer("c1", city='"A", B'),
    ],
    "products": [product("p1", None), product("p1", "unknown")],
    "payments": [],
}

EXPECTED_ROW_COUNTS = {
    "orders": 6,
    "order_items": 4,
    "customers": 3,
    "products": 2,
    "payments": 0,
    "sellers": 0,
    "dim_date": 2000,
    "dim_customer": 2,
    "dim_product": 1,
    "fact_orders": 4,
    "orphaned_customers": 1,
    "orphaned_products": 1,
}


@pytest.fixture
def stage(tmp_path):
    for table, table_rows in FILES.items():
        write_csv(tmp_path / f"shop_{table}.csv", table, *table_rows)
    return str(tmp_path)


def test_full_build_writes_star_schema(warehouse, stage):
    assert (
        dict(full_build(warehouse, stage).drop("layer").collect())
        == EXPECTED_ROW_COUNTS
    )
    assert rows(
        warehouse.table(FACT).select("order_id", "order_date", "delivery_days")
    ) == [
        ("backwards", date(2017, 6, 10), -2),
        ("night", date(2017, 6, 1), 1),
        *[("twice", date(2017, 6, 10), None)] * 2,
    ]
    assert rows(warehouse.table(DIM_CUSTOMER).select("customer_city")) == [
        ('"A", B',),
        ("Alder",),
    ]
    assert rows(warehouse.table(DIM_PRODUCT)) == [("p1", "unknown")]
    assert [row[:2] for row in rows(loading.rejected_lines(warehouse))] == [
        ("shop_orders.csv", 8)
    ]


def test_build_recovers_from_crash_and_reset_preserves_staged_files(
    warehouse, stage, tmp_path
):
    original_files = {path: path.read_bytes() for path in tmp_path.iterdir()}
    with pytest.raises(Stopped):
        full_build(FaultInjectingWarehouse(warehouse, FACT), stage)
    assert (
        dict(full_build(warehouse, stage).drop("layer").collect())
        == EXPECTED_ROW_COUNTS
    )

    warehouse.reset()
    assert not any(warehouse.names(layer) for layer in LAYERS)
    for layer in ("raw", "staging", "marts"):
        assert warehouse.spark.sql(
            f"SHOW TABLES IN {warehouse.prefix}{layer}"
        ).isEmpty()
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == original_files


def test_failed_load_does_not_mark_files_as_loaded(spark, warehouse):
    lines_df = create_lines_df(spark, staged("orders", order("o1")))
    with pytest.raises(Stopped):
        loading.load_stage(FaultInjectingWarehouse(warehouse, "raw.orders"), lines_df)
    assert warehouse.definition(loading.LOADED_FILES) is None


def test_load_raw_is_idempotent(spark, warehouse):
    lines_df = create_lines_df(spark, staged("orders", *FILES["orders"]))
    for _ in range(2):
        loading.load_raw(warehouse, lines_df, ["orders"])
    assert warehouse.table("raw.orders").count() == 6
    assert warehouse.table("quarantine.orders").count() == 1


@pytest.mark.parametrize("folder", ["odd_folder", "empty_folder"])
def test_rejected_lines_are_quarantined_with_reason(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rejected_df = loading.run_load_rejects(spark, folder)
    assert_results_equal(
        rejected_df.drop("reason"), run_duckdb_query(folder, loading.REJECTED_LINES_SQL)
    )
    assert all(row.reason for row in rejected_df.collect())


def test_dim_date_has_2000_consecutive_days(spark):
    days = rows(marts.dim_date(spark))
    assert len(set(days)) == 2000
    assert days[0] == (date(2016, 1, 1), 2016, 1, 1, "Fri", "Jan", 1)
    assert days[-1] == (date(2021, 6, 22), 2021, 6, 22, "Tue", "Jun", 2)
