"""Exactly-once processing: streams restarted mid-batch neither lose nor duplicate records."""

import os
import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.operators.marts import DIM_CUSTOMER, FACT
from starloom.plans.build import rebuild_dimension
from starloom.plans.loading import load_stage
from starloom.sources.schemas import LINE_COLUMNS, RAW_COLUMNS, ddl
from starloom.streaming import monitors, totals
from tests.compare import rows
from tests.plans import settings, measure_shuffle
from tests.samples import (
    JULY,
    SECOND,
    THIRD,
    create_arrow_table,
    item,
    order,
    product,
    staged,
    create_star_schema,
)
from tests.stops import FaultInjectingWarehouse

parametrize_failure_timing = pytest.mark.parametrize(
    "after", [False, True], ids=["before", "after"]
)


class FileStreamSource:
    """A streaming source backed by a folder that tests write Parquet files to."""

    def __init__(self, spark, folder, columns):
        folder.mkdir()
        self._folder, self._columns = folder, columns
        self.stream = spark.readStream.schema(ddl(columns)).parquet(str(folder))

    def send(self, *records):
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            create_arrow_table(self._columns, records), self._folder / "_draft"
        )
        (self._folder / "_draft").rename(self._folder / f"{file_index}.parquet")


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def feed(spark, tmp_path):
    return lambda name: FileStreamSource(
        spark, tmp_path / name, RAW_COLUMNS.get(name, LINE_COLUMNS)
    )


def stop_and_restart(job, warehouse, inputs, table, fail_after):
    """Fail a job just before or after it publishes ``table``, then rerun it to completion."""
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(
            FaultInjectingWarehouse(warehouse, table, fail_after), *inputs
        ).awaitTermination()
    job(warehouse, *inputs).awaitTermination()


@parametrize_failure_timing
def test_order_is_counted_once_across_batches(spark, warehouse, feed, after):
    items = feed("order_items")
    table = totals.MONTHLY_REVENUE
    inputs = [
        items.stream,
        create_star_schema(spark, orders=[order("o1"), order("o1"), order("o2")]),
    ]
    items.send(item("o1"))
    totals.stream_monthly_revenue(warehouse, *inputs).awaitTermination()
    assert rows(warehouse.table(table)) == [(date(2017, 6, 1), 2, 1, 20.0)]

    items.send(item("o1"), item("o2", price=None))
    stop_and_restart(totals.stream_monthly_revenue, warehouse, inputs, table, after)
    items.send(item("o2"), item("no-order"))
    totals.stream_monthly_revenue(warehouse, *inputs).awaitTermination()
    assert rows(warehouse.table(table)) == [(date(2017, 6, 1), 6, 2, 50.0)]


def test_revenue_accumulates_for_categories_outside_top_ten(spark, warehouse, feed):
    names = list("abcdefghijk")
    items = feed("order_items")
    star = create_star_schema(
        spark, orders=[order("o1")], products=[product(name, name) for name in names]
    )
    items.send(*(item("o1", name) for name in names))
    totals.stream_top_categories(warehouse, items.stream, star).awaitTermination()
    assert [row[1] for row in rows(warehouse.table(totals.TOP_CATEGORIES))] == names[
        :10
    ]

    items.send(item("o1", "k", 1.0))
    inputs = [items.stream, star]
    stop_and_restart(
        totals.stream_top_categories, warehouse, inputs, totals.TOP_CATEGORIES, False
    )
    assert rows(warehouse.table(totals.TOP_CATEGORIES))[:2] == [
        (1, "k", 11.0),
        (2, "a", 10.0),
    ]


def test_late_arriving_product_clears_orphan_key(spark, warehouse, feed):
    items = feed("order_items")
    products = feed("products")
    table = monitors.MISSING_PRODUCTS
    inputs = [
        items.stream,
        products.stream,
        create_star_schema(spark, orders=[order("o1")]).raw("orders"),
    ]
    items.send(item("o1", "late"), item("o1", None))
    products.send(product("early"), product(None))
    monitors.stream_orphan_monitor(warehouse, *inputs).awaitTermination()
    assert [row[:2] for row in rows(warehouse.table(table))] == [(None, 1), ("late", 1)]

    items.send(item("o1", "early"), item("o1", None))
    products.send(product("late"))
    stop_and_restart(monitors.stream_orphan_monitor, warehouse, inputs, table, True)
    assert [row[:2] for row in rows(warehouse.table(table))] == [(None, 2)]


@parametrize_failure_timing
def test_order_is_updated_only_by_newer_version(warehouse, feed, after):
    source = feed("lines")
    table = monitors.ORDERS_BY_STATUS
    source.send(
        *staged("orders", order("o1"), order("o2", status="shipped"), at=SECOND)
    )
    monitors.stream_order_status(warehouse, source.stream).awaitTermination()
    newer_lines = staged("orders", order("o1", bought=JULY, status=None), at=THIRD)
    source.send(*newer_lines, *staged("orders", order("o2", status="approved")))
    stop_and_restart(
        monitors.stream_order_status, warehouse, [source.stream], table, after
    )
    assert rows(warehouse.table(table)) == [
        (date(2017, 6, 1), "shipped", 1),
        (date(2017, 7, 1), None, 1),
    ]


def test_orders_with_nulls_and_duplicates_are_counted_once_in_every_batch(
    warehouse, feed
):
    source, june = feed("lines"), date(2017, 6, 1)
    order_with_nulls = order("o1", bought=None, status=None)
    initial = staged(
        "orders",
        order("o1"),
        order_with_nulls,
        order("o2"),
        order(None),
        "",
        "too,short",
    )
    latest = staged(
        "orders", order("o1", status="approved"), order("o1", status="done"), at=THIRD
    )
    stale = staged("orders", order("o1", status="shipped"), at=SECOND)
    for batch, expected in (
        ([], set()),
        (initial + initial, {(None, None, 1), (june, "placed", 1)}),
        (latest, {(june, "done", 1), (june, "placed", 1)}),
        (stale + initial, {(june, "done", 1), (june, "placed", 1)}),
    ):
        source.send(*batch)
        monitors.stream_order_status(warehouse, source.stream).awaitTermination()
        assert set(rows(warehouse.table(monitors.ORDERS_BY_STATUS))) == expected


def test_hot_order_is_reduced_before_shuffle_and_state_stays_in_jvm(
    spark, warehouse, feed
):
    source, num_versions = feed("lines"), 25_000
    source.send(
        *staged("orders", *[order("hot")] * num_versions, order("hot", status="done"))
    )

    def run_query():
        query = monitors.stream_order_status(warehouse, source.stream)
        query.awaitTermination()
        (state,) = query.lastProgress["stateOperators"]
        assert (state["operatorName"], state["numRowsTotal"]) == ("stateStoreSave", 1)

    assert measure_shuffle(spark, run_query).size < num_versions / 10
    assert rows(warehouse.table(monitors.ORDERS_BY_STATUS)) == [
        (date(2017, 6, 1), "done", 1)
    ]
