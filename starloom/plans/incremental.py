"""Update the fact table without a full rebuild, by incremental load or date range backfill."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from starloom.operators.joins import build_bloom_filter
from starloom.operators.marts import (
    FACT,
    FACT_ORDERS_SQL,
    FACTS_AFTER_LOAD_SQL,
    fact_from_raw,
    build_latest_facts,
)
from starloom.operators.star import StarSchema
from starloom.plans import build
from starloom.plans.loading import append_raw, create_copied_warehouse
from starloom.plans.monthly import (
    add_to_months,
    months_between,
    rewrite_months,
    write_by_month,
)
from starloom.plans.provenance import FACT_SOURCES, Provenance
from starloom.quality.drift import detect_fact_drift
from starloom.reports.revenue import DEFAULT_END, DEFAULT_START, IN_DEFAULT_RANGE_SQL
from starloom.sources.definitions import Table
from starloom.sources.exports import read_lines
from starloom.sources.warehouse import Warehouse

DateRanges = Collection[tuple[date, date]]


def extend_fact(warehouse: Warehouse) -> None:
    """Append facts from the raw loads that arrived since the fact table was last written.

    Joins new items to all orders and existing items to new orders, so a backlog of deliveries
    needs only one pass over the history. New facts are appended as extra parts of their months.
    The result matches a full rebuild and leaves existing files untouched, except that ranges
    backfilled ahead of these loads are rewritten. If the table is clustered, the months that
    receive new facts are rewritten instead of appended to.

    Applied loads are published atomically with their facts, so reruns and restarts create no
    duplicates. A fact table that was not built from the current raw tables is rebuilt.
    """
    orders, items = (warehouse.stored(f"raw.{table}") for table in FACT_SOURCES)
    previous = Provenance.of(warehouse)
    updated = Provenance(frozenset(orders.folders + items.folders))
    if previous.loads and previous.loads >= updated.loads:
        return
    if previous.latest_only:
        raise ValueError(
            "the fact keeps only latest versions; merge into it, or refresh it"
        )
    all_facts = fact_from_raw(warehouse.read(orders), warehouse.read(items))
    if not previous.loads:
        updated.publish(
            warehouse, write_by_month(warehouse, FACT, all_facts, "order_date")
        )
        return

    new_facts = build_incremental_facts(
        warehouse, orders, items, previous.loads
    ).filter(~_in_date_ranges(previous.ahead))
    refreshed_table = _overwrite_date_ranges(warehouse, all_facts, previous.ahead)
    updated.publish(
        warehouse,
        add_to_months(warehouse, FACT, refreshed_table, new_facts, "order_date"),
    )


def apply_deliveries(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append the orders and items from new deliveries, then update the fact table."""
    append_raw(warehouse, lines, FACT_SOURCES)
    extend_fact(warehouse)


def backfill(warehouse: Warehouse, start: date, end: date) -> None:
    """Rebuild facts from the raw tables for purchase dates ``start`` to ``end``, inclusive.

    Only months that overlap the range are rewritten, and their rows outside it are preserved.
    Earlier merges are respected: superseded versions are not restored, and retained versions are
    not dropped.
    """
    orders, items = (warehouse.stored(f"raw.{table}") for table in FACT_SOURCES)
    previous = Provenance.of(warehouse)
    # Versions of an order can have different dates, so keep them all if any falls in the range.
    dated_orders = warehouse.read(orders).withColumn(
        "order_date", to_date("order_purchase_timestamp")
    )
    bloom_filter = build_bloom_filter(
        dated_orders.filter(_in_date_ranges([(start, end)])), "order_id"
    )
    sources = bloom_filter(warehouse.read(orders)), bloom_filter(warehouse.read(items))
    if previous.latest_only:
        changes = (
            read_excluding_loads(warehouse, table, previous.appended)
            for table in (orders, items)
        )
        facts = build_latest_facts(*sources, *map(bloom_filter, changes))
    else:
        facts = fact_from_raw(*sources)
    is_current = previous.loads.issuperset(orders.folders + items.folders)
    updated = (
        previous
        if is_current
        else replace(previous, ahead=previous.ahead | {(start, end)})
    )
    updated.publish(warehouse, _overwrite_date_ranges(warehouse, facts, [(start, end)]))


def build_incremental_facts(
    warehouse: Warehouse,
    orders: Table,
    items: Table,
    applied_loads: frozenset[str],
    build_facts: Callable[[DataFrame, DataFrame], DataFrame] = fact_from_raw,
) -> DataFrame:
    """Build the facts whose order or item comes from a load outside ``applied_loads``.

    Historical rows are Bloom-filtered on the order ids of the new rows to reduce shuffle, and are
    not read at all when there are no new rows.
    """
    new_orders, new_items = (
        read_excluding_loads(warehouse, table, applied_loads)
        for table in (orders, items)
    )
    if not applied_loads:
        return build_facts(new_orders, new_items)
    existing_items = read_excluding_loads(
        warehouse, items, set(items.folders) - applied_loads
    )
    candidate_orders = build_bloom_filter(new_items, "order_id")(warehouse.read(orders))
    candidate_items = build_bloom_filter(new_orders, "order_id")(existing_items)
    return build_facts(candidate_orders, new_items).union(
        build_facts(new_orders, candidate_items)
    )


def read_excluding_loads(
    warehouse: Warehouse, table: Table, excluded_loads: Collection[str]
) -> DataFrame:
    """Read a table without the given loads. If none remain, the optimizer can prune the scan."""
    folders = set(table.folders).difference(excluded_loads)
    return warehouse.read(table, folders).filter(lit(bool(folders)))


def _overwrite_date_ranges(
    warehouse: Warehouse, facts: DataFrame, ranges: DateRanges
) -> Table:
    """Overwrite the given date ranges of the fact table with the matching rows of ``facts``."""

    def replace_ranges(existing_facts: DataFrame) -> DataFrame:
        return existing_facts.filter(~_in_date_ranges(ranges)).union(
            facts.filter(_in_date_ranges(ranges))
        )

    months = {month for start, end in ranges for month in months_between(start, end)}
    return rewrite_months(warehouse, FACT, "order_date", months, replace_ranges)


def _in_date_ranges(ranges: DateRanges) -> Column:
    order_date = col("order_date")
    return order_date.isNotNull() & reduce(
        or_, (order_date.between(*bounds) for bounds in ranges), lit(False)
    )


def create_appendable_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Like ``build.create_fact_warehouse``, but copy the raw tables so they accept appends."""
    warehouse = create_copied_warehouse(spark, data_dir, FACT_SOURCES)
    build.refresh_views(warehouse)
    build.rebuild_fact(warehouse)
    return warehouse


def run_fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from ``data_dir``, apply the staged deliveries, and return it."""
    warehouse = create_appendable_warehouse(spark, data_dir)
    apply_deliveries(warehouse, read_lines(spark, data_dir))
    return warehouse.snapshot(FACT)


def run_fact_range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from ``data_dir``, backfill the default month, and aggregate by date."""
    warehouse = create_appendable_warehouse(spark, data_dir)
    append_raw(warehouse, read_lines(spark, data_dir), FACT_SOURCES)
    backfill(warehouse, DEFAULT_START, DEFAULT_END)
    by_date = warehouse.snapshot(FACT).groupBy("order_date")
    return by_date.agg(count("*").alias("item_count"), F.sum("price").alias("revenue"))


def run_fact_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from ``data_dir`` and list the months made stale by staged lines."""
    warehouse = build.create_fact_warehouse(spark, data_dir)
    expected = StarSchema.from_raw(warehouse).after_loading(read_lines(spark, data_dir))
    return detect_fact_drift(warehouse.snapshot(FACT), expected.fact)


# Equivalent DuckDB queries that provide the expected results in tests.

FACT_DRIFT_SQL = f"""
WITH stored AS ({FACT_ORDERS_SQL}), expected AS ({FACTS_AFTER_LOAD_SQL}),
sides AS (
    SELECT order_date, 'stored' AS side FROM stored
    UNION ALL SELECT order_date, 'expected' FROM expected
    UNION ALL SELECT order_date, 'differs' FROM (FROM stored EXCEPT ALL FROM expected)
    UNION ALL SELECT order_date, 'differs' FROM (FROM expected EXCEPT ALL FROM stored))
SELECT date_trunc('month', order_date)::DATE AS month_start,
       count(*) FILTER (side = 'stored') AS stored_facts,
       count(*) FILTER (side = 'expected') AS expected_facts
FROM sides GROUP BY 1 HAVING bool_or(side = 'differs')
"""

FACT_RANGE_BACKFILL_SQL = f"""
SELECT order_date, count(*) AS item_count, sum(price) AS revenue
FROM (FROM ({FACTS_AFTER_LOAD_SQL}) WHERE {IN_DEFAULT_RANGE_SQL}
      UNION ALL FROM ({FACT_ORDERS_SQL}) WHERE order_date IS NULL OR NOT ({IN_DEFAULT_RANGE_SQL}))
GROUP BY 1
"""
