"""Upsert redelivered orders and items, so new versions replace old ones instead of adding rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import versions
from starloom.operators.joins import build_bloom_filter, skew_join
from starloom.operators.marts import FACT, FACTS_SQL_TEMPLATE, build_latest_facts
from starloom.operators.parsing import LOADED_VERSIONS_SQL, parse_valid_rows
from starloom.plans.incremental import create_appendable_warehouse, read_excluding_loads
from starloom.plans.loading import append_raw, create_attached_warehouse
from starloom.plans.monthly import get_month_partitions, rewrite_months, write_by_month
from starloom.plans.provenance import FACT_SOURCES, Provenance
from starloom.sources.definitions import Table
from starloom.sources.exports import read_lines
from starloom.sources.schemas import RAW_COLUMNS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

CURRENT_ORDERS = "marts.current_orders"

_PURCHASED = "order_purchase_timestamp"


def upsert_orders(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert staged orders into the current orders table, initialized from the raw orders.

    The latest line for an order replaces all its rows. Rows keep their lineage, so deliveries can
    be merged individually, together, out of order or repeatedly. Only affected months are
    rewritten.
    """
    if not warehouse.definition(CURRENT_ORDERS):
        orders_with_id = warehouse.snapshot("raw.orders").filter("order_id IS NOT NULL")
        initial_table = write_by_month(
            warehouse, CURRENT_ORDERS, orders_with_id, _PURCHASED
        )
        warehouse.publish(CURRENT_ORDERS, initial_table)
    changes = parse_valid_rows(lines, "orders")
    candidates = get_merge_candidates(
        warehouse.snapshot(CURRENT_ORDERS), changes, "order_id"
    )

    def apply_upsert(existing_orders: DataFrame) -> DataFrame:
        return versions.upsert_by_key(
            existing_orders,
            versions.get_latest_records(candidates, ["order_id"]),
            "order_id",
        )

    months = get_month_partitions(candidates, _PURCHASED)
    orders = rewrite_months(warehouse, CURRENT_ORDERS, _PURCHASED, months, apply_upsert)
    warehouse.publish(CURRENT_ORDERS, orders)


def get_merge_candidates(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change per key and the matching target rows, both materialized.

    Selecting the latest of these keeps a replayed old change from overwriting a newer target row.
    """
    latest_changes = materialize(
        versions.get_latest_records(changes.filter(f"{key} IS NOT NULL"), [key]),
        "changes",
    )
    matched_rows = skew_join(target, latest_changes.select(key), key, "left_semi")
    return latest_changes.unionByName(
        materialize(matched_rows, "touched"), allowMissingColumns=True
    )


def merge_fact(warehouse: Warehouse) -> None:
    """Recompute the facts of the orders that new raw loads touch, from their latest versions.

    An order is replaced by its latest line, and an item by the latest line with its order and
    position. Other facts are not recomputed, and months without a touched order are not rewritten.
    A fact that doesn't stem from the current raw tables is replaced.
    """
    orders, items = (warehouse.stored(f"raw.{table}") for table in FACT_SOURCES)
    loads = frozenset(orders.folders + items.folders)
    previous = Provenance.of(warehouse)
    if previous.loads and previous.loads.issuperset(loads):
        return
    appended_loads = previous.appended if previous.latest_only else previous.loads
    sources = warehouse.read(orders), warehouse.read(items)
    changes = [
        read_excluding_loads(warehouse, table, appended_loads)
        for table in (orders, items)
    ]
    if previous.loads:
        changed_order_ids = warehouse.read(
            orders.select(["order_id"]), loads - previous.loads
        )
        fact_table = _recompute_orders(warehouse, changed_order_ids, *sources, changes)
    else:
        fact_table = write_by_month(
            warehouse, FACT, build_latest_facts(*sources, *changes), "order_date"
        )
    Provenance(loads, latest_only=True, appended=appended_loads).publish(
        warehouse, fact_table
    )


def _recompute_orders(
    warehouse: Warehouse,
    order_ids: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    changes: list[DataFrame],
) -> Table:
    """Recompute and write the facts for ``order_ids``, and return the table to publish."""
    affected_ids = materialize(order_ids.distinct(), "touched")
    bloom_filter = build_bloom_filter(affected_ids, "order_id")
    affected_orders = skew_join(
        bloom_filter(orders), affected_ids, "order_id", "left_semi"
    )
    affected_orders = materialize(affected_orders, "orders")
    # Bloom filter false positives match no affected order, so they produce no facts.
    candidate_items = bloom_filter(items)

    def replace_affected_facts(existing_facts: DataFrame) -> DataFrame:
        unchanged_facts = skew_join(
            existing_facts, affected_ids, "order_id", "left_anti"
        )
        return unchanged_facts.union(
            build_latest_facts(affected_orders, candidate_items, *changes)
        )

    # The raw table keeps every version, so these months cover both the old and the new facts.
    months = get_month_partitions(affected_orders, _PURCHASED)
    return rewrite_months(warehouse, FACT, "order_date", months, replace_affected_facts)


def run_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders in ``data_dir``, upsert the staged orders, and return the table."""
    warehouse = create_attached_warehouse(spark, data_dir, ["orders"])
    upsert_orders(warehouse, read_lines(spark, data_dir))
    return warehouse.snapshot(CURRENT_ORDERS).selectExpr(
        *RAW_COLUMNS["orders"], "staged_at"
    )


def run_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from ``data_dir``, merge the staged orders and items, and return it."""
    warehouse = create_appendable_warehouse(spark, data_dir)
    append_raw(warehouse, read_lines(spark, data_dir), FACT_SOURCES)
    merge_fact(warehouse)
    return warehouse.snapshot(FACT)


# Equivalent DuckDB queries that provide the expected results in tests.


def _build_merge_sql(table: str, *keys: str) -> str:
    latest_sql = versions.LATEST_SQL.format(
        versions=LOADED_VERSIONS_SQL[table], keys=", ".join(keys)
    )
    join_condition = " AND ".join(
        f"r.{key} IS NOT DISTINCT FROM w.{key}" for key in keys
    )
    return f"""
        WITH winners AS ({latest_sql})
        FROM (SELECT * EXCLUDE (file_name, line_no) FROM winners
              UNION ALL SELECT *, NULL FROM raw_{table} r ANTI JOIN winners w ON {join_condition})
        WHERE order_id IS NOT NULL"""


ORDERS_UPSERT_SQL = _build_merge_sql("orders", "order_id")

FACT_MERGE_SQL = FACTS_SQL_TEMPLATE.format(
    items=_build_merge_sql("order_items", "order_id", "order_item_id"),
    orders=ORDERS_UPSERT_SQL,
)
