"""Build individual staging views and marts, or the whole warehouse from staged files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit, to_date

from starloom.operators import marts, staging
from starloom.operators.frames import union_all
from starloom.operators.joins import join_many_to_many
from starloom.operators.marts import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT
from starloom.operators.parsing import LOADED_ROWS_SQL
from starloom.operators.star import StoredStarSchema
from starloom.plans.loading import create_attached_warehouse, load_stage
from starloom.plans.monthly import write_by_month
from starloom.plans.provenance import (
    FACT_SOURCES,
    get_source_loads,
    resolve_rebuild_provenance,
)
from starloom.plans.threads import run_concurrently
from starloom.quality.gates import STAR_CHECKS_SQL, star_checks
from starloom.quality.profile import RAW_ROW_COUNTS_SQL, count_table_rows
from starloom.sources.exports import read_lines
from starloom.sources.schemas import RAW_TABLES
from starloom.sources.stage import Assignments, list_stage, read_stage, restore_stage
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MARTS = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, FACT)
DIMENSION_VIEWS = {DIM_CUSTOMER: staging.CUSTOMERS, DIM_PRODUCT: staging.PRODUCTS}

# Raw source tables for the marts.
MART_SOURCES = (*FACT_SOURCES, "customers", "products")


def refresh_view(warehouse: Warehouse, rule: staging.StagingRule) -> None:
    """Create or replace a staging view. It is not materialized, so it reflects its raw table."""
    warehouse.publish(rule.name, rule.view())


def refresh_views(warehouse: Warehouse) -> None:
    """Create or replace each staging view whose raw table exists in the warehouse."""
    rules = [
        rule for rule in staging.VIEWS if warehouse.definition(f"raw.{rule.table}")
    ]
    run_concurrently(
        warehouse.spark, [partial(refresh_view, warehouse, rule) for rule in rules]
    )


def read_view(warehouse: Warehouse, rule: staging.StagingRule) -> DataFrame:
    """Read a staging view, including rows loaded by jobs in other sessions."""
    warehouse.catalog.register(f"raw.{rule.table}")
    return warehouse.table(rule.name)


def rebuild_dimension(warehouse: Warehouse, name: str) -> None:
    """Overwrite the customer or product dimension with the rows of its staging view."""
    warehouse.replace(name, read_view(warehouse, DIMENSION_VIEWS[name]))


def build_staged_facts(warehouse: Warehouse) -> DataFrame:
    """Build fact rows from the current contents of the staging views."""
    orders = read_view(warehouse, staging.ORDERS)
    items = read_view(warehouse, staging.ORDER_ITEMS)
    return marts.fact_orders(orders, items, join_many_to_many)


def rebuild_fact(warehouse: Warehouse, clustered: bool = False) -> None:
    """Rebuild the fact table from the staging views and record which raw loads it includes.

    Once the table is ``clustered`` by order date, it stays clustered in later rebuilds.
    """
    loads = get_source_loads(warehouse)
    facts = build_staged_facts(warehouse)
    new_table = write_by_month(
        warehouse, FACT, facts, "order_date", clustered=clustered
    )
    resolve_rebuild_provenance(warehouse, loads).publish(warehouse, new_table)


def rebuild_marts(warehouse: Warehouse) -> None:
    """Rebuild the customer and product dimensions and the fact table from the staging views."""
    jobs = [partial(rebuild_dimension, warehouse, name) for name in DIMENSION_VIEWS]
    run_concurrently(warehouse.spark, [partial(rebuild_fact, warehouse), *jobs])


def cover_order_dates(warehouse: Warehouse) -> None:
    """Rebuild the date dimension, extending its default range to cover every purchase date."""
    dates = read_view(warehouse, staging.ORDERS).select(
        to_date("purchase_ts").alias("day")
    )
    start, end = dates.select(
        least(F.min("day"), lit(marts.CALENDAR_START)),
        greatest(F.max("day"), lit(marts.CALENDAR_END)),
    ).first()
    warehouse.replace(DIM_DATE, marts.dim_date(warehouse.spark, start, end))


def verify_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return table row counts and orphaned fact counts as (layer, item, row_count)."""
    names = [*(f"raw.{table}" for table in RAW_TABLES), *MARTS]
    row_counts = count_table_rows(
        {name: warehouse.snapshot(name) for name in names}, "name"
    ).selectExpr(
        "split_part(name, '.', 1) AS layer",
        "split_part(name, '.', 2) AS item",
        "row_count",
    )
    orphan_counts = star_checks(StoredStarSchema(warehouse)).unpivot(
        [], ["orphaned_customers", "orphaned_products"], "item", "row_count"
    )
    return union_all([row_counts, orphan_counts.selectExpr("'check' AS layer", "*")])


def full_build(warehouse: Warehouse, stage: str, assign: Assignments = ()) -> DataFrame:
    """Build and verify the whole warehouse from the CSV files in the ``stage`` directory.

    The warehouse is reset first, so the build is idempotent and can be rerun after an interruption
    at any step. Orphaned facts are reported but don't fail the build.
    """
    spark = warehouse.spark
    file_count, total_bytes = (
        list_stage(spark, stage).select(count("*"), F.sum("size_bytes")).first()
    )
    log.info(
        "found %d staged files with %d bytes in %s", file_count, total_bytes or 0, stage
    )
    lines = read_stage(spark, stage, assign)
    warehouse.reset()
    load_stage(warehouse, lines)
    refresh_views(warehouse)
    dim_date_job = partial(warehouse.replace, DIM_DATE, marts.dim_date(spark))
    run_concurrently(spark, [partial(rebuild_marts, warehouse), dim_date_job])
    return verify_warehouse(warehouse)


def create_staging_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a temporary warehouse with staging views over the given exports in ``data_dir``."""
    warehouse = create_attached_warehouse(spark, data_dir, tables)
    refresh_views(warehouse)
    return warehouse


def create_fact_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with a fact table of the orders and items in ``data_dir``."""
    warehouse = create_staging_warehouse(spark, data_dir, *FACT_SOURCES)
    rebuild_fact(warehouse)
    return warehouse


def run_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the staged files from ``data_dir`` and build a warehouse from those files only."""
    return full_build(
        Warehouse.temporary(spark), restore_stage(read_lines(spark, data_dir))
    )


def run_stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the orders staging view over ``data_dir`` and return its rows."""
    return create_staging_warehouse(spark, data_dir, "orders").table(
        staging.ORDERS.name
    )


def run_stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the order items staging view over ``data_dir`` and return its rows."""
    return create_staging_warehouse(spark, data_dir, "order_items").table(
        staging.ORDER_ITEMS.name
    )


def run_stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the customers staging view over ``data_dir`` and return its rows."""
    return create_staging_warehouse(spark, data_dir, "customers").table(
        staging.CUSTOMERS.name
    )


def run_stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the products staging view over ``data_dir`` and return its rows."""
    return create_staging_warehouse(spark, data_dir, "products").table(
        staging.PRODUCTS.name
    )


def run_stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the payments staging view over ``data_dir`` and return its rows."""
    return create_staging_warehouse(spark, data_dir, "payments").table(
        staging.PAYMENTS.name
    )


def run_dim_date_covering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension covering every purchase date in ``data_dir`` and return its rows."""
    warehouse = create_staging_warehouse(spark, data_dir, "orders")
    cover_order_dates(warehouse)
    return warehouse.table(DIM_DATE)


def run_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from ``data_dir`` and return the stored rows."""
    warehouse = create_staging_warehouse(spark, data_dir, "customers")
    rebuild_dimension(warehouse, DIM_CUSTOMER)
    return warehouse.table(DIM_CUSTOMER)


def run_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from ``data_dir`` and return the stored rows."""
    warehouse = create_staging_warehouse(spark, data_dir, "products")
    rebuild_dimension(warehouse, DIM_PRODUCT)
    return warehouse.table(DIM_PRODUCT)


def run_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table from ``data_dir`` and return the stored rows."""
    return create_fact_warehouse(spark, data_dir).snapshot(FACT)


# Equivalent DuckDB queries, used as the reference in tests.

STG_ORDERS_SQL = """
SELECT * EXCLUDE (shipped_ts), (delivered_ts::DATE - purchase_ts::DATE)::INT AS delivery_days
FROM raw_orders o(order_id, customer_id, order_status, purchase_ts, approved_ts, shipped_ts,
                  delivered_ts, estimated_delivery_ts)
WHERE order_id IS NOT NULL
"""

STG_ORDER_ITEMS_SQL = """
SELECT * EXCLUDE (shipping_limit_date) FROM raw_order_items WHERE order_id IS NOT NULL
"""

STG_PAYMENTS_SQL = """
SELECT * EXCLUDE (payment_sequential) FROM raw_payments WHERE order_id IS NOT NULL
"""

COVERING_CALENDAR_SQL = f"""
WITH dates AS ({marts.CALENDAR_SQL} UNION SELECT purchase_ts::DATE FROM ({STG_ORDERS_SQL})),
days AS (
    SELECT unnest(generate_series(min(date_day), max(date_day), INTERVAL 1 DAY))::DATE AS date_day
    FROM dates)
SELECT date_day, year(date_day)::INT AS year, month(date_day)::INT AS month,
       day(date_day)::INT AS day, strftime(date_day, '%a') AS day_name,
       strftime(date_day, '%b') AS month_name, quarter(date_day)::INT AS quarter
FROM days
"""

FULL_BUILD_SQL = f"""
WITH {", ".join(f"raw_{table} AS ({rows})" for table, rows in LOADED_ROWS_SQL.items())},
checks AS ({STAR_CHECKS_SQL})
SELECT 'raw' AS layer, tbl AS item, row_count FROM ({RAW_ROW_COUNTS_SQL})
UNION ALL SELECT 'marts', 'dim_date', count(*) FROM ({marts.CALENDAR_SQL})
UNION ALL SELECT 'marts', 'dim_customer', count(*) FROM ({marts.DIM_CUSTOMER_SQL})
UNION ALL SELECT 'marts', 'dim_product', count(*) FROM ({marts.DIM_PRODUCT_SQL})
UNION ALL SELECT 'marts', 'fact_orders', fact_orders_count FROM checks
UNION ALL SELECT 'check', 'orphaned_customers', orphaned_customers FROM checks
UNION ALL SELECT 'check', 'orphaned_products', orphaned_products FROM checks
"""
