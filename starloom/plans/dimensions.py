"""Slowly changing dimensions: Type 1 (overwrite) for customers, Type 2 (history) for products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from starloom.operators import staging, versions
from starloom.operators.history import build_product_history
from starloom.operators.joins import skew_join
from starloom.operators.marts import DIM_CUSTOMER, DIM_CUSTOMER_SQL
from starloom.operators.parsing import LOADED_VERSIONS_SQL, parse_valid_rows
from starloom.plans import build
from starloom.plans.loading import append_raw, create_copied_warehouse
from starloom.plans.merges import get_merge_candidates
from starloom.sources.exports import read_lines
from starloom.sources.schemas import LINEAGE_COLUMNS
from starloom.sources.warehouse import Warehouse

PRODUCT_HISTORY = "marts.dim_product_history"


def upsert_customers(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert the latest version of each staged customer into the customer dimension.

    Returns the new dimension with each row's ``outcome``: 'untouched', 'inserted', 'unchanged' or
    'updated'. Rows keep their lineage, so replaying changes is idempotent. Ids are random, so any
    delivery touches every file, and the table is fully rewritten.
    """
    columns = staging.CUSTOMERS.columns
    target = warehouse.snapshot(DIM_CUSTOMER)
    changes = parse_valid_rows(lines, "customers").select(*columns, *LINEAGE_COLUMNS)
    candidates = get_merge_candidates(
        target.selectExpr("*", "true AS was_stored"), changes, "customer_id"
    )
    latest = versions.get_latest_records(candidates.drop("was_stored"), ["customer_id"])
    warehouse.replace(
        DIM_CUSTOMER, versions.upsert_by_key(target, latest, "customer_id")
    )

    row = struct(*columns)
    previous_count = col("earlier_rows")
    previous = candidates.groupBy("customer_id").agg(
        count("was_stored").alias("earlier_rows"),
        F.max(when(col("was_stored"), row)).alias("earlier_row"),
    )
    outcome = (
        when(previous_count.isNull(), "untouched")
        .when(previous_count == 0, "inserted")
        .when((previous_count == 1) & (col("earlier_row") == row), "unchanged")
        .otherwise("updated")
    )
    joined = skew_join(
        warehouse.snapshot(DIM_CUSTOMER), previous, "customer_id", "left"
    )
    return joined.select(*columns, outcome.alias("outcome"))


def rebuild_product_history(warehouse: Warehouse) -> None:
    """Rebuild the history table from ``raw.products``, which contains each delivery once."""
    warehouse.replace(
        PRODUCT_HISTORY, build_product_history(warehouse.snapshot("raw.products"))
    )


def run_dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from ``data_dir`` and upsert the staged customers into it."""
    warehouse = build.create_staging_warehouse(spark, data_dir, "customers")
    build.rebuild_dimension(warehouse, DIM_CUSTOMER)
    return upsert_customers(warehouse, read_lines(spark, data_dir))


def run_dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged products in ``data_dir`` to the raw products and return their history."""
    warehouse = create_copied_warehouse(spark, data_dir, ["products"])
    append_raw(warehouse, read_lines(spark, data_dir), ["products"])
    rebuild_product_history(warehouse)
    return warehouse.table(PRODUCT_HISTORY)


# Equivalent DuckDB query, used as the reference in tests.

_LATEST_CUSTOMERS_SQL = versions.LATEST_SQL.format(
    versions=LOADED_VERSIONS_SQL["customers"], keys="customer_id"
)

DIM_CUSTOMER_UPSERT_SQL = f"""
WITH start AS ({DIM_CUSTOMER_SQL}),
winners AS (
    SELECT * EXCLUDE (customer_zip_code_prefix, staged_at, file_name, line_no)
    FROM ({_LATEST_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL),
same AS (FROM winners INTERSECT (FROM start QUALIFY count(*) OVER (PARTITION BY customer_id) = 1))
SELECT *, 'untouched' AS outcome FROM start ANTI JOIN winners USING (customer_id)
UNION ALL
SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM same) THEN 'unchanged'
               WHEN customer_id IN (SELECT customer_id FROM start) THEN 'updated'
               ELSE 'inserted' END
FROM winners
"""
