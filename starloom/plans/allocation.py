"""Payment fact table: each order's payments, allocated across its products and sellers.

Joining payments directly to the order-item fact would count each payment once per item. Allocated
amounts sum to the order's total payment, so reports can slice them by any dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, zeroifnull

from starloom.operators import staging
from starloom.operators.frames import union_all
from starloom.operators.joins import skew_join
from starloom.plans.build import read_view, create_staging_warehouse
from starloom.plans.monthly import write_by_month
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.warehouse import Warehouse

FACT_PAYMENTS = "marts.fact_payments"

_VIEWS = (staging.PAYMENTS, staging.ORDER_ITEMS, staging.ORDERS)
_DIMENSION_COLUMNS = (
    "order_id",
    "payment_type",
    "product_id",
    "seller_id",
    "customer_id",
    "order_date",
)


def allocate_payments(
    payments: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute ``paid`` per order, payment type, product and seller from the staging tables.

    Items are weighted by price plus freight, each treated as 0 if null or negative. If an order's
    total weight is 0, its items are weighted equally. Orders without items keep their totals under
    a null product and seller. Duplicate orders resolve to the minimum customer id and earliest date.

    All three inputs are aggregated before joining, and the only join that fans out is an inner
    join, so a very large order is split across tasks.
    """
    weight = F.sum(greatest("price", lit(0.0)) + greatest("freight_value", lit(0.0)))
    units = count("*")
    item_weights = items.groupBy("order_id", "product_id", "seller_id").agg(
        weight.alias("weight"), units.alias("units")
    )
    order_weights = items.groupBy("order_id").agg(
        weight.alias("all_weight"), units.alias("all_units")
    )
    order_attrs = orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("purchase_ts").cast("date").alias("order_date"),
    )
    totals = payments.groupBy("order_id", "payment_type").agg(
        zeroifnull(F.sum("payment_value")).alias("total")
    )
    totals = totals.join(order_weights, "order_id", "left").join(
        order_attrs, "order_id", "left"
    )
    totals = materialize(totals, "sums")
    allocations = union_all(
        [
            skew_join(item_weights, totals, "order_id"),
            totals.filter("all_units IS NULL"),
        ]
    )
    share = expr("coalesce(try_divide(weight, all_weight), units / all_units, 1)")
    return allocations.select(*_DIMENSION_COLUMNS, (col("total") * share).alias("paid"))


def rebuild_fact_payments(warehouse: Warehouse) -> None:
    """Rebuild the payment fact from staging, in sorted monthly partitions like the order fact."""
    with scratch_scope():
        allocations = allocate_payments(
            *(read_view(warehouse, rule) for rule in _VIEWS)
        )
        new_table = write_by_month(warehouse, FACT_PAYMENTS, allocations, "order_date")
    warehouse.publish(FACT_PAYMENTS, new_table)


def run_fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact table from ``data_dir`` and return its rows."""
    warehouse = create_staging_warehouse(
        spark, data_dir, *(rule.table for rule in _VIEWS)
    )
    rebuild_fact_payments(warehouse)
    return warehouse.snapshot(FACT_PAYMENTS)


# Equivalent DuckDB query, used as the reference in tests.

FACT_PAYMENTS_SQL = """
WITH weighed AS (
    SELECT *, if(price > 0, price, 0) + if(freight_value > 0, freight_value, 0) AS charged
    FROM raw_order_items),
evened AS (
    SELECT *, if(max(charged) OVER (PARTITION BY order_id) = 0, 1, charged) AS weight FROM weighed),
shares AS (
    SELECT order_id, product_id, seller_id,
           sum(weight) / sum(sum(weight)) OVER (PARTITION BY order_id) AS share
    FROM evened GROUP BY 1, 2, 3),
described AS (
    SELECT order_id, min(customer_id) AS customer_id,
           min(order_purchase_timestamp)::DATE AS order_date
    FROM raw_orders GROUP BY 1),
sums AS (
    SELECT order_id, payment_type, sum(ifnull(payment_value, 0)) AS total
    FROM raw_payments WHERE order_id IS NOT NULL GROUP BY 1, 2)
SELECT order_id, payment_type, product_id, seller_id, customer_id, order_date,
       total * ifnull(share, 1) AS paid
FROM sums LEFT JOIN shares USING (order_id) LEFT JOIN described USING (order_id)
"""
