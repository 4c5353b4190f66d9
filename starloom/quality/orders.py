"""Order and item checks: rows dropped or duplicated by the fact join, and invalid timelines.

Join cardinality is computed by multiplying row counts per order ID, so the checks stay cheap even
when fan-out would make the fact table very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from starloom.operators.frames import union_all
from starloom.operators.joins import skew_join
from starloom.operators.star import StarSchema

# Possible fact join outcomes for an order ID. The first matching condition applies.
JOIN_OUTCOMES = {
    "null_key": "order_id IS NULL",
    "order_without_items": "item_rows = 0",
    "items_without_order": "order_rows = 0",
    "matched": "order_rows = 1",
    "multiplied": "order_rows > 1",
}

# Each predicate is true when an order row violates the rule.
TIMELINE_RULES = {
    "no_purchase_time": "order_purchase_timestamp IS NULL",
    "approved_before_purchase": "order_approved_at < order_purchase_timestamp",
    "shipped_before_purchase": "order_delivered_carrier_date < order_purchase_timestamp",
    "delivered_before_purchase": "order_delivered_customer_date < order_purchase_timestamp",
    "delivered_before_shipped": "order_delivered_customer_date < order_delivered_carrier_date",
    "delivered_without_time": (
        "order_status = 'delivered' AND order_delivered_customer_date IS NULL"
    ),
}


def fact_join_reconciliation(star: StarSchema) -> DataFrame:
    """Reconcile raw order and item row counts, returning one row per fact join outcome."""
    source_dfs = [
        star.raw("orders").selectExpr("order_id", "true AS is_order"),
        star.raw("order_items").selectExpr("order_id", "false AS is_order"),
    ]
    cases = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, condition in JOIN_OUTCOMES.items()
    )
    join_row_count = when(isnotnull("order_id"), col("order_rows") * col("item_rows"))
    totals = (
        union_all(source_dfs)
        .groupBy("order_id")
        .agg(
            count_if("is_order").alias("order_rows"),
            count_if(~col("is_order")).alias("item_rows"),
        )
        .groupBy(expr(f"CASE {cases} END").alias("outcome"))
        .agg(
            count("order_id").alias("order_ids"),
            F.sum("order_rows").alias("order_rows"),
            F.sum("item_rows").alias("item_rows"),
            F.sum(join_row_count).alias("fact_rows"),
        )
    )
    outcomes = star.spark.range(1).select(
        explode(lit(list(JOIN_OUTCOMES))).alias("outcome")
    )
    return outcomes.join(totals, "outcome", "left").fillna(0)


def fact_grain_check(star: StarSchema) -> DataFrame:
    """Return duplicated order items that violate the fact table's grain of one row per item."""
    grouped_items = star.raw("order_items").groupBy("order_id", "order_item_id")
    order_counts = (
        star.raw("orders").groupBy("order_id").agg(count("*").alias("order_rows"))
    )
    return (
        skew_join(
            grouped_items.agg(count("*").alias("item_rows")), order_counts, "order_id"
        )
        .selectExpr("*", "item_rows * order_rows AS fact_rows")
        .filter("fact_rows > 1")
    )


def order_timeline_check(star: StarSchema) -> DataFrame:
    """Return orders with missing or out-of-sequence timestamps, one row per violated rule."""
    return (
        star.raw("orders")
        .filter("order_id IS NOT NULL")
        .selectExpr(
            "order_id",
            *(f"{condition} AS {rule}" for rule, condition in TIMELINE_RULES.items()),
        )
        .unpivot("order_id", list(TIMELINE_RULES), "rule", "broken")
        .filter("broken")
        .groupBy("order_id", "rule")
        .agg(count("*").alias("row_count"))
    )


def run_fact_join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the orders and items in a data directory with its fact table."""
    return fact_join_reconciliation(StarSchema.from_folder(spark, data_dir))


def run_fact_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items in a data directory that violate the fact table's grain."""
    return fact_grain_check(StarSchema.from_folder(spark, data_dir))


def run_order_timeline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders in a data directory that violate a timeline rule."""
    return order_timeline_check(StarSchema.from_folder(spark, data_dir))


# Equivalent DuckDB queries, used as the reference in tests.

FACT_JOIN_RECONCILIATION_SQL = f"""
WITH o AS (SELECT order_id, count(*) AS n FROM raw_orders GROUP BY 1),
i AS (SELECT order_id, count(*) AS n FROM raw_order_items GROUP BY 1),
ids AS (
    SELECT ifnull(o.order_id, i.order_id) AS id, o.n AS orders, i.n AS items,
           CASE WHEN id IS NULL THEN 'null_key' WHEN i.n IS NULL THEN 'order_without_items'
                WHEN o.n IS NULL THEN 'items_without_order'
                WHEN o.n = 1 THEN 'matched' ELSE 'multiplied' END AS outcome
    FROM o FULL JOIN i ON o.order_id = i.order_id)
SELECT outcome, count(id) AS order_ids, ifnull(sum(orders), 0)::BIGINT AS order_rows,
       ifnull(sum(items), 0)::BIGINT AS item_rows,
       ifnull(sum(orders * items), 0)::BIGINT AS fact_rows
FROM (SELECT unnest({list(JOIN_OUTCOMES)}) AS outcome) LEFT JOIN ids USING (outcome) GROUP BY 1
"""

FACT_GRAIN_CHECK_SQL = """
WITH items AS (SELECT *, count(*) OVER (PARTITION BY order_id, order_item_id) AS item_rows
               FROM raw_order_items),
orders AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS order_rows FROM raw_orders)
SELECT order_id, order_item_id, item_rows, order_rows, count(*) AS fact_rows
FROM items JOIN orders USING (order_id) GROUP BY ALL HAVING count(*) > 1
"""

ORDER_TIMELINE_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT order_id, '{rule}' AS rule, count(*) AS row_count
        FROM raw_orders WHERE order_id IS NOT NULL AND {condition} GROUP BY 1"""
    for rule, condition in TIMELINE_RULES.items()
)
