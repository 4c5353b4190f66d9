"""Reports built from mergeable sketches and histograms to avoid large shuffles."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr

from starloom.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    partial_merge_key,
)
from starloom.operators import staging
from starloom.operators.star import STAR_SQL, StarSchema


def approx_active_buyers(star: StarSchema, window_days: int = 30) -> DataFrame:
    """Estimate the number of distinct buyers in the trailing window ending on each calendar day.

    Builds one sketch of buyers per day, then explodes the sketches rather than the orders across
    the windows that contain that day.
    """
    start, end = star.calendar_span
    orders = (
        star.staged(staging.ORDERS)
        .selectExpr("customer_id", "date(purchase_ts) AS day")
        .filter(col("day").between(start - timedelta(days=window_days - 1), end))
    )
    rolling_counts = (
        star.with_buyer(orders)
        .groupBy("day")
        .agg(distinct_sketch("customer_unique_id").alias("buyers"))
        .selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS days_later")
        .groupBy(date_add("day", "days_later").alias("date_day"))
        .agg(estimate_distinct_count("buyers").alias("approx_buyers"))
    )
    return (
        star.dim_date.select("date_day")
        .join(rolling_counts, "date_day", "left")
        .fillna(0)
    )


def approx_delivery_percentiles(star: StarSchema) -> DataFrame:
    """Compute p50, p90 and p99 delivery days per customer state, weighted by item count.

    Delivery days are small integers, so a histogram is more compact than a quantile sketch and
    gives exact results.
    """
    state_window = Window.partitionBy("customer_state")
    percentiles = [
        expr(
            f"min(delivery_days) FILTER (WHERE 100 * so_far >= {percent} * total) AS p{percent}"
        )
        for percent in (50, 90, 99)
    ]
    return (
        star.with_customer_state(star.order_sales.filter("delivery_days IS NOT NULL"))
        .groupBy("customer_state", "delivery_days")
        .agg(F.sum("item_count").alias("items"))
        .withColumn(
            "so_far", F.sum("items").over(state_window.orderBy("delivery_days"))
        )
        .withColumn("total", F.sum("items").over(state_window))
        .groupBy("customer_state")
        .agg(F.sum("items").alias("item_count"), *percentiles)
    )


def approx_frequent_products(star: StarSchema, one_in: int = 500) -> DataFrame:
    """Estimate units sold for products that account for at least ``1 / one_in`` of all units.

    Each task builds a frequent-items sketch with ``24 * one_in`` counters. Regardless of row order,
    the combined error is less than 25% of the target share. Filtering at 75% of the target
    therefore keeps every product that meets it and excludes any product below half of it.
    """
    sketch_size = 24 * one_in
    items = star.staged(staging.ORDER_ITEMS).filter("product_id IS NOT NULL")
    return (
        items.groupBy(partial_merge_key())
        .agg(expr(f"approx_top_k_accumulate(product_id, {sketch_size}) AS sketch"))
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {sketch_size}))")
        .groupBy(col("item").alias("product_id"))
        .agg(F.sum("count").alias("approx_units"))
        .filter(col("approx_units") >= 0.75 / one_in * items.agg(count("*")).scalar())
    )


def run_approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 30-day active buyers report on ``data_dir``."""
    return approx_active_buyers(StarSchema.from_folder(spark, data_dir))


def run_approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delivery percentiles by state report on ``data_dir``."""
    return approx_delivery_percentiles(StarSchema.from_folder(spark, data_dir))


def run_approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the frequent products report on ``data_dir``."""
    return approx_frequent_products(StarSchema.from_folder(spark, data_dir))


# DuckDB reference queries that compute exact results for the tests.

EXACT_ACTIVE_BUYERS_SQL = f"""{STAR_SQL},
visits AS (
    SELECT order_purchase_timestamp::DATE AS day, customer_unique_id
    FROM raw_orders JOIN one_customer USING (customer_id) WHERE order_id IS NOT NULL)
SELECT date_day, count(DISTINCT customer_unique_id) AS buyers
FROM calendar LEFT JOIN visits ON day BETWEEN date_day - 29 AND date_day GROUP BY 1
"""

DELIVERY_PERCENTILES_SQL = f"""{STAR_SQL}
SELECT customer_state, count(*) AS item_count, quantile_disc(delivery_days, 0.5) AS p50,
       quantile_disc(delivery_days, 0.9) AS p90, quantile_disc(delivery_days, 0.99) AS p99
FROM described WHERE delivery_days IS NOT NULL GROUP BY 1
"""

EXACT_PRODUCT_UNITS_SQL = """
SELECT product_id, count(*) AS units FROM raw_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1
"""
