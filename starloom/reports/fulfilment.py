"""Reports on order fulfilment speed and reliability."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    greatest,
    isnotnull,
    lit,
    to_date,
    when,
)

from starloom.functions.dates import calendar_days_between, month_start
from starloom.operators.joins import join_many_to_many
from starloom.operators.star import STAR_SQL, StarSchema

# Order milestones in chronological order, mapped to their timestamp columns.
MILESTONES = {
    "placed": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
}


def seller_scorecard(star: StarSchema) -> DataFrame:
    """Compute sales, average delivery days and late carrier handovers per seller."""
    metrics = {
        "item_count": count("*"),
        "order_count": count_distinct("order_id"),
        "product_count": count_distinct("product_id"),
        "revenue": F.sum("price"),
        "avg_delivery_days": avg("delivery_days"),
        "late_handovers": count_if(
            col(MILESTONES["shipped"]) > col("shipping_limit_date")
        ),
    }
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    sellers = _build_shipments(star).groupBy("seller_id").agg(*agg_exprs)
    return star.with_seller_state(sellers).select("seller_id", "seller_state", *metrics)


def delivery_by_lane(star: StarSchema) -> DataFrame:
    """Compute delivery days, late deliveries and freight per lane (seller to customer state)."""
    days_late = calendar_days_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )
    return (
        star.with_customer_state(star.with_seller_state(_build_shipments(star)))
        .groupBy("seller_state", "customer_state")
        .agg(
            count("*").alias("item_count"),
            count("delivery_days").alias("delivered_count"),
            avg("delivery_days").alias("avg_delivery_days"),
            count_if(isnotnull("delivery_days") & (days_late > 0)).alias("late_count"),
            avg("freight_value").alias("avg_freight"),
        )
    )


def open_order_backlog(star: StarSchema) -> DataFrame:
    """Count open and overdue orders for each calendar day.

    An order is open from its purchase date (inclusive) to its delivery date (exclusive). Canceled
    orders are excluded. Each interval emits +1 on its start date and -1 on its end date, so the
    backlog is a running sum over the calendar, which avoids a range join of orders to days.
    """
    orders = (
        star.raw("orders")
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            to_date(F.min("order_purchase_timestamp")).alias("bought"),
            to_date(F.min("order_delivered_customer_date")).alias("closes"),
            to_date(F.min("order_estimated_delivery_date")).alias("promised"),
            bool_or(col("order_status").eqNullSafe("canceled")).alias("canceled"),
        )
        .filter("bought IS NOT NULL AND NOT canceled")
    )
    overdue_from = when(
        isnotnull("promised"), greatest("bought", date_add("promised", 1))
    )
    start_dates = {"open_orders": col("bought"), "overdue_orders": overdue_from}
    deltas = (
        orders.withColumns(start_dates)
        .unpivot("closes", list(start_dates), "figure", "opens")
        .filter("opens IS NOT NULL AND (closes IS NULL OR closes > opens)")
        .selectExpr("figure", "stack(2, opens, 1, closes, -1) AS (day, step)")
        .filter("day IS NOT NULL")
        .groupBy(greatest("day", lit(star.calendar_span[0])).alias("date_day"))
        .pivot("figure", list(start_dates))
        .sum("step")
    )
    window = Window.orderBy("date_day")
    daily = star.dim_date.join(deltas, "date_day", "left").fillna(0)
    return daily.select(
        "date_day", *(F.sum(name).over(window).alias(name) for name in start_dates)
    )


def fulfilment_funnel(star: StarSchema) -> DataFrame:
    """Compute order counts per milestone and average hours between milestones, by purchase month.

    Splits delivery time into approval, handover and transit to show where delays occur. Orders
    are deduplicated using the earliest timestamp for each milestone. Negative durations are
    excluded from the averages.
    """
    agg_exprs = [count("*").alias("placed_orders")]
    for previous, milestone in pairwise(MILESTONES):
        seconds = (col(MILESTONES[milestone]) - col(MILESTONES[previous])).cast(
            "bigint"
        )
        agg_exprs += [
            count(MILESTONES[milestone]).alias(f"{milestone}_orders"),
            (avg(when(seconds >= 0, seconds)) / 3600).alias(
                f"avg_hours_to_{milestone}"
            ),
        ]
    orders = star.one_per_id("orders", *MILESTONES.values())
    return orders.groupBy(month_start(MILESTONES["placed"]).alias("month_start")).agg(
        *agg_exprs
    )


def _build_shipments(star: StarSchema) -> DataFrame:
    """Join raw items to orders, keeping the deadlines and handover times that staging drops."""
    days = calendar_days_between(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    orders = star.raw("orders").withColumn("delivery_days", days)
    return join_many_to_many(star.raw("order_items"), orders, "order_id")


def run_seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seller scorecard report on ``data_dir``."""
    return seller_scorecard(StarSchema.from_folder(spark, data_dir))


def run_delivery_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delivery by lane report on ``data_dir``."""
    return delivery_by_lane(StarSchema.from_folder(spark, data_dir))


def run_open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily order backlog report on ``data_dir``."""
    return open_order_backlog(StarSchema.from_folder(spark, data_dir))


def run_fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly fulfilment funnel report on ``data_dir``."""
    return fulfilment_funnel(StarSchema.from_folder(spark, data_dir))


# DuckDB reference queries that compute expected results for the tests.

_SHIPMENTS_SQL = f"""{STAR_SQL},
shipments AS (
    SELECT *, order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days
    FROM raw_order_items JOIN raw_orders USING (order_id)
    LEFT JOIN one_seller USING (seller_id) LEFT JOIN one_customer USING (customer_id))
"""

SELLER_SCORECARD_SQL = f"""{_SHIPMENTS_SQL}
SELECT seller_id, seller_state, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS product_count, sum(price) AS revenue,
       avg(days) AS avg_delivery_days,
       count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_handovers
FROM shipments GROUP BY 1, 2
"""

DELIVERY_BY_LANE_SQL = f"""{_SHIPMENTS_SQL}
SELECT seller_state, customer_state, count(*) AS item_count, count(days) AS delivered_count,
       avg(days) AS avg_delivery_days,
       count(days) FILTER (order_delivered_customer_date::DATE
                           > order_estimated_delivery_date::DATE) AS late_count,
       avg(freight_value) AS avg_freight
FROM shipments GROUP BY 1, 2
"""

OPEN_ORDER_BACKLOG_SQL = f"""{STAR_SQL},
live AS (
    SELECT min(order_purchase_timestamp)::DATE AS bought,
           ifnull(min(order_delivered_customer_date)::DATE, DATE '9999-12-31') AS delivered,
           min(order_estimated_delivery_date)::DATE AS promised
    FROM raw_orders WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING count(*) FILTER (order_status = 'canceled') = 0)
SELECT date_day, count(bought) AS open_orders,
       count(*) FILTER (promised < date_day) AS overdue_orders
FROM calendar LEFT JOIN live ON bought <= date_day AND date_day < delivered GROUP BY 1
"""

FULFILMENT_FUNNEL_SQL = """
WITH orders AS (
    SELECT min(order_purchase_timestamp) AS a, min(order_approved_at) AS b,
           min(order_delivered_carrier_date) AS c, min(order_delivered_customer_date) AS d
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT date_trunc('month', a)::DATE AS month_start, count(*) AS placed_orders,
       count(b) AS approved_orders,
       avg(epoch(b - a) / 3600) FILTER (b >= a) AS avg_hours_to_approved,
       count(c) AS shipped_orders,
       avg(epoch(c - b) / 3600) FILTER (c >= b) AS avg_hours_to_shipped,
       count(d) AS delivered_orders,
       avg(epoch(d - c) / 3600) FILTER (d >= c) AS avg_hours_to_delivered
FROM orders GROUP BY 1
"""
