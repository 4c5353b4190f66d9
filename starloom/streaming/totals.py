"""Incrementally update dashboard summaries by merging in each micro-batch of order items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, count_if, when
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import month_start
from starloom.operators import staging
from starloom.operators.frames import union_all
from starloom.operators.joins import skew_join
from starloom.operators.marts import fact_from_raw
from starloom.operators.star import STAR_SQL, StarSchema
from starloom.reports.dashboard import category_revenue, rank_categories
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import (
    merge_into_summary,
    deduplicate_stream,
    start_stream,
)
from starloom.streaming.replay import replay_raw

MONTHLY_REVENUE = "marts.monthly_revenue"
TOP_CATEGORIES = "marts.top_categories"
CATEGORY_REVENUE = "state.category_revenue"


def stream_monthly_revenue(
    warehouse: Warehouse,
    order_items: DataFrame,
    star: StarSchema,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain item counts, exact distinct order counts and revenue per month.

    Items are joined to the orders in ``star``. Order ids are tracked in streaming state, so each
    order is counted only in the batch where it first appears.
    """
    items = staging.ORDER_ITEMS.apply(order_items)
    events = [
        items.selectExpr("order_id", "price", "true AS is_item"),
        deduplicate_stream(items.select("order_id")).selectExpr(
            "order_id", "false AS is_item"
        ),
    ]
    orders = star.staged(staging.ORDERS).withColumn(
        "month_start", month_start("purchase_ts")
    )

    def sum_by_month(df: DataFrame) -> DataFrame:
        metrics = ("item_count", "order_count", "revenue")
        return df.groupBy("month_start").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        order_totals = batch.groupBy("order_id").agg(
            count_if("is_item").alias("items"),
            F.sum("price").alias("price"),
            bool_or(~col("is_item")).alias("is_new"),
        )
        deltas = (
            skew_join(orders, materialize(order_totals, "batch"), "order_id")
            .groupBy("month_start")
            .agg(
                F.sum("items").alias("item_count"),
                count_distinct(when(col("is_new"), col("order_id"))).alias(
                    "order_count"
                ),
                F.sum("price").alias("revenue"),
            )
        )
        merge_into_summary(warehouse, MONTHLY_REVENUE, deltas, batch_id, sum_by_month)

    return start_stream(
        warehouse, "monthly_revenue", union_all(events), process_batch, every
    )


def stream_top_categories(
    warehouse: Warehouse,
    order_items: DataFrame,
    star: StarSchema,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top ten categories by revenue, using the orders and products in ``star``.

    Totals are stored for all categories, so revenue earned while outside the top ten still counts.
    """

    def sum_by_category(df: DataFrame) -> DataFrame:
        return df.groupBy("product_category_name").agg(
            F.sum("revenue").alias("revenue")
        )

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        deltas = category_revenue(
            fact_from_raw(star.raw("orders"), batch), star.dim_product
        )
        merge_into_summary(
            warehouse, CATEGORY_REVENUE, deltas, batch_id, sum_by_category
        )
        warehouse.replace(
            TOP_CATEGORIES, rank_categories(warehouse.snapshot(CATEGORY_REVENUE))
        )

    return start_stream(warehouse, "top_categories", order_items, process_batch, every)


def run_stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the items of a data folder into the monthly summary, and return it."""
    warehouse = Warehouse.temporary(spark)
    star = StarSchema.from_folder(spark, data_dir)
    items = replay_raw(spark, data_dir, "order_items")
    stream_monthly_revenue(warehouse, items, star).awaitTermination()
    return warehouse.table(MONTHLY_REVENUE)


def run_stream_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the items of a data folder, and return the top ten categories."""
    warehouse = Warehouse.temporary(spark)
    star = StarSchema.from_folder(spark, data_dir)
    items = replay_raw(spark, data_dir, "order_items")
    stream_top_categories(warehouse, items, star).awaitTermination()
    return warehouse.table(TOP_CATEGORIES)


# DuckDB reference query that the tests compare results against.

MONTHLY_TOTALS_SQL = f"""{STAR_SQL}
SELECT month_start, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       sum(price) AS revenue
FROM described GROUP BY 1
"""
