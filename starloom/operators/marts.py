"""Transformations that build the star schema tables from raw rows.

The customer and product dimensions mirror their staging views. Because the source does not
guarantee unique keys, neither dimension enforces unique ids and the fact table retains duplicates.
The audits in ``starloom.quality`` report the impact.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest

from starloom.operators import staging, versions
from starloom.operators.joins import skew_join
from starloom.operators.parsing import RAW_AND_LOADED_SQL

# Default range of the date dimension.
CALENDAR_START = date(2016, 1, 1)
CALENDAR_DAYS = 2000
CALENDAR_END = CALENDAR_START + timedelta(days=CALENDAR_DAYS - 1)
# Size limit for a small calendar. One outlier order date can extend it to millions of days.
SMALL_CALENDAR_DAYS = 100_000

FACT = "marts.fact_orders"
DIM_CUSTOMER = "marts.dim_customer"
DIM_PRODUCT = "marts.dim_product"
DIM_DATE = "marts.dim_date"

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "seller_id",
    "order_date",
    "price",
    "freight_value",
    "delivery_days",
    "order_status",
)


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build a contiguous date dimension with three-letter English day and month names."""
    num_days = (end - start).days + 1
    calendar = spark.range(num_days, numPartitions=num_days // SMALL_CALENDAR_DAYS + 1)
    return calendar.selectExpr(
        f"date_add(DATE '{start}', int(id)) AS date_day"
    ).selectExpr(
        "date_day",
        "year(date_day) AS year",
        "month(date_day) AS month",
        "dayofmonth(date_day) AS day",
        "dayname(date_day) AS day_name",
        "monthname(date_day) AS month_name",
        "quarter(date_day) AS quarter",
    )


def fact_orders(
    stg_orders: DataFrame,
    stg_order_items: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame, str], DataFrame] = skew_join,
) -> DataFrame:
    """Join staged items to staged orders, producing one fact row per matching pair."""
    return join_fn(stg_order_items, _with_order_date(stg_orders), "order_id").select(
        *FACT_COLUMNS
    )


def fact_from_raw(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Build the fact table from raw orders and order items."""
    return fact_orders(
        staging.ORDERS.apply(orders), staging.ORDER_ITEMS.apply(order_items)
    )


def stamped_facts(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Build facts from raw rows with lineage; ``formed_at`` is each pair's later ``staged_at``."""
    items = staging.ORDER_ITEMS.project(order_items, "staged_at AS item_at")
    joined = skew_join(
        items, _with_order_date(staging.ORDERS.project(orders, "staged_at")), "order_id"
    )
    return joined.select(
        *FACT_COLUMNS, greatest("item_at", "staged_at").alias("formed_at")
    )


def build_latest_facts(
    orders: DataFrame,
    order_items: DataFrame,
    order_changes: DataFrame,
    item_changes: DataFrame,
) -> DataFrame:
    """Build facts from raw rows with lineage, deduplicating the orders and items that changed."""
    return fact_from_raw(
        versions.deduplicate_changed_keys(orders, ["order_id"], order_changes),
        versions.deduplicate_changed_keys(
            order_items, ["order_id", "order_item_id"], item_changes
        ),
    )


def order_sales(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Aggregate facts per distinct order row, with ``item_count`` as the number of fact rows.

    Both sides are pre-aggregated before the shuffle, so the join needs no skew handling and leaves
    the result partitioned by order for downstream steps.
    """
    item_totals = stg_order_items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight_value"),
    )
    order_columns = ["order_id", "customer_id", "order_date", "delivery_days"]
    orders = _with_order_date(stg_orders).groupBy(order_columns).count()
    measures = [
        f"{name} * count AS {name}" for name in ("item_count", "price", "freight_value")
    ]
    return orders.join(item_totals, "order_id").selectExpr(*order_columns, *measures)


def _with_order_date(stg_orders: DataFrame) -> DataFrame:
    return stg_orders.selectExpr("*", "CAST(purchase_ts AS DATE) AS order_date")


# DuckDB reference queries used by the tests to verify the results.

FACTS_SQL_TEMPLATE = """
SELECT order_id, customer_id, product_id, seller_id, order_purchase_timestamp::DATE AS order_date,
       price, freight_value,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS delivery_days,
       order_status
FROM ({items}) JOIN ({orders}) USING (order_id)
"""

FACT_ORDERS_SQL = FACTS_SQL_TEMPLATE.format(
    items="FROM raw_order_items", orders="FROM raw_orders"
)

FACTS_AFTER_LOAD_SQL = FACTS_SQL_TEMPLATE.format(
    items=RAW_AND_LOADED_SQL["order_items"], orders=RAW_AND_LOADED_SQL["orders"]
)

DIM_CUSTOMER_SQL = """
SELECT DISTINCT * EXCLUDE (customer_zip_code_prefix)
FROM raw_customers WHERE customer_id IS NOT NULL
"""

DIM_PRODUCT_SQL = """
SELECT product_id, ifnull(product_category_name, 'unknown') AS product_category_name
FROM raw_products WHERE product_id IS NOT NULL GROUP BY 1, 2
"""

CALENDAR_SQL = f"""
SELECT DATE '{CALENDAR_START}' + range::INT AS date_day FROM range({CALENDAR_DAYS})
"""
