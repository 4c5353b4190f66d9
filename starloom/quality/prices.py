"""Price outlier detection. A misplaced decimal point passes every gate and distorts revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    isnotnull,
    log,
    try_divide,
    when,
    zeroifnull,
)

from starloom.operators import staging
from starloom.operators.joins import skew_join
from starloom.operators.star import StarSchema


def price_outlier_check(star: StarSchema, factor: float = 5.0) -> DataFrame:
    """Return items whose price is non-positive or over ``factor`` times above or below baseline.

    An item's baseline is the geometric mean of the other positive prices for its product, or null
    if there are none. Unlike a median, the mean supports partial aggregation before the shuffle.
    """
    price = col("price")
    baseline = col("usual_price")
    items = star.staged(staging.ORDER_ITEMS).withColumn(
        "log", when(price > 0, log(price))
    )
    log_stats = items.groupBy("product_id").agg(
        F.sum("log").alias("total"), count("log").alias("n")
    )
    other_count = col("n") - isnotnull("log").cast("int")
    leave_one_out_log_mean = try_divide(col("total") - zeroifnull("log"), other_count)
    return (
        skew_join(items, log_stats, "product_id", "left")
        .withColumn("usual_price", exp(leave_one_out_log_mean))
        .filter((price <= 0) | ~price.between(baseline / factor, baseline * factor))
        .select("order_id", "order_item_id", "product_id", "price", "usual_price")
    )


def run_price_outlier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items in a data directory whose price is an outlier for their product."""
    return price_outlier_check(StarSchema.from_folder(spark, data_dir))


# Equivalent DuckDB query, used as the reference in tests.

PRICE_OUTLIERS_SQL = """
SELECT order_id, order_item_id, product_id, price,
       exp(avg(ln(if(price > 0 AND product_id IS NOT NULL, price, NULL))) OVER rest) AS usual_price
FROM raw_order_items WHERE order_id IS NOT NULL
WINDOW rest AS (PARTITION BY product_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY price <= 0 OR price > 5 * usual_price OR 5 * price < usual_price
"""
