"""Revenue reports by customer, day and category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    row_number,
    try_divide,
    year,
)

from starloom.functions.money import revenue_sort_order
from starloom.operators.star import STAR_SQL, StarSchema
from starloom.reports.dashboard import TOP_CATEGORIES

# Default reporting period for jobs that take a date range.
DEFAULT_START = date(2017, 6, 1)
DEFAULT_END = date(2017, 6, 30)


def revenue_by_customer(
    fact: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END
) -> DataFrame:
    """Sum revenue per customer ID for purchases between ``start`` and ``end``, inclusive."""
    return (
        fact.filter(f"order_date BETWEEN DATE '{start}' AND DATE '{end}'")
        .groupBy("customer_id")
        .agg(F.sum("price").alias("revenue"))
    )


def daily_revenue_calendar(star: StarSchema) -> DataFrame:
    """Compute daily, trailing 7-day and year-to-date revenue for every calendar day."""
    daily = (
        star.order_sales.filter(col("order_date").between(*star.calendar_span))
        .groupBy(col("order_date").alias("date_day"))
        .agg(
            F.sum("price").alias("revenue"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    trailing_7d_window = Window.orderBy("date_day").rowsBetween(-6, 0)
    ytd_window = Window.partitionBy(year("date_day")).orderBy("date_day")
    return (
        star.dim_date.select("date_day")
        .join(daily, "date_day", "left")
        .fillna(0)
        .withColumn("revenue_7d", F.sum("revenue").over(trailing_7d_window))
        .withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))
    )


def category_quarterly_growth(star: StarSchema) -> DataFrame:
    """Compare each category's quarterly revenue with the same quarter of the previous year."""
    product_revenue = (
        star.fact.filter(col("order_date").between(*star.calendar_span))
        .selectExpr("*", "year(order_date) AS year", "quarter(order_date) AS quarter")
        .groupBy("product_id", "year", "quarter")
        .agg(F.sum("price").alias("revenue"))
    )
    yoy_window = Window.partitionBy("product_category_name", "quarter").orderBy("year")
    return (
        star.with_category(product_revenue)
        .groupBy("product_category_name", "year", "quarter")
        .agg(coalesce(F.sum("revenue"), lit(0.0)).alias("revenue"))
        .withColumn(
            "prior_revenue", F.max("revenue").over(yoy_window.rangeBetween(-1, -1))
        )
        .withColumn("growth_ratio", try_divide("revenue", "prior_revenue"))
    )


def top_categories_by_state(star: StarSchema, count: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top categories by revenue per customer state, counting each fact row once."""
    window = Window.partitionBy("customer_state").orderBy(
        *revenue_sort_order("product_category_name")
    )
    return (
        star.with_category(star.with_customer_state(star.fact))
        .groupBy("customer_state", "product_category_name")
        .agg(F.sum("price").alias("revenue"))
        .withColumn("position", row_number().over(window))
        .filter(col("position") <= count)
        .select("customer_state", "position", "product_category_name", "revenue")
    )


def run_revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the revenue by customer report on ``data_dir`` for the default period."""
    return revenue_by_customer(StarSchema.from_folder(spark, data_dir).fact)


def run_daily_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gap-filled daily revenue report on ``data_dir``."""
    return daily_revenue_calendar(StarSchema.from_folder(spark, data_dir))


def run_category_quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the year-on-year category growth report on ``data_dir``."""
    return category_quarterly_growth(StarSchema.from_folder(spark, data_dir))


def run_top_categories_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the top ten categories by state report on ``data_dir``."""
    return top_categories_by_state(StarSchema.from_folder(spark, data_dir))


# DuckDB reference queries that compute expected results for the tests.

IN_DEFAULT_RANGE_SQL = (
    f"order_date BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'"
)

REVENUE_BY_CUSTOMER_SQL = f"""{STAR_SQL}
SELECT customer_id, sum(price) AS revenue FROM facts WHERE {IN_DEFAULT_RANGE_SQL} GROUP BY 1
"""

DAILY_REVENUE_CALENDAR_SQL = f"""{STAR_SQL},
daily AS (
    SELECT date_day, ifnull(sum(price), 0) AS revenue, count(DISTINCT order_id) AS order_count
    FROM calendar LEFT JOIN facts ON order_date = date_day GROUP BY 1)
SELECT *, sum(revenue) OVER (ORDER BY date_day ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY year(date_day) ORDER BY date_day) AS revenue_ytd
FROM daily
"""

CATEGORY_QUARTERLY_GROWTH_SQL = f"""{STAR_SQL},
quarters AS (
    SELECT product_category_name, year(order_date)::INT AS year,
           quarter(order_date)::INT AS quarter, ifnull(sum(price), 0) AS revenue
    FROM described JOIN calendar ON order_date = date_day GROUP BY ALL)
SELECT q.*, p.revenue AS prior_revenue, q.revenue / nullif(p.revenue, 0) AS growth_ratio
FROM quarters q LEFT JOIN quarters p
  ON p.product_category_name IS NOT DISTINCT FROM q.product_category_name
 AND p.quarter = q.quarter AND p.year = q.year - 1
"""

TOP_CATEGORIES_BY_STATE_SQL = f"""{STAR_SQL}
SELECT customer_state,
       row_number() OVER (PARTITION BY customer_state
                          ORDER BY round(sum(price), 2) DESC NULLS LAST,
                                   product_category_name NULLS LAST)::INT AS position,
       product_category_name, sum(price) AS revenue
FROM described GROUP BY customer_state, product_category_name QUALIFY position <= 10
"""
