"""Dashboard queries. Revenue is the sum of prices across all order statuses, excluding freight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, date_format, lit, row_number

from starloom.functions.dates import month_start
from starloom.functions.money import revenue_sort_order
from starloom.operators.frames import union_all
from starloom.operators.joins import left_join_skewed
from starloom.operators.marts import SMALL_CALENDAR_DAYS
from starloom.operators.star import STAR_SQL, StarSchema

TOP_CATEGORIES = 10


def monthly_revenue(star: StarSchema) -> DataFrame:
    """Return revenue and freight per purchase month, grouping undated rows under null."""
    return star.order_sales.groupBy(month_start("order_date").alias("month_start")).agg(
        F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight")
    )


def category_revenue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return revenue per category. A fact row counts under each matching category, or null."""
    return _revenue_by_dimension(
        fact, dim_product, "product_id", "product_category_name"
    )


def rank_categories(revenue_df: DataFrame, count: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top ``count`` categories by revenue, ranked from 1."""
    sort_order = revenue_sort_order("product_category_name")
    position = row_number().over(Window.orderBy(*sort_order)).alias("position")
    top_df = revenue_df.orderBy(*sort_order).limit(count)
    return top_df.select(position, "product_category_name", "revenue")


def top_categories(star: StarSchema, count: int = TOP_CATEGORIES) -> DataFrame:
    """Return the product categories with the highest revenue."""
    return rank_categories(category_revenue(star.fact, star.dim_product), count)


def revenue_by_state(star: StarSchema) -> DataFrame:
    """Return revenue per customer state. A fact row counts once per matching customer row."""
    return _revenue_by_dimension(
        star.order_sales, star.dim_customer, "customer_id", "customer_state"
    )


def kpi_cards(star: StarSchema) -> DataFrame:
    """Return total revenue, exact order count and mean delivery days per fact row and per order."""
    orders = star.order_sales.groupBy("order_id", "delivery_days").agg(
        F.sum("price").alias("revenue"), F.sum("item_count").alias("item_count")
    )
    return orders.selectExpr(
        "sum(revenue) AS total_revenue",
        "count(DISTINCT order_id) AS order_count",
        """sum(delivery_days * item_count)
           / sum(item_count) FILTER (WHERE delivery_days IS NOT NULL) AS avg_delivery_days""",
        "avg(delivery_days) AS avg_delivery_days_per_order",
    )


def dashboard_figures(star: StarSchema) -> DataFrame:
    """Combine all four visuals into one long-format table of (visual, label, value)."""
    kpi_cols = ("total_revenue", "order_count", "avg_delivery_days")
    kpis = kpi_cards(star).selectExpr(
        *(f"double({name}) AS {name}" for name in kpi_cols)
    )
    visuals = {
        "monthly_revenue": monthly_revenue(star).select(
            date_format("month_start", "yyyy-MM"), "revenue"
        ),
        "top_categories": top_categories(star).select(
            "product_category_name", "revenue"
        ),
        "revenue_by_state": revenue_by_state(star),
        "kpi": kpis.unpivot([], kpi_cols, "label", "value"),
    }
    return union_all(
        df.toDF("label", "value").selectExpr(f"'{visual}' AS visual", "*")
        for visual, df in visuals.items()
    )


def fact_with_dims(star: StarSchema) -> DataFrame:
    """Join the fact table to its three dimensions, for tools that need a denormalized table."""
    dim_date = star.dim_date.select("date_day", "year", "quarter", "month", "day_name")
    start_date, end_date = star.calendar_span
    if (end_date - start_date).days < SMALL_CALENDAR_DAYS:
        dim_date = broadcast(dim_date)
    wide_df = left_join_skewed(star.fact, star.dim_customer, "customer_id")
    wide_df = left_join_skewed(wide_df, star.dim_product, "product_id")
    return wide_df.join(dim_date, col("order_date") == col("date_day"), "left").drop(
        "date_day"
    )


def _revenue_by_dimension(
    sales: DataFrame, dim_df: DataFrame, join_key: str, label_col: str
) -> DataFrame:
    """Aggregate revenue by a dimension attribute, counting it once per matching dimension row.

    Both sides are pre-aggregated, which reduces a hot key to one sales row and one row per label.
    """
    revenue_by_key = sales.groupBy(join_key).agg(F.sum("price").alias("revenue"))
    label_counts = dim_df.groupBy(join_key, label_col).agg(F.count("*").alias("times"))
    weighted_revenue = col("revenue") * coalesce("times", lit(1))
    joined_df = left_join_skewed(revenue_by_key, label_counts, join_key)
    return joined_df.groupBy(label_col).agg(F.sum(weighted_revenue).alias("revenue"))


def run_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue for a data directory."""
    return monthly_revenue(StarSchema.from_folder(spark, data_dir))


def run_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten categories by revenue for a data directory."""
    return top_categories(StarSchema.from_folder(spark, data_dir))


def run_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by customer state for a data directory."""
    return revenue_by_state(StarSchema.from_folder(spark, data_dir))


def run_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs for a data directory."""
    return kpi_cards(StarSchema.from_folder(spark, data_dir))


def run_fact_with_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized fact table for a data directory."""
    return fact_with_dims(StarSchema.from_folder(spark, data_dir))


# Equivalent DuckDB queries, used as the reference in tests.

MONTHLY_REVENUE_SQL = f"""{STAR_SQL}
SELECT month_start, sum(price) AS revenue, sum(freight_value) AS freight FROM described GROUP BY 1
"""

TOP_CATEGORIES_SQL = f"""{STAR_SQL}
SELECT row_number() OVER (ORDER BY round(sum(price), 2) DESC NULLS LAST,
                                   product_category_name NULLS LAST)::INT AS position,
       product_category_name, sum(price) AS revenue
FROM facts LEFT JOIN dim_product USING (product_id)
GROUP BY product_category_name QUALIFY position <= 10
"""

REVENUE_BY_STATE_SQL = f"""{STAR_SQL}
SELECT customer_state, sum(price) AS revenue
FROM facts LEFT JOIN dim_customer USING (customer_id) GROUP BY 1
"""

KPI_CARDS_SQL = f"""{STAR_SQL}
SELECT sum(price) AS total_revenue, count(DISTINCT order_id) AS order_count,
       avg(delivery_days) AS avg_delivery_days,
       (SELECT avg(delivery_days) FROM (SELECT DISTINCT order_id, delivery_days FROM facts))
           AS avg_delivery_days_per_order
FROM facts
"""

FACT_WITH_DIMS_SQL = f"""{STAR_SQL}
SELECT facts.*, customer_unique_id, customer_city, customer_state, product_category_name,
       year(date_day)::INT AS year, quarter(date_day)::INT AS quarter,
       month(date_day)::INT AS month, strftime(date_day, '%a') AS day_name
FROM facts LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_product USING (product_id)
LEFT JOIN calendar ON order_date = date_day
"""
