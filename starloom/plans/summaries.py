"""Pre-aggregated summary tables that serve the dashboard without rescanning the fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    grouping,
    grouping_id,
    last,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from starloom.functions.dates import month_start
from starloom.functions.sketches import estimate_distinct_count, distinct_sketch
from starloom.operators.frames import with_null_row
from starloom.operators.joins import left_join_skewed
from starloom.operators.star import STAR_SQL, StarSchema, StoredStarSchema
from starloom.plans import build
from starloom.plans.threads import run_concurrently
from starloom.reports import dashboard
from starloom.sources.warehouse import Warehouse

DASHBOARD = "marts.dashboard"
DASHBOARD_CUBE = "marts.dashboard_cube"
ORDER_SKETCHES = "marts.order_sketches"

_FILTERS = ("month_start", "customer_state", "product_category_name")


def refresh_dashboard(warehouse: Warehouse) -> None:
    """Write the data for all four visuals, computed from a single snapshot of the marts."""
    warehouse.replace(
        DASHBOARD, dashboard.dashboard_figures(StoredStarSchema(warehouse))
    )


def refresh_summaries(warehouse: Warehouse) -> None:
    """Rebuild the dashboard, dashboard cube and order sketch tables."""
    star = StoredStarSchema(warehouse)
    tables = {
        DASHBOARD: dashboard.dashboard_figures(star),
        DASHBOARD_CUBE: dashboard_cube(star),
        ORDER_SKETCHES: build_order_sketches(star),
    }
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.replace, *table) for table in tables.items()],
    )


def dashboard_cube(star: StarSchema) -> DataFrame:
    """Aggregate the KPIs for every combination of month, state and category filters.

    ``level`` is the grouping ID, a bitmask of rolled-up columns (month 4, state 2, category 1) that
    distinguishes subtotals from actual nulls. Each fact row is counted once per level.
    """
    facts_df = star.with_category(star.with_customer_state(star.fact))
    facts_df = facts_df.withColumn("month_start", month_start("order_date"))
    grouped_by_category = grouping("product_category_name") == 0
    additive_order_count = when(grouped_by_category, F.sum("orders")).otherwise(
        F.sum("first_orders")
    )
    return (
        with_null_row(_build_cube_cells(facts_df))
        .cube(*_FILTERS)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("revenue").alias("revenue"),
            (
                zeroifnull(additive_order_count) + count_distinct("scattered_order")
            ).alias("order_count"),
            try_divide(F.sum("days"), F.sum("delivered")).alias("avg_delivery_days"),
        )
        .filter("order_count > 0 OR level = 7")
        .select("level", *_FILTERS, "revenue", "order_count", "avg_delivery_days")
    )


def _build_cube_cells(facts_df: DataFrame) -> DataFrame:
    """Pre-aggregate by month, state and category so that distinct order counts roll up exactly.

    A distinct count in the cube would shuffle every order eight times. Nearly every order has a
    single month and state, so it can be counted here instead: once per category, and once more in
    its first category for the levels that roll up category. Only orders spanning multiple months or
    states keep their ID, as ``scattered_order``. Each window partition has at most one row per cell,
    regardless of how many fact rows the order has.
    """
    order_cells_df = facts_df.groupBy("order_id", *_FILTERS).agg(
        F.sum("price").alias("revenue"),
        F.sum("delivery_days").alias("days"),
        count("delivery_days").alias("delivered"),
    )
    order_window = Window.partitionBy("order_id").orderBy(*_FILTERS)
    unbounded_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_single_month, has_single_state = (
        first(column)
        .over(unbounded_window)
        .eqNullSafe(last(column).over(unbounded_window))
        for column in ("month_start", "customer_state")
    )
    flags = {
        "compact": has_single_month & has_single_state,
        "is_first": row_number().over(order_window) == 1,
    }
    return (
        order_cells_df.withColumns(flags)
        .groupBy(
            *_FILTERS, when(~col("compact"), col("order_id")).alias("scattered_order")
        )
        .agg(
            count_if("compact").alias("orders"),
            count_if(col("compact") & col("is_first")).alias("first_orders"),
            *(
                F.sum(column).alias(column)
                for column in ("revenue", "days", "delivered")
            ),
        )
    )


def build_order_sketches(star: StarSchema) -> DataFrame:
    """Build a distinct-count sketch of orders per month and category, each at most 8 KB."""
    return (
        left_join_skewed(star.fact, star.dim_product, "product_id")
        .groupBy(
            month_start("order_date").alias("month_start"), "product_category_name"
        )
        .agg(distinct_sketch("order_id").alias("orders"))
    )


def roll_up_order_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct orders by month, by category, by both and overall, using only the sketches."""
    level_sql = (
        "elt(int(grouping_id()) + 1, 'month_category', 'month', 'category', 'total')"
    )
    return (
        with_null_row(sketches_df)
        .cube("month_start", "product_category_name")
        .agg(
            expr(level_sql).alias("level"),
            count("orders").alias("sketches"),
            estimate_distinct_count("orders").alias("approx_orders"),
        )
        .filter("sketches > 0 OR level = 'total'")
        .select("level", "month_start", "product_category_name", "approx_orders")
    )


def run_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from ``data_dir`` and return the full dashboard dataset."""
    warehouse = build.create_staging_warehouse(spark, data_dir, *build.MART_SOURCES)
    build.rebuild_marts(warehouse)
    refresh_dashboard(warehouse)
    return warehouse.table(DASHBOARD)


def run_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard cube for ``data_dir`` and return the summary table."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(
        DASHBOARD_CUBE, dashboard_cube(StarSchema.from_folder(spark, data_dir))
    )
    return warehouse.table(DASHBOARD_CUBE)


def run_approx_order_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order sketches for ``data_dir`` and roll them up into approximate order counts."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(
        ORDER_SKETCHES, build_order_sketches(StarSchema.from_folder(spark, data_dir))
    )
    return roll_up_order_counts(warehouse.table(ORDER_SKETCHES))


# DuckDB queries for the exact results, used as the reference in tests.

DASHBOARD_FIGURES_SQL = f"""
WITH cards AS ({dashboard.KPI_CARDS_SQL})
SELECT 'monthly_revenue' AS visual, strftime(month_start, '%Y-%m') AS label, revenue AS value
FROM ({dashboard.MONTHLY_REVENUE_SQL})
UNION ALL SELECT 'top_categories', product_category_name, revenue
FROM ({dashboard.TOP_CATEGORIES_SQL})
UNION ALL SELECT 'revenue_by_state', * FROM ({dashboard.REVENUE_BY_STATE_SQL})
UNION ALL SELECT 'kpi', 'total_revenue', total_revenue FROM cards
UNION ALL SELECT 'kpi', 'order_count', order_count FROM cards
UNION ALL SELECT 'kpi', 'avg_delivery_days', avg_delivery_days FROM cards
"""

DASHBOARD_CUBE_SQL = f"""{STAR_SQL}
SELECT grouping(month_start, customer_state, product_category_name)::INT AS level,
       month_start, customer_state, product_category_name, sum(price) AS revenue,
       count(DISTINCT order_id) AS order_count, avg(delivery_days) AS avg_delivery_days
FROM described GROUP BY CUBE (month_start, customer_state, product_category_name)
"""

EXACT_ORDER_COUNT_ROLLUP_SQL = f"""{STAR_SQL},
sales AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month_start
    FROM facts LEFT JOIN dim_product USING (product_id))
SELECT CASE grouping(month_start, product_category_name)
       WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' WHEN 2 THEN 'category' ELSE 'total'
       END AS level,
       month_start, product_category_name, count(DISTINCT order_id) AS orders
FROM sales GROUP BY CUBE (month_start, product_category_name)
"""
