"""Reports on how loading new files would restate previously reported revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first, isnotnull, to_date, when

from starloom.functions.dates import month_start
from starloom.functions.money import to_cents
from starloom.operators import staging
from starloom.operators.history import PRODUCT_HISTORY_SQL, build_product_history
from starloom.operators.joins import join_many_to_many, left_join_skewed
from starloom.operators.marts import FACTS_AFTER_LOAD_SQL, FACTS_SQL_TEMPLATE
from starloom.operators.parsing import RAW_AND_LOADED_SQL
from starloom.operators.star import StarSchema
from starloom.sources.exports import read_lines
from starloom.sources.schemas import RAW_COLUMNS

# Existing rows belong to both the before and after snapshots; new rows only to the after snapshot.
_SIDES = "explode(if(is_new, array('after'), array('before', 'after'))) AS side"


def mart_refresh_diff(star: StarSchema, lines: DataFrame) -> DataFrame:
    """Return the months and categories whose item count or revenue changes on appending ``lines``.

    One join produces both snapshots: a fact row predates the load if its order and item both do.
    Categories are looked up per snapshot, since a new product row can reclassify existing revenue.
    """
    loaded = star.after_loading(lines)

    def flag_new_rows(table: str, flag_col: str) -> DataFrame:
        return loaded.raw(table).select(
            *RAW_COLUMNS[table], isnotnull("staged_at").alias(flag_col)
        )

    items = flag_new_rows("order_items", "new_item")
    orders = flag_new_rows("orders", "new_order")
    sales = (
        join_many_to_many(items, orders, "order_id")
        .groupBy(
            "product_id",
            month_start("order_purchase_timestamp").alias("month_start"),
            (col("new_item") | col("new_order")).alias("is_new"),
        )
        .agg(count("*").alias("items"), F.sum(to_cents("price")).alias("cents"))
        .selectExpr("*", _SIDES)
    )
    categories = flag_new_rows("products", "is_new").selectExpr(
        *staging.PRODUCTS.columns, _SIDES
    )
    agg_exprs = [
        F.sum(when(col("side") == side, col(metric)).otherwise(0)).alias(
            f"{metric}_{side}"
        )
        for metric in ("items", "cents")
        for side in ("before", "after")
    ]
    return (
        left_join_skewed(sales, categories.distinct(), ["product_id", "side"])
        .groupBy("month_start", "product_category_name")
        .agg(*agg_exprs)
        .filter("items_before <> items_after OR cents_before <> cents_after")
    )


def category_revenue_as_sold(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate item count and revenue by category at the time of sale and current category.

    Rows where the two differ show the revenue reclassified when reporting by current category.
    Each product version is effective from its staging date; the first version also covers earlier
    and undated sales. Both categories are null for products with no history.
    """
    version_window = Window.partitionBy("product_id").orderBy(desc("version"))
    validity_periods = history.select(
        "product_id",
        when(col("version") > 1, to_date("valid_from")).alias("first_day"),
        to_date("valid_to").alias("end_day"),
        col("product_category_name").alias("category_as_sold"),
        first("product_category_name").over(version_window).alias("category_now"),
    )
    return (
        left_join_skewed(fact, validity_periods, "product_id")
        .filter("first_day IS NULL OR order_date >= first_day")
        .filter("(order_date >= end_day) IS NOT TRUE")
        .groupBy("category_as_sold", "category_now")
        .agg(count("*").alias("item_count"), F.sum("price").alias("revenue"))
    )


def run_mart_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how loading the staged lines in ``data_dir`` would change reported revenue."""
    return mart_refresh_diff(
        StarSchema.from_folder(spark, data_dir), read_lines(spark, data_dir)
    )


def run_category_revenue_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by as-sold and current category for ``data_dir``, including staged lines."""
    star = StarSchema.from_folder(spark, data_dir).after_loading(
        read_lines(spark, data_dir)
    )
    return category_revenue_as_sold(
        star.fact, build_product_history(star.raw("products"))
    )


# DuckDB reference queries that compute expected results for the tests.


def _build_report_sql(side: str, orders: str, items: str, products: str) -> str:
    return f"""
        SELECT date_trunc('month', order_date)::DATE AS month_start, product_category_name,
               round(ifnull(price, 0) * 100)::BIGINT AS {side}
        FROM ({FACTS_SQL_TEMPLATE.format(items=items, orders=orders)})
        LEFT JOIN (SELECT DISTINCT product_id,
                          ifnull(product_category_name, 'unknown') AS product_category_name
                   FROM ({products})) USING (product_id)"""


_TABLES = ("orders", "order_items", "products")

MART_REFRESH_DIFF_SQL = f"""
SELECT month_start, product_category_name,
       count(earlier) AS items_before, count(later) AS items_after,
       ifnull(sum(earlier), 0)::BIGINT AS cents_before, ifnull(sum(later), 0)::BIGINT AS cents_after
FROM ({_build_report_sql("earlier", *(f"FROM raw_{table}" for table in _TABLES))}
      UNION ALL BY NAME {_build_report_sql("later", *(RAW_AND_LOADED_SQL[table] for table in _TABLES))})
GROUP BY 1, 2 HAVING items_before <> items_after OR cents_before <> cents_after
"""

CATEGORY_REVENUE_AS_SOLD_SQL = f"""
WITH history AS ({PRODUCT_HISTORY_SQL}),
periods AS (
    SELECT product_id, if(version = 1, DATE '-infinity', valid_from::DATE) AS since,
           arg_max(product_category_name, version) AS category_as_sold
    FROM history GROUP BY 1, 2),
latest AS (SELECT product_id, product_category_name AS category_now FROM history WHERE is_current),
sales AS (SELECT *, ifnull(order_date, DATE '0001-01-01') AS since FROM ({FACTS_AFTER_LOAD_SQL}))
SELECT category_as_sold, category_now, count(*) AS item_count, sum(price) AS revenue
FROM sales ASOF LEFT JOIN periods USING (product_id, since) LEFT JOIN latest USING (product_id)
GROUP BY 1, 2
"""
