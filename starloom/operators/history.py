"""Product category history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from starloom.operators.parsing import LOADED_VERSIONS_SQL
from starloom.operators.staging import UNKNOWN_CATEGORY
from starloom.operators.versions import LATEST_SQL


def build_product_history(products: DataFrame) -> DataFrame:
    """Build each product's category history from raw products with lineage columns.

    The initial state is the minimum category among rows that predate all staged batches. Each batch
    contributes the category from its last line, and consecutive equal states collapse into one
    version. Windows process at most one row per product and batch, regardless of duplicates.
    """
    initial_category = F.min("product_category_name")
    latest_category = max_by("product_category_name", struct("file_name", "line_no"))
    category = when(isnull("staged_at"), initial_category).otherwise(latest_category)
    history_window = Window.partitionBy("product_id").orderBy(
        asc_nulls_first("staged_at")
    )
    return (
        products.filter("product_id IS NOT NULL")
        .groupBy("product_id", "staged_at")
        .agg(coalesce(category, lit(UNKNOWN_CATEGORY)).alias("category"))
        .withColumn("previous", lag("category").over(history_window))
        .filter("NOT category <=> previous")
        .select(
            "product_id",
            row_number().over(history_window).alias("version"),
            col("category").alias("product_category_name"),
            col("staged_at").alias("valid_from"),
            lead("staged_at").over(history_window).alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


# DuckDB reference query used by the tests to verify the result.

_DELIVERED_VERSIONS_SQL = LATEST_SQL.format(
    versions=LOADED_VERSIONS_SQL["products"], keys="product_id, staged_at"
)

PRODUCT_HISTORY_SQL = f"""
WITH states(product_id, time, category) AS (
    SELECT product_id, NULL::TIMESTAMP, ifnull(min(product_category_name), 'unknown')
    FROM raw_products GROUP BY 1
    UNION ALL
    SELECT product_id, staged_at, ifnull(product_category_name, 'unknown') FROM ({_DELIVERED_VERSIONS_SQL})),
changes AS (
    FROM states WHERE product_id IS NOT NULL
    QUALIFY category IS DISTINCT FROM
            lag(category) OVER (PARTITION BY product_id ORDER BY time NULLS FIRST))
SELECT product_id, (row_number() OVER w)::INT AS version, category AS product_category_name,
       time AS valid_from, lead(time) OVER w AS valid_to,
       lead(category) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY time NULLS FIRST)
"""
