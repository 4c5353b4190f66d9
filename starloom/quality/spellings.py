"""Checks for keys and labels that differ only in case, whitespace or Unicode normalization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    min_by,
    regexp_replace,
    struct,
    trim,
)

from starloom.operators.frames import union_all
from starloom.operators.star import StarSchema
from starloom.quality.links import ORPHAN_KEYS_SQL, get_dimension_ids, orphan_keys

# Categorical columns that reports group by, keyed by raw table.
LABEL_COLUMNS = {
    "orders": ["order_status"],
    "customers": ["customer_city", "customer_state"],
    "products": ["product_category_name"],
    "payments": ["payment_type"],
    "sellers": ["seller_city", "seller_state"],
}


def orphan_key_repairs(star: StarSchema) -> DataFrame:
    """Return orphaned keys that match exactly one dimension key after normalization.

    Each row includes the ``matching_id`` and the fact row count and revenue a repair would recover.
    """
    unambiguous_keys = (
        get_dimension_ids(star)
        .groupBy(_normalize_text("id"), "dimension")
        .agg(F.min("id").alias("matching_id"), count("*").alias("matches"))
        .filter("matches = 1")
    )
    orphans = orphan_keys(star).select("*", _normalize_text("missing_id"))
    repairs = orphans.join(unambiguous_keys, ["folded", "dimension"])
    return repairs.select(
        "dimension", "missing_id", "matching_id", "fact_count", "revenue"
    )


def label_variants(star: StarSchema) -> DataFrame:
    """Map label variants, which split groups in reports, to the most frequent spelling."""
    spelling_counts = (
        union_all(
            star.raw(table).unpivot([], columns, "column_name", "spelling")
            for table, columns in LABEL_COLUMNS.items()
        )
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
    )
    most_frequent = min_by("spelling", struct(-col("row_count"), "spelling"))
    label_window = Window.partitionBy("column_name", _normalize_text("spelling"))
    return (
        spelling_counts.withColumn("usual_spelling", most_frequent.over(label_window))
        .filter("spelling <> usual_spelling")
        .select("column_name", "spelling", "usual_spelling", "row_count")
    )


def _normalize_text(column: str) -> Column:
    """Normalize whitespace and apply a collation that ignores case and Unicode form."""
    trimmed = trim(regexp_replace(column, r"[\s\p{Z}]+", " "))
    return collate(trimmed, "UNICODE_CI").alias("folded")


def run_orphan_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest matching dimension keys for misformatted orphaned keys in a data directory."""
    return orphan_key_repairs(StarSchema.from_folder(spark, data_dir))


def run_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inconsistently spelled labels in a data directory."""
    return label_variants(StarSchema.from_folder(spark, data_dir))


# Equivalent DuckDB queries, used as the reference in tests.

_NORMALIZE_TEXT_SQL = (
    r"lower(nfc_normalize(trim(regexp_replace({}, '[\s\pZ]+', ' ', 'g'))))".format
)

ORPHAN_KEY_REPAIRS_SQL = f"""
WITH listed(dimension, id) AS (
    SELECT 'customer', customer_id FROM raw_customers
    UNION SELECT 'product', product_id FROM raw_products
    UNION SELECT 'seller', seller_id FROM raw_sellers)
SELECT o.dimension, missing_id, id AS matching_id, fact_count, revenue
FROM ({ORPHAN_KEYS_SQL}) o JOIN listed
  ON o.dimension = listed.dimension AND {_NORMALIZE_TEXT_SQL("missing_id")} = {_NORMALIZE_TEXT_SQL("id")}
QUALIFY count(*) OVER (PARTITION BY o.dimension, missing_id) = 1
"""

_SPELLINGS_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS spelling, count(*) AS row_count
        FROM raw_{table} GROUP BY 2"""
    for table, columns in LABEL_COLUMNS.items()
    for column in columns
)

LABEL_VARIANTS_SQL = f"""
SELECT column_name, spelling,
       first(spelling) OVER (PARTITION BY column_name, {_NORMALIZE_TEXT_SQL("spelling")}
                             ORDER BY row_count DESC, spelling) AS usual_spelling,
       row_count
FROM ({_SPELLINGS_SQL}) QUALIFY spelling <> usual_spelling
"""
