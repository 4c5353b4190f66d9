"""Referential integrity checks between the fact table and its dimensions, with revenue impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from starloom.operators.frames import union_all
from starloom.operators.joins import skew_join
from starloom.operators.star import STAR_SQL, StarSchema
from starloom.sources.scratch import materialize


def get_dimension_ids(star: StarSchema) -> DataFrame:
    """Return the distinct (``id``, ``dimension``) pairs for customers, products and sellers."""
    sellers = star.raw("sellers").filter("seller_id IS NOT NULL")
    dimensions = {
        "customer": star.dim_customer,
        "product": star.dim_product,
        "seller": sellers,
    }
    return union_all(
        dim_df.selectExpr(f"{dim_name}_id AS id")
        .distinct()
        .withColumn("dimension", lit(dim_name))
        for dim_name, dim_df in dimensions.items()
    )


def orphan_keys(star: StarSchema) -> DataFrame:
    """Return orphaned customer, product and seller foreign keys, treating null as a single key."""
    key_cols = [
        col(f"{dim_name}_id").alias(dim_name)
        for dim_name in ("customer", "product", "seller")
    ]
    fact_keys = star.fact.unpivot(["order_id", "price"], key_cols, "dimension", "id")
    return (
        skew_join(fact_keys, get_dimension_ids(star), ["dimension", "id"], "left_anti")
        .groupBy("dimension", col("id").alias("missing_id"))
        .agg(
            count("*").alias("fact_count"),
            count_distinct("order_id").alias("order_count"),
            F.sum("price").alias("revenue"),
        )
    )


def dim_key_duplicates(star: StarSchema) -> DataFrame:
    """Return duplicate dimension keys and the revenue they cause the dashboard to overcount."""
    dimensions = {"customer": star.dim_customer, "product": star.dim_product}
    join_keys = ["dimension", "key_value"]
    duplicates = union_all(
        dim_df.groupBy(
            lit(dim_name).alias("dimension"), col(f"{dim_name}_id").alias("key_value")
        )
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
        for dim_name, dim_df in dimensions.items()
    )
    # Materialize so the size is known; with few duplicates, the join avoids a fact table shuffle.
    duplicates = materialize(duplicates, "repeated")
    key_cols = [col(f"{dim_name}_id").alias(dim_name) for dim_name in dimensions]
    affected = skew_join(
        star.fact.unpivot(["order_id", "price"], key_cols, *join_keys),
        duplicates,
        join_keys,
    )
    # The union keeps keys with no fact rows. An outer join would too, but cannot split a hot key.
    return (
        union_all([duplicates, affected])
        .groupBy(*join_keys, "row_count")
        .agg(
            count("order_id").alias("fact_count"),
            (zeroifnull(F.sum("price")) * (col("row_count") - 1)).alias(
                "excess_revenue"
            ),
        )
    )


def date_coverage_check(star: StarSchema) -> DataFrame:
    """Return order dates missing from the date dimension, which date-filtered reports drop."""
    order_date, (start, end) = col("order_date"), star.calendar_span
    problem = (
        when(order_date.isNull(), "undated")
        .when(order_date < start, "before_calendar")
        .when(order_date > end, "after_calendar")
    )
    return (
        star.fact.withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .groupBy("order_date", "problem")
        .agg(count("*").alias("fact_count"), F.sum("price").alias("revenue"))
    )


def run_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphaned foreign keys in a data directory."""
    return orphan_keys(StarSchema.from_folder(spark, data_dir))


def run_dim_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate dimension keys in a data directory."""
    return dim_key_duplicates(StarSchema.from_folder(spark, data_dir))


def run_date_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order dates in a data directory that the date dimension does not cover."""
    return date_coverage_check(StarSchema.from_folder(spark, data_dir))


# Equivalent DuckDB queries, used as the reference in tests.

ORPHAN_KEYS_SQL = STAR_SQL + " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, {name}_id AS missing_id, count(*) AS fact_count,
               count(DISTINCT order_id) AS order_count, sum(price) AS revenue
        FROM facts ANTI JOIN raw_{name}s USING ({name}_id) GROUP BY 2"""
    for name in ("customer", "product", "seller")
)

DIM_KEY_DUPLICATES_SQL = STAR_SQL + " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, {name}_id AS key_value, row_count,
               count(order_id) AS fact_count,
               ifnull(sum(price), 0) * (row_count - 1) AS excess_revenue
        FROM (SELECT {name}_id, count(*) AS row_count FROM dim_{name} GROUP BY 1)
        LEFT JOIN facts USING ({name}_id) WHERE row_count > 1 GROUP BY 2, 3"""
    for name in ("customer", "product")
)

DATE_COVERAGE_CHECK_SQL = f"""{STAR_SQL}
SELECT order_date,
       CASE WHEN order_date < (SELECT min(date_day) FROM calendar) THEN 'before_calendar'
            WHEN order_date IS NULL THEN 'undated' ELSE 'after_calendar' END AS problem,
       count(*) AS fact_count, sum(price) AS revenue
FROM facts ANTI JOIN calendar ON order_date = date_day GROUP BY 1
"""
