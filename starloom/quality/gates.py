"""Quality gates: the fact table must be non-empty, with no orphaned customer or product keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bool_and, count_if, isnotnull, isnull

from starloom.operators.frames import union_all
from starloom.operators.joins import left_join_small
from starloom.operators.star import STAR_SQL, StarSchema
from starloom.sources.scratch import materialize


class QualityGateFailed(RuntimeError):
    """Raised when a quality gate fails. ``metric`` is the measured count."""

    def __init__(self, message: str, metric: int) -> None:
        super().__init__(message)
        self.metric = metric


def require_facts(fact: DataFrame) -> int:
    """Return the fact table's row count, raising if it is empty."""
    count = fact.count()
    if not count:
        raise QualityGateFailed("the fact table has 0 rows", count)
    return count


def require_no_orphans(counts: Row, dim_name: str) -> int:
    """Raise if the ``count_orphans`` result reports orphaned fact rows for the given dimension."""
    count = counts[f"orphaned_{dim_name}s"]
    if count:
        raise QualityGateFailed(
            f"{count} facts have a {dim_name}_id that their dimension lacks", count
        )
    return count


def count_orphans(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Return one row counting all fact rows, and those with a null or unmatched key per dimension.

    ``dimensions`` is keyed by name, such as 'product' for ``product_id``. Fact and dimension keys
    are unioned and aggregated together, so one fact table scan covers all dimensions and partial
    aggregation reduces a hot key to one row per task before the shuffle.
    """
    stack_args = ", ".join(
        f"{index}, {dim_name}_id" for index, dim_name in enumerate(dimensions)
    )
    fact_keys = fact.selectExpr(
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, id)", "true AS is_fact"
    )
    dim_keys = [
        dim_df.selectExpr(
            f"{index} AS dimension", f"{dim_name}_id AS id", "false AS is_fact"
        )
        for index, (dim_name, dim_df) in enumerate(dimensions.items())
    ]
    conditions = {"fact_orders_count": "dimension = 0"}
    for index, dim_name in enumerate(dimensions):
        conditions[f"orphaned_{dim_name}s"] = (
            f"dimension = {index} AND (unlisted OR id IS NULL)"
        )
    agg_exprs = [
        f"coalesce(sum(facts) FILTER (WHERE {condition}), 0) AS {name}"
        for name, condition in conditions.items()
    ]
    return (
        union_all([fact_keys, *dim_keys])
        .groupBy("id", "dimension")
        .agg(count_if("is_fact").alias("facts"), bool_and("is_fact").alias("unlisted"))
        .selectExpr(*agg_exprs)
    )


def flag_orphans(
    fact: DataFrame,
    dimensions: dict[str, DataFrame],
    sources: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Add a flag such as ``orphaned_product`` per dimension, without duplicating fact rows.

    Missing keys are computed first, so the fact table is not shuffled as long as there are few.
    To save a fact table scan, ``sources`` can map a dimension name to a table containing every key
    that the fact table references.
    """
    flagged = fact
    for dim_name, dim_df in dimensions.items():
        key = f"{dim_name}_id"
        flag = f"orphaned_{dim_name}"
        fact_keys = (
            (sources or {}).get(dim_name, fact).selectExpr(key, f"true AS {flag}")
        )
        grouped_keys = fact_keys.union(dim_df.selectExpr(key, "false")).groupBy(key)
        missing_keys = materialize(
            grouped_keys.agg(bool_and(flag).alias(flag)).filter(flag), "missing"
        )
        is_orphan = isnull(key) | isnotnull(flag)
        flagged = left_join_small(flagged, missing_keys, key).withColumn(
            flag, is_orphan
        )
    return flagged


def star_checks(star: StarSchema) -> DataFrame:
    """Return the metrics for all three quality gates without enforcing them."""
    return count_orphans(
        star.fact, {"customer": star.dim_customer, "product": star.dim_product}
    )


def run_star_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total fact rows and customer and product orphans in a data directory."""
    return star_checks(StarSchema.from_folder(spark, data_dir))


# Equivalent DuckDB queries, used as the reference in tests.

FLAGGED_FACTS_SQL = f"""{STAR_SQL}
SELECT *,
       NOT EXISTS (FROM raw_customers c WHERE c.customer_id = f.customer_id) AS orphaned_customer,
       NOT EXISTS (FROM raw_products p WHERE p.product_id = f.product_id) AS orphaned_product
FROM facts f
"""

STAR_CHECKS_SQL = f"""
SELECT count(*) AS fact_orders_count, count(*) FILTER (orphaned_customer) AS orphaned_customers,
       count(*) FILTER (orphaned_product) AS orphaned_products
FROM ({FLAGGED_FACTS_SQL})
"""
