"""Serve repeated revenue queries from a result cache that is invalidated by fact table changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import union_all
from starloom.operators.marts import FACT, FACT_ORDERS_SQL, FACTS_AFTER_LOAD_SQL
from starloom.operators.star import StarSchema
from starloom.plans import build
from starloom.plans.monthly import months_between, read_months
from starloom.reports import revenue
from starloom.sources.exports import read_lines
from starloom.sources.warehouse import Warehouse, result_name


def serve_revenue_by_customer(
    warehouse: Warehouse,
    start: date = revenue.DEFAULT_START,
    end: date = revenue.DEFAULT_END,
    reuse: bool = True,
) -> DataFrame:
    """Return revenue per customer, cached by date range and fact table version.

    The result is stored as a table, so it is shared across sessions and survives executor loss. The
    warehouse drops it whenever the fact table changes. ``reuse=False`` skips cache reads and writes.
    """
    fact_table = warehouse.stored(FACT)

    def compute_revenue() -> DataFrame:
        facts_df = read_months(warehouse, fact_table, months_between(start, end))
        return revenue.revenue_by_customer(facts_df, start, end)

    if not reuse:
        return compute_revenue()
    cache_name = result_name(FACT, f"revenue_by_customer_{start:%Y%m%d}_{end:%Y%m%d}")
    cached_table = warehouse.definition(cache_name)
    if cached_table is None or cached_table.applied != fact_table.folders:
        cached_table = warehouse.write(cache_name, compute_revenue()).reflecting(
            fact_table.folders
        )
        warehouse.publish(cache_name, cached_table)
    return warehouse.read(cached_table)


def run_revenue_by_customer_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the default month twice, then again after adding the staged lines to the fact table."""
    warehouse = build.create_fact_warehouse(spark, data_dir)
    results = {run: serve_revenue_by_customer(warehouse) for run in ("first", "repeat")}
    updated_star = StarSchema.from_raw(warehouse).after_loading(
        read_lines(spark, data_dir)
    )
    warehouse.replace(FACT, updated_star.fact)
    results["after_rebuild"] = serve_revenue_by_customer(warehouse)
    return union_all(
        df.selectExpr(f"'{run}' AS run", "*") for run, df in results.items()
    )


# Equivalent DuckDB query, used as the reference in tests.

REVENUE_BY_RUN_SQL = " UNION ALL ".join(
    f"""SELECT '{run}' AS run, customer_id, sum(price) AS revenue
        FROM ({facts_sql}) WHERE {revenue.IN_DEFAULT_RANGE_SQL} GROUP BY 2"""
    for run, facts_sql in (
        ("first", FACT_ORDERS_SQL),
        ("repeat", FACT_ORDERS_SQL),
        ("after_rebuild", FACTS_AFTER_LOAD_SQL),
    )
)
