"""Cluster the fact table by order date and measure the clustering quality of stored tables."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    monotonically_increasing_id,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.operators.frames import union_all
from starloom.operators.marts import FACT, FACT_ORDERS_SQL
from starloom.plans import build
from starloom.plans.monthly import MONTH_PART, with_month_partition
from starloom.plans.provenance import FACT_SOURCES
from starloom.plans.results import serve_revenue_by_customer
from starloom.sources.definitions import Table
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

# About 250 MB of fact rows.
ROWS_PER_FILE = 4_000_000
# Minimum number of write tasks, even for a small fact table.
MIN_FILES = 8


def cluster_fact(warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite the fact table as sorted files whose date ranges share at most a boundary date.

    All writers already sort within month partitions. This also compacts appended parts and splits
    large months into files by date range. Rows are range-partitioned by date and position in the
    stored files, so a skewed date is spread over several files even if its rows are identical.
    The position is stable across task retries.

    The table is marked as clustered, and later batch jobs preserve the clustering.
    """
    fact_table = warehouse.stored(FACT)
    facts = warehouse.read(fact_table)
    row_position = monotonically_increasing_id()
    clustered_table = _write_clustered(
        warehouse, facts, facts.count() / rows_per_file, row_position
    )
    warehouse.publish(FACT, clustered_table.reflecting(fact_table.applied))


def _write_clustered(
    warehouse: Warehouse, facts: DataFrame, num_files: float, tiebreaker: Column
) -> Table:
    """Write facts in about ``num_files`` date ranges; ``tiebreaker`` orders rows within a date."""
    clustered_facts = (
        with_month_partition(facts, "order_date")
        .withColumn("tie", tiebreaker)
        .repartitionByRange(max(MIN_FILES, math.ceil(num_files)), "order_date", "tie")
        .drop("tie")
        .sortWithinPartitions(MONTH_PART, "order_date")
    )
    return replace(
        warehouse.write(FACT, clustered_facts, MONTH_PART), cluster_by="order_date"
    )


def _build_clustered(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Cluster facts in a single write, sized by the raw item count, and read them back."""
    num_files = warehouse.snapshot("raw.order_items").count() / ROWS_PER_FILE
    warehouse.publish(
        FACT, _write_clustered(warehouse, facts, num_files, xxhash64(*facts.columns))
    )
    return warehouse.snapshot(FACT)


def compute_layout_stats(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Return one row of statistics on how a stored table's files overlap on ``date_col``.

    ``average_overlaps`` is the mean number of other files that a file's range overlaps, and
    ``max_depth`` is the maximum number of ranges covering one date. Both use a sweep line over the
    range endpoints, which avoids pairwise file comparisons and bounds the only window by the
    number of distinct dates.
    """
    file_stats = df.groupBy("_metadata.file_path").agg(
        count("*").alias("rows"),
        F.min(date_col).alias("low"),
        F.max(date_col).alias("high"),
    )
    endpoints = (
        file_stats.selectExpr(
            "stack(2, low, 1, 0, rows, high, 0, 1, 0L) AS (day, opened, closed, rows)"
        )
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in ("opened", "closed", "rows")))
    )
    opened = col("opened")
    closed = col("closed")
    has_date = isnotnull("day")
    depth = F.sum(opened - closed).over(Window.orderBy("day")) + closed
    # A new range overlaps those already open (counted for both files) and others opening that day.
    overlap_count = opened * (2 * (col("depth") - opened) + opened - 1)
    average_overlaps = F.sum(when(has_date, overlap_count)) / F.sum(
        when(has_date, opened)
    )
    return endpoints.withColumn("depth", depth).agg(
        zeroifnull(F.sum("rows")).alias("row_count"),
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
        zeroifnull(F.sum(opened)).alias("file_count"),
        zeroifnull(average_overlaps).alias("average_overlaps"),
        zeroifnull(F.max(when(has_date, col("depth")))).alias("max_depth"),
    )


def summarize_files_by_date(facts: DataFrame) -> DataFrame:
    """Return the item count, revenue, freight and file count per date of a stored fact table."""
    return facts.groupBy("order_date").agg(
        count("*").alias("item_count"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
        count_distinct("_metadata.file_path").alias("file_count"),
    )


def run_fact_cluster_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a clustered fact table from ``data_dir`` and summarize its files by date."""
    warehouse = build.create_staging_warehouse(spark, data_dir, *FACT_SOURCES)
    return summarize_files_by_date(
        _build_clustered(warehouse, build.build_staged_facts(warehouse))
    )


def run_revenue_by_customer_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts in sorted month partitions and sum the default month's revenue per customer."""
    return serve_revenue_by_customer(
        build.create_fact_warehouse(spark, data_dir), reuse=False
    )


def run_fact_layout_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unclustered and clustered fact tables from ``data_dir`` and report both layouts."""
    warehouse = build.create_staging_warehouse(spark, data_dir, *FACT_SOURCES)
    unclustered = materialize(build.build_staged_facts(warehouse), "plain")
    return union_all(
        compute_layout_stats(facts).selectExpr(f"'{layout}' AS layout", "*")
        for layout, facts in (
            ("plain", unclustered),
            ("clustered", _build_clustered(warehouse, unclustered)),
        )
    )


# DuckDB query that provides the expected results in tests, excluding layout-dependent columns.

FACTS_BY_DATE_SQL = f"""
SELECT order_date, count(*) AS item_count, sum(price) AS revenue, sum(freight_value) AS freight
FROM ({FACT_ORDERS_SQL}) GROUP BY 1
"""
