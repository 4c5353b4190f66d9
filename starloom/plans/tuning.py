"""Benchmark the effect of clustering and result caching on the one-month revenue query."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starloom.operators.frames import union_all
from starloom.plans import build
from starloom.plans.results import serve_revenue_by_customer
from starloom.reports.revenue import DEFAULT_END, DEFAULT_START, revenue_by_customer
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse


def tuning_study(
    warehouse: Warehouse, start: date = DEFAULT_START, end: date = DEFAULT_END
) -> DataFrame:
    """Time the query against an unclustered copy, the clustered fact table and the result cache.

    ``rows_scanned`` counts the fact rows read from storage, which shows the effect of clustering
    even when the table is too small for a measurable difference in runtime.
    """
    unclustered_df = materialize(build.build_staged_facts(warehouse), "plain")
    baseline_metrics = _benchmark_query(
        "plain", partial(revenue_by_customer, unclustered_df, start, end)
    )
    query_revenue = partial(serve_revenue_by_customer, warehouse, start, end)
    clustered_metrics = _benchmark_query(
        "clustered", partial(query_revenue, reuse=False)
    )
    query_revenue()
    return union_all(
        [baseline_metrics, clustered_metrics, _benchmark_query("cached", query_revenue)]
    )


def _benchmark_query(variant: str, query: Callable[[], DataFrame]) -> DataFrame:
    """Run a revenue query and return one row with its totals, elapsed time and rows scanned."""
    start_time = time.perf_counter()
    totals_df = query().select(count("*"), F.sum("revenue"))
    ((customer_count, revenue),) = totals_df.collect()
    elapsed_ms = 1000 * (time.perf_counter() - start_time)
    return totals_df.sparkSession.range(1, numPartitions=1).select(
        lit(variant).alias("variant"),
        lit(customer_count).cast("bigint").alias("customer_count"),
        lit(revenue).cast("double").alias("revenue"),
        lit(elapsed_ms).alias("elapsed_ms"),
        lit(_count_scanned_facts(totals_df)).cast("bigint").alias("rows_scanned"),
    )


def _count_scanned_facts(executed_df: DataFrame) -> int | None:
    """Sum Spark's ``numOutputRows`` metric over the fact table scans of an executed query.

    Returns None if adaptive query execution pruned the scans from the plan because they were empty.
    """
    scans = list(_find_parquet_scans(executed_df._jdf.queryExecution().executedPlan()))
    fact_scans = [scan for scan in scans if "order_date" in scan.schema().fieldNames()]
    row_count = sum(
        scan.metrics().apply("numOutputRows").value() for scan in fact_scans
    )
    return row_count if scans else None


def _find_parquet_scans(plan: Any) -> Iterator[Any]:
    node_name = plan.nodeName()
    if node_name.startswith("Scan parquet"):
        yield plan
    elif node_name == "AdaptiveSparkPlan":
        yield from _find_parquet_scans(plan.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from _find_parquet_scans(plan.plan())
    else:
        children = plan.children()
        for index in range(children.size()):
            yield from _find_parquet_scans(children.apply(index))


def run_revenue_tuning_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from ``data_dir`` and run the benchmark for the default month."""
    return tuning_study(build.create_fact_warehouse(spark, data_dir))
