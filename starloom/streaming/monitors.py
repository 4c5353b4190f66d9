"""Streaming monitors for facts with a missing product and for order counts by current status."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_and,
    col,
    collect_list,
    count_if,
    current_timestamp,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import month_start
from starloom.operators import versions
from starloom.operators.frames import union_all
from starloom.operators.joins import skew_join
from starloom.operators.marts import FACT_ORDERS_SQL, fact_from_raw
from starloom.operators.parsing import LOADED_VERSIONS_SQL, parse_valid_rows
from starloom.sources.exports import read_raw
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import merge_into_summary, start_stream
from starloom.streaming.replay import replay_lines, replay_raw

MISSING_PRODUCTS = "marts.missing_products"
ORDERS_BY_STATUS = "marts.orders_by_status"


def stream_orphan_monitor(
    warehouse: Warehouse,
    order_items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of product ids that are referenced by facts but have not arrived yet.

    ``order_items`` and ``products`` are streams and ``orders`` is a static table. An entry is
    removed in the batch where its product arrives. Metrics are held in state keyed by product and
    aggregated before the shuffle, so a batch updates only the products that it contains.
    """
    facts = fact_from_raw(orders, order_items).selectExpr("*", "true AS is_fact")
    product_metrics = (
        union_all(
            [facts, products.selectExpr("product_id", "false AS is_fact").dropna()]
        )
        .groupBy("product_id")
        .agg(
            count_if("is_fact").alias("fact_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            bool_and("is_fact").alias("is_missing"),
        )
    )

    def process_batch(changed: DataFrame, batch_id: str) -> None:
        changed = materialize(changed, "changed")
        missing_products = changed.where("is_missing").drop("is_missing")
        if warehouse.definition(MISSING_PRODUCTS):
            existing = warehouse.snapshot(MISSING_PRODUCTS)
            unchanged = skew_join(
                existing, changed, "product_id", "left_anti", nulls_match=True
            )
            missing_products = missing_products.union(unchanged)
        warehouse.replace(MISSING_PRODUCTS, missing_products.hint("rebalance"))

    return start_stream(
        warehouse, "orphan_monitor", product_metrics, process_batch, every
    )


def stream_order_status(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain order counts by purchase month and current status from a stream of staged lines.

    Versions are held in state keyed by order. A newer version moves the order from its previous
    group to the new one; late-arriving older versions do not change the counts.
    """
    orders = parse_valid_rows(lines, "orders").where("order_id IS NOT NULL")
    order_versions = orders.select(
        "order_id",
        col("staged_at").cast("string"),
        "file_name",
        "line_no",
        month_start("order_purchase_timestamp").cast("string").alias("month_start"),
        "order_status",
    )

    def sum_order_counts(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("month_start", "order_status")
        return grouped.agg(F.sum("order_count").alias("order_count")).where(
            "order_count > 0"
        )

    def process_batch(deltas: DataFrame, batch_id: str) -> None:
        # Materialize replayed batches too: Spark only commits state when the rows are consumed.
        deltas = materialize(
            deltas.withColumn("month_start", to_date("month_start")), "moves"
        )
        merge_into_summary(
            warehouse, ORDERS_BY_STATUS, deltas, batch_id, sum_order_counts
        )

    return start_stream(
        warehouse,
        "order_status",
        _compute_status_deltas(order_versions),
        process_batch,
        every,
    )


def _compute_status_deltas(order_versions: DataFrame) -> DataFrame:
    """Convert a stream of order versions to deltas: +1 for the new group, -1 for the previous one.

    A max aggregate would lose the version it replaced, so the state holds each order's versions
    from every batch, deduplicated to at most one per order per Arrow batch.
    """
    lineage_columns = ["staged_at", "file_name", "line_no"]

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep each order's latest version per Arrow batch to limit shuffle skew and state size."""
        for pdf in batches:
            yield pdf.sort_values(lineage_columns).drop_duplicates(
                "order_id", keep="last"
            )

    # In a streaming query, current_timestamp() returns the micro-batch timestamp.
    version = struct(*lineage_columns, "month_start", "order_status", "batch_time")
    prior_versions = F.filter(
        "versions", lambda v: v["batch_time"] != current_timestamp()
    )
    return (
        order_versions.mapInPandas(deduplicate_batches, order_versions.schema)
        .withColumn("batch_time", current_timestamp())
        .groupBy("order_id")
        .agg(collect_list(version).alias("versions"))
        .select(
            array_max("versions").alias("latest"),
            array_max(prior_versions).alias("former"),
        )
        .where("latest IS DISTINCT FROM former")
        .selectExpr("stack(2, latest, 1L, former, -1L) AS (version, order_count)")
        .where("version IS NOT NULL")
        .select("version.month_start", "version.order_status", "order_count")
    )


def run_stream_orphan_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the items and products of a data folder, and return the products still missing."""
    warehouse = Warehouse.temporary(spark)
    orders = read_raw(spark, data_dir, "orders")
    items = replay_raw(spark, data_dir, "order_items")
    products = replay_raw(spark, data_dir, "products")
    stream_orphan_monitor(warehouse, items, products, orders).awaitTermination()
    return warehouse.table(MISSING_PRODUCTS)


def run_stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged lines of a data folder, and return order counts by current status."""
    warehouse = Warehouse.temporary(spark)
    stream_order_status(warehouse, replay_lines(spark, data_dir)).awaitTermination()
    return warehouse.table(ORDERS_BY_STATUS)


# DuckDB reference queries that the tests compare results against.

MISSING_PRODUCTS_SQL = f"""
SELECT product_id, count(*) AS fact_count, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM ({FACT_ORDERS_SQL}) ANTI JOIN raw_products USING (product_id) GROUP BY 1
"""

ORDERS_BY_STATUS_SQL = f"""
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month_start, order_status,
       count(*) AS order_count
FROM ({versions.LATEST_SQL.format(versions=LOADED_VERSIONS_SQL["orders"], keys="order_id")})
WHERE order_id IS NOT NULL GROUP BY 1, 2
"""
