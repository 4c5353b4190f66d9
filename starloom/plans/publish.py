"""Write-audit-publish refresh: marts become visible only after the quality gates pass."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.operators.frames import union_all
from starloom.operators.marts import DIM_CUSTOMER, DIM_PRODUCT, FACT, FACT_COLUMNS
from starloom.operators.star import StarSchema
from starloom.plans.build import MART_SOURCES
from starloom.plans.loading import create_attached_warehouse
from starloom.plans.monthly import (
    MONTH_PART,
    get_clustering_key,
    repartition_for_write,
    with_month_partition,
)
from starloom.plans.provenance import get_source_loads, resolve_rebuild_provenance
from starloom.plans.threads import run_concurrently
from starloom.quality import gates
from starloom.sources.warehouse import Warehouse

ORPHANED_FACTS = "quarantine.fact_orders"


def publish_gated(warehouse: Warehouse) -> None:
    """Rebuild the marts, quarantine orphaned facts, and publish the marts if all gates pass.

    A failed gate raises ``QualityGateFailed`` and readers keep seeing the previous marts. Otherwise
    the three marts are published one at a time, fact table last. If that is interrupted, every table
    is still complete and validated, but the fact table lags the dimensions until the next run.
    """
    spark = warehouse.spark
    loads = get_source_loads(warehouse)
    star = StarSchema.from_raw(warehouse)
    write_jobs = [
        partial(warehouse.write, DIM_CUSTOMER, star.dim_customer),
        partial(warehouse.write, DIM_PRODUCT, star.dim_product),
    ]
    customer_table, product_table = run_concurrently(spark, write_jobs)
    dimensions = {
        "customer": warehouse.read(customer_table),
        "product": warehouse.read(product_table),
    }

    key_sources = {"customer": star.raw("orders"), "product": star.raw("order_items")}
    flagged_df = with_month_partition(
        gates.flag_orphans(star.fact, dimensions, key_sources), "order_date"
    )
    is_orphan = col("orphaned_customer") | col("orphaned_product")
    clustering_key = get_clustering_key(warehouse, FACT)
    candidate_table, quarantine_table = warehouse.write_split(
        FACT,
        repartition_for_write(flagged_df, clustering_key),
        is_orphan,
        MONTH_PART,
        sort_by="order_date",
    )
    warehouse.publish(ORPHANED_FACTS, quarantine_table)

    facts_df = warehouse.read(candidate_table)
    gates.require_facts(facts_df)
    orphan_counts = gates.count_orphans(facts_df, dimensions).first()
    for entity in dimensions:
        gates.require_no_orphans(orphan_counts, entity)

    warehouse.publish(DIM_CUSTOMER, customer_table)
    warehouse.publish(DIM_PRODUCT, product_table)
    fact_table = replace(
        candidate_table.select(FACT_COLUMNS), cluster_by=clustering_key
    )
    resolve_rebuild_provenance(warehouse, loads).publish(warehouse, fact_table)


def run_fact_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a gated publish on ``data_dir`` and return each fact row with its destination."""
    warehouse = create_attached_warehouse(spark, data_dir, MART_SOURCES)
    try:
        publish_gated(warehouse)
    except gates.QualityGateFailed:
        outputs = {"quarantine": ORPHANED_FACTS}
    else:
        outputs = {"quarantine": ORPHANED_FACTS, "published": FACT}
    facts_df = union_all(
        warehouse.snapshot(table_name).withColumn("destination", lit(destination))
        for destination, table_name in outputs.items()
    )
    return facts_df.fillna(False)


# Equivalent DuckDB query, used as the reference in tests.

FACT_GATED_PUBLISH_SQL = f"""
SELECT *, if(orphaned_customer OR orphaned_product, 'quarantine', 'published') AS destination
FROM ({gates.FLAGGED_FACTS_SQL})
"""
