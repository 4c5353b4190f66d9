"""Report the file layout of a clustered fact table after an append, a merge and a backfill."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.operators.frames import union_all
from starloom.operators.marts import FACT, FACT_ORDERS_SQL, FACTS_SQL_TEMPLATE
from starloom.operators.parsing import LOADED_VERSIONS_SQL
from starloom.operators.versions import LATEST_SQL
from starloom.plans import build
from starloom.plans.incremental import apply_deliveries, backfill
from starloom.plans.layout import summarize_files_by_date
from starloom.plans.loading import (
    append_raw,
    create_copied_warehouse,
    get_delivery_times,
)
from starloom.plans.merges import merge_fact
from starloom.plans.provenance import FACT_SOURCES
from starloom.sources.exports import read_lines
from starloom.sources.warehouse import Warehouse

DEFAULT_BACKFILL = date(2019, 7, 1), date(2019, 7, 31)


def simulate_clustering_maintenance(
    warehouse: Warehouse, lines_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the fact row count, revenue and file count per ``phase`` and order date.

    The phases are a clustered rebuild ('declared'), an append of the earliest delivery in
    ``lines_df`` ('extended'), a merge of the later deliveries ('merged'), and a backfill from
    ``start`` through ``end`` ('backfilled'). Only the first step requests clustering; the others
    read the clustering key from the table metadata.
    """

    def summarize_phase(phase: str) -> DataFrame:
        daily_stats_df = summarize_files_by_date(warehouse.snapshot(FACT)).drop(
            "freight"
        )
        return daily_stats_df.select(lit(phase).alias("phase"), "*")

    is_first_delivery = col("staged_at").isin(get_delivery_times(lines_df)[:1])
    build.rebuild_fact(warehouse, clustered=True)
    after_build_df = summarize_phase("declared")
    apply_deliveries(warehouse, lines_df.filter(is_first_delivery))
    after_append_df = summarize_phase("extended")
    append_raw(warehouse, lines_df.filter(~is_first_delivery), FACT_SOURCES)
    merge_fact(warehouse)
    after_merge_df = summarize_phase("merged")
    backfill(warehouse, start, end)
    return union_all(
        [after_build_df, after_append_df, after_merge_df, summarize_phase("backfilled")]
    )


def run_fact_clustering_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate clustering maintenance over the deliveries in ``data_dir`` and a one-month backfill."""
    warehouse = create_copied_warehouse(spark, data_dir, FACT_SOURCES)
    build.refresh_views(warehouse)
    return simulate_clustering_maintenance(
        warehouse, read_lines(spark, data_dir), *DEFAULT_BACKFILL
    )


# DuckDB query for the columns that don't depend on file layout, used as the reference in tests.

_EARLIEST_SQL = "(SELECT min(staged_at) FROM stage_lines)"


def _build_append_sql(table: str) -> str:
    return f"""FROM raw_{table} UNION ALL BY NAME
               FROM ({LOADED_VERSIONS_SQL[table]}) WHERE staged_at = {_EARLIEST_SQL}"""


def _build_merge_sql(table: str, *keys: str) -> str:
    updates_sql = (
        f"FROM ({LOADED_VERSIONS_SQL[table]}) WHERE staged_at > {_EARLIEST_SQL}"
    )
    join_condition = " AND ".join(
        f"e.{key} IS NOT DISTINCT FROM w.{key}" for key in keys
    )
    return f"""WITH winners AS ({LATEST_SQL.format(versions=updates_sql, keys=", ".join(keys))})
               FROM winners UNION ALL BY NAME
               FROM ({_build_append_sql(table)}) e ANTI JOIN winners w ON {join_condition}"""


_EXTENDED_SQL = FACTS_SQL_TEMPLATE.format(
    items=_build_append_sql("order_items"), orders=_build_append_sql("orders")
)
_MERGED_SQL = FACTS_SQL_TEMPLATE.format(
    items=_build_merge_sql("order_items", "order_id", "order_item_id"),
    orders=_build_merge_sql("orders", "order_id"),
)

FACTS_BY_PHASE_SQL = f"""
SELECT phase, order_date, count(*) AS item_count, sum(price) AS revenue
FROM (SELECT 'declared' AS phase, * FROM ({FACT_ORDERS_SQL})
      UNION ALL SELECT 'extended', * FROM ({_EXTENDED_SQL})
      UNION ALL SELECT unnest(['merged', 'backfilled']), * FROM ({_MERGED_SQL}))
GROUP BY 1, 2
"""
