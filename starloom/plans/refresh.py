"""The daily refresh: five staging views, three marts and three quality gates."""

from __future__ import annotations

from contextlib import suppress
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from starloom.operators import marts, staging
from starloom.operators.frames import union_all
from starloom.operators.marts import DIM_CUSTOMER, DIM_PRODUCT, FACT
from starloom.operators.parsing import RAW_AND_LOADED_SQL
from starloom.plans import build
from starloom.plans.loading import (
    append_raw,
    create_attached_warehouse,
    create_copied_warehouse,
)
from starloom.plans.runs import Run, RunFailed
from starloom.plans.threads import run_concurrently
from starloom.quality.gates import (
    STAR_CHECKS_SQL,
    count_orphans,
    require_facts,
    require_no_orphans,
)
from starloom.quality.profile import count_table_rows
from starloom.sources.exports import read_lines
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

STAGED_TABLES = tuple(rule.table for rule in staging.VIEWS)

# Maps each rebuild task to its target mart and upstream staging views.
_REBUILDS = {
    "rebuild_fact_orders": (FACT, [staging.ORDERS, staging.ORDER_ITEMS]),
    "rebuild_dim_customer": (DIM_CUSTOMER, [staging.CUSTOMERS]),
    "rebuild_dim_product": (DIM_PRODUCT, [staging.PRODUCTS]),
}
_ROW_COUNT_GATE = "dq_check_row_count"
_ORPHAN_GATES = {
    "dq_check_orphaned_customers": "customer",
    "dq_check_orphaned_products": "product",
}


def refresh(warehouse: Warehouse, run: Run | None = None) -> Run:
    """Rebuild views and marts from the raw tables, leaving the raw tables and calendar unchanged.

    A failed task blocks only its downstream tasks, and the refresh then raises ``RunFailed``.
    The gates run after the marts are replaced; use ``starloom.plans.publish`` to validate first.
    Passing an interrupted run resumes it, executing only the tasks that have not succeeded.
    """
    run, spark, orphan_gates = (
        run or Run(warehouse),
        warehouse.spark,
        _OrphanGates(warehouse),
    )

    def run_view_task(rule: staging.StagingRule) -> str:
        task = f"refresh_stg_{rule.table}"
        run.perform(task, partial(build.refresh_view, warehouse, rule))
        return task

    def run_rebuild_task(task: str) -> None:
        mart, rules = _REBUILDS[task]
        view_tasks = [run_view_task(rule) for rule in rules]
        run.perform(
            task, partial(_rebuild_and_count, warehouse, mart), after=view_tasks
        )

    def run_orphan_check(task: str) -> None:
        run.perform(
            task,
            partial(orphan_gates.check, _ORPHAN_GATES[task]),
            after=[_ROW_COUNT_GATE],
        )

    def rebuild_and_validate() -> None:
        run_concurrently(spark, [partial(run_rebuild_task, task) for task in _REBUILDS])
        run.perform(
            _ROW_COUNT_GATE,
            lambda: require_facts(warehouse.table(FACT)),
            after=_REBUILDS,
        )
        run_concurrently(
            spark, [partial(run_orphan_check, task) for task in _ORPHAN_GATES]
        )

    # No mart depends on the payments view, so neither it nor its retry blocks other tasks.
    run_concurrently(
        spark, [rebuild_and_validate, partial(run_view_task, staging.PAYMENTS)]
    )
    run.raise_on_failure()
    return run


def count_object_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each view and mart that the refresh replaces."""
    names = [*(rule.name for rule in staging.VIEWS), DIM_CUSTOMER, DIM_PRODUCT, FACT]
    return count_table_rows(
        {name.split(".")[1]: warehouse.table(name) for name in names}, "object_name"
    )


def load_and_refresh(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Append new lines and rebuild the marts, returning row counts before and after each step.

    The counts show what readers see: views reflect the load immediately, marts only once rebuilt.
    """

    def snapshot_counts(phase: str) -> DataFrame:
        return materialize(
            count_object_rows(warehouse).withColumn("moment", lit(phase)), phase
        )

    phases = ["rows_before", "rows_after_load", "rows_after_refresh"]
    before_load_df = snapshot_counts(phases[0])
    append_raw(warehouse, lines_df, STAGED_TABLES)
    after_load_df = snapshot_counts(phases[1])
    build.rebuild_marts(warehouse)
    counts_df = union_all([before_load_df, after_load_df, snapshot_counts(phases[2])])
    return counts_df.groupBy("object_name").pivot("moment", phases).sum("row_count")


def _rebuild_and_count(warehouse: Warehouse, mart: str) -> int:
    if mart == FACT:
        build.rebuild_fact(warehouse)
    else:
        build.rebuild_dimension(warehouse, mart)
    return warehouse.snapshot(mart).count()


class _OrphanGates:
    """Orphan checks that share one scan of the fact table. A retry recomputes the counts."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._unread: dict[str, Row] = {}
        self._lock = Lock()

    def check(self, entity: str) -> int:
        """Run the orphan check for ``entity``, either 'customer' or 'product'."""
        with self._lock:
            if entity not in self._unread:
                read_snapshot = self._warehouse.snapshot
                dimensions = {
                    name: read_snapshot(f"marts.dim_{name}")
                    for name in _ORPHAN_GATES.values()
                }
                orphan_counts = count_orphans(read_snapshot(FACT), dimensions).first()
                self._unread = dict.fromkeys(dimensions, orphan_counts)
            return require_no_orphans(self._unread.pop(entity), entity)


def run_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh on ``data_dir`` and return each task's outcome, even if gates fail."""
    warehouse = create_attached_warehouse(spark, data_dir, STAGED_TABLES)
    run = Run(warehouse, retry_delay=0)
    with suppress(RunFailed):
        refresh(warehouse, run)
    return run.tasks().select("task", "status", "metric")


def run_refresh_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from ``data_dir``, then load the staged lines and refresh the marts."""
    warehouse = create_copied_warehouse(spark, data_dir, STAGED_TABLES)
    build.refresh_views(warehouse)
    build.rebuild_marts(warehouse)
    return load_and_refresh(warehouse, read_lines(spark, data_dir))


# Equivalent DuckDB queries, used as the reference in tests.

OBJECT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS object_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "stg_orders": build.STG_ORDERS_SQL,
        "stg_order_items": build.STG_ORDER_ITEMS_SQL,
        "stg_customers": marts.DIM_CUSTOMER_SQL,
        "stg_products": marts.DIM_PRODUCT_SQL,
        "stg_payments": build.STG_PAYMENTS_SQL,
        "dim_customer": marts.DIM_CUSTOMER_SQL,
        "dim_product": marts.DIM_PRODUCT_SQL,
        "fact_orders": marts.FACT_ORDERS_SQL,
    }.items()
)

DAILY_REFRESH_SQL = f"""
WITH checks AS ({STAR_CHECKS_SQL}),
orphans AS (UNPIVOT checks ON orphaned_customers, orphaned_products INTO NAME gate VALUE found)
SELECT if(object_name ^@ 'stg', 'refresh_', 'rebuild_') || object_name AS task, 'success' AS status,
       if(object_name ^@ 'stg', NULL, row_count) AS metric
FROM ({OBJECT_COUNTS_SQL})
UNION ALL
SELECT 'dq_check_row_count', if(fact_orders_count > 0, 'success', 'failed'), fact_orders_count
FROM checks
UNION ALL
SELECT 'dq_check_' || gate,
       CASE WHEN fact_orders_count = 0 THEN 'skipped'
            WHEN found > 0 THEN 'failed' ELSE 'success' END,
       if(fact_orders_count = 0, NULL, found)
FROM orphans
"""

REFRESH_AFTER_LOAD_SQL = f"""
WITH {", ".join(f"all_{table} AS ({RAW_AND_LOADED_SQL[table]})" for table in STAGED_TABLES)},
earlier AS ({OBJECT_COUNTS_SQL}),
later AS (
    WITH {", ".join(f"raw_{table} AS (FROM all_{table})" for table in STAGED_TABLES)}
    {OBJECT_COUNTS_SQL})
SELECT object_name, earlier.row_count AS rows_before,
       if(object_name ^@ 'stg', later.row_count, earlier.row_count) AS rows_after_load,
       later.row_count AS rows_after_refresh
FROM earlier JOIN later USING (object_name)
"""
