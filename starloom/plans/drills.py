"""Simulate a crash in the daily refresh to show that a restart reruns only unfinished tasks."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from starloom.operators.marts import FACT
from starloom.plans.loading import create_attached_warehouse
from starloom.plans.refresh import (
    OBJECT_COUNTS_SQL,
    STAGED_TABLES,
    count_object_rows,
    refresh,
)
from starloom.plans.runs import Run, RunFailed
from starloom.sources.definitions import Table, View
from starloom.sources.warehouse import Warehouse


class _SimulatedCrash(BaseException):
    """Simulates process termination. Extends BaseException so tasks don't record or retry it."""


class _CrashingWarehouse(Warehouse):
    """Injects a worst-case crash: after the fact files are written, before they are published."""

    def publish(self, name: str, definition: Table | View) -> None:
        if name == FACT:
            raise _SimulatedCrash
        super().publish(name, definition)


def simulate_crash_recovery(warehouse: Warehouse) -> DataFrame:
    """Crash a refresh during the fact rebuild, resume it, and report on each view and mart.

    The views and dimensions finish before the crash takes effect. The resumed run relies only on
    the run id and persisted state. Returns each object's ``attempts`` and final ``row_count``,
    whether or not the quality gates pass.
    """
    crashing_warehouse = _CrashingWarehouse(
        warehouse.spark, warehouse.location.uri, warehouse.prefix
    )
    initial_run = Run(crashing_warehouse, retry_delay=0)
    with suppress(_SimulatedCrash):
        refresh(crashing_warehouse, initial_run)

    resumed_run = Run(warehouse, initial_run.run_id, retry_delay=0)
    with suppress(RunFailed):
        refresh(warehouse, resumed_run)
    object_name = regexp_replace("task", "^(refresh|rebuild)_", "").alias("object_name")
    attempts = resumed_run.tasks().select(object_name, "attempts")
    return attempts.join(count_object_rows(warehouse), "object_name")


def run_daily_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crash recovery simulation on a warehouse attached to ``data_dir``."""
    return simulate_crash_recovery(
        create_attached_warehouse(spark, data_dir, STAGED_TABLES)
    )


# Equivalent DuckDB query, used as the reference in tests.

RESUMED_REFRESH_SQL = f"""
SELECT object_name, if(object_name = 'fact_orders', 2, 1) AS attempts, row_count
FROM ({OBJECT_COUNTS_SQL})
"""
