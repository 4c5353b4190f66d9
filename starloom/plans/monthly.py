"""Tables partitioned by purchase month and sorted by date, the layout used by all fact writers.

Date range queries prune to the matching months, and updates rewrite only the affected ones. Rows
appended to a month form an extra part, named '2017-06-01+<suffix>', until the month is rewritten.

A table can also be marked as clustered. The date ranges of its files then share at most a boundary
date, so appended rows are sorted into their months immediately.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit, xxhash64

from starloom.functions.dates import month_key
from starloom.sources.definitions import Table
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

MONTH_PART = "month_part"


def write_by_month(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    date_col: str,
    part: str | None = None,
    clustered: bool = False,
) -> Table:
    """Write ``df`` partitioned by the month of ``date_col``, with ``part`` as an optional suffix.

    Rows are clustered on that column if ``clustered`` is set or the existing table is clustered.
    """
    clustering_key = (
        date_col if clustered else get_clustering_key(warehouse, table_name)
    )
    repartitioned = repartition_for_write(
        with_month_partition(df, date_col, part), clustering_key
    )
    written_table = warehouse.write(
        table_name, repartitioned.sortWithinPartitions(MONTH_PART, date_col), MONTH_PART
    )
    return replace(written_table, cluster_by=clustering_key)


def get_clustering_key(warehouse: Warehouse, table_name: str) -> str | None:
    """Return the table's clustering column, if any."""
    definition = warehouse.definition(table_name)
    return definition.cluster_by if isinstance(definition, Table) else None


def repartition_for_write(df: DataFrame, cluster_by: str | None) -> DataFrame:
    """Repartition rows across write tasks.

    Rebalancing writes a small month as one file and splits a large month over many tasks. Clustered
    rows are range-partitioned instead, with a row hash to spread skewed dates over several files.
    """
    if cluster_by:
        return df.repartitionByRange(cluster_by, xxhash64(*df.columns))
    return df.hint("rebalance", MONTH_PART)


def with_month_partition(
    df: DataFrame, date_col: str, part: str | None = None
) -> DataFrame:
    """Add the month partition column."""
    return df.withColumn(MONTH_PART, concat_ws("+", month_key(date_col), lit(part)))


def get_month_partitions(df: DataFrame, date_col: str) -> set[str]:
    """Return the month partitions in ``df``. Collects one row per month regardless of data size."""
    return {month for (month,) in df.select(month_key(date_col)).distinct().collect()}


def months_between(start: date, end: date) -> set[str]:
    """Return the month partitions covering ``start`` to ``end``, inclusive."""
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    first, last = (12 * day.year + day.month - 1 for day in (start, end))
    return {
        date(month // 12, month % 12 + 1, 1).isoformat()
        for month in range(first, last + 1)
    }


def read_months(
    warehouse: Warehouse, table: Table, months: Collection[str]
) -> DataFrame:
    """Read the partitions for ``months``, or the whole table if it is not partitioned by month."""
    if table.partition_by != MONTH_PART:
        return warehouse.read(table)
    return warehouse.read(
        table,
        [table.partitions[part] for part in _get_partitions_for_months(table, months)],
    )


def rewrite_months(
    warehouse: Warehouse,
    table_name: str,
    date_col: str,
    months: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> Table:
    """Rewrite ``months`` by applying ``transform`` to their rows, and return the table to publish.

    A table that is not partitioned by month yet is converted first.
    """
    table = warehouse.stored(table_name)
    if table.partition_by != MONTH_PART:
        table = write_by_month(warehouse, table_name, warehouse.read(table), date_col)
    return _rewrite_partitions(
        warehouse, table_name, table, date_col, months, transform
    )


def add_to_months(
    warehouse: Warehouse, table_name: str, table: Table, df: DataFrame, date_col: str
) -> Table:
    """Append ``df`` to a month-partitioned table, and return the table to publish."""
    if not table.cluster_by:
        written_table = write_by_month(
            warehouse, table_name, df, date_col, part=uuid.uuid4().hex[:12]
        )
        return table.with_partitions(written_table.partitions)
    new_rows = materialize(df, "added")
    months = get_month_partitions(new_rows, date_col)
    return _rewrite_partitions(
        warehouse, table_name, table, date_col, months, new_rows.unionByName
    )


def _rewrite_partitions(
    warehouse: Warehouse,
    table_name: str,
    table: Table,
    date_col: str,
    months: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> Table:
    if not months:
        return table
    df = transform(read_months(warehouse, table, months))
    written_table = write_by_month(warehouse, table_name, df, date_col)
    return table.with_partitions(
        written_table.partitions, replacing=_get_partitions_for_months(table, months)
    )


def _get_partitions_for_months(table: Table, months: Collection[str]) -> list[str]:
    return [part for part in table.partitions if part.partition("+")[0] in months]
