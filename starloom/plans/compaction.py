"""Compact the small files that repeated loads leave in the raw tables."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from starloom.operators.frames import union_all
from starloom.operators.marts import FACT
from starloom.plans.loading import append_raw, create_copied_warehouse
from starloom.plans.provenance import get_load_references
from starloom.plans.publish import ORPHANED_FACTS
from starloom.plans.threads import run_concurrently
from starloom.sources.definitions import Table
from starloom.sources.exports import read_lines
from starloom.sources.folders import Folder
from starloom.sources.schemas import RAW_COLUMNS, RAW_TABLES
from starloom.sources.warehouse import Warehouse

TARGET_BYTES = 128 * 2**20

# Tables that track which raw loads have been applied to them.
_DOWNSTREAM_TABLES = (FACT, ORPHANED_FACTS)

# The source load ids and the compacted load written to replace them.
_CompactedLoad = tuple[list[str], Table]


def compact_raw(warehouse: Warehouse, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact raw loads made up of small files and return before/after metrics per table.

    A load is skipped if any file reaches ``target_bytes`` or its files average at least half that
    size. Row lineage and load ids are preserved, so replays stay idempotent and the fact table can
    still identify new rows. Each compacted load replaces its sources atomically: an interruption
    never loses or duplicates rows, and at worst forces the next job to rebuild the fact table.
    """
    if target_bytes <= 0:
        raise ValueError("the target size must be positive")
    names = [
        f"raw.{table}" for table in RAW_TABLES if warehouse.definition(f"raw.{table}")
    ]
    if not names:
        raise LookupError("this warehouse has no raw tables")
    jobs = [
        partial(_compact_small_loads, warehouse, name, target_bytes) for name in names
    ]
    metrics = []
    for name, compacted_loads in zip(names, run_concurrently(warehouse.spark, jobs)):
        before = warehouse.stored(name)
        for load_ids, new_load in compacted_loads:
            _publish_compacted_load(warehouse, name, load_ids, new_load)
        metrics.append(_compute_compaction_metrics(warehouse, name, before))
    return union_all(metrics)


def _compact_small_loads(
    warehouse: Warehouse, name: str, target_bytes: int
) -> list[_CompactedLoad]:
    """Rewrite each group of small loads as a single load if that reduces the file count."""
    table = warehouse.stored(name)
    compacted_loads = []
    for group in _group_small_loads(warehouse, table, target_bytes):
        sizes = [size for file_sizes in group.values() for size in file_sizes]
        if _target_file_count(sizes, target_bytes) < len(sizes):
            df = warehouse.read(table, [table.partitions[load_id] for load_id in group])
            new_load = _write_sized_files(warehouse, name, df, sizes, target_bytes)
            if len(_get_file_sizes(warehouse, new_load)) < len(sizes):
                compacted_loads.append((list(group), new_load))
    return compacted_loads


def _group_small_loads(
    warehouse: Warehouse, table: Table, target_bytes: int
) -> list[dict[str, list[int]]]:
    """Return file sizes per small load, grouped by applied status in each downstream table."""
    applied_sets = [
        set(downstream.applied)
        for downstream in _get_downstream_tables(warehouse).values()
    ]
    groups = defaultdict(dict)
    for load_id, folder in table.partitions.items():
        sizes = Folder.at(warehouse.spark, folder).file_sizes()
        if (
            sizes
            and max(sizes) < target_bytes
            and 2 * sum(sizes) < target_bytes * len(sizes)
        ):
            applied_flags = tuple(
                ref in applied
                for applied in applied_sets
                for ref in get_load_references(folder)
            )
            groups[applied_flags][load_id] = sizes
    return list(groups.values())


def _write_sized_files(
    warehouse: Warehouse, name: str, df: DataFrame, sizes: list[int], target_bytes: int
) -> Table:
    """Write evenly sized files, retrying once with the output sizes if the estimate was off."""
    load_id = f"compacted-{uuid.uuid4().hex}"
    new_load = warehouse.write_load(
        name, df.repartition(_target_file_count(sizes, target_bytes)), load_id
    )
    sizes = _get_file_sizes(warehouse, new_load)
    if (
        max(sizes) <= 2 * target_bytes
        and len(sizes) <= 1 + 2 * sum(sizes) / target_bytes
    ):
        return new_load
    return warehouse.write_load(
        name, df.repartition(_target_file_count(sizes, target_bytes)), load_id
    )


def _publish_compacted_load(
    warehouse: Warehouse, name: str, load_ids: list[str], new_load: Table
) -> None:
    """Publish a compacted load in place of its sources and update downstream load references."""
    table = warehouse.stored(name)
    compacted = table.with_partitions(new_load.partitions, replacing=load_ids)
    warehouse.publish(name, compacted.reflecting([*table.applied, *load_ids]))
    ref_mapping = {
        old: new
        for load_id in load_ids
        for old, new in zip(
            get_load_references(table.partitions[load_id]),
            get_load_references(new_load.folder),
        )
    }
    for downstream_name, downstream in _get_downstream_tables(warehouse).items():
        if ref_mapping.keys() & downstream.applied:
            updated_refs = {ref_mapping.get(ref, ref) for ref in downstream.applied}
            warehouse.publish(
                downstream_name, downstream.reflecting(sorted(updated_refs))
            )


def _compute_compaction_metrics(
    warehouse: Warehouse, name: str, before: Table
) -> DataFrame:
    table = name.removeprefix("raw.")
    after = warehouse.stored(name)
    old_sizes, new_sizes = (
        _get_file_sizes(warehouse, version) for version in (before, after)
    )
    occurrence_counts = (
        warehouse.read(after).groupBy(*RAW_COLUMNS[table]).count().select("count")
    )
    return union_all(
        [warehouse.read(before).selectExpr("true AS former"), occurrence_counts]
    ).select(
        lit(table).alias("tbl"),
        count("former").alias("rows_before"),
        zeroifnull(F.sum("count")).alias("rows_after"),
        count("count").alias("distinct_rows"),
        lit(len(old_sizes)).cast("long").alias("files_before"),
        lit(len(new_sizes)).cast("long").alias("files_after"),
        lit(sum(new_sizes)).cast("long").alias("bytes_after"),
    )


def _get_downstream_tables(warehouse: Warehouse) -> dict[str, Table]:
    return {
        name: table
        for name in _DOWNSTREAM_TABLES
        if (table := warehouse.definition(name))
    }


def _get_file_sizes(warehouse: Warehouse, table: Table) -> list[int]:
    return [
        size
        for path in table.folders
        for size in Folder.at(warehouse.spark, path).file_sizes()
    ]


def _target_file_count(sizes: list[int], target_bytes: int) -> int:
    return math.ceil(sum(sizes) / target_bytes)


def run_raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw tables from ``data_dir``, append each delivery as a load, and compact them."""
    warehouse = create_copied_warehouse(spark, data_dir, RAW_TABLES)
    append_raw(warehouse, read_lines(spark, data_dir))
    return compact_raw(warehouse)
