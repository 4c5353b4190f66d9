"""Load explicitly listed staged files into their assigned raw tables, exactly once per file."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from starloom.operators.frames import union_all
from starloom.plans.loading import LOADED_FILES, append_raw
from starloom.sources.schemas import RAW_TABLES
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.stage import FILE_COLUMNS, list_stage, read_files
from starloom.sources.warehouse import Warehouse

# Tracks the files of a load that has started but is not yet committed to all its tables.
PENDING_FILES = "state.pending_files"


def load_named_files(
    warehouse: Warehouse,
    stage: str,
    pairs: Sequence[tuple[str, str]],
    keep_returns: bool = False,
) -> DataFrame:
    """Append the listed files to their raw tables and report on every file in the stage folder.

    ``pairs`` holds (stage-relative path, table) tuples; tables are never inferred from file names.
    A file's ``status`` is 'empty' if it has no content, 'unassigned' if it is not listed, 'skipped'
    if it was already loaded by name or by the last full load, and 'read' otherwise. Row counts
    cover this run only, and rejected lines are quarantined. Files are identified by path, so a new
    modification time does not trigger a reload. For ``keep_returns``, see ``read_files``.

    Each load is recorded before it starts, and each run first completes any interrupted load. No
    lines are lost or duplicated, even if the restart lists different files.
    """
    table_by_file = _validate_assignments(pairs)
    if warehouse.definition(PENDING_FILES):
        _load_pending(warehouse, stage, keep_returns)
    files = materialize(_get_file_statuses(warehouse, stage, table_by_file), "files")
    if missing := files.filter("size_bytes IS NULL").first():
        raise FileNotFoundError(f"the stage {stage} has no file {missing.file_name}")
    load_id = f"named-{uuid.uuid4().hex}"
    new_files = files.filter("status = 'read'").select(FILE_COLUMNS)
    if not new_files.isEmpty():
        warehouse.publish(
            PENDING_FILES, warehouse.write_load(LOADED_FILES, new_files, load_id)
        )
        _load_pending(warehouse, stage, keep_returns)
    return _with_row_counts(warehouse, files, load_id)


def _validate_assignments(pairs: Sequence[tuple[str, str]]) -> dict[str, str]:
    table_by_file = dict(pairs)
    for file, table in pairs:
        if table not in RAW_TABLES:
            raise ValueError(f"no raw table is named {table}")
        if table != table_by_file[file]:
            raise ValueError(
                f"{file} is named for both {table} and {table_by_file[file]}"
            )
    return table_by_file


def _get_file_statuses(
    warehouse: Warehouse, stage: str, table_by_file: dict[str, str]
) -> DataFrame:
    """Return the status of each staged or listed file. Files not in the stage have a null size."""
    columns = {
        "file_name": table_by_file.keys(),
        "target_table": table_by_file.values(),
    }
    assignments = pa.table(
        {name: pa.array(list(values), pa.string()) for name, values in columns.items()}
    )
    dfs = [
        list_stage(warehouse.spark, stage),
        warehouse.spark.createDataFrame(assignments).withColumn("known", lit(False)),
    ]
    if warehouse.definition(LOADED_FILES):
        loaded_files = warehouse.snapshot(LOADED_FILES).filter(
            col("target_table").isin(*RAW_TABLES)
        )
        dfs.append(loaded_files.selectExpr("file_name", "true AS known"))
    status = """CASE WHEN size_bytes = 0 THEN 'empty' WHEN target_table IS NULL THEN 'unassigned'
                     WHEN known THEN 'skipped' ELSE 'read' END AS status"""
    return (
        union_all(dfs)
        .groupBy("file_name")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("size_bytes", "target_table", "known")
            )
        )
        .filter("size_bytes IS NOT NULL OR NOT known")
        .selectExpr("file_name", "size_bytes", "target_table", status)
    )


def _load_pending(warehouse: Warehouse, stage: str, keep_returns: bool) -> None:
    """Complete the pending load. Its file list comes from one call, so it is safe to collect."""
    pending = warehouse.stored(PENDING_FILES)
    table_by_file = dict(
        warehouse.read(pending).select("file_name", "target_table").collect()
    )
    with scratch_scope():
        lines = read_files(warehouse.spark, stage, table_by_file, keep_returns)
        append_raw(warehouse, lines, load_id=pending.loads[0])
    warehouse.append(LOADED_FILES, pending)
    warehouse.drop(PENDING_FILES)


def _with_row_counts(warehouse: Warehouse, files: DataFrame, load_id: str) -> DataFrame:
    """Add each file's loaded and rejected row counts for ``load_id``."""
    dfs = [files.withColumn("layer", lit("stage"))]
    for layer in ("raw", "quarantine"):
        for table in RAW_TABLES:
            existing_table = warehouse.definition(f"{layer}.{table}")
            if existing_table and load_id in existing_table.partitions:
                df = warehouse.read(
                    existing_table, [existing_table.partitions[load_id]]
                )
                dfs.append(df.select("file_name", lit(layer).alias("layer")))
    by_file = union_all(dfs).groupBy(col("file_name").alias("path"))
    return by_file.agg(
        *(F.max(name).alias(name) for name in ("size_bytes", "target_table", "status")),
        count_if(col("layer") == "raw").alias("rows_loaded"),
        count_if(col("layer") == "quarantine").alias("rows_rejected"),
    )
