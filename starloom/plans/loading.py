"""Load raw tables from staged CSV lines, quarantining invalid ones, or from Parquet exports.

A raw table has its declared columns plus lineage columns, with one partition per load. Rejected
lines go to the table of the same name in the quarantine layer.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from starloom.operators.frames import union_all
from starloom.operators.joins import skew_join
from starloom.operators.parsing import VALIDATED_LINES_SQL, LOADED_ROWS_SQL, parse_lines
from starloom.plans.threads import run_concurrently
from starloom.sources.definitions import INITIAL_LOAD, LOAD_ID, Table
from starloom.sources.exports import raw_path, read_lines, read_raw
from starloom.sources.folders import Folder
from starloom.sources.schemas import LINEAGE_COLUMNS, RAW_COLUMNS, RAW_TABLES
from starloom.sources.scratch import materialize
from starloom.sources.stage import FILE_COLUMNS, read_stage, restore_stage
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Tracks the files from the last full load and any loaded by name since, so that later ingests of
# the stage skip them.
LOADED_FILES = "state.loaded_files"

REJECT_COLUMNS = ("file_name", "line_no", "target_table", "line_text", "reason")

# Lines staged at the same time form a delivery, with a load id such as 20190815T030000.
DELIVERY_ID = "translate(string(staged_at), ' :-', 'T')"


def load_raw(
    warehouse: Warehouse, lines: DataFrame, tables: Iterable[str] = RAW_TABLES
) -> None:
    """Overwrite raw and quarantine tables with the rows parsed from ``lines``. Idempotent."""

    def load_table(table: str) -> None:
        parsed_lines = parse_lines(lines, table)
        raw_table, quarantine_table = _write_parsed(
            warehouse, parsed_lines, table, lit(INITIAL_LOAD)
        )
        warehouse.publish(f"quarantine.{table}", quarantine_table)
        warehouse.publish(f"raw.{table}", raw_table)

    run_concurrently(warehouse.spark, [partial(load_table, table) for table in tables])


def load_stage(warehouse: Warehouse, lines: DataFrame) -> None:
    """Overwrite all raw tables with the lines of an entire stage and record its files."""
    write_manifest = partial(
        warehouse.write, LOADED_FILES, lines.select(FILE_COLUMNS).distinct()
    )
    manifest, _ = run_concurrently(
        warehouse.spark, [write_manifest, partial(load_raw, warehouse, lines)]
    )
    warehouse.publish(LOADED_FILES, manifest)
    warn_unassigned_files(warehouse.read(manifest))


def warn_unassigned_files(lines: DataFrame) -> None:
    """Log how many files are skipped because they have no target table."""
    unassigned = lines.filter("target_table IS NULL")
    count, example = unassigned.agg(
        count_distinct("file_name"), F.min("file_name")
    ).first()
    if count:
        log.warning("%d staged files belong to no table, such as %s", count, example)


def append_raw(
    warehouse: Warehouse,
    lines: DataFrame,
    tables: Iterable[str] = RAW_TABLES,
    load_id: str | None = None,
    publish: bool = True,
) -> dict[str, Table]:
    """Append lines to raw tables under ``load_id``, or as one load per delivery if it is omitted.

    Each table skips the named loads and delivery files that it already contains. Replays and
    restarts therefore create no duplicates, and late-arriving files of a known delivery still load.

    Returns the written loads keyed by table name. If ``publish`` is false, the caller is
    responsible for appending them.
    """
    loads_by_table: dict[str, Table] = {}

    def append_table(table: str) -> None:
        existing_table = warehouse.definition(f"raw.{table}")
        if existing_table and not existing_table.partition_by:
            raise ValueError(
                f"raw.{table} is attached read-only; copy it in before appending"
            )
        if existing_table and load_id in existing_table.loads:
            return
        parsed_lines = parse_lines(lines, table)
        load_id_expr = lit(load_id)
        if not load_id:
            parsed_lines, load_id_expr = _filter_unloaded_lines(
                warehouse, parsed_lines, table
            )
        raw_table, quarantine_table = _write_parsed(
            warehouse, parsed_lines, table, load_id_expr
        )
        for name, loads in (
            (f"quarantine.{table}", quarantine_table),
            (f"raw.{table}", raw_table),
        ):
            loads_by_table[name] = loads
            if publish:
                warehouse.append(name, loads)

    run_concurrently(
        warehouse.spark, [partial(append_table, table) for table in tables]
    )
    return loads_by_table


def append_deliveries(
    warehouse: Warehouse, lines: DataFrame, tables: Iterable[str]
) -> Iterator[dict[str, Table]]:
    """Append one delivery per iteration, earliest first, and yield the loads of all deliveries.

    All deliveries are parsed and written in one pass per table, but each load becomes visible to
    readers only when its delivery is appended.
    """
    delivery_times = get_delivery_times(lines)
    if not delivery_times:
        return
    backlog = append_raw(warehouse, lines, tables, publish=False)
    deliveries = (
        warehouse.spark.sql("SELECT 1")
        .select(explode(array(delivery_times)))
        .toDF("staged_at")
    )
    for (delivery_id,) in deliveries.selectExpr(DELIVERY_ID).collect():
        for name, loads in backlog.items():
            other_loads = [
                load
                for load in loads.partitions
                if load.partition("-")[0] != delivery_id
            ]
            warehouse.append(name, loads.with_partitions({}, replacing=other_loads))
        yield backlog


def get_delivery_times(lines: DataFrame) -> list[Column]:
    """Return the distinct ``staged_at`` values in ``lines`` as literals, earliest first."""
    timestamps = lines.select("staged_at").distinct().orderBy("staged_at")
    rows = timestamps.selectExpr("string(staged_at)").collect()
    return [lit(timestamp).cast("timestamp_ntz") for (timestamp,) in rows]


def attach_raw(
    warehouse: Warehouse, data_dir: str, tables: Iterable[str] = RAW_TABLES
) -> None:
    """Register the Parquet exports in ``data_dir`` as read-only raw tables without copying them."""
    for table in tables:
        export = Folder.at(warehouse.spark, raw_path(data_dir, table))
        if not export.exists():
            raise FileNotFoundError(f"there is no export of {table} at {export.uri}")
        warehouse.publish(
            f"raw.{table}", Table(RAW_COLUMNS[table] | LINEAGE_COLUMNS, export.uri)
        )


def copy_raw(
    warehouse: Warehouse, data_dir: str, tables: Iterable[str] = RAW_TABLES
) -> None:
    """Overwrite raw tables with appendable copies of the exports in ``data_dir``."""

    def copy_table(table: str) -> None:
        df = read_raw(warehouse.spark, data_dir, table)
        warehouse.publish(
            f"raw.{table}", write_typed_rows(warehouse, df, table, INITIAL_LOAD)
        )

    run_concurrently(warehouse.spark, [partial(copy_table, table) for table in tables])


def write_typed_rows(
    warehouse: Warehouse, df: DataFrame, table: str, load_id: str
) -> Table:
    """Write already typed rows as one raw load. They bypass parsing, so their lineage is null."""
    null_lineage = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in LINEAGE_COLUMNS.items()
    ]
    raw_rows = df.selectExpr(*RAW_COLUMNS[table], *null_lineage)
    return warehouse.write_load(f"raw.{table}", raw_rows, load_id)


def rejected_lines(warehouse: Warehouse) -> DataFrame:
    """Return all quarantined lines with the location and rejection reason needed to fix them."""
    quarantine_tables = [
        warehouse.definition(f"quarantine.{table}") for table in RAW_TABLES
    ]
    if not any(quarantine_tables):
        raise LookupError("no staged files have been loaded into this warehouse")
    return union_all(warehouse.read(table) for table in quarantine_tables if table)


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Report the status and row counts of each ``load_stage`` input file from the written data."""
    target_table = col("target_table")
    dfs = [
        warehouse.snapshot(LOADED_FILES).filter(
            target_table.isNull() | target_table.isin(*RAW_TABLES)
        ),
        rejected_lines(warehouse).selectExpr(*FILE_COLUMNS, "false AS loaded"),
    ]
    for table in RAW_TABLES:
        raw_rows = warehouse.snapshot(f"raw.{table}")
        dfs.append(
            raw_rows.selectExpr(
                f"'{table}' AS target_table", "file_name", "true AS loaded"
            )
        )
    loaded_count = count_if("loaded")
    rejected_count = count_if(~col("loaded"))
    status = when(target_table.isNull(), "unassigned").when(
        rejected_count == 0, "loaded"
    )
    return (
        union_all(dfs)
        .groupBy(FILE_COLUMNS)
        .agg(
            status.when(loaded_count == 0, "load_failed")
            .otherwise("partially_loaded")
            .alias("status"),
            (loaded_count + rejected_count).alias("rows_parsed"),
            loaded_count.alias("rows_loaded"),
            rejected_count.alias("rows_rejected"),
        )
    )


def create_attached_warehouse(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> Warehouse:
    """Create a temporary warehouse with the exports in ``data_dir`` attached as raw tables."""
    warehouse = Warehouse.temporary(spark)
    attach_raw(warehouse, data_dir, tables)
    return warehouse


def create_copied_warehouse(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> Warehouse:
    """Create a temporary warehouse with the exports in ``data_dir`` copied into raw tables."""
    warehouse = Warehouse.temporary(spark)
    copy_raw(warehouse, data_dir, tables)
    return warehouse


def _filter_unloaded_lines(
    warehouse: Warehouse, parsed_lines: DataFrame, table: str
) -> tuple[DataFrame, Column]:
    """Return the lines from files not yet loaded for their delivery, and a new load id expression.

    The raw and quarantine tables are checked separately because a job can fail between the two.
    """
    loaded_by_layer = []
    for layer in ("raw", "quarantine"):
        existing_table = warehouse.definition(f"{layer}.{table}")
        if existing_table and (
            appended_folders := set(existing_table.folders)
            - set(existing_table.initial_folders)
        ):
            files = warehouse.read(
                replace(existing_table, columns=LINEAGE_COLUMNS), appended_folders
            )
            loaded_by_layer.append(
                (len(existing_table.loads), files.withColumn("layer", lit(layer)))
            )
    if not loaded_by_layer:
        return parsed_lines, expr(DELIVERY_ID)
    load_counts, files = zip(*loaded_by_layer)
    join_keys = ["staged_at", "file_name", "layer"]
    parsed_lines = parsed_lines.withColumn(
        "layer", expr("if(reason IS NULL, 'raw', 'quarantine')")
    )
    loaded_files = materialize(union_all(files).select(join_keys).distinct(), "files")
    new_lines = skew_join(parsed_lines, loaded_files, join_keys, "left_anti")
    return new_lines.drop("layer"), concat_ws(
        "-", expr(DELIVERY_ID), lit(sum(load_counts))
    )


def _write_parsed(
    warehouse: Warehouse, parsed_lines: DataFrame, table: str, load_id_expr: Column
) -> tuple[Table, Table]:
    """Write valid rows and rejected lines in one pass, and return the raw and quarantine tables."""
    parsed_lines = parsed_lines.withColumns(
        {
            LOAD_ID: load_id_expr,
            "line_text": when(isnotnull("reason"), col("line_text")),
        }
    )
    raw_table, quarantine_table = warehouse.write_split(
        f"raw.{table}", parsed_lines, isnotnull("reason"), LOAD_ID
    )
    return raw_table.select(
        [*RAW_COLUMNS[table], *LINEAGE_COLUMNS]
    ), quarantine_table.select(REJECT_COLUMNS)


def run_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the stage from ``data_dir``, load all its files, and report each file's status."""
    warehouse = Warehouse.temporary(spark)
    load_stage(warehouse, read_stage(spark, restore_stage(read_lines(spark, data_dir))))
    return build_load_report(warehouse)


def run_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged lines in ``data_dir`` and return the quarantined lines."""
    warehouse = Warehouse.temporary(spark)
    load_raw(warehouse, read_lines(spark, data_dir))
    return rejected_lines(warehouse)


def run_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged orders in ``data_dir`` and return the raw table."""
    return _load_raw_table(spark, data_dir, "orders")


def run_load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged order items in ``data_dir`` and return the raw table."""
    return _load_raw_table(spark, data_dir, "order_items")


def run_load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged customers in ``data_dir`` and return the raw table."""
    return _load_raw_table(spark, data_dir, "customers")


def run_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged products in ``data_dir`` and return the raw table."""
    return _load_raw_table(spark, data_dir, "products")


def run_load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged payments in ``data_dir`` and return the raw table."""
    return _load_raw_table(spark, data_dir, "payments")


def run_load_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged sellers in ``data_dir`` and return the raw table."""
    return _load_raw_table(spark, data_dir, "sellers")


def _load_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    load_raw(warehouse, read_lines(spark, data_dir), [table])
    return warehouse.table(f"raw.{table}").selectExpr(*RAW_COLUMNS[table])


# Equivalent DuckDB queries that provide the expected results in tests.

LOADED_ORDERS_SQL = LOADED_ROWS_SQL["orders"]
LOADED_ORDER_ITEMS_SQL = LOADED_ROWS_SQL["order_items"]
LOADED_CUSTOMERS_SQL = LOADED_ROWS_SQL["customers"]
LOADED_PRODUCTS_SQL = LOADED_ROWS_SQL["products"]
LOADED_PAYMENTS_SQL = LOADED_ROWS_SQL["payments"]
LOADED_SELLERS_SQL = LOADED_ROWS_SQL["sellers"]

REJECTED_LINES_SQL = f"""
SELECT file_name, line_no, target_table, line_text FROM ({VALIDATED_LINES_SQL}) WHERE NOT sound
"""

LOAD_REPORT_SQL = f"""
SELECT target_table, file_name,
       CASE WHEN ifnull(bool_and(sound), true) THEN 'loaded'
            WHEN bool_or(sound) THEN 'partially_loaded' ELSE 'load_failed' END AS status,
       count(sound) AS rows_parsed, count(*) FILTER (sound) AS rows_loaded,
       count(*) FILTER (NOT sound) AS rows_rejected
FROM stage_lines LEFT JOIN ({VALIDATED_LINES_SQL}) USING (target_table, file_name, line_no)
WHERE target_table IN {RAW_TABLES} GROUP BY 1, 2
"""
