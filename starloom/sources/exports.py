"""Readers for a data folder: one Parquet export per raw table, plus staged CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.schemas import LINE_COLUMNS, RAW_COLUMNS, ddl


def raw_path(data_dir: str, table: str) -> str:
    """Return the path to a raw table's Parquet export in ``data_dir``."""
    return f"{data_dir}/raw_{table}.parquet"


def lines_path(data_dir: str) -> str:
    """Return the path to the Parquet export of staged lines in ``data_dir``."""
    return f"{data_dir}/stage_lines.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table from ``data_dir``."""
    return spark.read.schema(ddl(RAW_COLUMNS[table])).parquet(raw_path(data_dir, table))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV lines that are staged but not yet loaded."""
    return spark.read.schema(ddl(LINE_COLUMNS)).parquet(lines_path(data_dir))
