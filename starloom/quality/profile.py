"""Raw table profiling: row counts per table, and null and distinct counts per column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from starloom.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    partial_merge_key,
)
from starloom.operators.frames import union_all
from starloom.operators.star import StarSchema
from starloom.sources.schemas import RAW_COLUMNS, RAW_TABLES


def count_table_rows(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per table, with its name in ``name_col`` and its ``row_count``."""
    return union_all(
        df.select(lit(name).alias(name_col), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def raw_row_counts(star: StarSchema) -> DataFrame:
    """Return the row count of each raw table."""
    return count_table_rows({table: star.raw(table) for table in RAW_TABLES}, "tbl")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per column in one scan."""
    partial_aggs = df.groupBy(partial_merge_key()).agg(
        count("*").alias("row_count"),
        *(count_if(isnull(name)).alias(f"{name}_nulls") for name in df.columns),
        *(distinct_sketch(name).alias(f"{name}_sketch") for name in df.columns),
    )
    profiles = [
        struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum("row_count")).alias("row_count"),
            zeroifnull(F.sum(f"{name}_nulls")).alias("null_count"),
            estimate_distinct_count(f"{name}_sketch").alias("approx_distinct"),
        )
        for name in df.columns
    ]
    return partial_aggs.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def raw_column_profile(star: StarSchema) -> DataFrame:
    """Profile every column of the raw tables."""
    return union_all(
        profile_columns(star.raw(table)).selectExpr(f"'{table}' AS tbl", "*")
        for table in RAW_TABLES
    )


def run_raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the raw tables in a data directory."""
    return raw_row_counts(StarSchema.from_folder(spark, data_dir))


def run_raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the raw tables in a data directory."""
    return raw_column_profile(StarSchema.from_folder(spark, data_dir))


# DuckDB queries for the exact counts, used as the reference in tests.

RAW_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS tbl, count(*) AS row_count FROM raw_{table}"
    for table in RAW_TABLES
)

EXACT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS tbl, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_values
        FROM raw_{table}"""
    for table, columns in RAW_COLUMNS.items()
    for name in columns
)
