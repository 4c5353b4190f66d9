"""Read and write the stage, a folder of CSV files waiting to be loaded.

A file is identified by its path relative to the stage. Its target raw table is resolved from, in
order of precedence: the caller's assignments, a folder name in the path (``orders/2019/june.csv``),
or the file name (``shop_order_items_june.csv``).

``write_stage`` restores a stage from archived lines. It writes each file to a partition folder
``target_table=.../file_name=.../first_line=...``, which supports arbitrary file names and lets
large files be written as parallel chunks. The readers in this module handle both layouts.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    timestamp_add,
    unix_micros,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from starloom.operators.frames import union_all
from starloom.operators.joins import broadcast_if_small
from starloom.sources.exports import read_lines
from starloom.sources.folders import Folder
from starloom.sources.schemas import RAW_TABLES
from starloom.sources.scratch import materialize, create_scratch_folder

LINES_PER_CHUNK = 1_000_000

# Columns that identify a line's source file.
FILE_COLUMNS = ["target_table", "file_name"]

# (path pattern, target table) pairs. Patterns are relative to the stage, and * matches any text.
Assignments = Sequence[tuple[str, str]]

# Each block has about 200 bytes of metadata, and a million blocks cover 128 TB of text.
_MAX_BROADCAST_BLOCKS = 1_000_000

# Matches the path suffix of a file written by ``write_stage``.
_RESTORED_PATH_PATTERN = (
    r"(?:^|/)target_table=([^/]*)/file_name=([^/]*)/first_line=(-?\d+)/[^/]*$"
)

_GLOB_CHARACTER = r"[\\*?\[\]{}]"


def write_stage(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write lines as text files, one per file name. ``folder`` must not already exist.

    Files longer than ``lines_per_piece`` lines are split into chunks, so that no single task has
    to sort and write the whole file.
    """
    chunk_keys = ["target_table", "file_name", "piece"]
    (
        lines.withColumns(
            {name: url_encode(name) for name in ("target_table", "file_name")}
        )
        .withColumn("piece", expr(f"(line_no - 1) DIV {lines_per_piece}"))
        .withColumn(
            "first_line", F.min("line_no").over(Window.partitionBy(*chunk_keys))
        )
        .sortWithinPartitions("target_table", "file_name", "first_line", "line_no")
        .select("target_table", "file_name", "first_line", "line_text")
        .write.partitionBy("target_table", "file_name", "first_line")
        .option("maxRecordsPerFile", 0)
        .text(folder, compression="none", lineSep="\n")
    )


def restore_stage(lines: DataFrame) -> str:
    """Write lines as a stage in a new scratch folder and return its URI."""
    folder = (create_scratch_folder(lines.sparkSession, "stage") / "files").uri
    write_stage(lines, folder)
    return folder


def list_stage(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's name, size in bytes and modification time without reading its content.

    Spark skips empty files when scanning, so they are listed with size 0 and a null timestamp.
    """
    scan = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    non_empty_files = scan.selectExpr(
        "_metadata.file_path AS uri", "length", "modificationTime"
    )
    all_files = spark.createDataFrame(
        pa.table({"uri": pa.array(scan.inputFiles(), pa.string())})
    )
    return (
        union_all([non_empty_files, all_files])
        .withColumn("path", _relative_path(spark, folder, "uri"))
        .groupBy(_file_name().alias("file_name"))
        .agg(
            zeroifnull(F.sum("length")).alias("size_bytes"),
            F.max("modificationTime").alias("modified_at"),
        )
    )


def read_stage(
    spark: SparkSession, folder: str, assignments: Assignments = ()
) -> DataFrame:
    """Read all staged files as numbered lines. Each file uses its first matching assignment."""
    return number_lines(scan_stage(spark.read, folder), assignments)


def read_files(
    spark: SparkSession,
    folder: str,
    table_by_file: Mapping[str, str],
    keep_returns: bool = False,
) -> DataFrame:
    """Read the files in ``table_by_file`` as numbered lines, without opening any other file.

    A trailing carriage return is stripped as part of the line ending unless ``keep_returns``.
    """

    def scan_table(table: str) -> DataFrame:
        files = [file for file, target in table_by_file.items() if target == table]
        return scan_stage(spark.read, folder, files).withColumn(
            "target_table", lit(table)
        )

    return _with_line_numbers(
        union_all(map(scan_table, sorted(set(table_by_file.values())))), keep_returns
    )


def read_headers(
    spark: SparkSession, folder: str, assignments: Assignments = ()
) -> DataFrame:
    """Read each staged file's header line, scanning only its first block and writing nothing."""
    lines = scan_stage(spark.read, folder).filter("block_start = 0")
    indexed = lines.withColumn("position", monotonically_increasing_id())
    headers = indexed.groupBy("path").agg(
        min_by("line_text", "position").alias("line_text")
    )
    return headers.select(
        _file_name().alias("file_name"),
        lit(1).cast("bigint").alias("line_no"),
        _resolve_target_table(assignments).alias("target_table"),
        _strip_carriage_return(col("path").rlike(_RESTORED_PATH_PATTERN)).alias(
            "line_text"
        ),
    )


def scan_stage(
    reader: DataFrameReader | DataStreamReader, folder: str, files: Sequence[str] = ()
) -> DataFrame:
    """Scan a stage, or only the given ``files``, as text lines with file and block metadata."""
    paths = [
        re.sub(_GLOB_CHARACTER, r"\\\g<0>", f"{folder}/{file}") for file in files
    ] or folder
    lines = reader.schema("line_text string").text(
        paths, lineSep="\n", recursiveFileLookup=True
    )
    return lines.select(
        "line_text",
        _relative_path(lines.sparkSession, folder, "_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block_start"),
        unix_micros("_metadata.file_modification_time").alias("modified"),
    )


def number_lines(lines: DataFrame, assignments: Assignments = ()) -> DataFrame:
    """Add line numbers to scanned lines; ``staged_at`` is the file's modification time in UTC.

    Large files are read in blocks by many tasks, and no task knows how many lines precede its
    block. The lines are therefore materialized once with their position in the task. A small table
    of per-block line counts then gives the offset that converts positions to line numbers.
    """
    return _with_line_numbers(
        lines.withColumn("target_table", _resolve_target_table(assignments)),
        keep_returns=False,
    )


def _with_line_numbers(lines: DataFrame, keep_returns: bool) -> DataFrame:
    indexed = lines.withColumn("position", monotonically_increasing_id())
    materialized = materialize(indexed, "lines", partition_by="target_table")
    blocks = broadcast_if_small(
        materialize(_compute_block_offsets(materialized), "blocks"),
        _MAX_BROADCAST_BLOCKS,
    )
    return materialized.join(blocks, ["path", "block_start"]).select(
        "staged_at",
        "file_name",
        (col("position") + col("shift")).alias("line_no"),
        "target_table",
        _strip_carriage_return(col("restored") | keep_returns).alias("line_text"),
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Return each block's file metadata and its offset (``shift``) from position to line number."""
    file_window = Window.partitionBy("path").orderBy("block_start")
    lines_before = F.sum("lines").over(file_window) - col("lines")
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (
        lines.groupBy("path", "block_start", "modified")
        .agg(count("*").alias("lines"), F.min("position").alias("start"))
        .select(
            "path",
            "block_start",
            (_first_line_number() + lines_before - col("start")).alias("shift"),
            timestamp_add("MICROSECOND", "modified", epoch).alias("staged_at"),
            _file_name().alias("file_name"),
            col("path").rlike(_RESTORED_PATH_PATTERN).alias("restored"),
        )
    )


def _strip_carriage_return(keep_returns: Column) -> Column:
    """Strip the carriage return of a CRLF line ending, except where ``keep_returns`` is true."""
    line = col("line_text")
    return when(
        ~keep_returns & line.endswith("\r"), left(line, length(line) - 1)
    ).otherwise(line)


def _relative_path(spark: SparkSession, folder: str, uri_column: str) -> Column:
    """Convert a file URI to a path relative to the stage folder."""
    uri_prefix = "^[^:]+:(//[^/]*)?"
    depth = re.sub(uri_prefix, "", Folder.at(spark, folder).uri).rstrip("/").count("/")
    return regexp_replace(uri_column, f"{uri_prefix}(/[^/]+){{{depth}}}/", "")


def _resolve_target_table(assignments: Assignments) -> Column:
    """Resolve the target table for ``path``; null if no assignment, folder or file name matches."""
    if unknown_tables := {table for _, table in assignments} - set(RAW_TABLES):
        raise ValueError(f"no raw table is named {', '.join(sorted(unknown_tables))}")
    table_pattern = "|".join(RAW_TABLES)
    assigned_tables = (
        when(
            _file_name().rlike(f"^{'.*'.join(map(re.escape, pattern.split('*')))}$"),
            table,
        )
        for pattern, table in assignments
    )
    return coalesce(
        *assigned_tables,
        _extract_first_match(col("path"), _RESTORED_PATH_PATTERN, 1),
        _extract_first_match(col("path"), f"^(?:.*/)?({table_pattern})/", 1),
        _extract_first_match(
            lower("path"), f"(?<![a-z])({table_pattern})(?![a-z])[^/]*$", 1
        ),
    )


def _file_name() -> Column:
    """Decode the file name from the URI-encoded ``path`` column."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    # A restored name is encoded three times: to ASCII, as a partition value, and in the URI.
    restored_name = url_decode(
        percent_decode(
            percent_decode(_extract_first_match(col("path"), _RESTORED_PATH_PATTERN, 2))
        )
    )
    return coalesce(restored_name, percent_decode(col("path")))


def _first_line_number() -> Column:
    return coalesce(
        _extract_first_match(col("path"), _RESTORED_PATH_PATTERN, 3).cast("bigint"),
        lit(1),
    )


def _extract_first_match(text: Column, pattern: str, group: int) -> Column:
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def run_stage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the stage of a data folder and list its files to verify that the input exists."""
    return list_stage(spark, restore_stage(read_lines(spark, data_dir)))
