"""Parse staged CSV lines into typed rows, or into rejected records with a reason.

The first line of each file is always skipped as a header, and empty lines are ignored. Every other
line is one record whose fields map to the table's columns by position. A line with the wrong field
count, malformed quoting or an invalid value is rejected entirely, without affecting other lines.
Parsing requires no shuffle and also supports streaming DataFrames.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, translate

from starloom.functions.csv_fields import (
    extract_field,
    has_malformed_quotes,
    split_fields,
    cast_field,
)
from starloom.sources.exports import read_lines
from starloom.sources.schemas import LINEAGE_COLUMNS, RAW_COLUMNS, RAW_TABLES


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse the data lines for ``table`` into typed columns, setting ``reason`` if rejected."""
    columns = RAW_COLUMNS[table]
    cast_error_cases = " ".join(
        f"WHEN {name} IS NULL AND {name}_text IS NOT NULL THEN '{name} is not a valid {data_type}'"
        for name, data_type in columns.items()
        if data_type != "string"
    )
    reason = f"""
        CASE WHEN broken_quotes THEN 'a quoted field does not end with its closing quote'
             WHEN size(fields) <> {len(columns)}
             THEN 'expected {len(columns)} fields, found ' || size(fields)
             {cast_error_cases} END"""
    output_columns = ", ".join([*columns, *lines.columns])
    return (
        lines.filter(f"target_table = '{table}' AND line_no <> 1 AND line_text <> ''")
        .withColumns(
            {
                "fields": split_fields("line_text"),
                "broken_quotes": has_malformed_quotes("line_text"),
            }
        )
        .withColumns(
            {
                f"{name}_text": extract_field("fields", idx)
                for idx, name in enumerate(columns)
            }
        )
        .withColumns(
            {
                name: cast_field(f"{name}_text", data_type)
                for name, data_type in columns.items()
            }
        )
        # The generator blocks predicate pushdown, which would make filters split each line again.
        .selectExpr(f"inline(array(struct({output_columns}, {reason} AS reason)))")
    )


def parse_valid_rows(lines: DataFrame, table: str) -> DataFrame:
    """Return the valid lines for ``table`` as typed rows with lineage columns."""
    valid_rows = parse_lines(lines, table).filter("reason IS NULL")
    return valid_rows.selectExpr(*RAW_COLUMNS[table], *LINEAGE_COLUMNS)


def check_headers(lines: DataFrame) -> DataFrame:
    """Validate each file's header against the declared schema. The load itself skips this check.

    The outcome is 'wrong_count', 'match' (ignoring ASCII case) or 'renamed'.
    """
    max_columns = max(len(columns) for columns in RAW_COLUMNS.values())
    expected_header_cases = " ".join(
        f"WHEN '{table}' THEN split('{','.join(columns)}', ',')"
        for table, columns in RAW_COLUMNS.items()
    )
    return (
        lines.filter((col("line_no") == 1) & col("target_table").isin(*RAW_TABLES))
        .withColumn("folded", translate("line_text", ascii_uppercase, ascii_lowercase))
        .withColumn("fields", split_fields("folded"))
        .withColumn(
            "found",
            array(*(extract_field("fields", idx) for idx in range(max_columns))),
        )
        .withColumn("declared", expr(f"CASE target_table {expected_header_cases} END"))
        .selectExpr(
            "file_name",
            "target_table",
            "size(fields) AS header_fields",
            "size(declared) AS expected_fields",
            """CASE WHEN size(fields) <> size(declared) THEN 'wrong_count'
                    WHEN slice(found, 1, size(declared)) = declared THEN 'match'
                    ELSE 'renamed' END AS outcome""",
        )
    )


def run_stage_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staged files in ``data_dir`` whose header differs from the declared schema."""
    return check_headers(read_lines(spark, data_dir))


# DuckDB reference queries used by the tests to verify the results.


def _build_parse_sql(table: str) -> str:
    columns = RAW_COLUMNS[table]
    record_pattern = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * len(columns))
    type_patterns = {
        "int": "[+-]?[0-9]+",
        "double": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)",
        "timestamp_ntz": "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    }
    text_exprs = []
    cast_exprs = []
    checks = [f"regexp_full_match(line_text, '{record_pattern}')"]
    for name, data_type in columns.items():
        unquoted = (
            f"""if(f.{name}[1] = '"', replace(f.{name}[2:-2], '""', '"'), f.{name})"""
        )
        cast_expr = f"try_cast(t.{name} AS {data_type.removesuffix('_ntz')})"
        text_exprs.append(f"nullif({unquoted}, '') AS {name}")
        cast_exprs.append(f"{cast_expr} AS {name}")
        if data_type in type_patterns:
            format_check = f"regexp_full_match(t.{name}, '{type_patterns[data_type]}')"
            checks.append(
                f"(t.{name} IS NULL OR ({format_check} AND {cast_expr} IS NOT NULL))"
            )
    return f"""
        SELECT {", ".join(cast_exprs)}, staged_at, file_name, line_no, target_table, line_text,
               {" AND ".join(checks)} AS sound
        FROM (SELECT *, {", ".join(text_exprs)}
              FROM (SELECT *, regexp_extract(line_text, '^{record_pattern}$', {list(columns)}) AS f
                    FROM stage_lines
                    WHERE target_table = '{table}' AND line_no <> 1 AND line_text <> '')) t"""


LOADED_VERSIONS_SQL = {table: f"""SELECT * EXCLUDE (target_table, line_text, sound)
               FROM ({_build_parse_sql(table)}) WHERE sound""" for table in RAW_TABLES}

LOADED_ROWS_SQL = {
    table: f"SELECT {', '.join(columns)} FROM ({LOADED_VERSIONS_SQL[table]})"
    for table, columns in RAW_COLUMNS.items()
}

RAW_AND_LOADED_SQL = {
    table: f"SELECT * FROM raw_{table} UNION ALL {LOADED_ROWS_SQL[table]}"
    for table in RAW_TABLES
}

VALIDATED_LINES_SQL = " UNION ALL ".join(
    f"""SELECT file_name, line_no, target_table, line_text, sound, {next(iter(columns))} AS id
        FROM ({_build_parse_sql(table)})"""
    for table, columns in RAW_COLUMNS.items()
)

_DECLARED_COLUMNS_SQL = ", ".join(
    f"('{table}', {list(columns)})" for table, columns in RAW_COLUMNS.items()
)

HEADER_CHECK_SQL = f"""
WITH declared(target_table, names) AS (VALUES {_DECLARED_COLUMNS_SQL}),
headers AS (
    SELECT file_name, target_table,
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
    FROM stage_lines WHERE line_no = 1)
SELECT file_name, target_table,
       len(fields)::INT AS header_fields, len(names)::INT AS expected_fields,
       CASE WHEN len(fields) <> len(names) THEN 'wrong_count'
            WHEN [lower(trim(field, '"')) FOR field IN fields] = names THEN 'match'
            ELSE 'renamed' END AS outcome
FROM headers JOIN declared USING (target_table)
"""
