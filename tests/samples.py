"""Factories for small tables, staged lines and data directories. All test data is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starloom.operators.star import StarSchema
from starloom.plans import build
from starloom.plans.loading import write_typed_rows
from starloom.sources.definitions import INITIAL_LOAD
from starloom.sources.schemas import LINE_COLUMNS, RAW_COLUMNS, ddl
from starloom.sources.warehouse import Warehouse

JUNE = "2017-06-10 12:00:00"
JULY = "2017-07-10 12:00:00"
FIRST = "2019-08-15 03:00:00"
SECOND = "2019-09-15 03:00:00"
THIRD = "2019-10-15 03:00:00"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def order(order_id, customer="c1", bought=JUNE, status="placed", **times) -> tuple:
    milestone_times = (
        times.get(name) for name in ("approved", "shipped", "delivered", "promised")
    )
    return (order_id, customer, status, bought, *milestone_times)


def item(
    order_id, product="p1", price=10.0, position=1, seller="s1", freight=1.0, limit=None
):
    return (order_id, position, product, seller, limit, price, freight)


def customer(
    customer_id, account="a1", city="Alder", state="AA", zip_prefix="01234"
) -> tuple:
    return (customer_id, account, zip_prefix, city, state)


def product(product_id, category="toys", measure=10.0) -> tuple:
    return (product_id, category, *[measure] * 7)


def payment(order_id, value=11.0, kind="card", installments=1) -> tuple:
    return (order_id, 1, kind, installments, value)


def seller(seller_id, state="AA", city="Alder") -> tuple:
    return (seller_id, "01234", city, state)


def csv_line(row: Sequence | str) -> str:
    """Format a row as a CSV line with quoted string fields. Return a string input unchanged."""
    if isinstance(row, str):
        return row
    fields = (
        '"' + v.replace('"', '""') + '"' if isinstance(v, str) else v for v in row
    )
    return ",".join("" if value is None else str(value) for value in fields)


def staged(
    table: str, *rows: Sequence | str, at: str = FIRST, name: str = ""
) -> list[tuple]:
    """Return the line records of one staged file: a header followed by the data rows."""
    lines = [",".join(RAW_COLUMNS.get(table, ["unknown"])), *map(csv_line, rows)]
    name = name or f"{table}_{at[:10]}.csv"
    return [
        (at, name, line_number, table, line)
        for line_number, line in enumerate(lines, 1)
    ]


def write_csv(path: Path, table: str, *rows: Sequence | str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(line[-1] + "\n" for line in staged(table, *rows)), encoding="utf-8"
    )


def create_arrow_table(schema: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    rows = list(rows)
    arrays = {
        name: pa.array([row[i] for row in rows]).cast(_ARROW_TYPES[data_type])
        for i, (name, data_type) in enumerate(schema.items())
    }
    return pa.table(arrays)


def create_df(
    spark: SparkSession, schema: Mapping[str, str] | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame. ``schema`` may be a DDL string such as 'id string, amount int'."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(create_arrow_table(schema, rows), ddl(schema))


def create_lines_df(spark: SparkSession, *files: list[tuple]) -> DataFrame:
    return create_df(spark, LINE_COLUMNS, [line for file in files for line in file])


def create_star_schema(spark: SparkSession, **tables: list[tuple]) -> StarSchema:
    return StarSchema(
        spark, lambda table: create_df(spark, RAW_COLUMNS[table], tables.get(table, []))
    )


def load_raw_tables(warehouse: Warehouse, **tables: list[tuple]) -> None:
    """Overwrite the given raw tables and refresh their staging views."""
    for table, rows in tables.items():
        typed_df = create_df(warehouse.spark, RAW_COLUMNS[table], rows)
        warehouse.publish(
            f"raw.{table}", write_typed_rows(warehouse, typed_df, table, INITIAL_LOAD)
        )
    build.refresh_views(warehouse)


def write_data_dir(
    data_dir: Path,
    lines: Sequence[tuple] = (),
    base: Path | None = None,
    **tables: list[tuple],
) -> str:
    """Write the rows to a data directory, appended to those from directory ``base`` if given."""
    arrow_tables = {"stage_lines": create_arrow_table(LINE_COLUMNS, lines)}
    for table, schema in RAW_COLUMNS.items():
        arrow_tables[f"raw_{table}"] = create_arrow_table(schema, tables.get(table, []))
    for name, arrow_table in arrow_tables.items():
        if base:
            base_table = pq.read_table(
                base / f"{name}.parquet", columns=arrow_table.schema.names
            )
            arrow_table = pa.concat_tables(
                [base_table.cast(arrow_table.schema), arrow_table]
            )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)
