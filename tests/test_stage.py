"""Stage folders: writing, listing, and reading files with exact line numbers."""

import gzip
import os
from collections import Counter
from datetime import datetime, timezone

import pytest

from starloom.plans.loading import build_load_report, load_stage
from starloom.sources.exports import read_lines
from starloom.sources.stage import (
    list_stage,
    read_stage,
    run_stage_listing,
    write_stage,
)
from tests.compare import assert_results_equal, rows
from tests.plans import settings
from tests.samples import seller, write_csv

LINE_TEXT_COLUMNS = ["target_table", "file_name", "line_no", "line_text"]


def get_sizes(lines_df):
    sizes = Counter()
    for line in lines_df.collect():
        sizes[line.file_name] += len(line.line_text.encode()) + 1
    return sorted(sizes.items())


def test_listing_includes_each_file_with_size_in_bytes(spark, odd_folder):
    listing_df = run_stage_listing(spark, odd_folder)
    assert rows(listing_df.drop("modified_at")) == get_sizes(
        read_lines(spark, odd_folder)
    )
    assert listing_df.filter("modified_at IS NULL").isEmpty()


def test_empty_stage_returns_empty_listing(spark, empty_folder):
    assert run_stage_listing(spark, empty_folder).isEmpty()


def test_lines_round_trip_through_chunked_files(spark, odd_folder, tmp_path):
    lines_df = read_lines(spark, odd_folder)
    stage_dir = str(tmp_path / "a stage")
    write_stage(lines_df, stage_dir, lines_per_piece=25)
    assert_results_equal(
        read_stage(spark, stage_dir).select(LINE_TEXT_COLUMNS),
        lines_df.select(LINE_TEXT_COLUMNS),
    )
    assert rows(list_stage(spark, stage_dir).drop("modified_at")) == get_sizes(lines_df)


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    texts = [f"line {line_no}" * (line_no % 4) for line_no in range(1, 3001)]
    (tmp_path / "sellers.csv").write_text("\n".join(texts) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        lines_df = read_stage(spark, str(tmp_path))
    assert rows(lines_df.select("line_no", "line_text")) == list(enumerate(texts, 1))


def test_target_table_is_inferred_from_folder_or_file_name(spark, tmp_path):
    expected_tables = {
        "orders/june.csv": "orders",
        "sellers/products_sold.csv": "sellers",
        "shop_order_items_dataset.csv": "order_items",
        "shop_order_payments_dataset.csv": "payments",
        "Customers 2019+.csv": "customers",
        "reorders.csv": None,
        "sellers/2019-08/b.csv": "sellers",
        "sellers/2019-09/b.csv": "sellers",
    }
    for path in expected_tables:
        write_csv(tmp_path / path, "sellers", seller("s1"))
    actual = (
        read_stage(spark, str(tmp_path)).select("file_name", "target_table").collect()
    )
    assert dict(actual) == expected_tables


def test_table_overrides_are_applied_and_unassigned_files_are_reported(
    warehouse, tmp_path
):
    for path in ("dump (1)/orders.csv", "dump (1)/x.csv", "notes.csv"):
        write_csv(tmp_path / path, "sellers", seller("s1"))
    load_stage(
        warehouse,
        read_stage(warehouse.spark, str(tmp_path), [("dump (1)/*", "sellers")]),
    )
    assert [row[:4] for row in rows(build_load_report(warehouse))] == [
        (None, "notes.csv", "unassigned", 0),
        ("sellers", "dump (1)/orders.csv", "loaded", 1),
        ("sellers", "dump (1)/x.csv", "loaded", 1),
    ]
    with pytest.raises(ValueError, match="vendors"):
        read_stage(warehouse.spark, str(tmp_path), [("*", "vendors")])


def test_listing_includes_empty_files(spark, tmp_path):
    (tmp_path / "empty orders.csv").touch()
    (tmp_path / "sellers.csv").write_text("head\n")
    listing_df = list_stage(spark, str(tmp_path)).drop("modified_at")
    assert rows(listing_df) == [("empty orders.csv", 0), ("sellers.csv", 5)]


@pytest.mark.parametrize(
    "text", [b"head\r\none\r\n", b"head\none", b"\xef\xbb\xbfhead\none\n"]
)
def test_line_endings_and_byte_order_mark_are_stripped(spark, tmp_path, text):
    (tmp_path / "sellers.csv").write_bytes(text)
    lines_df = read_stage(spark, str(tmp_path))
    assert rows(lines_df.select("line_no", "line_text")) == [(1, "head"), (2, "one")]


def test_gzip_file_is_read_with_utc_modification_time(spark, tmp_path):
    path = tmp_path / "sellers.csv.gz"
    path.write_bytes(gzip.compress(b"head\none\n"))
    os.utime(path, (0, datetime(2019, 8, 15, 3, tzinfo=timezone.utc).timestamp()))
    assert rows(
        read_stage(spark, str(tmp_path)).select("staged_at", "line_no", "line_text")
    ) == [
        (datetime(2019, 8, 15, 3), 1, "head"),
        (datetime(2019, 8, 15, 3), 2, "one"),
    ]
