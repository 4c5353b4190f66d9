"""Tests that compaction changes the file layout without affecting readers or downstream jobs."""

import pytest
from pyspark.sql.functions import concat, lit, md5

from starloom.operators.marts import FACT
from starloom.operators.parsing import RAW_AND_LOADED_SQL
from starloom.plans import build
from starloom.plans.compaction import compact_raw, run_raw_compaction
from starloom.plans.incremental import apply_deliveries, extend_fact
from starloom.plans.loading import append_raw, write_typed_rows
from starloom.sources.folders import Folder
from starloom.sources.schemas import RAW_COLUMNS
from tests.compare import assert_results_equal, run_duckdb_query, rows
from tests.samples import SECOND, load_raw_tables, item, create_lines_df, order, staged
from tests.stops import Stopped, FaultInjectingWarehouse


@pytest.mark.parametrize("tables", ["odd_folder", "empty_folder"])
def test_small_tables_compact_to_one_file_without_data_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    report = run_raw_compaction(spark, data_dir).collect()
    assert [stats.tbl for stats in report] == list(RAW_COLUMNS)
    for stats in report:
        expected = rows(run_duckdb_query(data_dir, RAW_AND_LOADED_SQL[stats.tbl]))
        assert stats.rows_before == stats.rows_after == len(expected)
        assert stats.distinct_rows == len(set(expected))
        assert stats.files_before >= stats.files_after == 1


def test_skips_large_files_and_compacts_small_files_to_target_size(spark, warehouse):
    target_bytes = 100_000
    columns = [
        md5(concat(lit(name), "id")).alias(name) for name in RAW_COLUMNS["sellers"]
    ]
    for load_id, num_files in (("large", 1), ("small", 20)):
        sellers_df = spark.range(3000, numPartitions=num_files).select(columns)
        warehouse.append(
            "raw.sellers", write_typed_rows(warehouse, sellers_df, "sellers", load_id)
        )
    before = warehouse.stored("raw.sellers")
    compact_raw(warehouse, target_bytes)
    after = warehouse.stored("raw.sellers")
    large_dir, compacted_dir = after.folders
    assert large_dir == before.partitions["large"]
    assert all(
        target_bytes / 2 < size < 2 * target_bytes
        for size in Folder.at(spark, compacted_dir).file_sizes()
    )
    assert_results_equal(
        warehouse.table("raw.sellers").drop("load_id"), warehouse.read(before)
    )
    compact_raw(warehouse, target_bytes)
    assert warehouse.stored("raw.sellers") == after


def test_replays_stay_idempotent_and_fact_loads_stay_incremental(spark, warehouse):
    load_raw_tables(warehouse, orders=[order("o1")], order_items=[item("o1")])
    build.rebuild_fact(warehouse)
    applied_df = create_lines_df(spark, staged("order_items", item("o1", position=2)))
    pending_df = create_lines_df(
        spark, staged("order_items", item("o1", position=3), at=SECOND)
    )

    def append_pending() -> None:
        for load_id in ("one", "two"):
            append_raw(warehouse, pending_df, ["order_items"], load_id)

    apply_deliveries(warehouse, applied_df)
    append_pending()
    original_files = set(warehouse.snapshot(FACT).inputFiles())
    with pytest.raises(Stopped):
        compact_raw(FaultInjectingWarehouse(warehouse, "raw.order_items"))
    compact_raw(warehouse)
    assert len(warehouse.table("raw.order_items").inputFiles()) == 2
    append_pending()
    append_raw(warehouse, applied_df, ["order_items"])
    extend_fact(warehouse)
    assert (
        warehouse.table("raw.order_items").count() == warehouse.table(FACT).count() == 4
    )
    assert original_files < set(warehouse.snapshot(FACT).inputFiles())
