"""Tables and views: read isolation during replacement and persistence across restarts."""

from pathlib import Path

import pytest

from starloom.operators import staging
from starloom.plans.loading import attach_raw
from starloom.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    stored_step,
)
from starloom.sources.warehouse import Warehouse
from tests.compare import rows
from tests.samples import load_raw_tables, order

TABLE_NAME = "marts.numbers"


def test_rows_are_not_visible_until_published(spark, warehouse):
    warehouse.replace(TABLE_NAME, spark.range(2))
    new_version = warehouse.write(TABLE_NAME, spark.range(5))
    assert warehouse.table(TABLE_NAME).count() == 2
    warehouse.publish(TABLE_NAME, new_version)
    assert warehouse.table(TABLE_NAME).count() == 5


def test_overwriting_table_from_itself_preserves_snapshot(spark, warehouse):
    warehouse.replace(TABLE_NAME, spark.range(2))
    snapshot_df = warehouse.snapshot(TABLE_NAME)
    warehouse.replace(
        TABLE_NAME,
        warehouse.table(TABLE_NAME).selectExpr("id + 10 AS id", "'x' AS added"),
    )
    assert rows(warehouse.table(TABLE_NAME)) == [(10, "x"), (11, "x")]
    assert rows(snapshot_df) == [(0,), (1,)]


def test_append_is_idempotent_per_load_id(spark, warehouse):
    warehouse.replace(TABLE_NAME, spark.range(1))
    for load_id in ("a", "b", "a"):
        warehouse.append(
            TABLE_NAME, warehouse.write_load(TABLE_NAME, spark.range(10), load_id)
        )
    assert (
        warehouse.table(TABLE_NAME).count()
        == warehouse.snapshot(TABLE_NAME).count()
        == 21
    )


def test_catalog_tracks_added_moved_and_dropped_partitions(spark, warehouse):
    for start in (0, 1):
        df = spark.range(start, start + 2).selectExpr(
            f"{start} AS run", "string(id) AS part"
        )
        warehouse.replace(TABLE_NAME, df, "part")
        assert rows(warehouse.table(TABLE_NAME)) == rows(df)


def test_reopening_with_new_prefix_restores_tables_and_views(spark, tmp_path):
    location = str(tmp_path / "the team's warehouse")
    load_raw_tables(
        Warehouse(spark, location, "first_"), orders=[order("o1"), order(None)]
    )
    reopened = Warehouse(spark, location, "second_")
    assert spark.catalog.getTable("second_staging.stg_orders").tableType == "VIEW"
    assert rows(reopened.table(staging.ORDERS.name).select("order_id")) == [("o1",)]


def test_replace_rejects_table_owned_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.replace(TABLE_NAME, spark.range(2))
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).replace(
            TABLE_NAME, spark.range(5)
        )
    assert warehouse.table(TABLE_NAME).count() == 2


def test_replaced_and_dropped_table_folders_are_reported_as_unused(spark, warehouse):
    folders = []
    for _ in range(2):
        warehouse.replace(TABLE_NAME, spark.range(2))
        folders.append(warehouse.stored(TABLE_NAME).folder)
    assert warehouse.unused_folders() == folders[:1]
    for _ in range(2):
        warehouse.drop(TABLE_NAME)
    assert not spark.catalog.tableExists(warehouse.catalog.qualified(TABLE_NAME))
    assert warehouse.unused_folders() == sorted(folders)
    with pytest.raises(LookupError, match=TABLE_NAME):
        warehouse.snapshot(TABLE_NAME)


def test_missing_export_raises_file_not_found(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="orders"):
        attach_raw(warehouse, str(tmp_path), ["orders"])


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    outer_folder = create_scratch_folder(spark, "earlier")
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark, "own")
        assert scoped_folder.exists()
    assert outer_folder.exists() and not scoped_folder.exists()


def test_stored_step_persists_output_and_deletes_intermediate_results(spark):
    @stored_step
    def doubled():
        return materialize(spark.range(3), "halves").selectExpr("2 * id AS id")

    assert rows(doubled()) == [(0,), (2,), (4,)]
    remaining = [
        folder.name for folder in Path(spark.conf.get("spark.checkpoint.dir")).iterdir()
    ]
    assert any("doubled" in name for name in remaining) and not any(
        "halves" in name for name in remaining
    )
