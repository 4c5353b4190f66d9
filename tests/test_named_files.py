"""Loading files by name: explicit file-to-table mappings and idempotent loads."""

import os

import pytest

from starloom.plans.loading import LOADED_FILES
from starloom.plans.named_files import load_named_files
from tests.compare import rows
from tests.samples import seller, write_csv
from tests.stops import Stopped, FaultInjectingWarehouse

MISLEADING = "orders.csv"
NESTED = "a/b c/[1]*+%20.csv"


@pytest.fixture
def stage(tmp_path):
    # The row passed as a plain string is intentionally malformed.
    write_csv(tmp_path / MISLEADING, "sellers", seller("s1"), seller("s1"), "spoiled")
    write_csv(tmp_path / NESTED, "sellers", seller(None))
    (tmp_path / "empty.csv").touch()
    return tmp_path


def test_each_file_is_loaded_once_into_its_mapped_table(warehouse, stage):
    first_report = load_named_files(warehouse, str(stage), [(MISLEADING, "sellers")])
    os.utime(stage / MISLEADING, (1, 1))
    mappings = [(name, "sellers") for name in (MISLEADING, NESTED, "empty.csv")]
    second_report = load_named_files(warehouse, str(stage), mappings)
    assert rows(first_report.drop("size_bytes")) == [
        (NESTED, None, "unassigned", 0, 0),
        ("empty.csv", None, "empty", 0, 0),
        (MISLEADING, "sellers", "read", 2, 1),
    ]
    assert rows(second_report.drop("size_bytes")) == [
        (NESTED, "sellers", "read", 1, 0),
        ("empty.csv", "sellers", "empty", 0, 0),
        (MISLEADING, "sellers", "skipped", 0, 0),
    ]
    assert warehouse.table("raw.orders").isEmpty()


@pytest.mark.parametrize("stop_at", ["raw.sellers", LOADED_FILES])
def test_restart_with_additional_files_adds_no_duplicates(warehouse, stage, stop_at):
    mappings = [(MISLEADING, "sellers"), (NESTED, "sellers")]
    with pytest.raises(Stopped):
        load_named_files(
            FaultInjectingWarehouse(warehouse, stop_at), str(stage), mappings[:1]
        )
    load_named_files(warehouse, str(stage), mappings)
    assert rows(warehouse.table("raw.sellers").select("seller_id")) == [
        (None,),
        ("s1",),
        ("s1",),
    ]
    assert warehouse.table("quarantine.sellers").count() == 1


def test_invalid_mapping_raises_and_loads_nothing(warehouse, stage):
    for mapping, error in [
        (("absent.csv", "sellers"), FileNotFoundError),
        ((NESTED, "merchants"), ValueError),
        ((MISLEADING, "orders"), ValueError),
    ]:
        with pytest.raises(error):
            load_named_files(warehouse, str(stage), [(MISLEADING, "sellers"), mapping])
    assert not warehouse.names("raw")
