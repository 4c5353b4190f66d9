"""End-to-end CLI tests covering the warehouse lifecycle."""

import uuid

import pytest

from starloom.cli import main
from tests.compare import rows
from tests.samples import customer, item, order, product, write_csv


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its exit code and output rows."""
    common_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--prefix",
        f"c{uuid.uuid4().hex}_",
    ]

    def run_command(*args):
        output_dir = tmp_path / uuid.uuid4().hex
        exit_code = main([*common_args, "--output", str(output_dir), *map(str, args)])
        return exit_code, (
            rows(spark.read.parquet(str(output_dir))) if output_dir.exists() else None
        )

    return run_command


def test_build_ingest_refresh_and_report(run, tmp_path):
    stage = tmp_path / "stage"
    date_range = ("2017-06-01", "2017-06-30")
    write_csv(stage / "orders.csv", "orders", order("o1"))
    write_csv(stage / "order_items.csv", "order_items", item("o1"))
    write_csv(stage / "customers.csv", "customers", customer("c1"))
    write_csv(stage / "products.csv", "products", product("p1"))
    assert ("marts", "fact_orders", 1) in run("build", stage)[1]
    assert run("revenue", *date_range) == (0, [("c1", 10.0)])

    write_csv(
        stage / "order_items" / "more.csv",
        "order_items",
        item("o1", "unlisted", 5.0, 2),
    )
    assert run("ingest", stage) == (0, None)
    assert [row[1:] for row in run("drift")[1]] == [(1, 2)]
    assert run("extend") == (0, None)
    assert run("revenue", *date_range) == (0, [("c1", 15.0)])

    assert run("refresh", "--retry-delay", 0) == (1, None)
    assert run("publish") == (0, None)
    assert run("report", "top_categories") == (0, [(1, "toys", 10.0)])


def test_maintenance_commands_run_in_sequence(run, odd_folder, tmp_path):
    stage = tmp_path / "stage"
    date_range = ("2017-06-01", "2017-06-30")
    write_csv(
        stage / "orders.csv",
        "orders",
        order("night", status="shipped"),
        "made-up,fault",
    )
    write_csv(stage / "customers.csv", "customers", customer("c1", city="Cedar"))
    assert [row[0] for row in run("list", stage)[1]] == ["customers.csv", "orders.csv"]
    assert [row[-1] for row in run("headers", stage)[1]] == ["match", "match"]
    assert [row[2] for row in run("load", stage)[1]] == ["loaded", "partially_loaded"]
    assert [row[3] for row in run("rejects")[1]] == ["made-up,fault"]

    assert run("reset") == run("import", odd_folder) == (0, None)
    assert run("refresh", "--retry-delay", 0) == (1, None)
    assert len(run("runs")[1]) == 11
    assert ("updated", 1) in run("upsert", stage)[1]
    for command in (
        ["backfill", *date_range],
        ["ingest", stage],
        ["merge"],
        ["history"],
        ["cluster"],
    ):
        assert run(*command) == (0, None)
    ((*_, num_files, _, max_depth),) = run("layout")[1]
    assert num_files > 40 and max_depth <= 2
    assert run("calendar") == run("dashboard") == run("unused") == (0, None)
    assert [row[1] for row in run("report", "date_coverage_check")[1]] == ["undated"]


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["--help"])
    assert exc_info.value.code == 0
    assert "backfill" in capsys.readouterr().out
