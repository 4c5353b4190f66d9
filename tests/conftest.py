"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.session import build_session
from starloom.sources.warehouse import Warehouse
from tests.odd_rows import EDGE_CASE_LINES, EDGE_CASE_ROWS
from tests.samples import write_data_dir

# The optimising JIT compiler costs more than it saves on many tiny test queries. Without its
# native library, Hadoop spawns a process per local file, and vfork is the fastest way to do that.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork "
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local Spark session in a time zone with daylight saving, which must not affect results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            # Avoid creating a checksum file for each of the tests' many small writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing."
                "FileSystemBasedCheckpointFileManager"
            ),
            # RawLocalFileSystem does not support the initial state snapshot of format version 3.
            "spark.sql.streaming.join.stateFormatVersion": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data folder containing the smallest dataset plus all edge-case rows."""
    folder = tmp_path_factory.mktemp("odd")
    return write_data_dir(
        folder, EDGE_CASE_LINES, base=data_root / "sf0.001", **EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data folder whose tables have no rows."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse."""
    return Warehouse.temporary(spark)
