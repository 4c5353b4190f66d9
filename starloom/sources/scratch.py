"""Intermediate results on shared storage, where they survive the loss of any executor."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.folders import Folder, TemporaryFolder

_Arguments = ParamSpec("_Arguments")
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    made = TemporaryFolder.under(Folder.at(spark, root), f"starloom-{label}")
    _scoped_folders.get([]).append(made)
    return made


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders that this thread makes in the block as soon as the block ends."""
    made: list[TemporaryFolder] = []
    outer = _scoped_folders.set(made)
    try:
        yield
    finally:
        _scoped_folders.reset(outer)
        for folder in made:
            folder.remove()


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Compute ``rows`` once and read them back from Parquet.

    This cuts the lineage, fixes the values of nondeterministic columns, and gives the planner the
    true size of the rows when it chooses a join strategy.
    """
    spark = rows.sparkSession
    target = (create_scratch_folder(spark, label) / "rows").uri
    rows.write.parquet(target, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(rows.schema).parquet(target)


def stored_step(
    step: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Make a function store its result, and free the scratch tables and shuffles behind it.

    A job made of such steps needs the disk of its largest step, and not of all steps together.
    """

    @wraps(step)
    def run(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        outside = copy_context()
        with scratch_scope(), _enable_shuffle_cleanup(SparkSession.active()):
            return outside.run(
                materialize, step(*args, **kwargs), step.__name__.strip("_")
            )

    return run


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value until the block ends."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark drop a query's shuffle files when it ends, not at a later garbage collection."""
    return session_setting(spark, _SHUFFLE_CLEANUP, "true")
