"""Helpers for inspecting query plans under Spark configs that simulate large tables."""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Disable automatic broadcast joins and lower the skewed partition threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run ``action`` with auto-broadcast disabled and sum the shuffle writes in its event log."""
    tasks = _collect_task_metrics(spark, action)
    return ShuffleMetrics(
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks),
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks),
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows ``action`` reads from files, according to its event log."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in _collect_task_metrics(spark, action)
    )


def _collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
                action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
