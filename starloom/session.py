"""SparkSession factory with the default configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2000 shuffle partitions Spark reports average block sizes, which hides hot keys from
    # AQE skew join detection. Record accurate sizes for blocks far above the median.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # One job exceeds the default cache of 100 generated classes; streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Fact tables have one folder per month, so listing on the driver is faster than a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Capturing a Python call site for every column expression dominates short query runtimes.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding ``DEFAULT_SETTINGS``."""
    builder = SparkSession.builder.appName("starloom")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
