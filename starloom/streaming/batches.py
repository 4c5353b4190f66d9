"""Shared streaming helpers for starting queries and processing each micro-batch exactly once.

No job uses a watermark, because rows can arrive months late and must not be dropped. Checkpoints
are stored in the warehouse, so a restarted job resumes where it stopped. Spark then replays the
incomplete batch, and the batch id keeps the table writes idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.scratch import scratch_scope
from starloom.sources.warehouse import Warehouse

# State grows with the number of keys, so store it on disk and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per partition for stream-stream joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    on_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` with each batch's new or changed rows and its id.

    With a ``trigger_interval`` such as '1 minute', the query runs until it is stopped. Without
    one, it processes the available data and terminates.
    """

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        with scratch_scope():
            on_batch(batch, f"{name}-{batch_number}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.stream_folder(name))
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _apply_state_store_settings(df.sparkSession):
        return writer.start()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines duplicates before the shuffle. A row is new if its first and last batch times match.
    """
    return (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def append_once(warehouse: Warehouse, name: str, df: DataFrame, batch_id: str) -> None:
    """Append a batch to a table, unless it has already been appended.

    A replayed batch is still written, because Spark only commits state when the rows are consumed.
    """
    warehouse.append(name, warehouse.write_load(name, df, batch_id))


def merge_into_summary(
    warehouse: Warehouse,
    name: str,
    deltas: DataFrame,
    batch_id: str,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``deltas`` into a summary using ``aggregate``, unless the batch was already applied."""
    existing = warehouse.definition(name)
    if existing and batch_id in existing.applied:
        return
    combined = warehouse.read(existing).unionByName(deltas) if existing else deltas
    warehouse.publish(
        name, warehouse.write(name, aggregate(combined)).reflecting([batch_id])
    )


@contextmanager
def _apply_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset state store settings, so that a starting query copies them."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
