"""Run NumPy code over a DataFrame in blocks sized by bytes rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.arrays import run_start_mask

# Intermediate arrays are tens of times larger than the text; at this size they fit in CPU cache.
BLOCK_BYTES = 256 * 1024
_ROW_BYTES = 16
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

Columns = Mapping[str, Sequence]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values.

    Sets an Arrow batch size limit suited to long texts, unless the session already has one.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    block_bytes: int = BLOCK_BYTES,
    together: str | None = None,
    payload: str = "text",
) -> DataFrame:
    """Apply ``func`` to blocks of rows whose ``payload`` column totals about ``block_bytes``.

    The payload is cast to binary, and oversized values are never split. Consecutive rows with the
    same value in the ``together`` column stay in the same block.
    """
    return map_batches(
        df.withColumn(payload, col(payload).cast("binary")),
        lambda batches: map(
            func, _iter_blocks(batches, payload, block_bytes, together)
        ),
        schema,
    )


def values(block: pa.RecordBatch, column: str) -> np.ndarray:
    """Return one column of a block as a NumPy array."""
    return block[column].to_numpy(zero_copy_only=False)


def flatten_struct_lists(block: pa.RecordBatch, column: str) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into parent row indices followed by one array per field."""
    lengths = block[column].value_lengths().fill_null(0).to_numpy()
    fields = (
        field.to_numpy(zero_copy_only=False)
        for field in block[column].flatten().flatten()
    )
    return np.repeat(np.arange(len(lengths)), lengths), *fields


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
    payload: str,
    block_bytes: int,
    together: str | None,
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for input_batch in filter(len, batches):
        batch = pa.concat_batches([*pending, input_batch])
        sizes = pc.binary_length(batch[payload]).to_numpy() + _ROW_BYTES
        offsets = np.cumsum(sizes) - sizes
        starts = np.flatnonzero(
            run_start_mask(values(batch, together) if together else offsets)
        )
        starts = starts[run_start_mask(offsets[starts] // block_bytes)]
        for start, end in pairwise(starts):
            yield batch.slice(start, end - start)
        pending = [batch.slice(starts[-1])]
    yield from pending
