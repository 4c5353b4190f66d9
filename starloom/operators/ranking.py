"""Global row numbers and running totals that avoid a single-partition window over all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
)

from starloom.operators.joins import skew_join
from starloom.sources.scratch import materialize


def rank_globally(
    df: DataFrame, order_by: Sequence[Column], sum_col: str | None = None
) -> DataFrame:
    """Add a 1-based ``position`` by ``order_by``, plus ``running_total`` and ``grand_total``.

    The totals sum ``sum_col``, or count rows if it is omitted. Rows are range-partitioned, numbered
    within each partition, and offset by the totals of the preceding partitions. Range boundaries
    are sampled, so the partitioned data is materialized to keep both reads of it consistent.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    value = col(sum_col) if sum_col else lit(1)

    # One row per shuffle partition, so a global window and a broadcast are safe at any scale.
    offset_window = Window.orderBy("_range")
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(count("*").alias("rows"), F.sum(value).alias("total"))
        .select(
            "_range",
            (F.sum("rows").over(offset_window) - col("rows")).alias("position"),
            (F.sum("total").over(offset_window) - col("total")).alias("running_total"),
            F.sum("total").over(total_window).alias("grand_total"),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        "position": col("position") + row_number().over(running_window),
        "running_total": col("running_total") + F.sum(value).over(running_window),
    }
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(running_cols)
        .drop("_range")
    )


def rank_within_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group. Large groups span multiple tasks."""
    ranked = rank_globally(df, [col(group_col), *order_by])
    group_starts = ranked.groupBy(group_col).agg(F.min("position").alias("start"))
    joined = skew_join(ranked, group_starts, group_col, nulls_match=True)
    return joined.select(
        *df.columns, (col("position") - col("start") + 1).alias("place")
    )
