"""HyperLogLog sketches for distinct counts that can be stored and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

# 2^13 registers take at most 8 KB and have a standard error of 1.15%.
_LOG_REGISTERS = 13


def partial_merge_key() -> Column:
    """Return the grouping key for the first stage of a two-stage sketch merge.

    A global aggregate would merge every partition's sketch in a single task. Pre-aggregating by
    this key limits the final merge to 512 sketches.
    """
    return pmod(spark_partition_id(), lit(512)).alias("merge_group")


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a sketch."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _LOG_REGISTERS)


def estimate_distinct_count(sketch_col: str) -> Column:
    """Merge sketches and return the estimated distinct count, or 0 if there are none."""
    return hll_sketch_estimate(hll_union_agg(sketch_col, allowDifferentLgConfigK=True))
