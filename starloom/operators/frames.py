"""Helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a cube produces a grand total even for empty input."""
    return union_all([df, df.sparkSession.range(1, numPartitions=1).select()])
