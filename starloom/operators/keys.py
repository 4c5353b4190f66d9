"""Numeric surrogate keys that replace long ids in shuffle-heavy jobs."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64


def surrogate_key(ids: DataFrame) -> Column:
    """Return a collision-free 64-bit key expression for a single column of distinct ``ids``.

    Unlike sequential keys, it can be applied without a join. The key is a hash that is checked
    against all ids and reseeded on collision. Bigint ids are used as they are.
    """
    ((name, data_type),) = ids.dtypes
    if data_type == "bigint":
        return col(name)
    candidates = (_hash(name, seed) for seed in count())
    return next(
        key
        for key in candidates
        if ids.groupBy(key).count().filter("count > 1").isEmpty()
    )


def _hash(name: str, seed: int) -> Column:
    return xxhash64(lit(seed), name)
