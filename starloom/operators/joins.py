"""Joins that preserve parallelism when join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
)

from starloom.operators.frames import union_all
from starloom.sources.scratch import materialize

# A key is skewed if its row count exceeds the threshold. The number of keys handled separately is
# capped so they are safe to broadcast; any key beyond the cap has under 1/10,000 of the rows.
SKEW_THRESHOLD_ROWS = 10_000
_MAX_SKEWED_KEYS = 10_000

# With up to this many right rows per key, splitting a join by input size also bounds its output.
_MAX_SAFE_KEY_REPEATS = 16
PAIRS_PER_TASK = 10_000_000

# Maximum Bloom filter size in 64-bit words, small enough to broadcast safely.
BLOOM_FILTER_WORDS = 2**19

# Maximum row count at which a table of ids is safe to broadcast.
FEW_ROWS = 500_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle made for the
    join, and nothing downstream relies on its partitioning. Neither holds in a typical star query:
    the dimension has just been grouped by the key, or the result is grouped by it next. Joining
    on a hash of the key forces dedicated shuffles, and sorts numbers instead of long ids.
    The original keys are also compared, so hash collisions do not affect the result.

    ``how`` is inner, left, left_semi or left_anti. The returned key columns come from ``left``.
    Only an inner join can also split ``right``; otherwise, reduce it to a few rows per key first.
    Consecutive skew joins on the same key would share a shuffle, so materialize between them.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        f"{_hash(keys, nulls_match)} = {_hash(list(right_aliases.values()), nulls_match)}"
    ]
    for key, right_key in right_aliases.items():
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"the join key {key} must have the same type on both sides")
        # Avoid "=", which would make Spark add the column to the shuffle key.
        keys_equal = f"{key} <= {right_key} AND {key} >= {right_key}"
        both_null = f" OR {key} IS NULL AND {right_key} IS NULL" if nulls_match else ""
        conditions.append(f"({keys_equal}{both_null})")
    joined = left.join(
        right.withColumnsRenamed(right_aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*right_aliases.values())


def left_join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Left join while preserving parallelism when ``right`` has skewed keys.

    A left join needs all right rows for a key in one task to detect unmatched rows. Skewed keys are
    known to match, so they use an inner join instead, which can be split on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    skewed_keys = _find_skewed_keys(right, keys, skew_threshold)
    if skewed_keys is None:
        return skew_join(left, right, keys, "left")
    hot = [side.join(skewed_keys, keys, "left_semi") for side in (left, right)]
    cold = [side.join(skewed_keys, keys, "left_anti") for side in (left, right)]
    joined = union_all([skew_join(*hot, keys), skew_join(*cold, keys, "left")])
    return joined.select(*left.columns, *right.drop(*keys).columns)


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Inner join with salting to preserve parallelism when a key is duplicated on both sides.

    AQE splits by input bytes, so it misses keys with few input rows but a high fan-out. The left
    rows of such a key are salted, with the number of salts based on the key's output row count.
    """
    skewed_keys = _find_skewed_keys(right, [key], _MAX_SAFE_KEY_REPEATS)
    if skewed_keys is None:
        return skew_join(left, right, key)
    num_salts = ceil(F.sum("_rows") / pairs_per_task).alias("_salts")
    salt_counts = broadcast(
        materialize(left.join(skewed_keys, key).groupBy(key).agg(num_salts), "splits")
    )
    left_salt = monotonically_increasing_id() % col("_salts")
    right_salt = explode(sequence(lit(0).cast("long"), col("_salts") - 1))

    # An explicit partition count stops AQE from coalescing the small salted partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_left, hot_right = (
        side.join(salt_counts, key)
        .withColumn("_salts", salt)
        .repartition(num_partitions, key, "_salts")
        for side, salt in ((left, left_salt), (right, right_salt))
    )
    hot = hot_left.hint("merge").join(hot_right, [key, "_salts"]).drop("_salts")
    cold = [side.join(salt_counts, key, "left_anti") for side in (left, right)]
    return union_all([hot, skew_join(*cold, key)]).select(
        *left.columns, *right.drop(key).columns
    )


def build_bloom_filter(
    build_df: DataFrame, key: str, num_words: int = BLOOM_FILTER_WORDS
) -> Callable[[DataFrame], DataFrame]:
    """Return a shuffle-free filter that drops most rows whose ``key`` is not in ``build_df``.

    Apply this bounded-size Bloom filter before an exact join. It has no false negatives, and rows
    with the same key all pass or all fail. The false positive rate grows beyond a few million keys.
    """
    hash_expr = f"xxhash64({key})"
    word_index = expr(f"pmod({hash_expr}, {num_words})")
    bit_positions = (
        f"int(shiftright({hash_expr}, {offset}) & 63)" for offset in (40, 46, 52, 58)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
    bitset = broadcast(
        build_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return lambda rows: rows.join(bitset, might_contain, "left_semi")


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to materialized ``rows`` if the row count is at most ``max_rows``."""
    return broadcast(rows) if rows.count() <= max_rows else rows


def left_join_small(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join a materialized ``right``, broadcasting it when small to avoid a shuffle."""
    return skew_join(left, broadcast_if_small(right, FEW_ROWS), key, "left")


def _find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the top keys with ``_rows > threshold``, hinted for broadcast, or None if none."""
    counts = rows.dropna(subset=keys).groupBy(*keys).agg(count("*").alias("_rows"))
    skewed_keys = counts.filter(col("_rows") > threshold).orderBy(desc("_rows"))
    top_keys = skewed_keys.take(_MAX_SKEWED_KEYS)
    return (
        broadcast(rows.sparkSession.createDataFrame(top_keys, counts.schema))
        if top_keys
        else None
    )


def _hash(keys: Sequence[str], nulls_match: bool) -> str:
    hash_expr = f"xxhash64({', '.join(keys)})"
    any_null = " OR ".join(f"{key} IS NULL" for key in keys)
    return hash_expr if nulls_match else f"if({any_null}, NULL, {hash_expr})"
