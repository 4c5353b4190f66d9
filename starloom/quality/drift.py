"""Detect drift between an incrementally maintained fact table and a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, xxhash64

from starloom.functions.dates import month_start
from starloom.operators.frames import union_all
from starloom.operators.marts import FACT_COLUMNS


def detect_fact_drift(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the purchase months where two fact table versions differ, with both row counts.

    Months are compared by row count and sum of row hashes. This detects changed values and
    duplicates, ignores row order, and shuffles only one row per month per task.
    """
    # xxhash64 skips nulls, so add null flags to detect a value shifting to an adjacent column.
    row_hash = xxhash64(*FACT_COLUMNS, *(isnull(name) for name in FACT_COLUMNS))
    signed_dfs = [
        stored.withColumn("sign", lit(1)),
        expected.withColumn("sign", lit(-1)),
    ]
    return (
        union_all(signed_dfs)
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(
            count_if(col("sign") > 0).alias("stored_facts"),
            count_if(col("sign") < 0).alias("expected_facts"),
            F.sum(row_hash.cast("decimal(19, 0)") * col("sign")).alias(
                "hash_difference"
            ),
        )
        .filter("stored_facts <> expected_facts OR hash_difference <> 0")
        .drop("hash_difference")
    )
