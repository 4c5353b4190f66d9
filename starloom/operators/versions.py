"""Last-write-wins deduplication for records that are delivered more than once.

Versions are ordered by their lineage columns (staged_at, file_name, line_no), and the highest is
the latest. Rows that were never staged have null lineage and rank below any staged row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct

from starloom.operators.frames import union_all
from starloom.operators.joins import skew_join
from starloom.sources.schemas import LINEAGE_COLUMNS


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Unlike a window, this reduces hot keys before the shuffle."""
    value_cols = [
        name for name in df.columns if name not in keys and name not in LINEAGE_COLUMNS
    ]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*LINEAGE_COLUMNS, *value_cols)).alias("version")
    )
    return latest.select(*keys, "version.*").select(df.columns)


def deduplicate_changed_keys(
    df: DataFrame, keys: Sequence[str], changes: DataFrame
) -> DataFrame:
    """Keep the latest row for keys with staged rows in ``changes``, and all rows for other keys."""
    is_staged = isnotnull("staged_at")
    changed_keys = changes.filter(is_staged).select(*keys).distinct()
    latest = get_latest_records(df.filter(is_staged), keys)
    latest_changed = skew_join(
        latest, changed_keys, keys, "left_semi", nulls_match=True
    )
    return skew_join(df, changed_keys, keys, "left_anti", nulls_match=True).union(
        latest_changed
    )


def upsert_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return ``target`` with ``updates`` upserted, replacing all rows that have a matching key."""
    return union_all(
        [skew_join(target, updates.select(key).distinct(), key, "left_anti"), updates]
    )


# Equivalent DuckDB query, used as the reference in tests.

LATEST_SQL = """
SELECT * FROM ({versions})
QUALIFY row_number() OVER (PARTITION BY {keys}
                           ORDER BY staged_at DESC, file_name DESC, line_no DESC) = 1
"""
