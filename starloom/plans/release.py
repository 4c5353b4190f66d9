"""Quarantine orphaned facts and release them once their late-arriving dimension rows are loaded.

The quarantine table stores a checkpoint: the raw loads applied, and the fact and dimension folders
that passed the gates together. While it is valid, only new and quarantined facts are checked, and
dimensions are append-only, so no published fact can become an orphan. If an interrupted run or
another job's rewrite of a mart invalidates it, everything is rebuilt from the raw tables and fully
validated. Timestamps come from the lineage of the raw rows, so both paths give the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, greatest, lit

from starloom.operators.frames import union_all
from starloom.operators.joins import left_join_small, build_bloom_filter
from starloom.operators.marts import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT,
    FACT_COLUMNS,
    stamped_facts,
)
from starloom.operators.parsing import LOADED_VERSIONS_SQL
from starloom.plans.build import DIMENSION_VIEWS, MART_SOURCES
from starloom.plans.incremental import build_incremental_facts, read_excluding_loads
from starloom.plans.loading import append_deliveries, create_copied_warehouse
from starloom.plans.monthly import add_to_months, write_by_month
from starloom.plans.provenance import FACT_SOURCES, Provenance
from starloom.plans.publish import ORPHANED_FACTS
from starloom.plans.threads import run_concurrently
from starloom.quality import gates
from starloom.sources.definitions import INITIAL_LOAD, Table
from starloom.sources.exports import read_lines
from starloom.sources.schemas import key_column
from starloom.sources.scratch import materialize, create_scratch_folder, scratch_scope
from starloom.sources.warehouse import Warehouse

_DIMENSIONS = {"customer": DIM_CUSTOMER, "product": DIM_PRODUCT}

# Stored in the fact table's data files but not exposed in its published schema.
_TIMESTAMP_COLUMNS = {"formed_at": "timestamp_ntz", "published_at": "timestamp_ntz"}


def release_facts(
    warehouse: Warehouse, excerpts: Mapping[str, str] | None = None
) -> None:
    """Publish new and quarantined facts that now have a matching customer and product.

    Unmatched facts stay in quarantine; a null key never matches. Both orphan gates run before
    anything is published, and dimensions are published first. As long as the raw tables are
    append-only, readers never see orphans, even after an interruption. No-op without new loads.

    ``excerpts`` optionally maps folders of historical orders and items to a prefiltered subset to
    read instead. The subset must contain every row of those folders that joins to any later load.
    """
    raw = {table: warehouse.stored(f"raw.{table}") for table in MART_SOURCES}
    orders, items = raw["orders"], raw["order_items"]
    loads = _get_folders(raw.values())
    applied = _get_applied_loads(warehouse, loads)
    if applied == loads:
        return
    is_incremental = bool(applied)
    validated_folders = warehouse.stored(FACT).folders if is_incremental else []
    pending_df = _build_new_facts(
        warehouse, orders, items, applied or frozenset(), excerpts or {}
    )
    key_sources = {"customer": warehouse.read(orders), "product": warehouse.read(items)}
    raw_dims = {entity: warehouse.read(raw[f"{entity}s"]) for entity in _DIMENSIONS}

    with scratch_scope():
        if is_incremental:
            pending_df = pending_df.union(
                warehouse.snapshot(ORPHANED_FACTS).select(pending_df.columns)
            )
            pending_df = materialize(pending_df, "waiting")
            key_sources, raw_dims = dict.fromkeys(
                _DIMENSIONS, pending_df
            ), _prefilter_dimensions(raw_dims, pending_df)
        flagged_df = materialize(
            _with_release_status(pending_df, key_sources, raw_dims), "judged"
        )
        is_orphan = col("orphaned_customer") | col("orphaned_product")
        write_dimension = partial(_write_dimension, warehouse, raw, applied)
        write_jobs = [
            partial(
                _write_fact, warehouse, flagged_df.filter(~is_orphan), is_incremental
            ),
            partial(
                warehouse.write,
                ORPHANED_FACTS,
                flagged_df.filter(is_orphan).drop("published_at"),
            ),
            *(partial(write_dimension, name) for name in _DIMENSIONS.values()),
        ]
        fact_table, quarantine_table, *dim_tables = run_concurrently(
            warehouse.spark, write_jobs
        )

    written_df = read_excluding_loads(warehouse, fact_table, validated_folders)
    dims = dict(zip(_DIMENSIONS, map(warehouse.read, dim_tables)))
    counts = gates.count_orphans(
        written_df, _prefilter_dimensions(dims, written_df) if is_incremental else dims
    ).first()
    for entity in _DIMENSIONS:
        gates.require_no_orphans(counts, entity)

    for name, dim_table in zip(_DIMENSIONS.values(), dim_tables):
        warehouse.publish(name, dim_table)
    Provenance(frozenset(orders.folders + items.folders)).publish(warehouse, fact_table)
    checkpoint = loads | _get_folders([fact_table, *dim_tables])
    warehouse.publish(ORPHANED_FACTS, quarantine_table.reflecting(sorted(checkpoint)))


def release_deliveries(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Append the deliveries in ``lines_df`` in arrival order, releasing facts after each one.

    The lines and the historical orders and items are read once up front rather than per delivery.
    """
    with scratch_scope():
        history_subsets = None
        for backlog in append_deliveries(warehouse, lines_df, MART_SOURCES):
            if history_subsets is None:
                history_subsets = _write_history_subsets(warehouse, backlog)
            release_facts(warehouse, history_subsets)


def get_fact_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each fact processed by ``release_facts``, with ``formed_at`` and ``published_at``.

    A timestamp is null if the event predates the first delivery or has not happened yet. For
    published facts, ``outcome`` is 'direct' if the timestamps are equal and 'released' if they
    differ. All other facts are 'quarantined'.
    """
    outcome = expr("if(published_at <=> formed_at, 'direct', 'released')")
    published_df = warehouse.read(_get_fact_with_timestamps(warehouse)).withColumn(
        "outcome", outcome
    )
    quarantined_df = warehouse.snapshot(ORPHANED_FACTS).withColumn(
        "outcome", lit("quarantined")
    )
    detail_columns = [
        "order_id",
        "customer_id",
        "product_id",
        "seller_id",
        "order_date",
        "price",
    ]
    return union_all([published_df, quarantined_df]).select(
        *detail_columns, *_TIMESTAMP_COLUMNS, "outcome"
    )


def _get_applied_loads(
    warehouse: Warehouse, loads: frozenset[str]
) -> frozenset[str] | None:
    """Return the ``loads`` applied to both marts and quarantine, or None if they are out of sync."""
    quarantine_table, *marts = map(
        warehouse.definition, [ORPHANED_FACTS, FACT, *_DIMENSIONS.values()]
    )
    if (
        quarantine_table
        and all(marts)
        and set(quarantine_table.applied) - loads == _get_folders(marts)
    ):
        return loads.intersection(quarantine_table.applied)
    return None


def _get_folders(tables: Iterable[Table]) -> frozenset[str]:
    return frozenset(folder for table in tables for folder in table.folders)


def _write_history_subsets(
    warehouse: Warehouse, backlog: dict[str, Table]
) -> dict[str, str]:
    """Write the subset of historical orders that may join to the backlog's items, and vice versa.

    Returns a mapping from each original folder to the subset folder that replaces it. Tables that
    only one delivery would read are skipped.
    """
    history_subsets: dict[str, str] = {}
    for table, other_table in zip(FACT_SOURCES, reversed(FACT_SOURCES)):
        stored = warehouse.stored(f"raw.{table}")
        incoming = backlog[f"raw.{other_table}"]
        history_folders = set(stored.folders).difference(
            backlog[f"raw.{table}"].folders
        )
        if history_folders and len(incoming.folders) > 1:
            df = build_bloom_filter(warehouse.read(incoming), "order_id")(
                warehouse.read(stored, history_folders)
            )
            subset_folder = (
                create_scratch_folder(warehouse.spark, "excerpt") / "rows"
            ).uri
            df.write.parquet(subset_folder, compression="zstd")
            history_subsets |= dict.fromkeys(history_folders, subset_folder)
    return history_subsets


def _build_new_facts(
    warehouse: Warehouse,
    orders: Table,
    items: Table,
    applied: frozenset[str],
    excerpts: Mapping[str, str],
) -> DataFrame:
    """Build the facts added by loads not yet ``applied``. Those loads are always read in full."""

    def with_subset_folders(table: Table) -> Table:
        folders = {excerpts.get(folder, folder) for folder in table.folders}
        return replace(
            table.by_load(), partitions={folder: folder for folder in folders}
        )

    if excerpts and applied.issuperset(excerpts):
        orders = with_subset_folders(orders)
        items = with_subset_folders(items)
        applied = applied.union(excerpts.values())
    return build_incremental_facts(warehouse, orders, items, applied, stamped_facts)


def _prefilter_dimensions(
    dims: dict[str, DataFrame], facts_df: DataFrame
) -> dict[str, DataFrame]:
    """Use a Bloom filter to reduce each dimension to the rows that ``facts_df`` may reference."""
    return {
        entity: build_bloom_filter(facts_df, f"{entity}_id")(dim_df)
        for entity, dim_df in dims.items()
    }


def _with_release_status(
    facts_df: DataFrame,
    key_sources: dict[str, DataFrame],
    raw_dims: dict[str, DataFrame],
) -> DataFrame:
    """Add the orphan flags and ``published_at``, the arrival time of the last required source row.

    ``key_sources`` must cover every foreign key in the facts. Only missing or late-arriving keys
    are joined.
    """
    first_arrival_sql = (
        "if(bool_or(listed AND staged_at IS NULL), NULL, min(staged_at)) AS known_at"
    )

    def find_missing_or_late_keys(entity: str) -> DataFrame:
        join_key = f"{entity}_id"
        fact_keys_df = key_sources[entity].selectExpr(join_key, "false AS listed")
        keys_df = union_all(
            [
                fact_keys_df,
                raw_dims[entity].selectExpr(join_key, "true AS listed", "staged_at"),
            ]
        )
        keys_df = keys_df.groupBy(join_key).agg(
            bool_or("listed").alias("known"), expr(first_arrival_sql)
        )
        return materialize(keys_df.filter("NOT known OR known_at IS NOT NULL"), "late")

    lookups = run_concurrently(
        facts_df.sparkSession,
        [partial(find_missing_or_late_keys, name) for name in key_sources],
    )
    facts_df = facts_df.withColumn("published_at", col("formed_at"))
    for entity, keys_df in zip(key_sources, lookups):
        status_columns = {
            f"orphaned_{entity}": expr(f"{entity}_id IS NULL OR known <=> false"),
            "published_at": greatest("published_at", "known_at"),
        }
        facts_df = left_join_small(facts_df, keys_df, f"{entity}_id").withColumns(
            status_columns
        )
        facts_df = facts_df.drop("known", "known_at")
    return facts_df


def _write_dimension(
    warehouse: Warehouse,
    raw: dict[str, Table],
    applied: frozenset[str] | None,
    name: str,
) -> Table:
    """Append a dimension's missing rows from new loads, or rebuild it if no loads are ``applied``."""
    rule = DIMENSION_VIEWS[name]
    if not applied:
        return warehouse.write(name, rule.apply(warehouse.read(raw[rule.table])))
    stored = warehouse.stored(name)
    new_df = read_excluding_loads(warehouse, raw[rule.table], applied)
    if applied.issuperset(raw[rule.table].folders):
        return stored
    missing_df = rule.apply(new_df).subtract(
        build_bloom_filter(new_df, key_column(rule.table))(warehouse.read(stored))
    )
    # A streaming job that takes over this dimension only checks initial loads for existing rows.
    appended = warehouse.write_load(
        name, missing_df, f"{INITIAL_LOAD}-{uuid.uuid4().hex[:12]}"
    )
    return stored.by_load().with_partitions(appended.partitions)


def _write_fact(warehouse: Warehouse, sound: DataFrame, adding: bool) -> Table:
    facts_df = sound.select(*FACT_COLUMNS, *_TIMESTAMP_COLUMNS)
    if adding:
        fact_table = add_to_months(
            warehouse,
            FACT,
            _get_fact_with_timestamps(warehouse),
            facts_df,
            "order_date",
        )
    else:
        fact_table = write_by_month(warehouse, FACT, facts_df, "order_date")
    return fact_table.select(FACT_COLUMNS)


def _get_fact_with_timestamps(warehouse: Warehouse) -> Table:
    fact_table = warehouse.stored(FACT)
    return replace(fact_table, columns=fact_table.columns | _TIMESTAMP_COLUMNS)


def run_quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts for ``data_dir``, apply its deliveries, and return each fact's outcome."""
    warehouse = create_copied_warehouse(spark, data_dir, MART_SOURCES)
    release_facts(warehouse)
    release_deliveries(warehouse, read_lines(spark, data_dir))
    return get_fact_outcomes(warehouse)


# Equivalent DuckDB query, used as the reference in tests.

_ARRIVALS_SQL = ", ".join(
    f"""arrived_{table} AS (SELECT *, TIMESTAMP '-infinity' AS staged_at FROM raw_{table}
                            UNION ALL BY NAME {LOADED_VERSIONS_SQL[table]})"""
    for table in MART_SOURCES
)

FACT_OUTCOMES_SQL = f"""
WITH {_ARRIVALS_SQL},
buyers AS (SELECT customer_id, min(staged_at) AS known_at FROM arrived_customers GROUP BY 1),
goods AS (SELECT product_id, min(staged_at) AS known_at FROM arrived_products GROUP BY 1),
timed AS (
    SELECT order_id, customer_id, product_id, seller_id,
           order_purchase_timestamp::DATE AS order_date, price,
           greatest(i.staged_at, o.staged_at) AS formed,
           CASE WHEN b.known_at IS NOT NULL AND g.known_at IS NOT NULL
                THEN greatest(formed, b.known_at, g.known_at) END AS published
    FROM arrived_order_items i JOIN arrived_orders o USING (order_id)
    LEFT JOIN buyers b USING (customer_id) LEFT JOIN goods g USING (product_id))
SELECT * EXCLUDE (formed, published), if(isfinite(formed), formed, NULL) AS formed_at,
       if(isfinite(published), published, NULL) AS published_at,
       CASE WHEN published = formed THEN 'direct' WHEN published > formed THEN 'released'
            ELSE 'quarantined' END AS outcome
FROM timed
"""
