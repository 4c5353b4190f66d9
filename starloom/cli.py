"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from starloom.models import categories, delivery, forecast, recommendations, segments
from starloom.operators.marts import FACT
from starloom.operators.parsing import check_headers
from starloom.operators.star import StarSchema, StoredStarSchema
from starloom.plans import (
    allocation,
    build,
    compaction,
    dimensions,
    incremental,
    layout,
    loading,
    merges,
    named_files,
    publish,
    refresh,
    release,
    results,
    runs,
    summaries,
    tuning,
)
from starloom.quality import (
    arrivals,
    drift,
    gates,
    links,
    orders,
    prices,
    profile,
    spellings,
)
from starloom.reports import (
    buyers,
    dashboard,
    estimates,
    fulfilment,
    payments,
    products,
    revenue,
)
from starloom.session import build_session
from starloom.sources.stage import Assignments, list_stage, read_headers, read_stage
from starloom.sources.warehouse import Warehouse
from starloom.streaming.ingest import stream_stage_files

log = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "monthly_revenue": dashboard.monthly_revenue,
    "top_categories": dashboard.top_categories,
    "revenue_by_state": dashboard.revenue_by_state,
    "kpi_cards": dashboard.kpi_cards,
    "fact_with_dims": dashboard.fact_with_dims,
    "daily_revenue_calendar": revenue.daily_revenue_calendar,
    "category_quarterly_growth": revenue.category_quarterly_growth,
    "top_categories_by_state": revenue.top_categories_by_state,
    "payment_mix": payments.payment_mix,
    "payment_reconciliation": payments.payment_reconciliation,
    "seller_scorecard": fulfilment.seller_scorecard,
    "delivery_by_lane": fulfilment.delivery_by_lane,
    "open_order_backlog": fulfilment.open_order_backlog,
    "fulfilment_funnel": fulfilment.fulfilment_funnel,
    "buyer_lifetime_value": buyers.buyer_lifetime_value,
    "cohort_retention": buyers.cohort_retention,
    "buyer_identity_groups": buyers.buyer_identity_groups,
    "product_revenue_pareto": products.product_revenue_pareto,
    "product_pairs": products.product_pairs,
    "product_copurchase_rank": products.product_copurchase_rank,
    "approx_active_buyers": estimates.approx_active_buyers,
    "approx_delivery_percentiles": estimates.approx_delivery_percentiles,
    "approx_frequent_products": estimates.approx_frequent_products,
    "raw_row_counts": profile.raw_row_counts,
    "raw_column_profile": profile.raw_column_profile,
    "star_checks": gates.star_checks,
    "orphan_keys": links.orphan_keys,
    "dim_key_duplicates": links.dim_key_duplicates,
    "date_coverage_check": links.date_coverage_check,
    "fact_join_reconciliation": orders.fact_join_reconciliation,
    "fact_grain_check": orders.fact_grain_check,
    "order_timeline_check": orders.order_timeline_check,
    "orphan_key_repairs": spellings.orphan_key_repairs,
    "label_variants": spellings.label_variants,
    "price_outlier_check": prices.price_outlier_check,
    "daily_volume_check": arrivals.daily_volume_check,
    "delivery_days_model": delivery.predict_delivery_days,
    "late_delivery_model": delivery.predict_late_risk,
    "category_imputation": categories.impute_categories,
    "revenue_forecast": forecast.forecast_revenue,
    "buyer_segments": segments.segment_buyers,
    "product_recommendations": recommendations.recommend_products,
}


def list_files(warehouse: Warehouse, stage: str) -> DataFrame:
    """List the files in a stage folder with their sizes."""
    return list_stage(warehouse.spark, stage)


def check_files(warehouse: Warehouse, stage: str, assign: Assignments) -> DataFrame:
    """Compare the header of each staged file with the declared columns."""
    return check_headers(read_headers(warehouse.spark, stage, assign))


def load(warehouse: Warehouse, stage: str, assign: Assignments) -> DataFrame:
    """Overwrite the raw tables from a stage folder and report each file's load status."""
    loading.load_stage(warehouse, read_stage(warehouse.spark, stage, assign))
    return loading.build_load_report(warehouse)


def ingest(
    warehouse: Warehouse, stage: str, assign: Assignments, every: str | None
) -> None:
    """Append staged files that have not been loaded yet."""
    stream_stage_files(warehouse, stage, every, assign).awaitTermination()


def daily_refresh(
    warehouse: Warehouse, run_id: str | None, retry_delay: float
) -> DataFrame:
    """Rebuild the staging views and the marts, then run the quality gates."""
    return refresh.refresh(warehouse, runs.Run(warehouse, run_id, retry_delay)).tasks()


def upsert(warehouse: Warehouse, stage: str, assign: Assignments) -> DataFrame:
    """Upsert staged orders and customers into their current-state tables."""
    lines = read_stage(warehouse.spark, stage, assign)
    merges.upsert_orders(warehouse, lines)
    return dimensions.upsert_customers(warehouse, lines).groupBy("outcome").count()


def check_drift(warehouse: Warehouse) -> DataFrame:
    """List the months in which the stored fact table differs from a full rebuild."""
    return drift.detect_fact_drift(
        warehouse.snapshot(FACT), build.build_staged_facts(warehouse)
    )


def show_layout(warehouse: Warehouse) -> DataFrame:
    """Show how well the stored fact table is clustered by order date."""
    return layout.compute_layout_stats(warehouse.snapshot(FACT))


def report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run a report, audit or model on the stored marts."""
    return REPORTS[name](StoredStarSchema(warehouse))


def query(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the warehouse's tables and views."""
    return warehouse.spark.sql(statement)


def print_unused(warehouse: Warehouse) -> None:
    """Print the folders no longer referenced by any table. Nothing is deleted."""
    for folder in warehouse.unused_folders():
        print(folder)


# Maps each command to its handler and the arguments the handler takes after the warehouse.
_COMMANDS = {
    "list": (list_files, ["stage"]),
    "headers": (check_files, ["stage", "--assign"]),
    "build": (build.full_build, ["stage", "--assign"]),
    "load": (load, ["stage", "--assign"]),
    "ingest": (ingest, ["stage", "--assign", "--every"]),
    "load-files": (named_files.load_named_files, ["stage", "--file"]),
    "compact": (compaction.compact_raw, ["--target-bytes"]),
    "import": (loading.copy_raw, ["data_dir"]),
    "rejects": (loading.rejected_lines, []),
    "refresh": (daily_refresh, ["--run-id", "--retry-delay"]),
    "runs": (runs.run_history, []),
    "publish": (publish.publish_gated, []),
    "release": (release.release_facts, []),
    "payments": (allocation.rebuild_fact_payments, []),
    "extend": (incremental.extend_fact, []),
    "merge": (merges.merge_fact, []),
    "backfill": (incremental.backfill, ["start", "end"]),
    "drift": (check_drift, []),
    "upsert": (upsert, ["stage", "--assign"]),
    "history": (dimensions.rebuild_product_history, []),
    "calendar": (build.cover_order_dates, []),
    "dashboard": (summaries.refresh_summaries, []),
    "cluster": (layout.cluster_fact, []),
    "layout": (show_layout, []),
    "revenue": (results.serve_revenue_by_customer, ["start", "end", "--no-reuse"]),
    "tuning-study": (tuning.tuning_study, ["start", "end"]),
    "report": (report, ["name"]),
    "sql": (query, ["statement"]),
    "unused": (print_unused, []),
    "reset": (Warehouse.reset, []),
}

_ARGUMENTS = {
    "stage": {"help": "the folder of CSV files"},
    "data_dir": {"help": "the folder of raw_<table>.parquet exports"},
    "start": {
        "type": date.fromisoformat,
        "help": "the first purchase date, as 2017-06-01",
    },
    "end": {"type": date.fromisoformat, "help": "the last purchase date"},
    "name": {"choices": REPORTS, "metavar": "name", "help": ", ".join(REPORTS)},
    "statement": {"help": "such as: SELECT count(*) FROM marts.fact_orders"},
    "--assign": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("FILES", "TABLE"),
        "help": "load the files at a path in the stage, such as 'sales/*.csv', into this table",
    },
    "--file": {
        "dest": "pairs",
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("PATH", "TABLE"),
        "help": "load the file at this very path in the stage into this table",
    },
    "--target-bytes": {
        "type": int,
        "default": compaction.TARGET_BYTES,
        "help": "the file size to aim for",
    },
    "--every": {
        "help": "keep running, and look for files at an interval such as '5 minutes'"
    },
    "--run-id": {
        "help": "the name of the run; that of a stopped or failed run resumes it"
    },
    "--retry-delay": {
        "type": float,
        "default": runs.RETRY_DELAY_SECONDS,
        "help": "seconds before a failed task is tried again",
    },
    "--no-reuse": {
        "dest": "reuse",
        "action": "store_false",
        "help": "ignore a kept result",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a task or a quality gate failed."""
    args = vars(_build_parser().parse_args(argv))
    job, output_path, num_rows = (args.pop(name) for name in ("job", "output", "rows"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), args.pop("warehouse"), args.pop("prefix"))
    try:
        result = job(warehouse, **args)
    except (runs.RunFailed, gates.QualityGateFailed) as exc:
        log.error("%s", exc)
        return 1
    if result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(num_rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Run a warehouse job on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the path or URI of the warehouse"
    )
    parser.add_argument(
        "--prefix", default="", help="a prefix for its namespaces in the catalog"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new folder as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print otherwise"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arg_names) in _COMMANDS.items():
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser
