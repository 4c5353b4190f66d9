"""Order arrival checks: daily volume anomalies and late-arriving data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_if,
    greatest,
    row_number,
    sqrt,
    to_date,
    when,
)

from starloom.functions.dates import calendar_days_between, month_start
from starloom.operators import staging
from starloom.operators.parsing import LOADED_VERSIONS_SQL
from starloom.operators.star import STAR_SQL, StarSchema
from starloom.sources.exports import read_lines

# Number of preceding weeks in each day's same-weekday baseline.
BASELINE_WEEKS = 8
# Last date fully covered by the exports in a data directory.
EXPORTED_THROUGH = date(2019, 6, 30)


def daily_volume_check(
    star: StarSchema,
    as_of: date | None = None,
    tolerance: float = 0.5,
    sigmas: float = 3.0,
) -> DataFrame:
    """Compare each day's order row count with the rolling average for the same weekday.

    This detects missing or duplicated daily loads, which pass the row-count gate as long as any
    history exists. A day is 'low' or 'high' if its deviation exceeds both the relative
    ``tolerance`` and ``sigmas`` Poisson standard deviations; the latter avoids false positives on
    low-volume days. Days after ``as_of`` (default: yesterday) are 'not_due'.
    """
    as_of = as_of or date.today() - timedelta(days=1)
    daily_counts = (
        star.staged(staging.ORDERS)
        .groupBy(to_date("purchase_ts").alias("date_day"))
        .agg(count("*").alias("order_rows"))
    )
    window = (
        Window.partitionBy("day_name")
        .orderBy("date_day")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    baseline = col("usual_rows")
    max_deviation = greatest(tolerance * baseline, sigmas * sqrt(baseline + 1))
    outcome = (
        when(col("date_day") > as_of, "not_due")
        .when(baseline.isNull(), "no_history")
        .when(col("order_rows") < baseline - max_deviation, "low")
        .when(col("order_rows") > baseline + max_deviation, "high")
        .otherwise("normal")
    )
    return (
        star.dim_date.join(daily_counts, "date_day", "left")
        .fillna({"order_rows": 0})
        .select(
            "date_day", "order_rows", avg("order_rows").over(window).alias("usual_rows")
        )
        .withColumn("outcome", outcome)
    )


def profile_late_arrivals(star: StarSchema, lines: DataFrame) -> DataFrame:
    """Return new and resent order counts and the maximum delay per batch and purchase month.

    This shows which months a batch restates, and therefore the required backfill range. Orders are
    deduplicated within each batch, so a window partition has at most one row per batch.
    """
    order_window = Window.partitionBy("order_id").orderBy(asc_nulls_first("staged_at"))
    return (
        star.after_loading(lines)
        .raw("orders")
        .filter("order_id IS NOT NULL")
        .groupBy("order_id", "staged_at")
        .agg(F.min("order_purchase_timestamp").alias("purchased"))
        .withColumn("is_new", row_number().over(order_window) == 1)
        .filter("staged_at IS NOT NULL")
        .groupBy("staged_at", month_start("purchased").alias("month_start"))
        .agg(
            count_if("is_new").alias("new_orders"),
            count_if(~col("is_new")).alias("resent_orders"),
            F.max(calendar_days_between("purchased", "staged_at")).alias(
                "max_delay_days"
            ),
        )
    )


def run_daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily order volume check on a data directory."""
    return daily_volume_check(StarSchema.from_folder(spark, data_dir), EXPORTED_THROUGH)


def run_late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving orders in the staged batches of a data directory."""
    return profile_late_arrivals(
        StarSchema.from_folder(spark, data_dir), read_lines(spark, data_dir)
    )


# Equivalent DuckDB queries, used as the reference in tests.

DAILY_VOLUME_SQL = f"""{STAR_SQL},
days AS (
    SELECT date_day, count(order_id) AS order_rows
    FROM calendar LEFT JOIN raw_orders ON order_purchase_timestamp::DATE = date_day GROUP BY 1),
compared AS (
    SELECT d.date_day, d.order_rows, avg(e.order_rows) AS usual_rows
    FROM days d LEFT JOIN days e
      ON dayofweek(d.date_day) = dayofweek(e.date_day)
     AND e.date_day BETWEEN d.date_day - {7 * BASELINE_WEEKS} AND d.date_day - 1
    GROUP BY 1, 2)
SELECT *, CASE WHEN date_day > DATE '{EXPORTED_THROUGH}' THEN 'not_due'
               WHEN usual_rows IS NULL THEN 'no_history'
               WHEN abs(order_rows - usual_rows) <= 0.5 * usual_rows
                 OR abs(order_rows - usual_rows) <= 3 * sqrt(usual_rows + 1) THEN 'normal'
               WHEN order_rows < usual_rows THEN 'low' ELSE 'high' END AS outcome
FROM compared
"""

LATE_ARRIVALS_SQL = f"""
WITH sent AS (
    SELECT order_id, staged_at, min(order_purchase_timestamp)::DATE AS bought
    FROM ({LOADED_VERSIONS_SQL["orders"]}) WHERE order_id IS NOT NULL GROUP BY 1, 2),
judged AS (
    SELECT *, EXISTS (FROM raw_orders r WHERE r.order_id = s.order_id)
           OR EXISTS (FROM sent e WHERE e.order_id = s.order_id AND e.staged_at < s.staged_at)
           AS known
    FROM sent s)
SELECT staged_at, date_trunc('month', bought)::DATE AS month_start,
       count(*) FILTER (NOT known) AS new_orders, count(*) FILTER (known) AS resent_orders,
       max(staged_at::DATE - bought)::INT AS max_delay_days
FROM judged GROUP BY 1, 2
"""
