"""Payment mix and payment reconciliation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, try_divide, when

from starloom.functions.dates import month_start
from starloom.functions.money import to_cents
from starloom.operators import staging
from starloom.operators.frames import union_all
from starloom.operators.joins import skew_join
from starloom.operators.star import StarSchema


def payment_mix(star: StarSchema) -> DataFrame:
    """Aggregate payments by purchase month and type, with each type's share of the month total."""
    order_months = star.one_per_id("orders", "order_purchase_timestamp").select(
        "order_id", month_start("order_purchase_timestamp").alias("month_start")
    )
    month_total = F.sum("paid").over(Window.partitionBy("month_start"))
    return (
        skew_join(star.staged(staging.PAYMENTS), order_months, "order_id", "left")
        .groupBy("month_start", "payment_type")
        .agg(
            count("*").alias("payment_count"),
            count_distinct("order_id").alias("order_count"),
            F.sum("payment_value").alias("paid"),
            avg("payment_installments").alias("avg_installments"),
        )
        .withColumn("month_share", try_divide("paid", month_total))
    )


def payment_reconciliation(star: StarSchema) -> DataFrame:
    """Reconcile billed and paid amounts per order, in cents.

    Items and payments are unioned and aggregated once to avoid join fan-out.
    """
    charge = (to_cents("price") + to_cents("freight_value")).alias("billed")
    entries = [
        star.staged(staging.ORDER_ITEMS).select("order_id", charge),
        star.staged(staging.PAYMENTS).select(
            "order_id", to_cents("payment_value").alias("paid")
        ),
    ]
    billed = col("billed_cents")
    paid = col("paid_cents")
    outcome = (
        when(billed.isNull(), "no_items")
        .when(paid.isNull(), "no_payment")
        .when(paid > billed, "overpaid")
        .when(paid < billed, "underpaid")
        .otherwise("settled")
    )
    return (
        union_all(entries)
        .groupBy("order_id")
        .agg(F.sum("billed").alias("billed_cents"), F.sum("paid").alias("paid_cents"))
        .withColumn("outcome", outcome)
    )


def run_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly payment mix report on ``data_dir``."""
    return payment_mix(StarSchema.from_folder(spark, data_dir))


def run_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-order payment reconciliation report on ``data_dir``."""
    return payment_reconciliation(StarSchema.from_folder(spark, data_dir))


# DuckDB reference queries that compute expected results for the tests.

PAYMENT_MIX_SQL = """
WITH months AS (
    SELECT order_id, date_trunc('month', min(order_purchase_timestamp))::DATE AS month_start
    FROM raw_orders GROUP BY 1)
SELECT month_start, payment_type, count(*) AS payment_count,
       count(DISTINCT order_id) AS order_count,
       sum(payment_value) AS paid, avg(payment_installments) AS avg_installments,
       paid / nullif(sum(paid) OVER (PARTITION BY month_start), 0) AS month_share
FROM raw_payments LEFT JOIN months USING (order_id) WHERE order_id IS NOT NULL GROUP BY 1, 2
"""

PAYMENT_RECONCILIATION_SQL = """
WITH bills AS (
    SELECT order_id,
           sum(round(ifnull(price, 0) * 100) + round(ifnull(freight_value, 0) * 100)) AS billed
    FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY 1),
payments AS (
    SELECT order_id, sum(round(ifnull(payment_value, 0) * 100)) AS paid
    FROM raw_payments WHERE order_id IS NOT NULL GROUP BY 1)
SELECT order_id, billed::BIGINT AS billed_cents, paid::BIGINT AS paid_cents,
       CASE WHEN paid = billed THEN 'settled' WHEN paid > billed THEN 'overpaid'
            WHEN paid < billed THEN 'underpaid' WHEN paid IS NULL THEN 'no_payment'
            ELSE 'no_items' END AS outcome
FROM bills FULL JOIN payments USING (order_id)
"""
