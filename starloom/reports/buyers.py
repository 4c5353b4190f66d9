"""Buyer reports. ``customer_id`` is per order; ``customer_unique_id`` identifies the account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, first

from starloom.functions.dates import calendar_months_between, month_start
from starloom.operators.components import find_connected_components
from starloom.operators.frames import union_all
from starloom.operators.joins import skew_join
from starloom.operators.star import STAR_SQL, StarSchema
from starloom.sources.scratch import materialize


def buyer_lifetime_value(star: StarSchema) -> DataFrame:
    """Return each buyer's first and last order dates, order count and total spend."""
    return (
        star.with_buyer(star.order_sales)
        .groupBy("customer_unique_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            count_distinct("order_id").alias("order_count"),
            F.sum("item_count").alias("item_count"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
    )


def cohort_retention(star: StarSchema) -> DataFrame:
    """Compute monthly retention and revenue for buyer cohorts defined by first purchase month.

    Both windows run over monthly aggregates, so partition size is bounded by the number of months.
    """
    monthly_activity = (
        star.with_buyer(star.order_sales.filter("order_date IS NOT NULL"))
        .groupBy("customer_unique_id", month_start("order_date").alias("active_month"))
        .agg(F.sum("price").alias("revenue"))
    )
    buyer_window = Window.partitionBy("customer_unique_id")
    cohort_window = Window.partitionBy("cohort_month")
    months_since = calendar_months_between("cohort_month", "active_month").alias(
        "months_since"
    )
    return (
        monthly_activity.withColumn(
            "cohort_month", F.min("active_month").over(buyer_window)
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_buyers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_size",
            first("active_buyers").over(cohort_window.orderBy("months_since")),
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "active_buyers",
            "cohort_size",
            "active_buyers / cohort_size AS retention",
            "revenue",
        )
    )


def buyer_identity_groups(star: StarSchema) -> DataFrame:
    """Resolve buyer identities by grouping customer IDs transitively linked by shared accounts.

    Each customer ID maps to its minimum account ID. Only the few IDs with multiple accounts create
    edges, so the iterative connected components search runs on that small graph, not all customers.
    """
    records = star.raw("customers").filter("customer_id IS NOT NULL")
    customers = records.groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("node"),
        (F.min("customer_unique_id") < F.max("customer_unique_id")).alias(
            "has_several"
        ),
    )
    customers = materialize(customers, "customers")
    edges = skew_join(records, customers.filter("has_several"), "customer_id")
    components = find_connected_components(edges.select("node", "customer_unique_id"))
    members = skew_join(customers, components, "node", "left").selectExpr(
        "customer_id", "coalesce(root, node) AS root"
    )
    # The root account has no row in ``components``, so add 1 to each group's node count.
    groups = (
        union_all([members, components])
        .groupBy("root")
        .agg(
            F.min("customer_id").alias("group_id"),
            count("customer_id").alias("customer_count"),
            (count("node") + 1).alias("account_count"),
        )
    )
    return skew_join(members, groups, "root", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(customer_count, 1) AS customer_count",
        "coalesce(account_count, 0) AS account_count",
    )


def run_buyer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lifetime value of each buyer in a data directory."""
    return buyer_lifetime_value(StarSchema.from_folder(spark, data_dir))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention for a data directory."""
    return cohort_retention(StarSchema.from_folder(spark, data_dir))


def run_buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer IDs in a data directory by resolved buyer identity."""
    return buyer_identity_groups(StarSchema.from_folder(spark, data_dir))


# Equivalent DuckDB queries, used as the reference in tests.

BUYER_LIFETIME_VALUE_SQL = f"""{STAR_SQL}
SELECT customer_unique_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS order_count, count(*) AS item_count,
       sum(price) AS revenue, sum(freight_value) AS freight
FROM described WHERE customer_unique_id IS NOT NULL GROUP BY 1
"""

COHORT_RETENTION_SQL = f"""{STAR_SQL},
dated AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM described WHERE customer_unique_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_buyers, cohort_size,
       active_buyers / cohort_size AS retention, sum(price) AS revenue
FROM dated JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

BUYER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE records AS (
    SELECT DISTINCT customer_id, customer_unique_id AS account
    FROM raw_customers WHERE customer_id IS NOT NULL),
steps AS (
    SELECT DISTINCT x.account AS here, y.account AS there
    FROM records x JOIN records y USING (customer_id)),
reach(account, here) AS (
    SELECT account, account FROM records
    UNION SELECT account, there FROM reach JOIN steps USING (here)),
labels AS (
    SELECT reach.account, min(customer_id) AS label
    FROM reach JOIN records ON records.account = here GROUP BY 1),
members AS (
    SELECT customer_id, ifnull(min(label), customer_id) AS group_id
    FROM records LEFT JOIN labels USING (account) GROUP BY 1),
sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS customer_count,
           count(DISTINCT account) AS account_count
    FROM members JOIN records USING (customer_id) GROUP BY 1)
SELECT customer_id, group_id, customer_count, account_count FROM members JOIN sizes USING (group_id)
"""
