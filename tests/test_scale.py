"""Query plan properties that matter at scale: predicate pushdown and data skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starloom.models.recommendations import recommend
from starloom.operators.baskets import Baskets
from starloom.operators.joins import join_many_to_many, left_join_skewed, skew_join
from starloom.operators.marts import FACT
from starloom.operators.star import StarSchema
from starloom.plans import build, summaries
from starloom.plans.results import serve_revenue_by_customer
from starloom.quality import gates, links
from starloom.reports import buyers, dashboard, fulfilment, payments, revenue
from tests.compare import rows
from tests.plans import LARGE_SCALE_CONF, get_physical_plan, settings, measure_shuffle
from tests.samples import JULY, load_raw_tables, item, order


def test_raw_scan_pushes_down_date_filter_and_prunes_columns(spark, odd_folder):
    plan = get_physical_plan(revenue.run_revenue_by_customer(spark, odd_folder))
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-06-01" in plan
    assert "ReadSchema: struct<order_id:string,price:double>" in plan


def test_date_filter_prunes_fact_partitions(warehouse):
    orders = [order("june"), order("july", bought=JULY)]
    load_raw_tables(warehouse, orders=orders, order_items=[item("june"), item("july")])
    build.rebuild_fact(warehouse)
    revenue_df = serve_revenue_by_customer(warehouse, reuse=False)
    assert (
        len(revenue_df.inputFiles()),
        len(warehouse.snapshot(FACT).inputFiles()),
    ) == (1, 2)
    assert "GreaterThanOrEqual(order_date,2017-06-01)" in get_physical_plan(revenue_df)
    assert rows(revenue_df) == [("c1", 10.0)]


@pytest.mark.parametrize(
    "report",
    [
        dashboard.dashboard_figures,
        summaries.dashboard_cube,
        gates.star_checks,
        links.orphan_keys,
        buyers.cohort_retention,
        fulfilment.delivery_by_lane,
        payments.payment_mix,
    ],
)
def test_large_tables_are_not_broadcast_or_cross_joined(spark, odd_folder, report):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_physical_plan(report(StarSchema.from_folder(spark, odd_folder)))
    assert not re.search("Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "report, joins, exchanges", [(links.orphan_keys, 2, 9), (dashboard.kpi_cards, 1, 3)]
)
def test_report_plan_has_no_redundant_joins_or_shuffles(
    spark, odd_folder, report, joins, exchanges
):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_physical_plan(report(StarSchema.from_folder(spark, odd_folder)))
    assert (plan.count("Join type:"), plan.count("hashpartitioning")) == (
        joins,
        exchanges,
    )


@pytest.mark.parametrize("last_year, broadcast", [(2031, True), (9999, False)])
def test_date_dimension_is_broadcast_only_when_small(
    spark, odd_folder, last_year, broadcast
):
    star = StarSchema.from_folder(spark, odd_folder)
    star.calendar_span = date(2016, 1, 1), date(last_year, 1, 1)
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            "Broadcast" in get_physical_plan(dashboard.fact_with_dims(star))
        ) == broadcast


def test_many_to_many_join_distributes_hot_key_across_tasks(spark):
    left_df = spark.range(3000).selectExpr("if(id < 1000, 0, nullif(id, 2000)) AS key")
    right_df = spark.range(3000).selectExpr(
        "if(id < 500, 0, nullif(id, 2000)) AS key", "id"
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join_many_to_many(left_df, right_df, "key", pairs_per_task=10_000)
        tasks_df = joined_df.select(spark_partition_id().alias("task"))
        rows_per_task = [
            count for _, count in tasks_df.groupBy("task").count().collect()
        ]
    assert (
        sum(rows_per_task) == 1000 * 500 + 1999
        and max(rows_per_task) < sum(rows_per_task) / 8
    )
    assert joined_df.columns == ["key", "id"]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    ids_df = spark.range(90_000, numPartitions=8)
    fact_df = ids_df.selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "rand(1) AS amount"
    )
    dim_df = (
        fact_df.filter("amount < 0.5")
        .groupBy("key")
        .agg(F.min("amount").alias("smallest"))
    )
    with settings(spark, LARGE_SCALE_CONF):
        totals_df = skew_join(fact_df, dim_df, "key", how).groupBy("key").sum("amount")
        assert totals_df.collect()
        assert "skew=true" in get_physical_plan(totals_df)


def test_left_join_splits_skewed_dimension_key(spark):
    ids_df = spark.range(90_000, numPartitions=8)
    dim_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS id", "rand(1) AS attribute")
    with settings(spark, LARGE_SCALE_CONF):
        totals_df = left_join_skewed(ids_df, dim_df, "id").selectExpr(
            "count(*)", "sum(attribute)"
        )
        assert totals_df.collect()[0][0] == 90_000 + 29_999
        assert "skew=true" in get_physical_plan(totals_df)


def test_large_basket_avoids_self_join(spark):
    size = 200_000
    large_df = spark.range(size).selectExpr(
        "'giant' AS order_id", "string(id) AS product_id"
    )
    small_df = spark.range(2).selectExpr("'small'", "string(id)")
    baskets = Baskets(large_df.union(small_df), "order_id")
    assert rows(baskets.repeated_pairs()) == [("0", "1", 2, 2, 2)]
    counts = baskets.neighbour_counts().groupBy("neighbour_count").count()
    assert rows(counts) == [(size - 1, size)]


def test_large_baskets_with_shared_products_avoid_pair_explosion(spark):
    size = 200_000
    columns = ["customer_unique_id", "order_id", "product_id"]
    large_df = spark.range(2 * size).selectExpr(
        *["string(id % 2)"] * 2, "string(id div 2)"
    )
    small_df = spark.createDataFrame([("b", "small", "7"), ("b", "small", "other")])
    purchases_df = large_df.union(small_df).toDF(*columns)
    counts = (
        Baskets(purchases_df, "order_id")
        .neighbour_counts()
        .groupBy("neighbour_count")
        .count()
    )
    assert rows(counts) == [(1, 1), (size - 1, size - 1), (size, 1)]
    assert rows(recommend(purchases_df, count=3).drop("score")) == [
        ("0", 1, "other"),
        ("1", 1, "other"),
        ("b", 1, "0"),
        ("b", 2, "1"),
        ("b", 3, "10"),
    ]


def test_page_rank_iteration_shuffles_scores_not_baskets(spark):
    df = spark.range(60_000).selectExpr(
        "id div 3 AS order_id", "string(id % 50) AS product_id"
    )
    baskets, scores = Baskets(df, "order_id"), []
    shuffle = measure_shuffle(
        spark, lambda: scores.extend(baskets.page_rank(5, 0.85).collect())
    )
    assert [row.score for row in scores] == pytest.approx([1 / 50] * 50)
    assert 0 < shuffle.rows < 2 * 60_000
