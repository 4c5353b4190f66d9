"""Model tests: holdout accuracy, data leakage and edge-case input."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from starloom.models import categories, delivery, forecast, recommendations, segments
from starloom.operators.star import StarSchema
from tests.compare import assert_results_equal, run_duckdb_query, rows
from tests.samples import (
    customer,
    create_df,
    item,
    order,
    product,
    create_star_schema,
    write_data_dir,
)

BUYER_KEY = "customer_unique_id"

# Maps each model to a predicate that all of its output rows must satisfy.
VALIDITY_PREDICATES = {
    delivery.run_delivery_days_model: "predicted_days BETWEEN 0 AND 365",
    delivery.run_late_delivery_model: "late_risk BETWEEN 0 AND 1",
    categories.run_category_imputation: "predicted_category <> 'unknown'",
    forecast.run_revenue_forecast: "forecast_revenue BETWEEN 0 AND 1e9",
    segments.run_buyer_segments: "segment BETWEEN 0 AND 4",
    recommendations.run_product_recommendations: "position BETWEEN 1 AND 10 AND score > 0",
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def tiny_folder(tmp_path_factory):
    """Write a dataset with one training order and one order to score."""
    train_order = order(
        "past", delivered="2017-06-12 00:00:00", promised="2017-06-20 00:00:00"
    )
    return write_data_dir(
        tmp_path_factory.mktemp("tiny"),
        orders=[train_order, order("new", "c2", "2019-08-01 00:00:00")],
        order_items=[item("past"), item("new", "p2")],
        customers=[customer("c1"), customer("c2", "a2")],
        products=[product("p1")],
    )


@pytest.fixture(scope="module")
def alike_folder(tmp_path_factory):
    """Write a dataset of orders and products with identical features but different labels."""
    dates = {"early": "2017-06-12 00:00:00", "late": "2017-06-25 00:00:00"}
    train_orders = [
        order(name, delivered=day, promised=dates["early"])
        for name, day in dates.items()
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("alike"),
        orders=[*train_orders, order("new", "c2", "2019-08-01 00:00:00")],
        order_items=[item("early"), item("late"), item("new", "p2")],
        customers=[customer("c1"), customer("c2", "a2")],
        products=[product("p1", "toys", None), product("p2", "books", None)],
    )


def transform_raw_table(star, table, transform):
    transformed_df = transform(star.raw(table))
    return StarSchema(
        star.spark, lambda name: transformed_df if name == table else star.raw(name)
    )


@pytest.mark.parametrize("model", VALIDITY_PREDICATES)
def test_models_handle_edge_case_tiny_and_empty_input(
    spark, odd_folder, tiny_folder, alike_folder, empty_folder, model
):
    for data_dir in (odd_folder, tiny_folder, alike_folder):
        assert rows(
            model(spark, data_dir).selectExpr(VALIDITY_PREDICATES[model]).distinct()
        ) == [(True,)]
    assert model(spark, empty_folder).isEmpty()


def test_delivery_days_model_beats_median_baseline(spark, folder):
    scored = delivery.run_delivery_days_model(spark, folder).toArrow()
    holdout_sql = f"SELECT order_id, actual_days FROM ({delivery.ORDER_OUTCOMES_SQL}) WHERE NOT is_past"
    assert_results_equal(
        scored.drop("predicted_days"), run_duckdb_query(folder, holdout_sql)
    )

    median_sql = (
        f"SELECT median(actual_days) FROM ({delivery.ORDER_OUTCOMES_SQL}) WHERE is_past"
    )
    ((median,),) = rows(run_duckdb_query(folder, median_sql))
    labelled = scored.to_pandas().dropna()
    model_error, baseline_error = (
        (labelled.actual_days - prediction).abs().clip(upper=30).mean()
        for prediction in (labelled.predicted_days, median)
    )
    assert model_error <= 0.85 * baseline_error


def test_late_delivery_model_meets_auc_threshold(spark, folder):
    scored = delivery.run_late_delivery_model(spark, folder).toArrow()
    holdout_sql = f"SELECT order_id, is_late FROM ({delivery.ORDER_OUTCOMES_SQL}) WHERE NOT is_past"
    assert_results_equal(
        scored.drop("late_risk"), run_duckdb_query(folder, holdout_sql)
    )

    labelled = scored.to_pandas().dropna()
    is_late = labelled.is_late.astype(bool)
    auc = (labelled.late_risk.rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (
        ~is_late
    ).sum()
    assert auc >= 0.65


def test_late_risk_has_no_target_leakage(spark, odd_folder):
    def mask_holdout_outcomes(orders):
        is_past = col("order_purchase_timestamp") < delivery.DEFAULT_CUTOFF
        outcome_cols = ["order_status", *orders.columns[4:7]]
        return orders.withColumns(
            {name: when(is_past, col(name)) for name in outcome_cols}
        )

    star = StarSchema.from_folder(spark, odd_folder)
    original_risks, masked_risks = (
        dict(delivery.predict_late_risk(source).drop("is_late").collect())
        for source in (star, transform_raw_table(star, "orders", mask_holdout_outcomes))
    )
    assert masked_risks == pytest.approx(original_risks)


def test_delivery_days_use_all_items_and_are_uncapped_without_max_days(spark):
    delivered_at = {"quick": "2017-06-13 12:00:00", "slow": "2018-02-01 12:00:00"}
    train = [(f"{seller}{i}", seller) for seller in delivered_at for i in range(60)]
    orders = [
        order(order_id, delivered=delivered_at[seller]) for order_id, seller in train
    ]
    holdout = [("one", "quick"), ("two", "quick"), ("far", "slow")]
    orders += [order(order_id, bought="2019-06-10 12:00:00") for order_id, _ in holdout]
    items = [item(order_id, seller=seller) for order_id, seller in train + holdout]
    items.append(item("two", position=2, seller="slow"))
    star = create_star_schema(spark, orders=orders, order_items=items)
    days = dict(
        delivery.predict_delivery_days(star, max_days=None)
        .drop("actual_days")
        .collect()
    )
    assert days["one"] < 5 and days["two"] > 25 and days["far"] > 200


def test_rare_categories_are_predicted_when_classes_span_multiple_passes(spark):
    num_classes = categories.CLASSES_PER_PASS + 200
    products = [
        product(f"{c}-{n}", f"c{c}", 1.02**c)
        for c in range(num_classes)
        for n in range(3)
    ]
    imputed_df = categories.impute_categories(
        create_star_schema(spark, products=products), test_share=0
    )
    assert imputed_df.where("predicted_category = known_category").count() == len(
        products
    )


def test_category_imputation_beats_majority_class_baseline(spark, folder):
    products = categories.run_category_imputation(spark, folder).toPandas()
    train, test = (products[products.split == split] for split in ("train", "test"))
    assert products.product_id.is_unique
    assert ((products.split == "unlabelled") == products.known_category.isna()).all()
    assert len(test) / (len(train) + len(test)) == pytest.approx(0.2, abs=0.01)
    assert set(products.predicted_category) <= set(train.known_category)
    baseline = (test.known_category == train.known_category.mode()[0]).mean()
    assert (test.known_category == test.predicted_category).mean() >= baseline + 0.15


def test_forecast_beats_daily_mean_baseline(spark, folder):
    predicted = forecast.run_revenue_forecast(spark, folder).toArrow()
    assert_results_equal(
        predicted.drop("forecast_revenue"),
        run_duckdb_query(folder, forecast.ACTUAL_REVENUE_SQL),
    )

    start = forecast.HISTORY_START
    end = forecast.FORECAST_START
    day = col("order_date")
    history_df = StarSchema.from_folder(spark, folder).fact.where(
        (day >= start) & (day < end)
    )
    daily_mean = history_df.agg(F.sum("price")).first()[0] / (end - start).days
    daily_totals = predicted.to_pandas().groupby("date_day").sum(numeric_only=True)
    mae = (daily_totals.actual_revenue - daily_totals.forecast_revenue).abs().mean()
    assert mae < (daily_totals.actual_revenue - daily_mean).abs().mean()


def test_oldest_sale_affects_state_trend(spark):
    sales = [("c1", "2016-04-05"), ("c1", "2018-04-03"), ("c2", "2018-04-03")]
    star = create_star_schema(
        spark,
        orders=[
            order(f"{customer_id}{day}", customer_id, f"{day} 12:00:00")
            for customer_id, day in sales
        ],
        order_items=[item(f"{customer_id}{day}") for customer_id, day in sales],
        customers=[customer("c1", state="AA"), customer("c2", state="BB")],
    )
    totals_df = (
        forecast.forecast_revenue(star)
        .groupBy("customer_state")
        .sum("forecast_revenue")
    )
    (_, with_old_sale), (_, without_old_sale) = rows(totals_df)
    assert with_old_sale != pytest.approx(without_old_sale)


def test_future_sales_do_not_leak_into_forecast(spark, odd_folder):
    star = StarSchema.from_folder(spark, odd_folder)
    is_past = col("order_purchase_timestamp") < forecast.FORECAST_START
    history_star = transform_raw_table(
        star, "orders", lambda orders: orders.where(is_past)
    )
    assert_results_equal(
        *(
            forecast.forecast_revenue(s).drop("actual_revenue")
            for s in (star, history_star)
        )
    )


def test_segments_explain_most_rfm_variance(spark, folder):
    segmented = segments.run_buyer_segments(spark, folder).toArrow()
    assert_results_equal(
        segmented.drop("segment"), run_duckdb_query(folder, segments.BUYER_METRICS_SQL)
    )

    buyers = segmented.to_pandas()
    features = buyers[["recency_days"]].assign(
        frequency=np.log(buyers.order_count),
        spend=np.log1p(buyers.revenue.clip(lower=0)),
    )
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(buyers.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.45 * (scaled**2).to_numpy().sum()


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(6)
    catalog = [f"p{i:02}" for i in range(90)]
    buyers = [*rng.choices("abcdefghijklmnopqrstuvwxyz", k=60), *["heavy"] * 30]
    weights = [1 / rank for rank in range(1, 91)]
    orders = [set(rng.choices(catalog, weights, k=rng.randint(1, 14))) for _ in buyers]
    order_counts = Counter(product for basket in orders for product in basket)
    pair_counts = Counter(pair for basket in orders for pair in permutations(basket, 2))
    purchased = defaultdict(set)
    for buyer, basket in zip(buyers, orders):
        purchased[buyer] |= basket

    def score(buyer, candidate):
        antecedents = [a for a in purchased[buyer] if pair_counts[a, candidate] > 1]
        confidences = [
            pair_counts[a, candidate]
            / (order_counts[a] + recommendations.SHRINKAGE_ORDERS)
            for a in antecedents
        ]
        return max([order_counts[candidate] / len(orders), *confidences])

    expected = []
    for buyer in sorted(purchased):
        ranked = sorted(
            (-score(buyer, candidate), candidate)
            for candidate in set(order_counts) - purchased[buyer]
        )
        expected += [
            (buyer, rank, candidate)
            for rank, (_, candidate) in enumerate(ranked[:10], 1)
        ]

    purchases = [
        (buyers[i], f"o{i}", p) for i, basket in enumerate(orders) for p in basket
    ]
    purchases += [*purchases[:20], (None, "o1", "p00"), ("a", "o1", None)]
    df = create_df(
        spark, f"{BUYER_KEY} string, order_id string, product_id string", purchases
    )
    assert rows(recommendations.recommend(df).drop("score")) == expected


def test_recommendations_beat_bestseller_baseline_on_holdout(spark, data_root):
    star = StarSchema.from_folder(spark, str(data_root / "sf0.01"))
    purchases = star.with_buyer(star.fact).where("product_id IS NOT NULL")
    is_holdout = pmod(xxhash64(BUYER_KEY, "product_id"), lit(5)) == 0
    train, holdout = (
        set(rows(purchases.where(predicate).select(BUYER_KEY, "product_id")))
        for predicate in (~is_holdout, is_holdout)
    )
    recommended = rows(
        recommendations.recommend(purchases.where(~is_holdout)).select(
            BUYER_KEY, "product_id"
        )
    )
    assert train.isdisjoint(recommended)
    assert Counter(buyer for buyer, _ in recommended) == {
        buyer: 10 for buyer, _ in train
    }

    top_products = [p for p, _ in Counter(p for _, p in sorted(train)).most_common(10)]
    bestsellers = {(buyer, p) for buyer, _ in train for p in top_products}
    assert len(holdout.intersection(recommended)) > 1.1 * len(holdout & bestsellers)
