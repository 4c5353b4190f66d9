"""Predict delivery time and late-delivery risk at the time of purchase.

A ridge regression on log delivery days models the effects of promised lead time, state, total
weight and season. Sellers and routes have too high a cardinality for individual coefficients, so
each is target-encoded with its mean residual, shrunk towards 0 when it has few orders. An order has
one shipment leg per seller, and a second regression weights the slowest and the average leg. A
logistic regression then converts the gap between predicted and promised days into a risk score.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    month,
    to_date,
    when,
    zeroifnull,
)

from starloom.functions.dates import calendar_days_between
from starloom.operators.joins import skew_join
from starloom.operators.star import StarSchema
from starloom.sources.scratch import materialize

# Orders placed before this date are used for training; the rest are scored.
DEFAULT_CUTOFF = date(2019, 1, 1)

# Longer deliveries are outliers (lost parcels or bad dates) that do not reflect typical times.
MAX_PLAUSIBLE_DAYS = 90
# Order count at which a seller's or route's observed effect is shrunk by half.
_SHRINKAGE_ORDERS = 8
_HASHED_FEATURES = 256

_PURCHASED = "order_purchase_timestamp"
_PROMISED = "order_estimated_delivery_date"
_DELIVERED = "order_delivered_customer_date"

# Features available at purchase time.
_NUMERIC_FEATURES = {
    "log_promise": "if(promised_days >= 0, ln(1 + promised_days), NULL)",
    "log_weight": "if(total_weight BETWEEN 1 AND 1e300, ln(total_weight), NULL)",
    "log_items": "ln(item_count)",
    "log_sellers": "ln(legs)",
    "any_interstate": "double(interstate_share > 0)",
    "interstate_share": "interstate_share",
    "time_of_day": f"hour({_PURCHASED}) / 24",
}
_CATEGORICAL_FEATURES = ["customer_state", "purchase_month"]
_GROUP_EFFECT_COLUMNS = ["seller_id", "route"]


def predict_delivery_days(
    star: StarSchema,
    cutoff: date = DEFAULT_CUTOFF,
    max_days: int | None = MAX_PLAUSIBLE_DAYS,
) -> DataFrame:
    """Return actual and predicted delivery days for orders placed on or after ``cutoff``.

    Unless ``max_days`` is None, delivery times that are negative or exceed it are excluded from
    training. Predictions have no upper limit.
    """
    predicted_days = greatest(expm1("log_days"), lit(0.0))
    scored = _predict_log_days(star, cutoff, max_days).filter("NOT is_past")
    return scored.select(
        "order_id", "actual_days", predicted_days.alias("predicted_days")
    )


def predict_late_risk(star: StarSchema, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return ``is_late`` and ``late_risk`` (0 to 1) for orders placed on or after ``cutoff``."""
    overrun = zeroifnull(col("log_days") - col("log_promise")).alias("overrun")
    orders = _predict_log_days(star, cutoff, max_days=None)
    orders = materialize(
        orders.select("order_id", "is_past", "is_late", overrun), "overruns"
    )
    orders = orders.withColumns(
        {
            "features": array_to_vector(array("overrun")),
            "label": col("is_late").cast("double"),
        }
    )
    train_df = orders.filter("is_past AND label IS NOT NULL")
    test_df = orders.filter("NOT is_past")
    (late_rate,) = train_df.select(zeroifnull(avg("label"))).first()
    if late_rate in (0, 1):
        return test_df.select("order_id", "is_late", lit(late_rate).alias("late_risk"))
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(train_df)
    risk = vector_to_array("probability")[1].alias("late_risk")
    return model.transform(test_df).select("order_id", "is_late", risk)


def _predict_log_days(
    star: StarSchema, cutoff: date, max_days: int | None
) -> DataFrame:
    """Fit on past orders and predict ``log_days``, ln(1 + days), for all with a purchase date."""
    orders = star.one_per_id("orders", "customer_id", _PURCHASED, _PROMISED, _DELIVERED)
    orders = materialize(
        star.with_customer_state(orders.filter(isnotnull(_PURCHASED))), "orders"
    )
    legs = _build_shipment_legs(star, orders)
    orders = _enrich_orders(orders, legs, cutoff)

    actual_days = col("actual_days")
    is_valid = (
        actual_days.isNotNull()
        if max_days is None
        else actual_days.between(0, max_days)
    )
    label = when(col("is_past") & is_valid, log1p(greatest(actual_days, lit(0))))
    orders = orders.withColumn("label", label)
    if orders.filter("label IS NOT NULL").isEmpty():
        return orders.withColumn("log_days", zeroifnull("log_promise"))
    scored = materialize(
        _fit_predict_ridge(_with_features(orders), orders.columns), "fitted"
    )
    return _fit_predict_ridge(_with_leg_features(scored, legs), orders.columns)


def _build_shipment_legs(star: StarSchema, orders: DataFrame) -> DataFrame:
    """Return one row per order and seller, with item count, total weight and route."""
    weights = star.one_per_id("products", "product_weight_g")
    legs = (
        skew_join(star.raw("order_items"), weights, "product_id", "left")
        .groupBy("order_id", "seller_id")
        .agg(count("*").alias("items"), F.sum("product_weight_g").alias("weight"))
    )
    destinations = orders.select("order_id", "customer_state")
    legs_with_routes = skew_join(
        star.with_seller_state(legs), destinations, "order_id"
    ).selectExpr(
        *legs.columns,
        "concat(seller_state, '>', customer_state) AS route",
        "double(seller_state <> customer_state) AS interstate",
    )
    return materialize(legs_with_routes, "legs")


def _enrich_orders(orders: DataFrame, legs: DataFrame, cutoff: date) -> DataFrame:
    """Return each order's delivery outcomes and purchase-time features across all its items."""
    order_totals = legs.groupBy("order_id").agg(
        count("*").alias("legs"),
        F.sum("items").alias("item_count"),
        F.sum("weight").alias("total_weight"),
        avg("interstate").alias("interstate_share"),
    )
    enriched = (
        orders.join(order_totals, "order_id", "left")
        .withColumn("promised_days", calendar_days_between(_PURCHASED, _PROMISED))
        .withColumn("actual_days", calendar_days_between(_PURCHASED, _DELIVERED))
        .withColumn("purchase_month", month(_PURCHASED).cast("string"))
        .select(
            "order_id",
            (to_date(_PURCHASED) < cutoff).alias("is_past"),
            "actual_days",
            (col("actual_days") > col("promised_days")).alias("is_late"),
            *_CATEGORICAL_FEATURES,
            *(
                expr(sql_expr).alias(name)
                for name, sql_expr in _NUMERIC_FEATURES.items()
            ),
        )
    )
    return materialize(enriched, "described")


def _fit_predict_ridge(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fit a ridge regression of ``label`` on ``features``; return ``columns`` and ``log_days``."""
    ridge = LinearRegression(solver="normal", regParam=0.002, predictionCol="log_days")
    return (
        ridge.fit(df.filter("label IS NOT NULL"))
        .transform(df)
        .select(*columns, "log_days")
    )


def _with_features(orders: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Numeric nulls become 0 and set a missing-value indicator."""
    inputs = {f"{name}_value": zeroifnull(name) for name in _NUMERIC_FEATURES}
    inputs |= {f"{name}_missing": isnull(name) for name in _NUMERIC_FEATURES}
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_FEATURES,
        outputCol="hashed",
        numFeatures=_HASHED_FEATURES,
    )
    assembler = VectorAssembler(inputCols=[*inputs, "hashed"], outputCol="features")
    return assembler.transform(hasher.transform(orders.withColumns(inputs)))


def _with_leg_features(scored: DataFrame, legs: DataFrame) -> DataFrame:
    """Build ``features`` from ``log_days`` and the maximum and mean effects of each order's legs.

    An effect is the shrunk mean residual of a seller or route. It is computed leave-one-out, so a
    training order's own residual does not leak into its features.
    """
    residuals = scored.selectExpr("order_id", "label - log_days AS residual")
    legs = materialize(skew_join(legs, residuals, "order_id"), "residuals")
    n_other_orders = col("seen") - isnotnull("residual").cast("int")
    effect = (col("total") - zeroifnull("residual")) / (
        n_other_orders + _SHRINKAGE_ORDERS
    )
    feature_cols = ["log_days"]
    for group_col in _GROUP_EFFECT_COLUMNS:
        group_residuals = legs.select("order_id", group_col, "residual").distinct()
        group_stats = group_residuals.groupBy(group_col).agg(
            F.sum("residual").alias("total"), count("residual").alias("seen")
        )
        effects = skew_join(group_residuals, group_stats, group_col).groupBy("order_id")
        effects = effects.agg(F.max(effect), avg(effect))
        feature_cols += [f"slowest_{group_col}", f"mean_{group_col}"]
        scored = scored.join(
            effects.toDF("order_id", *feature_cols[-2:]), "order_id", "left"
        )
    features = array_to_vector(array(*map(zeroifnull, feature_cols)))
    return (
        materialize(scored, "effects").withColumn("features", features).drop("log_days")
    )


def run_delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the pre-cutoff orders in ``data_dir`` and predict delivery days for the rest."""
    return predict_delivery_days(StarSchema.from_folder(spark, data_dir))


def run_late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the pre-cutoff orders in ``data_dir`` and score late-delivery risk for the rest."""
    return predict_late_risk(StarSchema.from_folder(spark, data_dir))


# DuckDB reference query for each order's actual outcome, used by the tests.

ORDER_OUTCOMES_SQL = f"""
SELECT order_id, min({_PURCHASED}) < DATE '{DEFAULT_CUTOFF}' AS is_past,
       (min({_DELIVERED})::DATE - min({_PURCHASED})::DATE)::INT AS actual_days,
       min({_DELIVERED})::DATE > min({_PROMISED})::DATE AS is_late
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1
"""
