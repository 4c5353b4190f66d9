"""Forecast daily revenue per customer state by classical decomposition.

Day-of-week and monthly seasonality is estimated across all states, since daily revenue in small
states is too noisy. A linear trend is then fitted to each state's deseasonalised revenue. All
windows run over daily aggregates, so their size is bounded by the date range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    dayofweek,
    explode,
    greatest,
    isnotnull,
    lit,
    month,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from starloom.operators.frames import union_all
from starloom.operators.star import STAR_SQL, StarSchema
from starloom.sources.scratch import materialize

HISTORY_START = date(2016, 1, 1)
FORECAST_START = date(2019, 4, 1)
FORECAST_END = date(2019, 6, 30)

# Half-life of the exponential weight decay, which limits the influence of old growth on the trend.
HALF_LIFE_DAYS = 365


def forecast_revenue(
    star: StarSchema,
    history_start: date = HISTORY_START,
    start: date = FORECAST_START,
    end: date = FORECAST_END,
) -> DataFrame:
    """Return actual and forecast revenue, ``start`` through ``end``, per state with prior sales."""
    series = _build_daily_series(star, history_start, start, end)
    seasonality = _compute_seasonality(
        series.groupBy("date_day", "day").agg(F.sum("history").alias("history"))
    )
    level = try_divide("history", "rhythm")
    weight = F.pow(2.0, col("day") / HALF_LIFE_DAYS)
    forecast = _linear_trend(level, weight, Window.partitionBy("customer_state")) * col(
        "rhythm"
    )
    return (
        series.join(broadcast(seasonality), "date_day")
        .select(
            "customer_state",
            "date_day",
            "actual_revenue",
            forecast.alias("forecast_revenue"),
        )
        .filter(col("date_day") >= start)
    )


def _build_daily_series(
    star: StarSchema, history_start: date, start: date, end: date
) -> DataFrame:
    """Build zero-filled daily revenue per state. At ``start``, ``day`` is 0 and ``history`` ends."""
    sales = star.order_sales.filter(col("order_date").between(history_start, end))
    daily_revenue = (
        star.with_customer_state(sales)
        .groupBy("customer_state", col("order_date").alias("date_day"))
        .agg(F.sum("price").alias("revenue"))
    )
    daily_revenue = materialize(daily_revenue, "daily")
    is_past = col("date_day") < start
    date_spine = (
        daily_revenue.filter(is_past)
        .select("customer_state")
        .distinct()
        .withColumn(
            "offset", explode(sequence(lit(0), lit((end - history_start).days)))
        )
        .withColumn("date_day", date_add(lit(history_start), "offset"))
    )
    return (
        union_all([daily_revenue, date_spine])
        .groupBy("customer_state", "date_day")
        .agg(
            zeroifnull(F.sum("revenue")).alias("actual_revenue"),
            bool_or(isnotnull("offset")).alias("has_history"),
        )
        .filter("has_history")
        .withColumn("day", datediff("date_day", lit(start)))
        .withColumn("history", when(is_past, col("actual_revenue")))
    )


def _compute_seasonality(daily_totals: DataFrame) -> DataFrame:
    """Return each date's combined day-of-week and month seasonal factor, relative to trend."""
    trend = when(
        col("day") < 0, _linear_trend(col("history"), lit(1.0), Window.partitionBy())
    )

    def seasonal_index(season: Column) -> Column:
        window = Window.partitionBy(season)
        ratio = try_divide(F.sum("history").over(window), F.sum("trend").over(window))
        return coalesce(ratio, lit(1.0))

    seasonality = seasonal_index(dayofweek("date_day")) * seasonal_index(
        month("date_day")
    )
    return daily_totals.withColumn("trend", trend).select(
        "date_day", seasonality.alias("rhythm")
    )


def _linear_trend(value: Column, weight: Column, window: WindowSpec) -> Column:
    """Evaluate the window's weighted least-squares trend at each row's day, floored at 0."""
    day, weight = col("day").cast("double"), when(value.isNotNull(), weight)

    def weighted_mean(term: Column) -> Column:
        return try_divide(F.sum(weight * term).over(window), F.sum(weight).over(window))

    covariance = weighted_mean(day * value) - weighted_mean(day) * weighted_mean(value)
    slope = try_divide(covariance, weighted_mean(day * day) - weighted_mean(day) ** 2)
    return greatest(weighted_mean(value) + slope * (day - weighted_mean(day)), lit(0.0))


def run_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the default quarter from the historical sales in ``data_dir``."""
    return forecast_revenue(StarSchema.from_folder(spark, data_dir))


# DuckDB reference query for actual revenue, used by the tests.

ACTUAL_REVENUE_SQL = f"""{STAR_SQL},
states AS (
    SELECT DISTINCT customer_state FROM described
    WHERE order_date >= DATE '{HISTORY_START}' AND order_date < DATE '{FORECAST_START}')
SELECT states.customer_state, date_day, ifnull(sum(price), 0) AS actual_revenue
FROM states JOIN calendar ON date_day BETWEEN DATE '{FORECAST_START}' AND DATE '{FORECAST_END}'
LEFT JOIN described
  ON described.customer_state IS NOT DISTINCT FROM states.customer_state AND order_date = date_day
GROUP BY 1, 2
"""
