"""Segment buyers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, lit, zeroifnull

from starloom.operators.star import STAR_SQL, StarSchema
from starloom.sources.scratch import materialize

DEFAULT_AS_OF = date(2019, 7, 1)

# Log transforms prevent a few outlier buyers from each forming their own cluster.
_FEATURES = {
    "recency": "recency_days",
    "frequency": "ln(order_count)",
    "spend": "ln(1 + greatest(revenue, 0))",
}


def segment_buyers(
    star: StarSchema, as_of: date = DEFAULT_AS_OF, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Compute buyer RFM metrics before ``as_of`` and cluster the scaled values with k-means."""
    buyers = (
        star.with_buyer(star.order_sales.filter(col("order_date") < as_of))
        .groupBy("customer_unique_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count_distinct("order_id").alias("order_count"),
            zeroifnull(F.sum("price")).alias("revenue"),
        )
    )
    buyers = materialize(buyers, "buyers")
    features = buyers.withColumns(
        {name: F.expr(expr) for name, expr in _FEATURES.items()}
    )
    has_variance = features.select(
        *(F.min(name) < F.max(name) for name in _FEATURES)
    ).first()
    if not any(has_variance):
        return buyers.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="values"),
        StandardScaler(inputCol="values", outputCol="features", withMean=True),
        KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select(*buyers.columns, "segment")
    )


def run_buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the buyers in ``data_dir`` into five segments."""
    return segment_buyers(StarSchema.from_folder(spark, data_dir))


# DuckDB reference query used by the tests to verify the buyer metrics.

BUYER_METRICS_SQL = f"""{STAR_SQL}
SELECT customer_unique_id, (DATE '{DEFAULT_AS_OF}' - max(order_date))::INT AS recency_days,
       count(DISTINCT order_id) AS order_count, ifnull(sum(price), 0) AS revenue
FROM described
WHERE customer_unique_id IS NOT NULL AND order_date < DATE '{DEFAULT_AS_OF}' GROUP BY 1
"""
