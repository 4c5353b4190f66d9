"""Product revenue concentration and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, try_divide

from starloom.functions.money import to_cents
from starloom.operators.baskets import Baskets
from starloom.operators.ranking import rank_globally
from starloom.operators.star import STAR_SQL, StarSchema


def product_revenue_pareto(star: StarSchema) -> DataFrame:
    """Rank all products by revenue and compute their cumulative share of the total."""
    products = (
        star.fact.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.sum(to_cents("price")).alias("revenue_cents"))
    )
    ranked = rank_globally(
        products, [desc("revenue_cents"), asc("product_id")], "revenue_cents"
    )
    share = try_divide("running_total", "grand_total").alias("cumulative_share")
    return ranked.select("product_id", "revenue_cents", "position", share)


def product_pairs(star: StarSchema) -> DataFrame:
    """Find product pairs that co-occur in at least two orders.

    A lift above 1 means the pair co-occurs more often than expected by chance.
    """
    baskets = Baskets(star.raw("order_items"), "order_id")
    return baskets.repeated_pairs().selectExpr(
        "product_a",
        "product_b",
        "shared AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        f"double(shared) * {baskets.sizes.count()} / (double(baskets_a) * baskets_b) AS lift",
    )


def product_copurchase_rank(
    star: StarSchema, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each product's centrality in the co-purchase graph using weighted PageRank."""
    baskets = Baskets(star.raw("order_items"), "order_id")
    return (
        baskets.products.join(baskets.neighbour_counts(), "product")
        .join(baskets.page_rank(iterations, damping), "product")
        .select("product_id", "neighbour_count", "score")
    )


def run_product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the product revenue Pareto report on ``data_dir``."""
    return product_revenue_pareto(StarSchema.from_folder(spark, data_dir))


def run_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the co-purchased product pairs report on ``data_dir``."""
    return product_pairs(StarSchema.from_folder(spark, data_dir))


def run_product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the co-purchase PageRank report on ``data_dir``."""
    return product_copurchase_rank(StarSchema.from_folder(spark, data_dir))


# DuckDB reference queries that compute expected results for the tests.

PRODUCT_REVENUE_PARETO_SQL = f"""{STAR_SQL},
products AS (
    SELECT product_id, sum(round(ifnull(price, 0) * 100))::BIGINT AS revenue_cents
    FROM facts WHERE product_id IS NOT NULL GROUP BY 1)
SELECT *, row_number() OVER ranking AS position,
       sum(revenue_cents) OVER ranking / nullif(sum(revenue_cents) OVER (), 0) AS cumulative_share
FROM products WINDOW ranking AS (ORDER BY revenue_cents DESC, product_id)
"""

_LINKS_SQL = """
held AS (
    SELECT DISTINCT order_id, product_id FROM raw_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
links AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS shared
    FROM held x JOIN held y ON x.order_id = y.order_id AND x.product_id <> y.product_id
    GROUP BY ALL)
"""

PRODUCT_PAIRS_SQL = f"""
WITH {_LINKS_SQL}, sold AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1)
SELECT a AS product_a, b AS product_b, shared AS pair_orders,
       x.orders AS orders_a, y.orders AS orders_b,
       shared * (SELECT count(DISTINCT order_id) FROM held) / (x.orders * y.orders) AS lift
FROM links JOIN sold x ON x.product_id = a JOIN sold y ON y.product_id = b
WHERE a < b AND shared >= 2
"""

PRODUCT_COPURCHASE_RANK_SQL = f"""
WITH RECURSIVE {_LINKS_SQL},
nodes AS (
    SELECT a, count(*) AS neighbour_count, sum(shared) AS weight, count(*) OVER () AS n
    FROM links GROUP BY 1),
ranks(step, a, score) AS (
    SELECT 0, a, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, b, 0.15 / n + 0.85 * sum(score * shared / weight)
    FROM ranks JOIN links USING (a) JOIN nodes USING (a) WHERE step < 20 GROUP BY step, b, n)
SELECT a AS product_id, neighbour_count, score FROM ranks JOIN nodes USING (a) WHERE step = 20
"""
