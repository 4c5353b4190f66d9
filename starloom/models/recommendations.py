"""Recommend new products to each buyer using association rules mined from orders.

A rule's score is based on the fraction of orders with an anchor product (the antecedent) that also
contain another product. Global rules have no anchor, apply to every buyer, and are scored by the
product's support across all orders. A candidate gets the highest score among the rules that apply
to the buyer (Sarwar et al., "Analysis of Recommendation Algorithms for E-Commerce", 2000).

The result is exact even though no buyer is scored against the whole catalog. For a buyer who owns
n products, each of the top k new products is among the first n + k rules of its best anchor,
because every product ranked above it there is either already owned or a better candidate.

Products that appear in exactly the same orders, as is common in very large orders, are
*equivalent*: they have the same rules, scores and buyers. Rule mining uses only the first product
of each group as its representative (``leader``).

Buyers, orders and products use numeric surrogate keys. Original ids are restored in the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    length,
    lit,
    row_number,
    sequence,
    struct,
)

from starloom.operators.baskets import Baskets, set_digest
from starloom.operators.frames import union_all
from starloom.operators.joins import skew_join
from starloom.operators.keys import surrogate_key
from starloom.operators.ranking import rank_globally, rank_within_group
from starloom.operators.star import StarSchema
from starloom.sources.scratch import materialize

_BUYER_KEY = "customer_unique_id"

# Shrinkage term: a rule's confidence is halved when its anchor appears in this many orders.
SHRINKAGE_ORDERS = 20

# Rules are joined to buyers in pages of this size. The first page is the first tier.
_RULES_PER_PAGE = 16

# A buyer matches up to about depth^2 rules. Above this depth, they are spread across tasks.
ONE_TASK_DEPTH = 512

# Approximate number of top products whose ids are broadcast. The rest use a shuffle join.
POPULAR_PRODUCTS = 100_000


def recommend_products(star: StarSchema, count: int = 10) -> DataFrame:
    """Return the top ``count`` unpurchased products for each buyer with at least one purchase."""
    return recommend(star.with_buyer(star.fact), count)


def recommend(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Rank new products for the buyers in ``purchases`` (customer_unique_id, order_id, product_id).

    A buyer's list is short only if they own nearly every product that was ever sold.
    """
    purchases = materialize(
        purchases.select(_BUYER_KEY, "order_id", "product_id").dropna(), "bought"
    )
    accounts = materialize(purchases.select(_BUYER_KEY).distinct(), "accounts")
    catalog = materialize(purchases.select("product_id").distinct(), "catalog")
    buyer_key = surrogate_key(accounts).alias("buyer")
    product_key = surrogate_key(catalog).alias("key")
    basket_key = surrogate_key(purchases.select("order_id").distinct()).alias("basket")
    keyed = materialize(
        purchases.select(buyer_key, basket_key, product_key).distinct(), "keyed"
    )
    products = _limit_equivalent_products(
        keyed, catalog.select(product_key, "product_id"), count
    )
    product_index = products.select("key", "product", expr("product = leader AS leads"))
    indexed = materialize(
        skew_join(keyed, product_index, "key").drop("key"), "numbered"
    )
    representatives = indexed.filter("leads").selectExpr(
        "basket", "product AS product_id"
    )
    rules = _build_rule_pages(Baskets(representatives, "basket"), products)
    owned = materialize(indexed.select("buyer", "product").distinct(), "owned")
    ranked = _rank_unowned_products(
        owned, accounts.select(buyer_key, _BUYER_KEY), rules, count
    )
    return _with_product_ids(ranked, products, rules).select(
        _BUYER_KEY, "position", "product_id", "score"
    )


def _limit_equivalent_products(
    purchases: DataFrame, catalog: DataFrame, count: int
) -> DataFrame:
    """Keep the first ``count`` products of each equivalence group and assign numeric indexes.

    ``product`` is the product's index and ``leader`` is that of its group's representative.
    Equivalent products tie on score and are ranked by id, so later ones can never be recommended.
    The indexes preserve id order, so they break ties the same way.
    """
    group_window = Window.partitionBy("orders").orderBy("product_id")
    retained_products = (
        purchases.groupBy("key")
        .agg(set_digest("buyer", "basket").alias("orders"))
        .join(catalog, "key")
        .withColumn("place", row_number().over(group_window))
        .filter(col("place") <= count)
    )
    ranked = rank_globally(retained_products, [col("product_id")]).withColumnRenamed(
        "position", "product"
    )
    representative = F.min("product").over(group_window).alias("leader")
    return materialize(
        ranked.select("key", "product_id", "product", representative), "twins"
    )


def _build_rule_pages(orders: Baskets, products: DataFrame) -> DataFrame:
    """Paginate each anchor's (product, score) rules, with start rank (``place``) and ``tier``."""
    both_directions = (
        "stack(2, product_a, baskets_a, product_b, product_b, baskets_b, product_a)"
    )
    anchored_rules = (
        orders.repeated_pairs()
        .selectExpr("shared", f"{both_directions} AS (anchor, orders, leader)")
        .selectExpr(
            "anchor", "leader", f"shared / (orders + {SHRINKAGE_ORDERS}) AS score"
        )
    )
    support = col("basket_count") / max(orders.sizes.count(), 1)
    global_rules = orders.products.select(
        col("product_id").alias("leader"), support.alias("score")
    )
    rules = skew_join(
        union_all([anchored_rules, global_rules]),
        products.select("leader", "product"),
        "leader",
    )
    rules = materialize(rules.drop("leader"), "rules")
    ranked_rules = rank_within_group(rules, "anchor", [desc("score"), asc("product")])
    page_start = (col("place") - (col("place") - 1) % _RULES_PER_PAGE).alias("place")
    page = collect_list(struct("product", "score")).alias("page")
    pages = ranked_rules.groupBy("anchor", page_start).agg(page)
    return materialize(pages.withColumn("tier", _rank_tier("place")), "pages")


def _rank_unowned_products(
    owned: DataFrame, accounts: DataFrame, rules: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` products that each buyer in ``accounts`` doesn't own.

    Pages are exploded in the task that ranks their buyer, to avoid shuffling individual candidates.
    For buyers with very many products, pages are exploded first and distributed by product.
    """
    buyers = owned.groupBy("buyer").agg((F.count("*") + count).alias("depth"))
    buyers = materialize(buyers, "buyers")
    is_heavy_buyer = col("depth") > ONE_TASK_DEPTH
    rank_window = Window.partitionBy("buyer").orderBy(desc("score"), "product")

    def select_top_k(pages: DataFrame) -> DataFrame:
        return (
            pages.select("buyer", inline("page"))
            .groupBy("buyer", "product")
            .agg(
                F.max("score").alias("score"),
                bool_or(isnull("score")).alias("is_owned"),
            )
            .filter("NOT is_owned")
            .withColumn("position", row_number().over(rank_window))
            .filter(col("position") <= count)
            .join(accounts.hint("merge"), "buyer")
        )

    # Pages compress very well. An explicit partition count stops AQE from coalescing partitions.
    num_partitions = int(owned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    regular_pages = _get_candidate_pages(
        owned, buyers.filter(~is_heavy_buyer), rules
    ).repartition(num_partitions, "buyer")
    return select_top_k(regular_pages).union(
        select_top_k(_get_candidate_pages(owned, buyers.filter(is_heavy_buyer), rules))
    )


def _with_product_ids(
    recommendations: DataFrame, products: DataFrame, rules: DataFrame
) -> DataFrame:
    """Add ``product_id``. Bestsellers make up most recommendations, so their ids are broadcast."""
    id_lookup = products.select("product", "product_id")
    popular_pages = rules.filter(isnull("anchor") & (col("place") <= POPULAR_PRODUCTS))
    popular_ids = id_lookup.join(
        popular_pages.select(inline("page")), "product", "left_semi"
    )
    popular_ids = broadcast(materialize(popular_ids, "popular"))
    long_tail = skew_join(
        recommendations.join(popular_ids, "product", "left_anti"), id_lookup, "product"
    )
    return recommendations.join(popular_ids, "product").unionByName(long_tail)


def _get_candidate_pages(
    owned: DataFrame, buyers: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each buyer's rule pages up to their depth, plus owned products with null scores."""
    buyer_anchors = skew_join(
        owned.withColumnRenamed("product", "anchor"), buyers, "buyer"
    )
    tiers = explode(sequence(lit(0), _rank_tier("depth")))
    buyer_tiers = union_all([buyer_anchors, buyers]).withColumn("tier", tiers)
    # The first page of global rules applies to every buyer, so a scalar subquery avoids a join.
    is_bestseller_tier = isnull("anchor") & (col("tier") == 0)
    bestseller_page = rules.filter(is_bestseller_tier).select("page").scalar()
    matched_pages = skew_join(
        buyer_tiers.filter(~is_bestseller_tier),
        rules,
        ["anchor", "tier"],
        nulls_match=True,
    )
    owned_page = expr("array(struct(anchor AS product, double(NULL) AS score))")
    pages = [
        buyers.withColumn("page", bestseller_page),
        matched_pages.filter("place <= depth"),
        buyer_anchors.withColumn("page", owned_page),
    ]
    return union_all(pages).select("buyer", "page")


def _rank_tier(rank_col: str) -> Column:
    """Bucket ranks into exponentially growing tiers: 1 to 16, 17 to 32, 33 to 64 and so on.

    Using the tier as a join key matches a buyer with only the top of a bestseller's long rule list.
    """
    return length(F.bin(greatest(col(rank_col) - 1, lit(15)))) - 4


def run_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each buyer in ``data_dir``."""
    return recommend_products(StarSchema.from_folder(spark, data_dir))
