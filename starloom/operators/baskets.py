"""Exact product co-occurrence graph metrics, without enumerating every pair in a basket.

A basket of n products has n^2 pairs, and one basket may contain a third of all rows. Each product's
largest basket is handled separately, arithmetically or with a single lookup, so one oversized
basket generates no pairs. Where several large baskets overlap, neighbours are counted once per
group of products in the same large baskets. The remaining joins are split into bounded-size tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_set,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from starloom.operators.frames import union_all
from starloom.operators.joins import left_join_small, skew_join
from starloom.operators.keys import surrogate_key
from starloom.sources.scratch import materialize

# Approximate number of products on each side of a join tile.
TILE_SIDE = 1024

# PageRank iterations per query plan. Shuffles of the edges are reused within a plan.
_ITERATIONS_PER_WRITE = 5


def set_digest(*columns: str) -> Column:
    """Aggregate a group of distinct rows into an order-independent 128-bit fingerprint."""
    return array(*(bit_xor(xxhash64(lit(seed), *columns)) for seed in (0, 1)))


class Baskets:
    """Basket-product membership, materialized once with compact numeric keys.

    - ``sizes``: each ``basket`` with its ``size``.
    - ``products``: each ``product_id`` with its surrogate key ``product``, its ``basket_count``,
      its ``weight`` (the number of other products summed over its baskets) and its ``largest``
      basket as (size, basket).
    - ``contents``: one row per ``basket`` and ``product`` for multi-product baskets, with the
      basket's ``size`` and the product's ``weight`` and ``largest`` basket.
    """

    def __init__(
        self, rows: DataFrame, basket_col: str, tile_side: int = TILE_SIDE
    ) -> None:
        """Group ``product_id`` into baskets by ``basket_col``, ignoring nulls and duplicates."""
        self._tile_side = tile_side
        rows = rows.selectExpr(f"{basket_col} AS basket_id", "product_id").dropna()
        catalog = materialize(rows.select("product_id").distinct(), "catalog")
        product_key = surrogate_key(catalog).alias("product_key")
        basket_key = surrogate_key(rows.select("basket_id").distinct()).alias(
            "basket_key"
        )
        items = materialize(rows.select(basket_key, product_key).distinct(), "held")
        sizes = items.groupBy("basket_key").agg(count("*").alias("size"))
        sizes = materialize(
            sizes.withColumn("basket", monotonically_increasing_id()), "sizes"
        )
        self.sizes = sizes.drop("basket_key")
        items_with_size = materialize(
            skew_join(items, sizes, "basket_key").drop("basket_key"), "sized"
        )
        products = items_with_size.groupBy("product_key").agg(
            count("*").alias("basket_count"),
            F.sum(col("size") - 1).alias("weight"),
            F.max(struct("size", "basket")).alias("largest"),
        )
        products = catalog.select("product_id", product_key).join(
            products, "product_key"
        )
        products = products.withColumn("product", monotonically_increasing_id())
        products = materialize(products, "products")
        self.products = products.drop("product_key")
        cooccurring_items = skew_join(
            items_with_size.filter("size > 1"), products, "product_key"
        )
        contents = cooccurring_items.select(
            "basket", "size", "product", "weight", "largest"
        )
        self.contents = materialize(contents, "contents")

    def repeated_pairs(self) -> DataFrame:
        """Return product pairs that share at least two baskets, with ``product_a < product_b``.

        The smaller of two shared baskets cannot be either product's largest, so every such pair
        co-occurs outside both largest baskets (prefix filtering, as in set-similarity joins). Of
        those two largest baskets, only the smaller can also be shared, which one lookup checks.
        """
        prefix_items = self.contents.filter("basket <> largest.basket")
        candidates = (
            self._pairings(
                prefix_items.selectExpr(
                    "basket", "product AS a", "largest AS largest_a"
                ),
                prefix_items.selectExpr(
                    "basket", "product AS b", "largest AS largest_b"
                ),
            )
            .filter("a < b")
            .selectExpr(
                "a",
                "b",
                "least(largest_a, largest_b).basket AS basket",
                "if(largest_a < largest_b, b, a) AS product",
            )
            .groupBy("a", "b", "basket", "product")
            .count()
        )
        membership = self.contents.selectExpr("basket", "product", "1 AS also")
        pairs = (
            skew_join(candidates, membership, ["basket", "product"], "left")
            .selectExpr("a", "b", "count + coalesce(also, 0) AS shared")
            .filter("shared >= 2")
        )
        for side in "ab":
            details_expr = f"struct(product_id, basket_count) AS about_{side}"
            pairs = skew_join(
                pairs,
                self.products.selectExpr(f"product AS {side}", details_expr),
                side,
            )
        return pairs.selectExpr(
            "least(about_a, about_b).product_id AS product_a",
            "greatest(about_a, about_b).product_id AS product_b",
            "shared",
            "least(about_a, about_b).basket_count AS baskets_a",
            "greatest(about_a, about_b).basket_count AS baskets_b",
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct co-occurring products for each ``product`` that has any.

        Neighbours in a product's largest basket are counted from its size. Those found only in its
        other baskets are then added, by enumerating pairs for small baskets. For large baskets,
        products in the same set of them form a group (``kind``), and only groups are paired.
        """
        large_baskets = self.contents.filter(col("size") > self._tile_side)
        groups = large_baskets.groupBy("product").agg(
            set_digest("basket").cast("string").alias("kind")
        )
        groups = materialize(groups, "kinds")
        group_baskets = (
            skew_join(large_baskets, groups, "product")
            .select("basket", "kind", "largest")
            .distinct()
        )
        group_baskets = materialize(
            group_baskets.withColumnRenamed("kind", "product"), "by_kind"
        )
        group_pairs = materialize(
            self._met_beyond_largest(group_baskets, group_baskets), "kinds_met"
        )
        group_sizes = groups.groupBy(col("kind").alias("product")).count()
        counts_by_group = (
            skew_join(group_pairs, group_sizes, "product").groupBy("owner").sum("count")
        )
        large_basket_counts = skew_join(
            groups, counts_by_group.toDF("kind", "found"), "kind"
        )

        small_baskets = self.contents.filter(col("size") <= self._tile_side)
        pairs = self._met_beyond_largest(small_baskets, self.contents)
        for side in ("owner", "product"):
            pairs = skew_join(pairs, groups.toDF(side, f"{side}_kind"), side, "left")
        group_keys = ["owner_kind", "product_kind"]
        small_basket_pairs = skew_join(
            pairs, group_pairs.toDF(*group_keys), group_keys, "left_anti"
        )
        partial_counts = [
            self.products.filter("weight > 0").selectExpr(
                "product", "largest.size - 1 AS found"
            ),
            large_basket_counts.select("product", "found"),
            small_basket_pairs.selectExpr("owner AS product", "1L AS found"),
        ]
        return (
            union_all(partial_counts)
            .groupBy("product")
            .agg(F.sum("found").alias("neighbour_count"))
        )

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Compute each linked product's PageRank ``score``, weighting edges by shared basket count.

        Scores propagate from products to baskets and back, which is linear in ``contents``. Baskets
        are hash-partitioned into bounded-size blocks. A product exchanges one value per block,
        regardless of how many baskets it has there. Baskets too large for a block use joins.
        """
        initial_score = 1 / max(self.products.filter("weight > 0").count(), 1)
        block_size = self._tile_side**2
        spark = self.contents.sparkSession
        num_blocks = max(
            self.contents.count() // block_size + 1,
            spark.sparkContext.defaultParallelism,
        )
        is_oversized = col("size") > block_size
        block_id = when(~is_oversized, pmod(F.hash("basket"), lit(num_blocks)))
        items_with_block = self.contents.withColumn("block", block_id)
        routing_table = items_with_block.groupBy("product", "weight").agg(
            collect_set("block").alias("blocks")
        )
        routing_table = materialize(routing_table, "routes")
        edges = items_with_block.filter(~is_oversized).select(
            "block", "basket", "product"
        )
        oversized_baskets = self.contents.filter(is_oversized).select(
            "basket", "product"
        )
        has_oversized = not oversized_baskets.isEmpty()

        scores = routing_table.select("product", lit(initial_score).alias("score"))
        updated_score = (
            (1 - damping) * initial_score + damping * F.sum("received")
        ).alias("score")
        for iteration in range(1, iterations + 1):
            contributions = scores.join(routing_table.hint("shuffle_hash"), "product")
            contributions = contributions.selectExpr(
                "product", "blocks", "score / weight AS share"
            )
            received = _propagate_in_blocks(edges, contributions, num_blocks)
            if has_oversized:
                received = received.union(
                    _propagate_by_joins(oversized_baskets, contributions)
                )
            scores = received.groupBy("product").agg(updated_score)
            # Truncate the lineage: using contributions twice would double the plan each iteration.
            if has_oversized or iteration % _ITERATIONS_PER_WRITE == 0:
                scores = materialize(scores, "scores")
        return scores

    def _met_beyond_largest(self, items: DataFrame, contents: DataFrame) -> DataFrame:
        """Pair each product (``owner``) with its ``items`` neighbours not in its largest basket."""
        prefix_items = items.filter("basket <> largest.basket")
        pairs = self._pairings(
            prefix_items.selectExpr(
                "basket", "product AS owner", "largest.basket AS largest"
            ),
            items.select("basket", "product"),
        )
        pairs = pairs.selectExpr("owner", "largest AS basket", "product").distinct()
        return skew_join(pairs, contents, ["basket", "product"], "left_anti").drop(
            "basket"
        )

    def _pairings(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join on ``basket``, partitioning large baskets across a grid of tiles."""

        def count_tiles(rows: DataFrame, output_col: str) -> DataFrame:
            return rows.groupBy("basket").agg(
                ceil(count("*") / self._tile_side).alias(output_col)
            )

        def assign_tiles(
            rows: DataFrame, hashed_axis: str, replicated_axis: str
        ) -> DataFrame:
            tiled = left_join_small(rows, grid, "basket").fillna(
                1, ["tile_rows", "tile_columns"]
            )
            return tiled.selectExpr(
                *rows.columns,
                f"pmod(xxhash64({', '.join(rows.columns)}), {hashed_axis}s) AS {hashed_axis}",
                f"explode(sequence(0L, {replicated_axis}s - 1)) AS {replicated_axis}",
            )

        grid = count_tiles(left, "tile_rows").join(
            count_tiles(right, "tile_columns"), "basket"
        )
        grid = materialize(grid.filter("tile_rows > 1 OR tile_columns > 1"), "grid")
        return assign_tiles(left, "tile_row", "tile_column").join(
            assign_tiles(right, "tile_column", "tile_row").hint("shuffle_hash"),
            ["basket", "tile_row", "tile_column"],
        )


def _propagate_in_blocks(
    edges: DataFrame, contributions: DataFrame, num_blocks: int
) -> DataFrame:
    """Sum the contributions each ``product`` receives from its neighbours, per block."""

    # Nested so that it is pickled by value, since executors may not have this package installed.
    def propagate(edge_table: pa.Table, message_table: pa.Table) -> pa.Table:
        message_table = message_table.sort_by("product")
        product_idx = np.searchsorted(
            message_table["product"].to_numpy(), edge_table["member"].to_numpy()
        )
        _, basket_idx = np.unique(edge_table["basket"].to_numpy(), return_inverse=True)
        sent = message_table["share"].to_numpy()[product_idx]
        received = np.bincount(
            product_idx, np.bincount(basket_idx, sent)[basket_idx] - sent
        )
        return pa.table({"product": message_table["product"], "received": received})

    block_edges = edges.toDF("home", "basket", "member").repartitionById(
        num_blocks, "home"
    )
    messages = contributions.selectExpr("explode(blocks) AS block", "product", "share")
    cogrouped = block_edges.groupBy("home").cogroup(
        messages.repartitionById(num_blocks, "block").groupBy("block")
    )
    return cogrouped.applyInArrow(propagate, "product long, received double")


def _propagate_by_joins(edges: DataFrame, contributions: DataFrame) -> DataFrame:
    """Sum the contributions each ``product`` receives from its neighbours, per basket."""
    messages = skew_join(edges, contributions.select("product", "share"), "product")
    basket_totals = messages.groupBy("basket").agg(F.sum("share").alias("pooled"))
    return skew_join(messages, basket_totals, "basket").selectExpr(
        "product", "pooled - share AS received"
    )
