"""Find connected components from candidate buckets without enumerating all pairs in a bucket.

The result is the same as an all-pairs comparison within every bucket:

1. Each member is compared with a pivot selected by hash. This takes linear time and connects nearly
   all members if the bucket is mostly one group of near-duplicates.
2. Members that are already connected need no comparison, so only buckets that still contain several
   groups are processed further, skipping pairs within their largest group. The remaining
   comparisons are split into tiles of bounded size and distributed across tasks.

A tile emits only links that merge two groups, so it has fewer links than members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from starloom.llm.blocks import Columns, map_batches, flatten_struct_lists, values
from starloom.operators.components import find_connected_components
from starloom.operators.frames import union_all
from starloom.operators.joins import build_bloom_filter, skew_join
from starloom.sources.scratch import materialize, stored_step

# Approximate size limits for one side of a tile, in members and in bytes of text.
TILE_MEMBERS = 256
TILE_BYTES = 512 * 1024
# Approximate number of links per task during star contraction.
LINKS_PER_TASK = 1_000_000

_LINK_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class Matcher:
    """Callbacks that filter and verify candidate pairs.

    ``screen`` takes two lists of sketches and returns a boolean matrix of candidate pairs.
    ``confirm`` verifies each candidate after ``prepare`` has preprocessed both texts. If a tile has
    several candidates, the optional ``narrow`` filter first takes the two lists of their texts and
    returns a mask of the pairs that ``confirm`` might accept.
    """

    screen: Callable[[Sequence[bytes], Sequence[bytes]], np.ndarray]
    prepare: Callable[[bytes], Any]
    confirm: Callable[[Any, Any], bool]
    narrow: Callable[[Sequence[bytes], Sequence[bytes]], np.ndarray] | None = None


class _TileSide(NamedTuple):
    groups: np.ndarray
    sketches: np.ndarray
    texts: np.ndarray


def find_linked_components(
    members: DataFrame,
    describe: Callable[[DataFrame], DataFrame],
    matcher: Matcher,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Map each linked ``node`` to its component's smallest node, the ``root``. Roots have no row.

    ``members`` has a row for each ``bucket`` a ``node`` belongs to. ``describe`` adds ``sketch``
    and ``text`` columns to a DataFrame of nodes; it only receives nodes that share a bucket.
    """
    shared = _shared_buckets(members)
    items = _items(shared, describe)
    roots = _connect(_build_pivot_tiles(shared, items), matcher)
    unresolved = _unsettled_members(shared, roots, items, tile_members)
    if unresolved.isEmpty():
        return roots
    merges = _connect(_build_block_tiles(unresolved, items), matcher)
    remapped = skew_join(roots, merges.toDF("root", "merged"), "root", "left")
    return union_all(
        [merges, remapped.selectExpr("node", "coalesce(merged, root) AS root")]
    )


@stored_step
def _shared_buckets(members: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, deduplicating buckets with identical members.

    Most buckets are singletons, so a count filters them out before any further aggregation.
    """
    sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    sizes = materialize(sizes.filter("size > 1"), "sizes")
    members = materialize(
        skew_join(build_bloom_filter(sizes, "bucket")(members), sizes, "bucket"),
        "members",
    )
    buckets = members.groupBy("bucket").agg(
        min_by("node", xxhash64("node")).alias("pivot"),
        bit_xor(xxhash64("node")).alias("content"),
    )
    shared = skew_join(members, buckets, "bucket")
    return shared.selectExpr("content AS bucket", "node", "pivot", "size").distinct()


@stored_step
def _items(shared: DataFrame, describe: Callable[[DataFrame], DataFrame]) -> DataFrame:
    items = describe(shared.select("node").distinct())
    return items.selectExpr(
        "node", "sketch", "binary(text) AS text", "octet_length(text) AS bytes"
    )


def _build_pivot_tiles(shared: DataFrame, items: DataFrame) -> DataFrame:
    """Build one tile per (member, pivot) pair."""
    sides = items.selectExpr(
        "node", "array(struct(node AS group, sketch, text)) AS side"
    )
    pairs = shared.filter("node <> pivot").select("node", "pivot").distinct()
    pairs = pairs.join(sides.toDF("node", "left"), "node")
    tiles = skew_join(
        pairs,
        build_bloom_filter(shared, "pivot")(sides.toDF("pivot", "right")),
        "pivot",
    )
    return tiles.select("left", "right", lit(False).alias("diagonal"))


@stored_step
def _unsettled_members(
    shared: DataFrame, roots: DataFrame, items: DataFrame, tile_members: int
) -> DataFrame:
    """Hash-partition each bucket that still contains several groups into numbered blocks.

    Block ids from ``minor_blocks`` upward are reserved for the bucket's largest group.
    """
    load = greatest(lit(TILE_BYTES // tile_members), least("bytes", lit(TILE_BYTES)))
    nodes = items.join(roots, "node", "left").select(
        "node", coalesce("root", "node").alias("group"), load.alias("load")
    )
    non_pivots = shared.filter("node <> pivot AND size > 2").select("bucket", "node")
    members = non_pivots.join(nodes, "node")
    buckets = (
        members.groupBy("bucket", "group")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "group"))["group"].alias("major"),
            ceil(F.max("load") / TILE_BYTES).alias("major_blocks"),
            ceil((F.sum("load") - F.max("load")) / TILE_BYTES).alias("minor_blocks"),
        )
        .filter("minor_blocks > 0")
    )
    block = expr(
        "if(group = major, minor_blocks + pmod(hash(node), major_blocks),"
        " pmod(hash(node), minor_blocks))"
    )
    return skew_join(members, buckets, "bucket").select(
        "bucket", "node", "group", "minor_blocks", "major_blocks", block.alias("block")
    )


def _build_block_tiles(unresolved: DataFrame, items: DataFrame) -> DataFrame:
    """Build one tile per pair of blocks in a bucket, unless both belong to its largest group."""
    blocks = (
        unresolved.join(build_bloom_filter(unresolved, "node")(items), "node")
        .groupBy("bucket", "block", "minor_blocks", "major_blocks")
        .agg(collect_list(struct("group", "sketch", "text")).alias("side"))
    )
    last = "minor_blocks + major_blocks - 1"
    second_expr = (
        f"explode(if(block < minor_blocks, sequence(block, {last}), array())) AS second"
    )
    first_expr = "explode(sequence(0, least(block, minor_blocks - 1))) AS first"
    left_df = blocks.selectExpr("bucket", "block AS first", second_expr, "side AS left")
    right_df = blocks.selectExpr(
        "bucket", first_expr, "block AS second", "side AS right"
    )

    # Force a sort-merge join: a broadcast join would keep a block's tiles in the task that read it.
    tiles = left_df.hint("merge").join(right_df, ["bucket", "first", "second"])
    return tiles.selectExpr("left", "right", "first = second AS diagonal")


@stored_step
def _connect(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Compute connected components from the verified links in ``tiles``.

    Each task first contracts a bounded partition of the links into stars. This avoids most of the
    global iterations, or all of them if there is only one partition.
    """
    links = materialize(
        map_batches(tiles, partial(_link_tiles, matcher), _LINK_SCHEMA), "links"
    )
    n_partitions = links.count() // LINKS_PER_TASK + 1
    stars = map_batches(
        links.repartition(n_partitions), _contract_to_stars, _LINK_SCHEMA
    ).filter("a <> b")
    return (
        find_connected_components(stars)
        if n_partitions > 1
        else stars.toDF("node", "root")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Link each node directly to the smallest node of its component within this partition."""
    links = [np.stack([values(batch, "a"), values(batch, "b")]) for batch in batches]
    if not links:
        return
    nodes, endpoints = np.unique(np.hstack(links), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield {"a": nodes, "b": nodes[roots]}


def _link_tiles(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        tiles = zip(
            _iter_tile_sides(batch, "left"),
            _iter_tile_sides(batch, "right"),
            values(batch, "diagonal"),
        )
        links = [
            link for tile in tiles for link in _find_spanning_links(matcher, *tile)
        ]
        yield {"a": [a for a, _ in links], "b": [b for _, b in links]}


def _iter_tile_sides(batch: pa.RecordBatch, column: str) -> Iterator[_TileSide]:
    parent_indices, *fields = flatten_struct_lists(batch, column)
    for start, end in pairwise(
        np.searchsorted(parent_indices, np.arange(len(batch) + 1))
    ):
        yield _TileSide(*(field[start:end] for field in fields))


def _find_spanning_links(
    matcher: Matcher, left: _TileSide, right: _TileSide, is_diagonal: bool
) -> Iterator[tuple[int, int]]:
    """Verify a tile's candidate pairs and yield links, skipping pairs already connected."""
    candidates = (np.less if is_diagonal else np.not_equal).outer(
        left.groups, right.groups
    )
    candidates &= matcher.screen(left.sketches, right.sketches)
    if matcher.narrow and np.count_nonzero(candidates) > 1:
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        candidates[np.ix_(rows, columns)] &= matcher.narrow(
            left.texts[rows], right.texts[columns]
        )
    prepare = cache(matcher.prepare)
    groups = np.concatenate([left.groups, right.groups])
    for i, j in zip(*np.nonzero(candidates)):
        a, b = groups[i], groups[len(left.groups) + j]
        if a != b and matcher.confirm(prepare(left.texts[i]), prepare(right.texts[j])):
            groups[groups == b] = a
            yield a, b
