"""Exact similarity self-join of texts on normalized edit distance.

Texts are partitioned by length into blocks of bounded size, which are shuffled, segmented and
materialized once. Each task processes one tile: it indexes one block and probes the index with
blocks whose lengths are close enough to match. Run time and read I/O are therefore quadratic in the
number of texts of similar length; memory and disk usage are not.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, greatest, lit

from starloom.llm.blocks import Columns, map_batches, values
from starloom.llm.coded_texts import CodedTexts
from starloom.llm.edit_bounds import possible_pairs
from starloom.llm.edits import within_edits
from starloom.llm.segment_index import MOST_TEXTS, SegmentIndex, rare_cuts
from starloom.llm.tokens import text_lengths
from starloom.operators.frames import union_all
from starloom.sources.scratch import materialize, session_setting, stored_step

# Approximate block size limits, in texts and in characters. A block's index takes about 18 bytes
# per character, peaking at 26 during construction.
BLOCK_TEXTS = 40_960
BLOCK_CHARACTERS = 10 * 1024 * 1024
# Maximum number of probe blocks per task, and maximum number of tasks per job.
TILE_BLOCKS = 12
JOB_TILES = 128

_LINK_SCHEMA = "a long, b long"
_UNION_PARTITIONING_CONF = "spark.sql.unionOutputPartitioning"


class _Tile(NamedTuple):
    """A build ``block`` of ``texts`` rows, to compare with blocks ``first`` through ``last``."""

    block: int
    texts: int
    first: int
    last: int


@dataclass(frozen=True)
class _UnconnectedPairs:
    """Lazy mask of a tile's pairs whose ``groups`` currently differ, excluding mirrored pairs."""

    groups: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def __getitem__(self, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        i, j = self.left[pairs[0]], self.right[pairs[1]]
        return (i > j) & (self.groups[i] != self.groups[j])


@stored_step
def edit_links(items: DataFrame, slack: Fraction) -> DataFrame:
    """Return links (``a``, ``b``) that connect all groups containing similar texts.

    ``items`` is a materialized table of distinct texts: ``text``, ``length`` and current ``group``.
    Two texts are similar if their edit distance is at most ``slack`` times the longer length.
    """
    blocks = _partition_by_block(_assign_blocks(items), slack)
    tiles = _plan_tiles(blocks, slack)
    link_dfs = [
        _compute_tile_links(blocks, tiles[offset : offset + JOB_TILES], slack)
        for offset in range(0, len(tiles), JOB_TILES)
    ]
    return union_all(
        [items.sparkSession.createDataFrame([], _LINK_SCHEMA), *link_dfs]
    ).distinct()


def _assign_blocks(items: DataFrame) -> DataFrame:
    """Assign each text a ``block`` id so that blocks are ordered by text length."""
    load = greatest(lit(BLOCK_CHARACTERS // BLOCK_TEXTS), "length")
    loads = items.groupBy("length").agg(F.sum(load).alias("load"))
    # The unpartitioned window is small: fewer than sqrt(2 * total characters) distinct lengths.
    loads = loads.withColumn(
        "start", F.sum("load").over(Window.orderBy("length")) - col("load")
    )
    block = expr(f"(start + pmod(xxhash64(text), load)) DIV {BLOCK_CHARACTERS}")
    return items.join(broadcast(materialize(loads, "loads")), "length").withColumn(
        "block", block
    )


def _partition_by_block(assigned_df: DataFrame, slack: Fraction) -> DataFrame:
    """Add segment ``cuts`` and write partitioned by block, so tiles can use partition pruning."""
    shuffled = assigned_df.select("block", "group", "text", "length").repartition(
        "block"
    )
    schema = "block long, group long, text string, length int, cuts binary"
    segmented = map_batches(shuffled, partial(map, partial(_with_cuts, slack)), schema)
    return materialize(segmented, "blocks", partition_by="block")


def _with_cuts(slack: Fraction, members: pa.RecordBatch) -> Columns:
    cuts = rare_cuts(CodedTexts(values(members, "text"), slack))
    return dict(zip(members.column_names, members.columns), cuts=cuts)


def _plan_tiles(blocks: DataFrame, slack: Fraction) -> list[_Tile]:
    """Pair each block with itself and later blocks of compatible length, longest texts first."""
    stats = blocks.groupBy("block").agg(count("*"), F.min("length"), F.max("length"))
    stats = sorted(stats.collect())
    min_match_lengths = [(1 - slack) * min_length for _, _, min_length, _ in stats]
    tiles = []
    for i, (block, text_count, _, max_length) in enumerate(stats):
        end = bisect_right(min_match_lengths, max_length)
        for first in range(i, end, TILE_BLOCKS):
            last = min(first + TILE_BLOCKS, end) - 1
            tiles.append(
                _Tile(block, text_count, stats[first].block, stats[last].block)
            )
    return tiles[::-1]


def _compute_tile_links(
    blocks: DataFrame, tiles: list[_Tile], slack: Fraction
) -> DataFrame:
    """Compute and materialize the links for ``tiles``, using one task per tile."""
    link_dfs = []
    for tile in tiles:
        build_df = blocks.filter(f"block = {tile.block}")
        probe_df = blocks.filter(
            f"block BETWEEN {max(tile.first, tile.block + 1)} AND {tile.last}"
        )
        members = (
            build_df.union(probe_df)
            .select("block", "group", "text", "cuts")
            .coalesce(1)
        )
        link_dfs.append(
            map_batches(members, partial(_link_tile, slack, tile), _LINK_SCHEMA)
        )
    # Spark would otherwise collapse a union of single-partition inputs into one partition.
    with session_setting(blocks.sparkSession, _UNION_PARTITIONING_CONF, "false"):
        return materialize(union_all(link_dfs), "links")


def _link_tile(
    slack: Fraction, tile: _Tile, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    sides = _iter_tile_sides(tile, batches)
    build_side = _, texts, *_ = next(sides)
    index = SegmentIndex(CodedTexts(texts, slack)) if len(texts) <= MOST_TEXTS else None
    self_join_sides = (
        [[column[:0] for column in build_side]] if tile.first == tile.block else []
    )
    for probe_side in chain(self_join_sides, sides):
        members = [np.concatenate(columns) for columns in zip(build_side, probe_side)]
        is_probe = np.arange(len(members[0])) >= len(texts)
        links = list(_find_spanning_links(slack, is_probe, *members, index=index))
        yield {"a": [a for a, _ in links], "b": [b for _, b in links]}


def _iter_tile_sides(
    tile: _Tile, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    """Yield the tile's build block, then its probe rows in chunks, regardless of input order."""
    build_batches = []
    probe_batches = []
    remaining = tile.texts
    for batch in batches:
        is_build = pc.equal(batch["block"], tile.block)
        if is_build.false_count:
            probe_batches.append(batch.filter(pc.invert(is_build)))
        if is_build.true_count:
            build_batches.append(batch.filter(is_build))
            if not (remaining := remaining - is_build.true_count):
                yield _drain_batches(build_batches)
        if (
            not remaining
            and sum(b.nbytes for b in probe_batches) >= BLOCK_CHARACTERS // 2
        ):
            yield _drain_batches(probe_batches)
    if probe_batches:
        yield _drain_batches(probe_batches)


def _drain_batches(batches: list[pa.RecordBatch]) -> list[np.ndarray]:
    """Clear ``batches`` and return their groups, texts and any cuts, sorted by text length."""
    members = pa.concat_batches(batches).drop_columns("block")
    batches.clear()
    order = pc.utf8_length(members["text"]).to_numpy().argsort(kind="stable")
    return [values(members, column)[order] for column in members.column_names]


def _find_spanning_links(
    slack: Fraction,
    is_probe: np.ndarray,
    groups: np.ndarray,
    texts: np.ndarray,
    cuts: np.ndarray | None = None,
    index: SegmentIndex | None = None,
) -> Iterator[tuple[int, int]]:
    """Verify a tile's candidate pairs and yield links, skipping pairs already connected.

    Rows flagged by ``is_probe`` are compared with the build rows, using their ``index`` if given.
    If there are no probe rows, the build rows are self-joined.
    """
    order = np.lexsort((text_lengths(texts), is_probe))
    is_probe = is_probe[order]
    groups = groups[order]
    texts = texts[order]
    right = np.flatnonzero(~is_probe)
    left = np.flatnonzero(is_probe) if is_probe.any() else right
    for rows, columns in _select_sides_to_compare(groups, left, right):
        mask = _UnconnectedPairs(groups, rows, columns)
        right_index = index if columns is right else None
        left_cuts = None if cuts is None else cuts[order[rows]]
        pairs = possible_pairs(
            texts[rows], texts[columns], mask, slack, True, right_index, left_cuts
        )
        for i, j in pairs:
            a = groups[rows[i]]
            b = groups[columns[j]]
            x = texts[rows[i]]
            y = texts[columns[j]]
            if a != b and within_edits(x, y, int(slack * max(len(x), len(y)))):
                groups[groups == b] = a
                yield a, b


def _select_sides_to_compare(
    groups: np.ndarray, left: np.ndarray, right: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the (left, right) indices to compare, skipping pairs within a dominant group."""
    group_ids, sizes = np.unique(groups, return_counts=True)
    is_dominant = (groups == group_ids[sizes.argmax()]) & (
        8 * sizes.max() > len(groups)
    )
    sides = (left[~is_dominant[left]], right), (
        left[is_dominant[left]],
        right[~is_dominant[right]],
    )
    return [(rows, columns) for rows, columns in sides if len(rows) and len(columns)]
