"""Deduplicate word sequences using prefix-partitioned suffix trees.

As in Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long
Strings" (2011), the full tree is never materialized. Prefixes are extended until few enough
suffixes share each one, then packed into groups whose subtrees are built together, top-down. An
internal node at the window's depth is a repeated sequence, its leaves are the occurrences, and
overlapping occurrences merge into maximal repeats. ``repeats`` partitions the corpus into shards
for indexing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from starloom.llm.arrays import (
    drop_run_minimums,
    non_singleton_mask,
    run_start_mask,
    run_starts_and_lengths,
    split_runs,
)
from starloom.llm.corpus import read_table
from starloom.llm.repeats import RepeatSearch, remove_repeats
from starloom.llm.tokens import WordTokens, window_starts

WINDOW_WORDS = 20
GROUP_WORDS = 200_000
SUBTREE_LEAVES = 8192


class Nodes(NamedTuple):
    """Tree nodes at one ``depth``, stored as runs of ``leaves``; ``heads`` flags each run start."""

    leaves: np.ndarray
    heads: np.ndarray
    depth: int


def remove_repeated_words(
    docs: DataFrame, window: int = WINDOW_WORDS, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that has an earlier occurrence.

    An earlier occurrence starts in a previous document or earlier in the same one. Words are split
    on ASCII whitespace and compared without normalisation. Returns ``doc_id``, ``n_words``,
    ``n_removed``, the maximal removed ``spans`` as word offsets, and the remaining words joined by
    single spaces as ``text``.

    Null texts have no words, and texts shorter than the window keep all their words. Among
    duplicate rows, one keeps its words. See ``corpus`` for the handling of null ids, extra columns
    and empty tables.
    """
    search = RepeatSearch(
        WordTokens, later_windows, window, max(window * 2 // 5, 1), group_words
    )
    return remove_repeats(docs, search).selectExpr(
        "doc_id", "n_tokens AS n_words", "n_removed", "spans", "string(kept) AS text"
    )


def later_windows(
    texts: Sequence[bytes], window: int, max_leaves: int = SUBTREE_LEAVES
) -> np.ndarray:
    """Flag duplicate windows: all but the earliest leaf of each node at depth ``window``."""
    words = WordTokens(texts)
    symbols = words.symbols()
    suffixes = window_starts(words.bounds, window)
    is_duplicate = np.zeros(len(symbols), bool)
    for roots in partition_by_prefix(symbols, suffixes, window, max_leaves):
        repeat_nodes = find_nodes_at_depth(symbols, roots, window)
        is_duplicate[drop_run_minimums(repeat_nodes.leaves, repeat_nodes.heads)] = True
    return is_duplicate[suffixes]


def partition_by_prefix(
    symbols: np.ndarray, suffixes: np.ndarray, max_depth: int, max_leaves: int
) -> Iterator[Nodes]:
    """Partition suffixes by variable-length prefix into groups smaller than ``2 * max_leaves``.

    Each group holds the subtree roots for its prefixes. Only a prefix of ``max_depth`` symbols can
    exceed the limit, and it is not expanded further.
    """
    pending = [(suffixes, 0)]
    while pending:
        leaves, depth = pending.pop()
        leaves = leaves[np.argsort(symbols[leaves + depth])]
        is_run_start = run_start_mask(symbols[leaves + depth])
        run_starts, run_lengths = run_starts_and_lengths(is_run_start)
        oversized_mask = run_lengths > max_leaves
        is_group_start = run_start_mask(run_starts // max_leaves, oversized_mask)
        for (start, end), is_oversized in zip(
            pairwise([*run_starts[is_group_start], len(leaves)]),
            oversized_mask[is_group_start],
        ):
            if is_oversized and depth + 1 < max_depth:
                pending.append((leaves[start:end], depth + 1))
            else:
                yield Nodes(leaves[start:end], is_run_start[start:end], depth + 1)


def find_nodes_at_depth(symbols: np.ndarray, roots: Nodes, depth: int) -> Nodes:
    """Expand the subtrees under ``roots`` and return their internal nodes at ``depth``.

    Only the current level is kept in memory. A node branches when its leaves differ in the next
    symbol, and children with a single leaf are pruned.
    """
    nodes = _filter_internal_nodes(roots)
    while nodes.depth < depth:
        split_runs(nodes.leaves, nodes.heads, symbols[nodes.leaves + nodes.depth])
        nodes = _filter_internal_nodes(nodes._replace(depth=nodes.depth + 1))
    return nodes


def _filter_internal_nodes(nodes: Nodes) -> Nodes:
    is_internal = non_singleton_mask(nodes.heads)
    return Nodes(nodes.leaves[is_internal], nodes.heads[is_internal], nodes.depth)


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences across all documents and return a summary per document."""
    return remove_repeated_words(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, row_number() OVER (ORDER BY doc_id, sha256(coalesce(text, ''))) AS doc,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS sequence, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT doc, place, word,
           size = 20 AND row_number() OVER (PARTITION BY sequence ORDER BY doc, place) > 1 AS later
    FROM windows
), kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (FROM judged
          QUALIFY NOT bool_or(later) OVER (PARTITION BY doc ORDER BY place ROWS 19 PRECEDING))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc)
"""
