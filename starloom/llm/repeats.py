"""Deduplicate token windows across a corpus, using one suffix index per shard.

An index of the whole corpus does not fit on one machine, so Spark first partitions the text into
shards that co-locate identical windows. A window's *anchor* is its minimizer (the n-gram with the
smallest hash), and consecutive windows with the same anchor form a *piece*. Identical windows have
identical anchors, so pieces are shuffled by anchor, skipping those whose anchor occurs only once.
Hashes are used only for partitioning; each shard's index compares the tokens to detect duplicates.

A skewed anchor with too much text for one shard is salted across several. Each shard resolves all
windows except its local first occurrences, which are compared in another pass with longer anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from starloom.llm.arrays import (
    counts_to_offsets,
    ngram_hashes,
    run_start_mask,
    run_starts_and_lengths,
    sliding_minimum,
)
from starloom.llm.blocks import Columns, map_blocks, flatten_struct_lists, values
from starloom.llm.corpus import Corpus
from starloom.llm.tokens import ByteTokens, WordTokens, window_starts
from starloom.operators.frames import union_all
from starloom.operators.joins import skew_join
from starloom.sources.scratch import materialize, stored_step

SHARD_BYTES = 1024 * 1024
_PIECE_WINDOWS = 1024
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration that defines a duplicate window and how to search a shard for duplicates.

    ``later_windows(texts, window)`` returns one flag per window, in text order, indicating whether
    it duplicates an earlier window. An anchor is salted when its pieces contain more than
    ``group_tokens`` tokens.
    """

    tokens: type[ByteTokens] | type[WordTokens]
    later_windows: Callable[[Sequence[bytes], int], np.ndarray]
    window: int
    anchor: int
    group_tokens: int
    seed: int = 0

    def __post_init__(self) -> None:
        if self.window < 1 or self.group_tokens < 2 * self.window:
            raise ValueError(
                "a window needs a token, and a group needs room for two windows"
            )

    def narrowed(self) -> RepeatSearch:
        """Return the configuration for the next pass, with longer, more selective anchors."""
        return replace(
            self, anchor=(self.anchor + self.window + 1) // 2, seed=self.seed + 1
        )


def remove_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Remove duplicate windows from each document.

    Returns ``doc_id``, ``n_tokens``, ``n_removed``, the removed ``spans`` and the ``kept`` text.
    """
    corpus = Corpus.of(docs)
    texts = corpus.rows.select("row", corpus.id, corpus.text)
    texts_with_spans = texts.join(_repeated_spans(corpus, search), "row", "left").drop(
        "row"
    )
    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_removed long, "
        "spans array<struct<start: int, end: int>>, kept binary"
    )
    return map_blocks(texts_with_spans, partial(_remove_spans, search), schema)


@stored_step
def _repeated_spans(corpus: Corpus, search: RepeatSearch) -> DataFrame:
    """Return each ``row`` with duplicate windows and their ``spans``, which may overlap."""
    passages = corpus.texts.withColumn("origin", lit(0))
    resolved_spans = []
    while True:
        results = _judged_pieces(passages, _shared_pieces(passages, search), search)
        resolved_spans.append(results.filter("text IS NULL"))
        passages = results.filter("text IS NOT NULL").selectExpr(
            "row", "text", "start AS origin"
        )
        if passages.isEmpty():
            spans = collect_list(struct("start", "end")).alias("spans")
            return union_all(resolved_spans).groupBy("row").agg(spans)
        search = search.narrowed()


@stored_step
def _shared_pieces(passages: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return each passage's ``pieces`` whose anchor is not unique, with their group keys."""
    schema = (
        "row long, origin int, start int, windows int, anchor long, occurrences int"
    )
    pieces = materialize(
        map_blocks(passages, partial(_find_pieces, search), schema), "pieces"
    )
    num_salts = ceil(F.sum(col("windows") + search.window - 1) / search.group_tokens)
    anchor_stats = pieces.groupBy("anchor").agg(
        F.sum("occurrences").alias("uses"), num_salts.alias("salts")
    )
    salt = pmod(xxhash64("row", "origin", "start", lit(search.seed)), "salts")
    piece = struct(
        "start",
        "windows",
        xxhash64("anchor", salt).alias("group"),
        expr("salts > 1 AS salted"),
    )
    shared_pieces = skew_join(pieces, anchor_stats.filter("uses > 1"), "anchor")
    return shared_pieces.groupBy("row", "origin").agg(
        collect_list(piece).alias("pieces")
    )


@stored_step
def _judged_pieces(
    passages: DataFrame, pieces: DataFrame, search: RepeatSearch
) -> DataFrame:
    """Return duplicate spans, plus unresolved spans from salted groups with their ``text``."""
    piece_texts = map_blocks(
        passages.join(pieces, ["row", "origin"]),
        partial(_extract_pieces, search),
        "group long, salted boolean, row long, start int, windows int, text binary",
    )
    return map_blocks(
        piece_texts.repartition("group").sortWithinPartitions("group"),
        partial(_search_shard, search),
        "row long, start int, end int, text binary",
        block_bytes=SHARD_BYTES,
        together="group",
    )


def _find_pieces(search: RepeatSearch, block: pa.RecordBatch) -> Columns:
    tokens = search.tokens(values(block, "text"))
    window_offsets = window_starts(tokens.bounds, search.window)
    hashes = ngram_hashes(tokens.hashes(), search.anchor, search.seed)

    # Pack each n-gram's position into the low bits so the sliding minimum also gives its position.
    packed_hashes = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    minimizers = sliding_minimum(packed_hashes, search.window - search.anchor + 1)[
        window_offsets
    ]
    run_starts = np.flatnonzero(run_start_mask(minimizers))
    anchors = hashes[minimizers[run_starts] & _POSITION_MASK]
    starts = window_offsets[run_starts]
    text_indices = np.searchsorted(tokens.bounds, starts, "right") - 1

    # Periodic text repeats the same anchor, so merge those windows into pieces of bounded length.
    first_runs, occurrences = run_starts_and_lengths(
        run_start_mask(anchors, text_indices, starts // _PIECE_WINDOWS)
    )
    text_indices = text_indices[first_runs]
    return {
        "row": values(block, "row")[text_indices],
        "origin": values(block, "origin")[text_indices],
        "start": starts[first_runs] - tokens.bounds[text_indices],
        "windows": np.diff(run_starts[first_runs], append=len(window_offsets)),
        "anchor": anchors[first_runs].view(np.int64),
        "occurrences": occurrences,
    }


def _extract_pieces(search: RepeatSearch, block: pa.RecordBatch) -> Columns:
    tokens = search.tokens(values(block, "text"))
    text_indices, starts, window_counts, groups, is_salted = flatten_struct_lists(
        block, "pieces"
    )
    token_starts = tokens.bounds[text_indices] + starts
    return {
        "group": groups,
        "salted": is_salted,
        "row": values(block, "row")[text_indices],
        "start": values(block, "origin")[text_indices] + starts,
        "windows": window_counts,
        "text": tokens.passages(
            token_starts, token_starts + window_counts + search.window - 1
        ),
    }


def _search_shard(search: RepeatSearch, shard: pa.RecordBatch) -> Columns:
    shard = shard.sort_by([("row", "ascending"), ("start", "ascending")])
    texts = values(shard, "text")
    window_counts = values(shard, "windows")
    is_duplicate = search.later_windows(texts, search.window)

    window_to_piece = np.repeat(np.arange(len(texts)), window_counts)
    run_starts, run_lengths = run_starts_and_lengths(
        run_start_mask(window_to_piece, is_duplicate)
    )
    should_emit = (
        is_duplicate[run_starts] | values(shard, "salted")[window_to_piece[run_starts]]
    )
    run_starts = run_starts[should_emit]
    span_lengths = run_lengths[should_emit] + search.window - 1
    piece_indices = window_to_piece[run_starts]
    offsets = run_starts - counts_to_offsets(window_counts)[piece_indices]

    is_unresolved = ~is_duplicate[run_starts]
    tokens = search.tokens(texts[piece_indices[is_unresolved]])
    token_starts = tokens.bounds[:-1] + offsets[is_unresolved]
    passages = np.full(len(run_starts), None)
    passages[is_unresolved] = np.array(
        tokens.passages(token_starts, token_starts + span_lengths[is_unresolved]),
        object,
    )

    starts = values(shard, "start")[piece_indices] + offsets
    rows = values(shard, "row")[piece_indices]
    return {
        "row": rows,
        "start": starts,
        "end": starts + span_lengths,
        "text": passages,
    }


def _remove_spans(search: RepeatSearch, block: pa.RecordBatch) -> Columns:
    spans = _merge_spans(block)
    token_counts, deduplicated_texts = zip(
        *map(
            search.tokens.select, values(block, "text"), map(_gaps_between_spans, spans)
        )
    )
    return {
        "doc_id": block["doc_id"],
        "n_tokens": token_counts,
        "n_removed": [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ],
        "spans": spans,
        "kept": deduplicated_texts,
    }


def _merge_spans(block: pa.RecordBatch) -> list[list[tuple[int, int]]]:
    """Merge overlapping and adjacent spans within each document."""
    merged: list[list[tuple[int, int]]] = [[] for _ in range(len(block))]
    for doc_index, start, end in sorted(
        zip(*(column.tolist() for column in flatten_struct_lists(block, "spans")))
    ):
        spans = merged[doc_index]
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return merged


def _gaps_between_spans(spans: list[tuple[int, int]]) -> list[slice]:
    span_pairs = pairwise([(0, 0), *spans, (None, None)])
    return [slice(prev_span[1], next_span[0]) for prev_span, next_span in span_pairs]
