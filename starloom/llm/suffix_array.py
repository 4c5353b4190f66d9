"""Deduplicate byte strings using suffix arrays built blockwise over a difference cover.

The construction follows Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting"
(2007). Only the suffixes in the difference cover sample are ranked globally. The array is then
sorted one bucket at a time, by at most ``PERIOD`` bytes of each suffix and then by sample rank, so
a shard's full suffix array is never held in memory. ``repeats`` partitions the corpus into shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2

from starloom.llm.arrays import (
    drop_run_minimums,
    counts_to_offsets,
    sliding_uint64_view,
    non_singleton_mask,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    split_runs,
)
from starloom.llm.corpus import read_table
from starloom.llm.repeats import SHARD_BYTES, RepeatSearch, remove_repeats
from starloom.llm.tokens import ByteTokens, text_lengths

WINDOW_BYTES = 100
BUCKET_SUFFIXES = 32_768

# A difference cover: every remainder modulo the period is the difference of two of its members.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

# _SHIFT[a, b] is the smallest offset that moves both remainders a and b into the cover.
_COVERED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFT = (_COVERED[:, None] & _COVERED[None, :]).argmax(axis=2)


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, group_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that has an earlier occurrence.

    An earlier occurrence starts in a previous document or earlier in the same one. Substrings may
    overlap but never cross document boundaries. Returns ``doc_id``, ``n_bytes``, ``n_removed``, the
    maximal removed ``spans`` and the ``kept`` bytes, which may start or end inside a UTF-8
    character.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Among
    duplicate rows, one keeps its text. See ``corpus`` for the handling of null ids, extra columns
    and empty tables.
    """
    search = RepeatSearch(
        ByteTokens, later_windows, window, max(window // 3, 1), group_bytes
    )
    return remove_repeats(docs, search).withColumnRenamed("n_tokens", "n_bytes")


def later_windows(texts: Sequence[bytes], window: int) -> np.ndarray:
    """Flag duplicates of earlier windows. Identical windows are adjacent in the suffix array."""
    index = BlockwiseSuffixArray(texts, window)
    if not len(index.suffixes):
        return np.zeros(0, bool)
    prefixes = sliding_window_view(np.frombuffer(index.data, np.uint8), window)
    is_duplicate = np.zeros(len(index.data), bool)
    for bucket in index.sorted_buckets():
        is_run_start = run_start_mask(prefixes[bucket].view(f"S{window}").ravel())
        is_duplicate[drop_run_minimums(bucket, is_run_start)] = True
    return is_duplicate[index.suffixes]


class BlockwiseSuffixArray:
    """A suffix array of suffixes with at least ``depth`` bytes, sorted by that prefix."""

    def __init__(self, texts: Sequence[bytes], depth: int) -> None:
        # Align each text to a period boundary and zero-pad it to allow reading a period past its end.
        lengths = text_lengths(texts)
        period_counts = -(-lengths // PERIOD)
        padded_lengths = (period_counts + 1) * PERIOD
        self.data = b"".join(
            text.ljust(size, b"\0")
            for text, size in zip(texts, padded_lengths.tolist())
        )
        starts = counts_to_offsets(padded_lengths)[:-1]
        self.suffixes = concat_ranges(starts, np.maximum(lengths - depth + 1, 0))
        self._chunks = sliding_uint64_view(self.data, ">")
        self._text_ends = np.repeat(starts + lengths, period_counts + 1)

        sample = np.add.outer(
            concat_ranges(starts // PERIOD, period_counts) * PERIOD, DIFFERENCE_COVER
        ).ravel()
        self._ranks = self._rank_sample(
            sample[sample < self._text_ends[sample // PERIOD]], depth
        )

    def sorted_buckets(
        self, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array in consecutive buckets, range-partitioned by sampled splitters."""
        prefix_keys = self._chunks[self.suffixes].astype(np.uint64)
        stride = max(bucket_size // 64, 1)
        splitters = np.sort(prefix_keys[::stride])[:: bucket_size // stride]
        bucket_ids = np.searchsorted(splitters[1:], prefix_keys, "right")
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            suffixes, is_run_start = self._sort_by_period(
                self.suffixes[bucket_ids == bucket_id]
            )
            self._break_ties(suffixes, is_run_start)
            yield suffixes

    def _sort_by_period(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return suffixes sorted by their first ``PERIOD`` bytes, and a run-start mask for ties."""
        prefix_keys = self._chunks[suffixes].astype(np.uint64)
        order = np.argsort(prefix_keys)
        suffixes = suffixes[order]
        is_run_start = run_start_mask(prefix_keys[order])
        for offset in range(8, PERIOD, 8):
            split_runs(
                suffixes,
                is_run_start,
                self._chunks[suffixes + offset].astype(np.uint64),
            )
        return suffixes, is_run_start

    def _rank_sample(self, sample: np.ndarray, depth: int) -> np.ndarray:
        """Rank the difference cover sample by prefix doubling. Empty suffixes have rank 0."""
        sample, is_run_start = self._sort_by_period(sample)
        ranks = np.zeros(len(self.data), np.int32)
        ranks[sample] = np.cumsum(is_run_start)
        prefix_length = PERIOD
        while prefix_length < depth:
            next_positions = np.minimum(
                sample + prefix_length, self._text_ends[sample // PERIOD]
            )
            split_runs(sample, is_run_start, ranks[next_positions])
            ranks[sample] = np.cumsum(is_run_start)
            prefix_length *= 2
        return ranks

    def _break_ties(self, suffixes: np.ndarray, is_run_start: np.ndarray) -> None:
        """Sort all runs of tied suffixes in place with a vectorised quicksort.

        Each comparison takes two rank lookups, regardless of the common prefix length.
        """
        tied_indices = np.flatnonzero(non_singleton_mask(is_run_start))
        is_run_start = is_run_start[tied_indices]
        while len(tied_indices):
            tied_suffixes = suffixes[tied_indices]
            run_starts, run_lengths = run_starts_and_lengths(is_run_start)
            pivots = np.repeat(
                tied_suffixes[run_starts + run_lengths // 2], run_lengths
            )
            shifts = _SHIFT[tied_suffixes % PERIOD, pivots % PERIOD]
            comparisons = np.sign(
                self._ranks[tied_suffixes + shifts] - self._ranks[pivots + shifts]
            )
            split_runs(tied_suffixes, is_run_start, comparisons)
            suffixes[tied_indices] = tied_suffixes
            is_unsorted = (comparisons != 0) & non_singleton_mask(is_run_start)
            tied_indices = tied_indices[is_unsorted]
            is_run_start = is_run_start[is_unsorted]


def run_suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings across all documents and return a summary per document."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
