"""HyperMinHash sketches, based on Yu and Weber, "HyperMinHash: MinHash in LogLog Space" (2017).

A set's hashes are partitioned into buckets. A 16-bit register encodes each bucket's minimum hash as
the number of leading zeros plus one, followed by the ``MANTISSA_BITS`` bits after the leading one.
An empty bucket has register 0.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.arrays import mix64, run_start_mask

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
SKETCH = np.dtype([("size", "<i8"), ("registers", "<u2", BUCKETS)])

# Number of hash bits used after the bucket prefix; a float64 represents them exactly.
_VALUE_BITS = 53


def sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Build one ``SKETCH`` per set. Each set is an array of 64-bit hashes in ascending order."""
    result = np.zeros(len(hash_sets), SKETCH)
    result["size"] = [len(hashes) for hashes in hash_sets]
    hashes = np.concatenate(hash_sets)
    set_ids = np.repeat(np.arange(len(hash_sets)), result["size"])
    buckets = hashes >> (64 - BUCKET_BITS)
    is_min = run_start_mask(set_ids, buckets)
    minima = (hashes[is_min] << BUCKET_BITS >> (64 - _VALUE_BITS)) | 1
    fraction, bit_length = np.frexp(minima.astype(np.float64))
    zeros = _VALUE_BITS - bit_length
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    result["registers"][set_ids[is_min], buckets[is_min]] = (
        zeros + 1
    ) << MANTISSA_BITS | mantissa
    return result


def band_keys(registers: np.ndarray, band_rows: int) -> np.ndarray:
    """Compute an LSH key per band of ``band_rows`` registers for each set. No set may be empty.

    Small sets leave buckets empty and would all collide on them. To densify the sketch, each empty
    bucket copies the first non-empty bucket in its own probe sequence, which gives it the same
    collision probability as any other bucket.
    """
    sources = np.array(
        [_DENSIFICATION_TABLE[row > 0].min(axis=0) % BUCKETS for row in registers]
    )
    densified = (
        np.take_along_axis(registers, sources, axis=1) | sources.astype(np.uint64) << 16
    )
    hashed = mix64(densified | np.arange(BUCKETS, dtype=np.uint64) << 32)
    n_bands = BUCKETS // band_rows
    return (
        hashed[:, : n_bands * band_rows]
        .reshape(len(registers), n_bands, band_rows)
        .sum(axis=2)
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Jaccard estimates and the number of buckets each estimate is based on.

    Different hashes can produce the same register, so the expected collisions are subtracted.
    """
    a = left["registers"][:, None]
    b = right["registers"][None]
    n_occupied = np.count_nonzero(a | b, axis=2)
    matches = np.count_nonzero(a == b, axis=2) - (BUCKETS - n_occupied)
    collisions = expected_collisions(left["size"], right["size"])
    return (matches - collisions) / np.maximum(n_occupied, 1), n_occupied


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes."""
    p_same_zeros = (
        _leading_zero_probabilities(left_sizes)
        @ _leading_zero_probabilities(right_sizes).T
    )
    return BUCKETS * p_same_zeros / 2**MANTISSA_BITS


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability distribution of a bucket's leading-zero count for each set size."""
    return np.diff(np.exp(np.outer(sizes, _LOG_MISS_PROBABILITIES)), axis=1)


def _build_densification_table() -> np.ndarray:
    """Build a [source, target] table packing the source's probe rank for the target with its id."""
    priorities = mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    np.fill_diagonal(priorities, 0)
    ranks = priorities.argsort(axis=0).argsort(axis=0)
    return (ranks * BUCKETS + np.arange(BUCKETS)[:, None]).astype(np.uint16)


_DENSIFICATION_TABLE = _build_densification_table()
# Log probability that a hash falls outside the first 1, 1/2, 1/4, ... of a given bucket.
_LOG_MISS_PROBABILITIES = np.log1p(-(0.5 ** np.arange(_VALUE_BITS + 1)) / BUCKETS)
