"""Near-duplicate detection: HyperMinHash LSH finds candidates, and full shingle sets verify them.

Documents with identical shingle sets are deduplicated before any comparison. Only sketches and band
keys are shuffled for the whole corpus; a text is reread only if it shares a band with another.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import counts_to_offsets
from starloom.llm.blocks import Columns, map_blocks, values
from starloom.llm.corpus import Corpus, read_table
from starloom.llm.hyperminhash import (
    BUCKETS,
    SKETCH,
    band_keys,
    estimate_jaccard,
    sketches,
)
from starloom.llm.linking import Matcher, find_linked_components
from starloom.llm.tokens import text_lengths, shingle_hashes, shingles
from starloom.operators.joins import build_bloom_filter, skew_join
from starloom.sources.scratch import materialize, stored_step

SIMILARITY = 0.75
SHINGLE_WORDS = 5

# Maximum LSH false negative rate for a pair at the threshold; bands are as long as this allows.
_MISS_RATE = 1e-5
# A pair is verified unless its estimate lies this many standard errors below the threshold.
_STANDARD_ERRORS = 5


def find_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Two documents are linked if the Jaccard similarity of their ASCII-lowercased word shingles is at
    least ``similarity``. ``component_id`` is the smallest id in the component. A text with fewer
    than ``shingle_words`` words is one shingle. Null and blank texts have no shingles, are never
    linked and are all kept. Duplicate rows are linked, and exactly one row per component is kept.
    See ``corpus`` for the handling of null ids, other columns and empty tables.
    """
    corpus = Corpus.of(docs)
    components = _components(corpus, similarity, shingle_words).selectExpr(
        "row AS doc_id", "n_shingles", "root AS component_id", "row = root AS kept"
    )
    return corpus.with_ids(corpus.with_ids(components, "doc_id"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``find_near_duplicates`` marks as kept."""
    corpus = Corpus.of(docs)
    return corpus.without(
        _components(corpus, similarity, shingle_words).filter("row <> root")
    )


def rows_per_band(similarity: float) -> int:
    """Return the number of registers per LSH band, e.g. 5 (51 bands) for a similarity of 0.75."""
    valid_sizes = (
        r for r in range(1, 33) if (1 - similarity**r) ** (BUCKETS // r) <= _MISS_RATE
    )
    return max(valid_sizes, default=1)


@stored_step
def _components(corpus: Corpus, similarity: float, shingle_words: int) -> DataFrame:
    """Return each ``row`` with ``n_shingles`` and its component's smallest row id, the ``root``."""
    matcher = _matcher(similarity, shingle_words)
    schema = "row long, n_shingles long, digest binary, sketch binary"
    sketched = map_blocks(corpus.texts, partial(_sketch, shingle_words), schema)
    sketched = materialize(sketched, "sketches")
    by_digest = sketched.filter("n_shingles > 0").groupBy("digest", "sketch")
    distinct_sets = materialize(by_digest.agg(F.min("row").alias("node")), "sets")

    def with_sketch_and_text(nodes: DataFrame) -> DataFrame:
        candidates = build_bloom_filter(nodes, "node")(distinct_sets).join(
            nodes, "node"
        )
        candidates = candidates.selectExpr("node", "sketch", "node AS row")
        return corpus.with_texts(materialize(candidates, "wanted"))

    assign_buckets = partial(_assign_lsh_buckets, rows_per_band(similarity))
    members = map_blocks(
        distinct_sets.drop("digest"),
        assign_buckets,
        "bucket long, node long",
        payload="sketch",
    )
    roots = find_linked_components(members, with_sketch_and_text, matcher)
    components = distinct_sets.join(roots, "node", "left").selectExpr(
        "digest", "coalesce(root, node) AS root"
    )
    return skew_join(sketched, components, "digest", "left").selectExpr(
        "row", "n_shingles", "coalesce(root, row) AS root"
    )


def _sketch(shingle_words: int, block: pa.RecordBatch) -> Columns:
    hash_sets = shingle_hashes(
        [text.lower() for text in values(block, "text")], shingle_words
    )
    return {
        "row": block["row"],
        "n_shingles": [len(hashes) for hashes in hash_sets],
        "digest": [xxhash.xxh3_128_digest(hashes) for hashes in hash_sets],
        "sketch": [sketch.tobytes() for sketch in sketches(hash_sets)],
    }


def _assign_lsh_buckets(band_rows: int, block: pa.RecordBatch) -> Columns:
    keys = band_keys(_unpack_sketches(values(block, "sketch"))["registers"], band_rows)
    nodes = np.repeat(values(block, "node"), keys.shape[1])
    return {"bucket": keys.ravel().view(np.int64), "node": nodes}


def _matcher(similarity: float, shingle_words: int) -> Matcher:
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    threshold = Fraction(str(similarity))

    def filter_by_sketch(left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        a = _unpack_sketches(left)
        b = _unpack_sketches(right)
        min_sizes = np.minimum.outer(a["size"], b["size"])
        max_sizes = np.maximum.outer(a["size"], b["size"])
        estimate, buckets = estimate_jaccard(a, b)
        margin = (
            _STANDARD_ERRORS * np.sqrt(similarity * (1 - similarity) / buckets)
            + 1 / buckets
        )
        return (min_sizes / max_sizes >= similarity) & (estimate + margin >= similarity)

    def verify_jaccard(a: set, b: set) -> bool:
        overlap = len(a & b)
        return (
            overlap * threshold.denominator
            >= (len(a) + len(b) - overlap) * threshold.numerator
        )

    def filter_by_hashes(left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Compare shingle hashes, as sketches often can't reject pairs just below the threshold."""
        hash_sets = shingle_hashes(
            [text.lower() for text in (*left, *right)], shingle_words
        )
        a = hash_sets[: len(left)]
        b = hash_sets[len(left) :]
        overlap = _intersection_sizes(a, b)
        return (
            overlap / (np.add.outer(text_lengths(a), text_lengths(b)) - overlap)
            >= similarity
        )

    return Matcher(
        filter_by_sketch,
        lambda text: shingles(text.lower(), shingle_words),
        verify_jaccard,
        filter_by_hashes,
    )


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of every (left, right) pair of sets. No set may be empty."""
    elements, element_ids = np.unique(
        np.concatenate([*left, *right]), return_inverse=True
    )
    *left_id_sets, right_ids = np.split(element_ids, np.cumsum(text_lengths(left)))
    offsets = counts_to_offsets(text_lengths(right))[:-1]
    counts = np.empty((len(left), len(right)), np.int32)
    for row, left_ids in enumerate(left_id_sets):
        in_left = np.zeros(len(elements), bool)
        in_left[left_ids] = True
        counts[row] = np.add.reduceat(in_left[right_ids], offsets, dtype=np.int32)
    return counts


def _unpack_sketches(packed: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), SKETCH)


def run_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 0.75 Jaccard similarity on 5-word shingles, keeping the smallest id."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))
