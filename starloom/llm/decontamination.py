"""Find short benchmark items inside long documents, by size-partitioned MinHash containment search.

Jaccard similarity cannot detect an item in a text a thousand times its size, so the metric is
containment: the fraction of the item's shingles present in the document. As in Zhu et al., "LSH
Ensemble" (2016), the indexed sets are partitioned by size, and each partition is tuned to its
upper bound.

An item's MinHash sketch is its k smallest shingle hashes. A partition's k exceeds the number of
missing shingles allowed for its largest item, so a document that contains an item must match the
rest of the sketch, and there are no false negatives. For each partition, a document's sketch holds
all its hashes up to the largest one indexed there, regardless of document length. Hashes are
prefiltered against a bitmap of the index during the scan, and only candidate texts are read again.

A partial item, or a short item with one word changed, has low containment but is still leakage,
so a shared passage also counts as a match. At least half of a passage stays contiguous after a
one-word edit, so an extra partition indexes every n-gram of that length (the anchors). Passage
matching therefore has no false negatives either.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    expr,
    isnotnull,
    shiftright,
    sort_array,
)

from starloom.llm.blocks import Columns, map_blocks, values
from starloom.llm.corpus import Corpus, read_table
from starloom.llm.tokens import normalise_text, shingle_hashes, shingles
from starloom.operators.joins import skew_join
from starloom.sources.scratch import materialize, stored_step

CONTAINMENT = 0.75
SHINGLE_WORDS = 5
PASSAGE_WORDS = 13

# Extra hashes per sketch, so that a single common phrase does not produce a candidate.
_EXTRA_HASHES = 3
# The bitmap is sized in 64-bit words per indexed hash, and capped at 8 MB.
_BITMAP_WORDS_PER_HASH = 16
_MAX_BITMAP_WORDS = 2**20
_ANCHOR_PARTITION = -1


@dataclass(frozen=True)
class _ContainmentRule:
    """Criteria for deciding whether a document contains a benchmark item."""

    containment: float
    shingle_words: int
    passage_words: int | None

    def __post_init__(self) -> None:
        if not 0 < self.containment <= 1:
            raise ValueError("the containment must be above 0 and at most 1")
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError("a passage must have at least one word")

    @property
    def anchor_words(self) -> int:
        """The number of consecutive words guaranteed to match exactly in a shared passage."""
        return (self.passage_words + 1) // 2

    def may_lack(self, num_shingles: int) -> int:
        """Return how many of an item's shingles may be missing from a matching document."""
        return num_shingles - math.ceil(Fraction(str(self.containment)) * num_shingles)

    def hashes(self, block: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's shingle and anchor hashes as sorted, non-negative int64 arrays."""
        texts = [normalise_text(text) for text in values(block, "text")]

        def hash_ngrams(width: int) -> list[np.ndarray]:
            return [
                (hashes >> 1).view(np.int64) for hashes in shingle_hashes(texts, width)
            ]

        if self.passage_words is None:
            return [(hashes, hashes[:0]) for hashes in hash_ngrams(self.shingle_words)]
        return list(
            zip(hash_ngrams(self.shingle_words), hash_ngrams(self.anchor_words))
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the unhashed word shingles of the normalised text."""
        return shingles(normalise_text(text), self.shingle_words)

    def share_a_passage(self, text: bytes, item_text: bytes) -> bool:
        """Check whether a shared anchor extends to a full passage, forwards or backwards."""
        if self.passage_words is None:
            return False
        words = normalise_text(text).split()
        item_words = normalise_text(item_text).split()
        return self._extends(words, item_words) or self._extends(
            words[::-1], item_words[::-1]
        )

    def _extends(self, words: list[bytes], item: list[bytes]) -> bool:
        width = self.anchor_words
        span = self.passage_words + 1
        anchor_positions = defaultdict(list)
        for start in range(len(item) - self.passage_words + 1):
            anchor_positions[tuple(item[start : start + width])].append(start)
        return any(
            _fuzzy_prefix_length(words[i : i + span], item[start : start + span])
            >= self.passage_words
            for i in range(len(words) - self.passage_words + 1)
            for start in anchor_positions.get(tuple(words[i : i + width]), ())
        )


def _fuzzy_prefix_length(
    a: list[bytes], b: list[bytes], allow_edit: bool = True
) -> int:
    """Count matching prefix words, allowing one substitution, insertion or deletion."""
    prefix_len = next(
        (pos for pos, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    edits = [(1, 1), (1, 0), (0, 1)] if allow_edit else []
    return prefix_len + max(
        (
            _fuzzy_prefix_length(a[prefix_len + i :], b[prefix_len + j :], False)
            for i, j in edits
        ),
        default=0,
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: float = CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Flag the documents that contain benchmark items.

    Returns one row per document with ``doc_id``, ``contaminated``, the matched ``item_ids`` and the
    maximum ``containment``. Clean documents have an empty list and null containment.

    A document contains an item (``item_id``, ``text``) if at least the ``containment`` fraction of
    the item's distinct word shingles appears anywhere in it, ignoring case, Unicode normalisation
    form and ASCII punctuation. Regardless of containment, it also matches if it has
    ``passage_words`` consecutive words of the item, allowing one word to be substituted, inserted
    or deleted between them. Set ``passage_words`` to None to disable passage matching.

    Null and blank texts never match. An item shorter than a shingle only matches documents with
    exactly the same words. Duplicate documents are evaluated independently; item ids are
    deduplicated and null item ids omitted. For other columns and empty tables, see ``corpus``.
    """
    corpus = Corpus.of(docs)
    items = Corpus.of(benchmark, "item_id")
    rule = _ContainmentRule(containment, shingle_words, passage_words)
    matches = items.with_ids(_leaks(corpus, items, rule), "item")
    matches = matches.groupBy("row").agg(
        sort_array(collect_set("item")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return corpus.ids.join(matches, "row", "left").select(
        "doc_id",
        isnotnull("containment").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: float = CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` that ``detect_contamination`` would not flag."""
    corpus = Corpus.of(docs)
    items = Corpus.of(benchmark, "item_id")
    return corpus.without(
        _leaks(
            corpus, items, _ContainmentRule(containment, shingle_words, passage_words)
        )
    )


@stored_step
def _leaks(corpus: Corpus, items: Corpus, rule: _ContainmentRule) -> DataFrame:
    """Return the verified (``row``, ``item``) matches with their exact ``containment``."""
    candidates = corpus.with_texts(_candidates(corpus, items, rule))
    verified = map_blocks(
        candidates,
        partial(_verify_candidates, rule),
        "row long, item long, containment double",
    )
    return verified.filter("containment IS NOT NULL")


@stored_step
def _candidates(corpus: Corpus, items: Corpus, rule: _ContainmentRule) -> DataFrame:
    """Return the document-item pairs that share enough sketch hashes, with the ``item_text``."""
    schema = "partition int, hash long, item long, required int"
    index = materialize(
        map_blocks(items.texts, partial(_sketch_items, rule), schema), "index"
    )
    ceilings = dict(index.groupBy("partition").agg(F.max("hash")).collect())
    sketch_block = partial(_sketch_documents, rule, ceilings, _build_bitmap(index))
    probes = map_blocks(
        corpus.texts, sketch_block, "row long, partition int, hash long"
    )
    matches = skew_join(probes, index, ["partition", "hash"]).groupBy(
        "row", "item", "required"
    )
    pairs = matches.count().filter("count >= required").select("row", "item").distinct()
    item_texts = items.texts.selectExpr("row AS item", "binary(text) AS item_text")
    return skew_join(pairs, item_texts, "item")


def _build_bitmap(index: DataFrame) -> np.ndarray:
    """Build a bitmap prefilter with a bit set for each indexed hash.

    A very large index saturates the bitmap, which slows the search but does not reduce recall.
    """
    bitmap = np.zeros(
        min(index.count() * _BITMAP_WORDS_PER_HASH + 1, _MAX_BITMAP_WORDS), np.int64
    )
    by_word = index.groupBy(shiftright("hash", 6) % len(bitmap))
    indices, bits = (
        by_word.agg(expr("bit_or(shiftleft(1L, int(hash & 63)))")).toArrow().columns
    )
    bitmap[indices.to_numpy()] = bits.to_numpy()
    return bitmap


def _sketch_items(rule: _ContainmentRule, block: pa.RecordBatch) -> Columns:
    """Build the sketch and anchor index entries for a block of items.

    Partition p holds the items whose shingle count has bit length p.
    """
    partitions = []
    sketches = []
    required_matches = []
    for hashes, anchors in rule.hashes(block):
        partitions.append(len(hashes).bit_length())
        sketches.append(
            hashes[: rule.may_lack(2 ** partitions[-1] - 1) + _EXTRA_HASHES]
        )
        required_matches.append(len(sketches[-1]) - rule.may_lack(len(hashes)))
        partitions.append(_ANCHOR_PARTITION)
        sketches.append(anchors)
        required_matches.append(1)
    sizes = [len(sketch) for sketch in sketches]
    return {
        "partition": np.repeat(partitions, sizes),
        "hash": np.concatenate(sketches),
        "item": np.repeat(values(block, "row").repeat(2), sizes),
        "required": np.repeat(required_matches, sizes),
    }


def _sketch_documents(
    rule: _ContainmentRule,
    ceilings: dict[int, int],
    bitmap: np.ndarray,
    block: pa.RecordBatch,
) -> Columns:
    doc_hashes = [np.concatenate(hash_arrays) for hash_arrays in rule.hashes(block)]
    hashes = np.concatenate(doc_hashes)
    rows = np.repeat(values(block, "row"), [len(h) for h in doc_hashes])
    bitmap_hits = np.flatnonzero(
        bitmap[(hashes >> 6) % len(bitmap)] >> (hashes & 63) & 1
    )
    hashes = hashes[bitmap_hits]
    rows = rows[bitmap_hits]
    partitions, max_hashes = (
        np.array(list(part), np.int64) for part in (ceilings, ceilings.values())
    )
    hash_idx, partition_idx = np.nonzero(hashes[:, None] <= max_hashes)
    return {
        "row": rows[hash_idx],
        "partition": partitions[partition_idx],
        "hash": hashes[hash_idx],
    }


def _verify_candidates(rule: _ContainmentRule, block: pa.RecordBatch) -> Columns:
    get_doc_shingles = lru_cache(maxsize=1)(rule.shingles)
    scores = []
    for text, item_text in zip(values(block, "text"), values(block, "item_text")):
        item_shingles = rule.shingles(item_text)
        overlap = len(item_shingles & get_doc_shingles(text))
        meets_threshold = len(item_shingles) - overlap <= rule.may_lack(
            len(item_shingles)
        )
        scores.append(
            overlap / len(item_shingles)
            if meets_threshold or rule.share_a_passage(text, item_text)
            else None
        )
    return {"row": block["row"], "item": block["item"], "containment": scores}


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run contamination detection on the documents and benchmark tables in ``data_dir``."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark)
