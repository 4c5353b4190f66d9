"""Mix sources to target weights using hash-based sampling, without sorting any documents.

Each source is repeated for as many full epochs as fit in its target. The remainder is sampled from
the documents whose hash is below a threshold. The threshold is found by summing word counts per
source and hash bucket, then refining the bucket that crosses the target until it has one document.

The hashes do not depend on the budget, so samples for different budgets are nested: a smaller mix
is always a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from starloom.llm.corpus import Corpus, read_table
from starloom.llm.tokens import WORD_PATTERN
from starloom.operators.frames import union_all
from starloom.operators.joins import skew_join
from starloom.operators.ranking import rank_globally
from starloom.sources.scratch import materialize, stored_step

WEIGHT_CYCLE = (1, 2, 3)
MAX_EPOCHS = 3

_HASH_BITS = 60
_BUCKET_BITS = 12

Weights = Mapping[str | None, float] | Sequence[float]


def build_mix_plan(
    docs: DataFrame,
    weights: Weights = WEIGHT_CYCLE,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the number of ``copies`` and sampled words (``taken``) per document and ``budget``.

    Also returns ``doc_id``, ``source``, ``size`` in words, ``source_size`` and the source's
    ``target``. A budget is a multiple of the total word count, allocated to sources by ``weights``:
    either a mapping, where missing sources have weight 0, or a sequence cycled over the sources in
    code point order. Targets are capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources. Each source ends up within half a document of its target.

    Null is treated as a source and sorts last. Null and blank texts have size 0, and a source with
    only such texts is not sampled. Duplicate rows are counted and sampled independently. The mix is
    deterministic for the same rows and ``seed``. See ``corpus`` for the handling of null ids, other
    columns and empty tables.
    """
    corpus = Corpus.of(docs)
    sized = _sizes(corpus, seed)
    plan = _with_copy_counts(
        sized, _cuts(sized, _targets(sized, weights, budgets, max_epochs))
    ).selectExpr(
        "row AS doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
        "budget",
    )
    return corpus.with_ids(plan, "doc_id")


def mix_sources(
    docs: DataFrame,
    weights: Weights = WEIGHT_CYCLE,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs``, each repeated by its copy count from ``build_mix_plan``.

    Texts are joined only with the per-source thresholds, so no text is shuffled as long as that
    table is small enough to broadcast.
    """
    corpus = Corpus.of(docs)
    sized = _sizes(corpus, seed)
    thresholds = _cuts(sized, _targets(sized, weights, [budget], max_epochs))
    sampled = _with_copy_counts(_with_sampling_hash(corpus, seed), thresholds).filter(
        "copies > 0"
    )
    return corpus.restored(
        sampled.withColumn("copy", explode(sequence(lit(1), "copies")))
    )


def _with_sampling_hash(corpus: Corpus, seed: int) -> DataFrame:
    sampling_hash = shiftrightunsigned(xxhash64("row", lit(seed)), 64 - _HASH_BITS)
    return corpus.rows.withColumns(
        {"source": corpus.column("source"), "hash": sampling_hash}
    )


@stored_step
def _sizes(corpus: Corpus, seed: int) -> DataFrame:
    n_words = regexp_count(corpus.text, lit(WORD_PATTERN)).cast("long")
    return _with_sampling_hash(corpus, seed).select(
        "row", "source", "hash", n_words.alias("size")
    )


def _with_copy_counts(hashed: DataFrame, thresholds: DataFrame) -> DataFrame:
    joined = skew_join(hashed, thresholds, "source", nulls_match=True)
    return joined.withColumn("copies", expr("epochs + if(hash < threshold, 1, 0)"))


@stored_step
def _targets(
    sized: DataFrame, weights: Weights, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the ``target`` per budget and source, as full ``epochs`` plus ``wanted`` words."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = rank_globally(sources, [asc_nulls_last("source")]).select(
        "source",
        "source_size",
        _source_weight(weights).alias("weight"),
        (col("source_size") * max_epochs).alias("limit"),
    )
    sources = materialize(sources, "sources")
    targets = union_all(
        sources.select(
            "source",
            "source_size",
            lit(float(budget)).alias("budget"),
            least(
                col("weight") * _solve_words_per_weight(sources, budget), "limit"
            ).alias("target"),
        )
        for budget in set(budgets)
    )
    words = "bigint(round(target))"
    size = "greatest(source_size, 1)"
    return targets.selectExpr(
        "*", f"{words} div {size} AS epochs", f"{words} % {size} AS wanted"
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return lit([float(weight) for weight in weights])[weight_index]


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit weight that meet the budget under source limits (water-filling)."""
    rate = 0.0
    while True:
        is_capped = col("limit") <= col("weight") * rate
        remaining = F.sum("source_size") * budget - F.sum(
            when(is_capped, col("limit")).otherwise(0)
        )
        next_rate = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


@stored_step
def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the hash ``threshold`` that samples each target's ``wanted`` words, or null if none."""
    join_keys = ["budget", "source"]
    searches = targets.filter("wanted > 0").selectExpr(
        *join_keys, "wanted", "0L AS parent"
    )
    thresholds = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = materialize(
            _find_boundary_buckets(sized, searches, shift), "boundaries"
        )
        is_final = (col("documents") == 1) | lit(shift == 0)
        nearest_edge = shiftleft(expr("bucket + if(2 * wanted > words, 1, 0)"), shift)
        thresholds.append(
            boundaries.filter(is_final).select(
                *join_keys, nearest_edge.alias("threshold")
            )
        )
        searches = boundaries.filter(~is_final).selectExpr(
            *join_keys, "wanted", "bucket AS parent"
        )
        if searches.isEmpty():
            break
    return skew_join(
        targets, union_all(thresholds), join_keys, "left", nulls_match=True
    )


def _find_boundary_buckets(
    sized: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Return the sub-bucket of each ``parent`` where the running word count crosses ``wanted``."""
    bucket = shiftright("hash", shift)
    bucketed = sized.filter("size > 0").select(
        "source",
        "size",
        bucket.alias("bucket"),
        shiftright(bucket, _BUCKET_BITS).alias("parent"),
    )
    histogram = (
        skew_join(bucketed, searches, ["source", "parent"], nulls_match=True)
        .groupBy("budget", "source", "wanted", "bucket")
        .agg(F.sum("size").alias("words"), count("*").alias("documents"))
    )
    # Each window partition holds one histogram, so its size is bounded regardless of source size.
    window = Window.partitionBy("budget", "source").orderBy("bucket")
    preceding_words = F.sum("words").over(window) - col("words")
    remaining = histogram.withColumn("wanted", col("wanted") - preceding_words)
    return remaining.filter("wanted >= 0 AND wanted < words")


def run_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix matching the corpus's total word count, cycling source weights through 1, 2, 3."""
    return build_mix_plan(read_table(spark, data_dir, "documents")).drop("budget")
