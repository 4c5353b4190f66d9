"""Score toxicity with a linear classifier over character n-grams, scaled by naive Bayes ratios.

The model follows Wang and Manning, "Baselines and Bigrams" (2012). Each feature is a binary n-gram
indicator multiplied by the n-gram's log-count ratio between toxic and non-toxic documents, so
logistic regression needs only small coefficients for discriminative n-grams. N-gram counting,
feature selection and model fitting all run in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    crc32,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.llm.arrays import distinct
from starloom.llm.blocks import Columns, map_batches, map_blocks, values
from starloom.llm.corpus import Corpus, read_table
from starloom.operators.joins import broadcast_if_small
from starloom.sources.scratch import materialize, scratch_scope, stored_step

THRESHOLD = 0.5
TRAINING_ROWS = 500_000
MAX_FEATURES = 50_000
SHORTEST_GRAM, LONGEST_GRAM = 3, 6

_HASH_BITS = 22
_MULTIPLIER = np.uint32(0x9E3779B1)
# G-test critical value for independence between an n-gram and the label, at p = 1e-5.
_SIGNIFICANCE_THRESHOLD = 19.5
# On large training sets, even a weakly associated common n-gram is significant, although its scaled
# feature is near 0. Also require an n-gram to be twice as frequent in one class as in the other.
_MIN_LOG_RATIO = math.log(2)
_EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class Vocabulary:
    """A model's n-gram hashes in ascending order, with their log-count ratios."""

    grams: np.ndarray
    ratios: np.ndarray

    def features(self, text: bytes) -> np.ndarray:
        """Return the vocabulary indices of the n-grams that occur in ``text``."""
        hashes = _char_ngram_hashes(text)
        return np.searchsorted(self.grams, distinct(hashes[self._known.take(hashes)]))

    @cached_property
    def _known(self) -> np.ndarray:
        mask = np.zeros(2**_HASH_BITS, bool)
        mask[self.grams] = True
        return mask


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier whose ``weights`` are the log-count ratios times their coefficients."""

    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    def score(self, text: bytes) -> float:
        """Return the probability that ``text`` is toxic."""
        log_odds = self.intercept + self.weights[self.vocabulary.features(text)].sum()
        return (1 + math.tanh(log_odds / 2)) / 2


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Train a classifier on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    If there are more than ``training_rows`` labels, they are hash-sampled down to about that size.
    The model keeps at most ``max_features`` n-grams, ranked by significance. ``penalty`` is the L2
    regularisation strength.

    Labels with a null id or value are ignored. Examples are deduplicated by id and by text, and are
    toxic if any duplicate is labelled toxic. If no n-gram is significant (for example, with a single
    class or no labels), every text's score is the smoothed fraction of toxic examples.
    """
    with scratch_scope():
        examples = _examples(docs, labels, training_rows)
        total, n_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
        n_clean = total - n_toxic
        vocabulary = _select_ngrams(examples, n_toxic, n_clean, max_features)
        if not len(vocabulary.grams):
            return ToxicityModel(
                vocabulary, np.zeros(0), math.log((n_toxic + 1) / (n_clean + 2))
            )

        schema = StructType().add("label", "integer").add("features", VectorUDT())
        vectors = map_blocks(examples, partial(_vectorise, vocabulary), schema)
        vectors = materialize(vectors, "vectors").coalesce(
            math.ceil(total / _EXAMPLES_PER_TASK)
        )
        # Standardising the features would undo the naive Bayes scaling.
        regression = LogisticRegression(
            regParam=penalty / total, standardization=False, maxIter=50
        )
        model = regression.fit(vectors)
        weights = model.coefficients.toArray() * vocabulary.ratios
        return ToxicityModel(vocabulary, weights, model.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id`` and a toxicity ``score`` from 0 to 1 for its full text.

    Rows are scored independently on their text alone, so duplicate rows get the same score and
    empty input returns no rows. Null text is treated as empty and scored by the intercept.
    """
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    schema = StructType([texts.schema["doc_id"]]).add("score", "double")

    def score_block(block: pa.RecordBatch) -> Columns:
        return {
            "doc_id": block["doc_id"],
            "score": list(map(model.score, values(block, "text"))),
        }

    return map_blocks(texts, score_block, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``. See ``score_toxicity`` for edge cases."""
    corpus = Corpus.of(docs)
    scores = score_toxicity(corpus.texts.toDF("doc_id", "text"), model).toDF(
        "row", "score"
    )
    return corpus.without(
        materialize(scores.filter(col("score") >= threshold), "toxic")
    )


def _char_ngram_hashes(text: bytes) -> np.ndarray:
    """Hash all character n-grams of the lowercased text, padded with a space at each end."""
    normalised = f" {text.decode(errors='replace').lower()} ".replace("\n", " ")
    code_points = np.frombuffer(normalised.encode("utf-32-le"), "<u4")
    hashes = [code_points * _MULTIPLIER]
    for offset in range(1, LONGEST_GRAM):
        hashes.append((hashes[-1][:-1] + code_points[offset:]) * _MULTIPLIER)
    return np.concatenate(hashes[SHORTEST_GRAM - 1 :]) >> (32 - _HASH_BITS)


@stored_step
def _examples(docs: DataFrame, labels: DataFrame, training_rows: int) -> DataFrame:
    """Join a hash sample of the labels to their documents and deduplicate by text."""
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).cast("int").alias("label")
    )
    max_label = F.max("label").alias("label")
    labels = materialize(labels.dropna().groupBy("doc_id").agg(max_label), "labels")
    is_sampled = pmod(xxhash64("doc_id"), lit(max(labels.count(), 1))) < training_rows
    sampled_labels = broadcast_if_small(labels.filter(is_sampled), 2 * TRAINING_ROWS)
    texts = docs.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    return texts.join(sampled_labels, "doc_id").groupBy("text").agg(max_label)


def _select_ngrams(
    examples: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> Vocabulary:
    """Select the most discriminative n-grams with a G-test on per-class document frequencies."""
    counts = map_batches(examples, _count_ngrams, "gram int, clean long, toxic long")
    counts = counts.groupBy("gram").sum("clean", "toxic").toDF("gram", "clean", "toxic")
    toxic, clean = col("toxic"), col("clean")
    per_class_log_lik = _log_likelihood(toxic, n_toxic) + _log_likelihood(
        clean, n_clean
    )
    g_statistic = 2 * (
        per_class_log_lik - _log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    ratio = log((toxic + 1) / (n_toxic + 2)) - log((clean + 1) / (n_clean + 2))
    is_discriminative = (g_statistic >= _SIGNIFICANCE_THRESHOLD) & (
        F.abs(ratio) >= _MIN_LOG_RATIO
    )
    ranked = counts.filter(is_discriminative).orderBy(g_statistic.desc(), "gram")
    top = (
        ranked.limit(max_features)
        .select("gram", ratio.alias("ratio"))
        .toArrow()
        .sort_by("gram")
    )
    return Vocabulary(top["gram"].to_numpy().astype(np.uint32), top["ratio"].to_numpy())


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the observed rate."""
    counts = successes, trials - successes
    return sum(when(n > 0, n * log(n / max(trials, 1))).otherwise(0) for n in counts)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros((2, 2**_HASH_BITS), np.int32)
    for batch in batches:
        for text, label in zip(values(batch, "text"), values(batch, "label")):
            counts[label][distinct(_char_ngram_hashes(text))] += 1
    seen_hashes = np.flatnonzero(counts[0] | counts[1])
    yield {
        "gram": seen_hashes,
        "clean": counts[0][seen_hashes],
        "toxic": counts[1][seen_hashes],
    }


def _vectorise(vocabulary: Vocabulary, block: pa.RecordBatch) -> Columns:
    indices = map(vocabulary.features, values(block, "text"))
    vectors = (
        SparseVector(len(vocabulary.grams), idx, vocabulary.ratios[idx])
        for idx in indices
    )
    return {
        "label": block["label"],
        "features": list(map(VectorUDT().serialize, vectors)),
    }


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels and score all documents."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
    return score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
