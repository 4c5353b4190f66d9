"""Train without ground truth, using labelers that vote 1, -1 or 0 (abstain).

The label model follows Ratner et al., "Data Programming" (2016): it assumes equal class priors and
conditionally independent labelers, each with its own reliability (its accuracy when it votes).
Expectation-maximisation (EM) estimates the reliabilities from agreement between labelers. The
resulting probabilistic labels train a classifier, which can use features that no labeler covers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    tanh,
    when,
    xxhash64,
)

from starloom.sources.scratch import materialize

# Prior on labeler reliability, as pseudo-counts: 18 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 18, 20
# Labelers with correlated errors agree even when wrong, so agreement must not imply certainty.
_MAX_RELIABILITY = 0.99
_MAX_ITERATIONS = 500
# Hash buckets per feature, few enough for one task to aggregate the weights for a broadcast.
_WEIGHTS_PER_FEATURE = 2**16


def fit_reliabilities(
    df: DataFrame, task_col: str, labelers: Sequence[str]
) -> dict[object, list[float]]:
    """Estimate each labeler's reliability for each value of the low-cardinality ``task_col``.

    Spark counts the vote patterns over all rows. EM needs only these counts, of which there are at
    most ``3 ** len(labelers)`` per task.
    """
    patterns: dict[object, dict[tuple[int, ...], int]] = {}
    for task, *votes, count in sorted(
        df.groupBy(task_col, *labelers).count().collect()
    ):
        patterns.setdefault(task, {})[tuple(votes)] = count
    return {
        task: _maximise_likelihood(counts, len(labelers))
        for task, counts in patterns.items()
    }


def vote_log_odds(
    reliabilities: Mapping[object, Sequence[float]],
    task_col: str,
    labelers: Sequence[str],
) -> Column:
    """Return each row's log odds under the label model."""
    cases = (
        when(
            col(task_col) == task,
            sum(col(c) * _logit(r) for c, r in zip(labelers, rates)),
        )
        for task, rates in reliabilities.items()
    )
    return coalesce(*cases, lit(0.0))


def feature_index(*cols: Column | str) -> Column:
    """Hash the given columns to an index into the classifier's weights."""
    return pmod(xxhash64(*cols), lit(_WEIGHTS_PER_FEATURE))


def with_classifier_log_odds(
    df: DataFrame, log_odds: str, features: Iterable[str]
) -> DataFrame:
    """Fit a logistic classifier to the label model's ``log_odds``; add its log odds as ``learned``.

    ``features`` names columns built with ``feature_index``. Boosting takes one regularised Newton
    step per feature, in order, so each step is a single aggregation. Rows where all labelers
    abstain or the votes are tied are excluded from training.
    """
    df = df.withColumn("learned", lit(0.0))
    target = sigmoid(col(log_odds))
    predicted = sigmoid(col("learned"))
    newton_step = F.sum(target - predicted) / (F.sum(predicted * (1 - predicted)) + 1)
    for feature in features:
        weights = (
            df.filter(col(log_odds) != 0)
            .groupBy(feature)
            .agg(newton_step.alias("_weight"))
        )
        df = df.join(
            broadcast(materialize(weights.coalesce(1), "weights")), feature, "left"
        )
        df = df.withColumn("learned", expr("learned + coalesce(_weight, 0)")).drop(
            "_weight"
        )
    return df


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return (1 + tanh(log_odds / 2)) / 2


def _maximise_likelihood(
    patterns: Mapping[tuple[int, ...], int], n_labelers: int
) -> list[float]:
    # Single-vote patterns carry no information about agreement and would only slow convergence.
    overlaps = {
        votes: count for votes, count in patterns.items() if sum(map(abs, votes)) > 1
    }
    rates = [_PRIOR_RIGHT / _PRIOR_VOTES] * n_labelers
    for _ in range(_MAX_ITERATIONS):
        correct, total = [float(_PRIOR_RIGHT)] * n_labelers, [_PRIOR_VOTES] * n_labelers
        for votes, count in overlaps.items():
            log_odds = sum(vote * _logit(rate) for vote, rate in zip(votes, rates))
            for labeler, vote in enumerate(votes):
                if vote:
                    correct[labeler] += count / (1 + math.exp(-vote * log_odds))
                    total[labeler] += count
        prev, rates = rates, [
            min(max(c / n, 0.5), _MAX_RELIABILITY) for c, n in zip(correct, total)
        ]
        if math.dist(prev, rates) < 1e-7:
            break
    return rates


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
