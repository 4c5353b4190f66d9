"""Tests for the toxicity classifier: held-out accuracy, label leakage and edge cases."""

import math
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.llm.toxicity import (
    drop_toxic,
    run_toxicity,
    score_toxicity,
    train_toxicity,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_filtered,
    sort_rows,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.samples import create_df

LABEL_COLUMNS = "doc_id bigint, toxic int"
# A made-up insult.
TOXIC_TOKEN = "grrynch"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def lessons(spark):
    """Return 400 training documents and labels; every fourth has ``TOXIC_TOKEN`` and is toxic."""
    rng = random.Random(12)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    inserted_tokens = [
        TOXIC_TOKEN if is_toxic else generate_text(rng, 1) for _, is_toxic in labels
    ]
    texts = [
        f"{generate_text(rng, 30)} {token} {generate_text(rng, 9)}"
        for token in inserted_tokens
    ]
    edge_case_labels = [(0, 0), (1, 0), (2, None), (None, 1), (9999, 1)]
    return create_documents_df(spark, texts), create_df(
        spark, LABEL_COLUMNS, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(lessons):
    return train_toxicity(*lessons)


def test_features_are_scaled_by_their_log_count_ratios(model):
    ratios = model.vocabulary.ratios[model.vocabulary.features(TOXIC_TOKEN.encode())]
    assert ratios.max() == pytest.approx(math.log((101 / 102) / (1 / 302)))


def test_detects_uppercase_toxic_token_at_end_of_long_text(model):
    long_text = generate_text(random.Random(13), 50_000)
    assert (
        model.score(long_text.encode())
        < 0.5
        < model.score(f"{long_text} {TOXIC_TOKEN.upper()}".encode())
    )


def test_handles_edge_case_rows(spark, model):
    toxic_rows = [
        (6, f"you {TOXIC_TOKEN}", "web"),
        (None, TOXIC_TOKEN, None),
        (None, TOXIC_TOKEN, None),
    ]
    docs_df = create_edge_case_documents_df(spark, [*EDGE_CASE_ROWS, *toxic_rows])
    expected = [
        (row[0], model.score((row[1] or "").encode()))
        for row in [*EDGE_CASE_ROWS, *toxic_rows]
    ]
    assert sort_rows(score_toxicity(docs_df, model)) == sort_rows(expected)
    assert_filtered(drop_toxic(docs_df, model), EDGE_CASE_ROWS)
    assert score_toxicity(create_edge_case_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels, score",
    [([], 1 / 3), ([(1, 0), (2, 0), (7, 0)], 1 / 6), ([(4, 1), (6, 1)], 3 / 5)],
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, labels, score):
    model = train_toxicity(
        create_edge_case_documents_df(spark), create_df(spark, LABEL_COLUMNS, labels)
    )
    assert model.score(b"one") == model.score(b"") == pytest.approx(score)


def test_training_rows_limits_sample_size(lessons):
    model = train_toxicity(*lessons, training_rows=100)
    assert math.log(50) < model.vocabulary.ratios.max() < math.log(100)


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores = run_toxicity(spark, str(data_dir)).toPandas()
    assert len(scores) == pq.read_metadata(data_dir / "documents.parquet").num_rows
    assert (scores.held_out == scores.doc_id.map(is_held_out)).all()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )

    test_set = scores[scores.held_out].merge(
        pq.read_table(data_dir / "labels.parquet").to_pandas()
    )
    assert test_set[test_set.predicted == 1].toxic.mean() >= 0.95
    assert test_set[test_set.toxic == 1].predicted.mean() >= 0.8


def test_held_out_labels_do_not_leak_into_scores(spark, corpus_folder, tmp_path):
    labels = pq.read_table(f"{corpus_folder}/labels.parquet").to_pandas()
    labels.loc[labels.doc_id.map(is_held_out), "toxic"] = 1
    pq.write_table(pa.Table.from_pandas(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_folder}/documents.parquet")
    baseline_scores, relabeled_scores = (
        dict(run_toxicity(spark, str(data_dir)).select("doc_id", "score").collect())
        for data_dir in (corpus_folder, tmp_path)
    )
    assert relabeled_scores == pytest.approx(baseline_scores, abs=1e-4)
