"""Tests for PII detection: base spans against reference regexes, plus weakly supervised spans.

All names, numbers and addresses here are synthetic test data.
"""

import random
import re

import pytest

from starloom.llm import pii
from starloom.llm.weak_supervision import (
    fit_reliabilities,
    vote_log_odds,
    with_classifier_log_odds,
)
from tests.llm.brute_force import BASE_PATTERNS, find_base_spans
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    sort_rows,
    create_documents_df,
    create_edge_case_documents_df,
    sha256,
)
from tests.plans import get_physical_plan
from tests.samples import create_df

VOTERS = ["good", "fair", "poor"]


def detect_base_spans(docs_df):
    return [
        (doc_id, [span[:3] for span in spans if span.base])
        for doc_id, spans in pii.detect_pii(docs_df).collect()
    ]


def test_base_spans_match_regex_reference_on_adversarial_and_edge_case_rows(spark):
    rng = random.Random(15)
    fragments = [
        *"@@..--  ++()_a019\n\U0001f600é",
        "a@b.c",
        "10.0.0.1",
        "256",
        "0" * 30,
        "+44 20 7946",
    ]
    fragments += ["4111 1111 1111 1111", "378282246310005", "255.255", "000000000000"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "1 " * 100_000, "a@" + "b." * 50_000, "+1" + "-" * 100_000]
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, "a@b.c", None)] * 2,
        *((100, text, None) for text in texts),
    ]
    expected = [(doc_id, find_base_spans(text or "")) for doc_id, text, _ in rows]
    assert {kind for _, spans in expected for kind, *_ in spans} == set(BASE_PATTERNS)
    assert sort_rows(
        detect_base_spans(create_edge_case_documents_df(spark, rows))
    ) == sort_rows(expected)


def test_weak_supervision_adds_pii_spans_without_false_positives(spark):
    expected = {
        "Dear Maria Lindqvist, welcome": [("name", "Maria Lindqvist")],
        "we met Peter Vossberg at noon": [("name", "Peter Vossberg")],
        "call me on (415) 555-0132 today": [("phone", "(415) 555-0132")],
        "her SSN is 219-09-9999.": [("ssn", "219-09-9999")],
        "IBAN: DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00")],
        "he lives at 12 Quarry Hill Road, upstairs": [
            ("address", "12 Quarry Hill Road")
        ],
        "write to jo.k [at] example [dot] org": [
            ("email", "jo.k [at] example [dot] org")
        ],
        "call +1 (415) 555-0132": [],
        "part number 015-555-0132 is sold out": [],
        "the Central Library opens in 12 Short Weeks": [],
        "serial 666-09-9999 and code DE00 3704 0044 0532 0130 00": [],
        "my card 4111 1111 1111 1112 and host 10.0.0.256": [],
    }
    texts = list(expected)
    actual = {
        texts[doc_id]: [
            (s.kind, texts[doc_id][s.start : s.end]) for s in spans if not s.base
        ]
        for doc_id, spans in pii.detect_pii(create_documents_df(spark, texts)).collect()
    }
    assert actual == expected


def test_handles_empty_corpus(spark):
    assert pii.detect_pii(create_edge_case_documents_df(spark, [])).isEmpty()


def test_texts_are_scanned_once_without_python_udfs(spark, corpus_folder):
    docs_df = spark.read.parquet(f"{corpus_folder}/documents.parquet")
    plan = get_physical_plan(
        pii._find_candidates(docs_df.selectExpr("doc_id AS row", "text"))
    )
    assert not re.search("Python|Arrow|Pandas", plan)
    assert plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1


def test_run_personal_data_counts_and_digests_match_brute_force(
    spark, corpus_folder, corpus_texts
):
    results = pii.run_personal_data(spark, corpus_folder).orderBy("doc_id").collect()
    for row, text in zip(results, corpus_texts, strict=True):
        spans = find_base_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS]
        assert row[1:6] == (*counts, sha256(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert (
        sum(bool(row.spans) and not any(row[1:5]) for row in results)
        <= len(results) / 200
    )


@pytest.fixture(scope="module")
def ballots(spark):
    """Simulate votes from labelers with 95%, 80% and 60% accuracy, each with 70% coverage."""
    rng, rows = random.Random(16), []
    for _ in range(200_000):
        label = rng.choice([1, -1])
        predictions = [
            label if rng.random() < accuracy else -label
            for accuracy in (0.95, 0.8, 0.6)
        ]
        votes = [prediction * (rng.random() < 0.7) for prediction in predictions]
        rows.append((0, label, label * rng.randint(1, 30), *votes))
    return create_df(
        spark, "task int, truth int, word int, good int, fair int, poor int", rows
    )


def test_recovers_labeler_accuracies_without_ground_truth(ballots):
    accuracies = fit_reliabilities(ballots.drop("truth"), "task", VOTERS)
    assert accuracies == {0: pytest.approx([0.95, 0.8, 0.6], abs=0.03)}


def test_classifier_labels_rows_where_all_labelers_abstain(ballots):
    log_odds = vote_log_odds(fit_reliabilities(ballots, "task", VOTERS), "task", VOTERS)
    scored_df = with_classifier_log_odds(
        ballots.withColumn("voted", log_odds), "voted", ["word"]
    )
    abstained_counts_df = scored_df.where("voted = 0").selectExpr(
        "count(*)", "count_if(learned * truth > 0)"
    )
    num_rows, num_correct = abstained_counts_df.first()
    assert num_correct == num_rows > 3000
