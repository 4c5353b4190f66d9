"""The Bloom filter has no false negatives, even when saturated."""

import pytest

from starloom.operators.joins import BLOOM_FILTER_WORDS, build_bloom_filter


@pytest.mark.parametrize(
    "words, most", [(BLOOM_FILTER_WORDS, 1010), (256, 1500), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, words, most
):
    ids_df = spark.range(20_000).selectExpr("id", "string(id) AS key")
    filtered_df = build_bloom_filter(ids_df.filter("id % 20 = 0"), "key", words)(ids_df)
    assert (
        filtered_df.filter("id % 20 = 0").count() == 1000 <= filtered_df.count() <= most
    )
