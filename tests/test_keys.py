"""Surrogate key uniqueness, and the consistency and shuffle size of recommendations using them."""

import pytest
from pyspark.sql import functions as F

from starloom.models import recommendations
from starloom.operators import keys
from tests.compare import rows
from tests.plans import measure_shuffle


@pytest.fixture(scope="module")
def purchases(spark):
    """Return one 8-item order for each of 2,000 buyers, using a small catalog so pairs repeat."""
    return spark.range(16_000, numPartitions=2).selectExpr(
        "md5(string(id div 8)) AS customer_unique_id",
        "md5(string(-(id div 8))) AS order_id",
        "md5(string(pmod(hash(id), 150))) AS product_id",
    )


def test_surrogate_keys_are_unique_despite_hash_collisions(spark, monkeypatch):
    original_hash = keys._hash
    monkeypatch.setattr(
        keys, "_hash", lambda name, seed: original_hash(name, seed) % (1000**seed)
    )
    ids_df = spark.range(2000).selectExpr("string(id) AS name")
    assert ids_df.select(keys.surrogate_key(ids_df)).distinct().count() == 2000


def test_recommendations_limit_shuffle_size_and_match_across_execution_paths(
    spark, purchases, monkeypatch
):
    results = []
    shuffle = measure_shuffle(
        spark, lambda: results.extend(rows(recommendations.recommend(purchases)))
    )
    assert len(results) == 20_000
    assert shuffle.size < 7_000_000

    monkeypatch.setattr(recommendations, "ONE_TASK_DEPTH", 17)
    monkeypatch.setattr(recommendations, "POPULAR_PRODUCTS", 40)
    assert rows(recommendations.recommend(purchases)) == results
