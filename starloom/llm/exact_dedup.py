"""Exact deduplication by most-significant-digit radix partitioning, without a content hash.

Each pass splits every group of documents by their next chunk of bytes. Singleton groups are unique
documents and are pruned; a group whose texts are fully consumed is a group of duplicates. The chunk
size grows geometrically, so the pass count is logarithmic in the length of the longest duplicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    substr,
    substring,
)

from starloom.llm.corpus import Corpus, read_table
from starloom.operators.frames import union_all
from starloom.operators.joins import skew_join
from starloom.sources.scratch import materialize, stored_step

INITIAL_CHUNK_BYTES = 64
_CHUNK_GROWTH_FACTOR = 16


def find_exact_duplicates(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``carry`` columns per document.

    Among byte-identical texts, the one with the largest id is kept. Null and empty texts form one
    group. Duplicate rows are counted separately, and exactly one row per group is kept. See
    ``corpus`` for the handling of null ids, other columns and empty tables.
    """
    corpus = Corpus.of(docs, largest_wins=True)
    canonical_row = coalesce("group", "row")
    result = corpus.rows.join(_copies(corpus), "row", "left").select(
        corpus.id,
        canonical_row.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (col("row") == canonical_row).alias("kept"),
        *map(corpus.column, carry),
    )
    return corpus.with_ids(result, "keep_id")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``find_exact_duplicates`` marks as kept."""
    corpus = Corpus.of(docs, largest_wins=True)
    return corpus.without(_copies(corpus).filter("row <> group"))


@stored_step
def _copies(corpus: Corpus) -> DataFrame:
    """Return each duplicated ``row`` with its ``group`` (the largest row id) and ``group_size``."""
    text_bytes = col("text").cast("binary")
    width = INITIAL_CHUNK_BYTES

    # Length and prefix rule out most documents before any full text is shuffled.
    prefixes = corpus.texts.select(
        "row",
        length(text_bytes).alias("group"),
        substring(text_bytes, 1, width).alias("rest"),
    )
    candidates = _split(materialize(prefixes, "heads"), width).drop("rest")
    suffixes = corpus.with_texts(candidates).withColumn(
        "rest", substr(text_bytes, lit(width + 1))
    )
    levels = [materialize(suffixes.drop("text"), "rests")]

    while not (pending := levels[-1].filter("length(rest) > 0")).isEmpty():
        width *= _CHUNK_GROWTH_FACTOR
        levels.append(_split(pending, width))
    return union_all(levels).filter("length(rest) = 0").drop("rest")


@stored_step
def _split(members: DataFrame, width: int) -> DataFrame:
    """Split the groups by the next ``width`` bytes of ``rest`` and drop singleton groups."""
    members = members.selectExpr(
        "row",
        "group",
        f"substr(rest, 1, {width}) AS digit",
        f"substr(rest, {width + 1}) AS rest",
    )
    subgroups = members.groupBy("group", "digit").agg(
        F.max("row").alias("last"), count("*").alias("group_size")
    )
    candidates = skew_join(
        members, subgroups.filter("group_size > 1"), ["group", "digit"]
    )
    return candidates.selectExpr("row", "last AS group", "group_size", "rest")


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by identical text and flag the row to keep in each group."""
    digest = sha2(coalesce("text", lit("")), 256)
    docs = read_table(spark, data_dir, "documents").withColumn("text_sha256", digest)
    return find_exact_duplicates(docs, carry=["text_sha256"])


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
