"""Small test corpora. All texts, insults and personal data in them are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import create_df

# Extra input columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row _0 _1 group rest node root hash size kept lines score spans copies start position a.b"
).split()

_SYLLABLES = "ba ce di fo gu ha jé ki lo mü na pe qi ro su ta vi wo xu zß".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate words of one to three syllables, so short words recur often and long ones rarely."""
    syllable_counts = rng.choices([1, 2, 3], k=num_words)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts
    )


def perturb_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng, 1) + "x"
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts with sequential IDs starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        3, "doc_id"
    )


def sha256(text: str | bytes | None) -> str:
    return hashlib.sha256(
        text.encode() if isinstance(text, str) else text or b""
    ).hexdigest()


def _build_edge_case_rows() -> list[tuple[int | None, str | None, str | None]]:
    rng = random.Random(1)
    article = generate_text(rng, 80)
    other_text = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    return [
        (-5, article, "web"),
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r ", "blank"),
        (4, "one", "Web"),
        (5, "ONE", "é"),
        (6, other_text, "books"),
        (6, other_text, "books"),
        (7, generate_text(rng, 30), None),
        (7, f"{generate_text(rng, 25)}\n{article}", "web"),
        (8, long_text, "books"),
        (9, long_text + " more", "web"),
        (10, "la " * 20_000, "web"),
        (11, "x" * 50_000, "web"),
        (12, "\0" * 300 + "\U0001f600 " * 60, "web"),
        (2**62, article, "books"),
        (None, article, "web"),
        (None, generate_text(rng, 40), "web"),
        (None, None, None),
    ]


EDGE_CASE_ROWS = _build_edge_case_rows()


def sort_in_corpus_order(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows by ID with nulls last, then by the SHA-256 digest of the text."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, sha256(row[1])))


def create_edge_case_documents_df(
    spark: SparkSession, rows: Sequence[tuple] = EDGE_CASE_ROWS
) -> DataFrame:
    docs_df = create_df(spark, "doc_id bigint, text string, source string", rows)
    return docs_df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, regardless of their value types."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def assert_filtered(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that exactly the expected edge-case documents remain, with all columns preserved."""
    assert result_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    assert sort_rows(result_df) == sort_rows(
        (*row, *(f"own {name}" for name in CONFLICTING_COLUMNS)) for row in expected
    )


def run_duckdb_query(data_dir: str, table: str, sql: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))
