"""Data directory fixtures for the corpus tests."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_ROWS
from tests.samples import create_arrow_table


@pytest.fixture(scope="session")
def corpus_folder(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_folder: str) -> list[str]:
    """Return the document texts in ``corpus_folder`` as a list indexed by ``doc_id``."""
    table = pq.read_table(f"{corpus_folder}/documents.parquet").sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return table["text"].to_pylist()


@pytest.fixture(scope="session")
def odd_corpus_folder(
    corpus_texts: list[str], tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the corpus texts and edge-case rows to temporary documents and pages tables."""
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, text, "web") for i, text in enumerate(corpus_texts)),
    ]
    tables = {
        "documents": ["doc_id", "text", "source"],
        "pages": ["page_id", "html", "url"],
    }
    for table, column_names in tables.items():
        schema = dict(zip(column_names, ["bigint", "string", "string"]))
        pq.write_table(create_arrow_table(schema, rows), data_dir / f"{table}.parquet")
    return str(data_dir)
