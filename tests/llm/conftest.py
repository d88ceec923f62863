"""Small document tables; their texts are made up for the tests."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size int, label string"


@pytest.fixture(scope="session")
def table(spark):
    """Make a documents table from (doc_id, text) or (doc_id, text, source) rows, with extra columns."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", None if r[1] is None else len(r[1]), 7, None) for r in rows]
        return spark.createDataFrame(full, COLUMNS)

    return make


@pytest.fixture(scope="session")
def sample(data_root):
    """(doc_id, text) of a sample folder's documents, read without Spark."""
    import duckdb

    rows = duckdb.sql(f"SELECT doc_id, text, source, lang FROM '{data_root}/sf0.01/documents.parquet' ORDER BY doc_id")
    return rows.fetchall()
