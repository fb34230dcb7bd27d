"""Fixtures for the smallest sample corpus and the public tokenizers."""

import os
from pathlib import Path

import duckdb
import pytest
from tokenizers import Tokenizer

from tests.support import sample_folder


@pytest.fixture(scope="session")
def corpus() -> str:
    return str(sample_folder("sf0.001"))


@pytest.fixture(scope="session")
def corpus_sql(corpus):
    """Yield a function that runs a DuckDB query on the sample corpus."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
        yield lambda sql: connection.sql(sql).to_arrow_table()


@pytest.fixture(scope="session")
def tokenizer_of():
    return lambda name: Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], name))
    )
