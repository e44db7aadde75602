import duckdb
import pytest


@pytest.fixture
def corpus_db(sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    return connection
