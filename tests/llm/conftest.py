import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import create_documents_df, edge_case_rows


@pytest.fixture(scope="session")
def odd_documents(spark):
    return create_documents_df(spark, edge_case_rows())


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def stored_texts(medium_folder):
    """Return ``(doc_id, text)`` tuples for the roughly 1,000 documents in the medium dataset."""
    table = pq.read_table(f"{medium_folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
