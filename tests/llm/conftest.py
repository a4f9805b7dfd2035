import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    Document,
    make_corpus,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    """Return a corpus of edge cases.

    Covers null, empty, blank and very long texts, null and duplicate IDs, a duplicate row and
    conflicting column names.
    """
    return with_conflicting_columns(make_corpus(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def empty(spark) -> DataFrame:
    return make_corpus(spark, [])


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[Document]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
