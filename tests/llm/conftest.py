import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, SCHEMA, Document, add_conflicting_columns


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Load the sample corpus as a list of ``Document`` tuples."""
    return [
        Document(**row)
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    ]


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a documents DataFrame from rows."""
    return lambda rows: spark.createDataFrame(rows, SCHEMA).coalesce(3)


@pytest.fixture(scope="session")
def odd_docs(table):
    return add_conflicting_columns(table(EDGE_CASE_DOCS))
