import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(small_catalog):
    """Return the text of every sample document, keyed by document ID."""
    table = pq.read_table(small_catalog / "documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
