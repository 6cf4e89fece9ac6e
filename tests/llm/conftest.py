import pyarrow as pa
import pyarrow.parquet as pq
import pytest

TEXT, ID = pa.string(), pa.int64()
SCHEMAS = {
    "benchmark": {"item_id": ID, "text": TEXT},
    "documents": {"doc_id": ID, "text": TEXT, "source": TEXT},
    "embeddings": {
        "vec_id": ID,
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "labels": {"doc_id": ID, "toxic": pa.int32()},
    "pages": {"page_id": ID, "url": TEXT, "html": TEXT},
}


@pytest.fixture(scope="session")
def no_corpus(tmp_path_factory) -> str:
    """Return a directory of empty corpus tables."""
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for name, columns in SCHEMAS.items():
        pq.write_table(pa.schema(columns).empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)
