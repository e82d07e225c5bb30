import pytest

from tests.llm.samples import DOCUMENT_SCHEMA


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from (doc_id, text[, lang[, source]]) tuples."""

    def make_documents(*rows):
        padded_rows = [(*row, *[None] * (4 - len(row))) for row in rows]
        return spark.createDataFrame(
            spark.sparkContext.parallelize(padded_rows, 2), DOCUMENT_SCHEMA
        )

    return make_documents


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")
