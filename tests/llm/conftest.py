import pytest

from tests.support.tables import read_table


@pytest.fixture(scope="session")
def corpus_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(corpus_dir) -> list[dict]:
    return read_table(corpus_dir, "documents")
