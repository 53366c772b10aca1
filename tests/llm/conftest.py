import pytest

from docledger.llm import tables


@pytest.fixture(scope="session")
def codec():
    return tables.load_codec()
