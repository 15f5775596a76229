import pytest


@pytest.fixture(scope="session")
def corpus_folder(test_data):
    return str(test_data / "sf0.01")
