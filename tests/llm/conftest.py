"""Shared document fixture for the corpus tests."""

import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def corpus(tables) -> DataFrame:
    return tables.as_stored("documents")
