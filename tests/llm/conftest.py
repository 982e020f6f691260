"""The Spark session of the main suite, for the tests in this folder."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
