"""Fixtures for the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Directory of published tokenizer vocabulary files."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR does not name the vocabulary files."
    )
