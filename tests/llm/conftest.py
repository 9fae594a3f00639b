"""Shared corpus and tokenizer fixtures for the corpus tests."""

import os

import pytest

from graphtables.llm.queries import PIECE_MODEL
from graphtables.llm.tokens.files import resolve_tokenizer_path
from graphtables.llm.tokens.lattice import PieceModel


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus_dir():
    """Return the path to a corpus with enough labelled documents to measure held-out accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def piece_model():
    return PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
