"""Fixtures shared by the corpus tests."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from blotter.llm.vocabulary import read_tokenizer_definition


@pytest.fixture(scope="session")
def definition() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder with the vocabulary files")
    return read_tokenizer_definition()


@pytest.fixture(scope="session")
def tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)
