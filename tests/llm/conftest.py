import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from stopflow.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return resolve_tokenizer_path()


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a function that encodes text to reference token IDs with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
