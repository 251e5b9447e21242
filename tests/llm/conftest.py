import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.helpers import load


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def documents(small_dir):
    return load(small_dir, "documents")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def byte_ids(tokenizer_dir):
    """Return a reference encoder that converts a whole text to token IDs using the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
