import os

import pytest
from tokenizers import Tokenizer

from fullyear.llm.tokenizing import read_tokenizer


@pytest.fixture(scope="session")
def definition() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_tokenizer()


@pytest.fixture(scope="session")
def tokenizer(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
