import os

import pytest
from tokenizers import Tokenizer

from tickloom.llm.bpe import Vocabulary
from tickloom.llm.queries import TOKENIZER_FILE, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
