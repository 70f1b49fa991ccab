import os

import pytest
from tokenizers import Tokenizer

from coppice.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def libraries():
    """Return reference tokenizers from the ``tokenizers`` library, keyed by file name."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return {
        name: Tokenizer.from_file(f"{tokenizer_dir}/{name}")
        for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
    }
