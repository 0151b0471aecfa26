import os
from collections.abc import Callable
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from airledger.llm.tokens import DEFAULT_TOKENIZER_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark)


@pytest.fixture(scope="session")
def token_ids() -> Callable[[str | None], list[int]]:
    """Provide a function that encodes text as token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
