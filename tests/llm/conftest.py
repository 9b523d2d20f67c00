from __future__ import annotations

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from stopboard.llm.queries import END_ID, TOKENIZER_FILE
from stopboard.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TOKENIZER_FILE, END_ID)


@pytest.fixture(scope="session")
def plain_ids(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """Return a function that encodes a document to token IDs directly with the tokenizer and appends `END_ID`."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
