"""Shared tokenizer fixtures for the corpus tests."""

from collections.abc import Callable

import pytest

from starloom.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.word_bpe()


@pytest.fixture(scope="session")
def encode(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizer directly and appends the end-of-text token ID."""
    return lambda text: [
        *vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]
