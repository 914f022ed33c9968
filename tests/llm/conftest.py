import pytest
from tokenizers import Tokenizer

from lakemirror.llm.jobs import byte_pair_encoding


@pytest.fixture(scope="session")
def encoding():
    return byte_pair_encoding(end_id=7)


@pytest.fixture(scope="session")
def ids_of(encoding):
    """Return a reference encoder that gets a text's token IDs from a single direct tokenizer call."""
    tokenizer = Tokenizer.from_file(encoding.path)
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        encoding.end_id,
    ]
