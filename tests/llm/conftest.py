import pytest

from rollbook.llm.queries import RANK_FILE
from rollbook.llm.vocabulary import read_ranks, get_tokenizer_path


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks(get_tokenizer_path(RANK_FILE))
