import os

import pytest

from tripstrata.llm.queries import VOCABULARY_FILE
from tripstrata.llm.vocabulary import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}",
            pytrace=False,
        )
    return load_vocabulary(VOCABULARY_FILE)
