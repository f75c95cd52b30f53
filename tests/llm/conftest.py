import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from millrace.llm.byte_pairs import Vocabulary
from millrace.llm.inputs import TOKENIZER_FILE, load_default_vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return load_default_vocabulary(str(tokenizer_dir))
