import os

import pytest
import tokenizers

from waybill.llm.bpe import Tokenizer


@pytest.fixture(scope="session")
def vocabularies():
    """Load each public vocabulary with both our tokenizer and the ``tokenizers`` reference implementation."""
    filenames = {"word": "word_bpe_49k.json", "byte": "byte_bpe_50k.json"}
    paths = {
        kind: os.path.join(os.environ["TOKENIZER_DIR"], filename)
        for kind, filename in filenames.items()
    }
    return {
        kind: (Tokenizer(path), tokenizers.Tokenizer.from_file(path))
        for kind, path in paths.items()
    }
