import os

import pytest

from stationflow.llm import corpus


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with the default broadcast threshold, then as if every table exceeded it."""
    if request.param == "shuffled":
        monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
