from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from liftgate.llm.subwords import read_tokenizer


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def small_slices(monkeypatch, configure):
    """Simulate a large corpus by reducing the slice size and disabling automatic broadcast joins."""
    monkeypatch.setattr("liftgate.llm.batches.SLICE_BYTES", 2000)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
