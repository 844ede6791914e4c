from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
import tokenizers

from polargrid.llm.tokenizer import DEFAULT_TOKENIZER_FILE, Tokenizer


@pytest.fixture(scope="session")
def sample_folder(data_folder) -> str:
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def sample_texts(sample_folder) -> dict[int, str]:
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes text to token IDs using the ``tokenizers`` library directly."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
