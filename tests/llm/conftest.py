from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shardfold.llm.tokens import default_tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def source(datasets) -> str:
    return datasets("sf0.01").folder


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that converts a full text to token IDs using `tokenizers` directly."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
