import pandas as pd
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.queries import TOKENIZER_FILENAME
from ledgerlens.llm.tokenizer import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return resolve_tokenizer_path(TOKENIZER_FILENAME)


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a reference encoder that gets a whole text's token IDs from a single `tokenizers` call."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_texts(medium_tables) -> pd.Series:
    return (
        pd.read_parquet(f"{medium_tables}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
    )
