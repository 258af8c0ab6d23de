import pytest

from ratecast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from ratecast.llm.tokenizing import Vocabulary
from tests.llm import samples


@pytest.fixture(scope="session")
def odd_documents(spark):
    return samples.with_clashing_columns(
        samples.create_documents_df(spark, samples.make_edge_case_texts())
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return samples.create_documents_df(spark, [])


@pytest.fixture(scope="session")
def word_vocabulary(spark):
    return Vocabulary(spark, WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_vocabulary(spark):
    return Vocabulary(spark, BYTE_TOKENIZER)
