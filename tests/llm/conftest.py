import pytest

from adloom.llm.corpus import tokenizer_path
from adloom.llm.segments import ByteTokenizer
from tests.llm.made_up import DOCUMENTS_SCHEMA, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    return ByteTokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
