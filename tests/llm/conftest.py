"""Sample corpus fixtures shared by the end-to-end query tests."""

import pytest

from roadspan.llm.corpus import read_corpus_table
from tests.building import sample_dir
from tests.llm.samples import in_corpus_order


@pytest.fixture(scope="session")
def corpus_dir():
    """Sample tables with a few hundred documents."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def corpus_rows(spark, corpus_dir):
    return in_corpus_order(read_corpus_table(spark, corpus_dir, "documents"))
