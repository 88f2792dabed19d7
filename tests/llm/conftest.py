"""Fixtures for the edge-case corpus and the empty corpus."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return with_clashing_columns(make_documents_df(spark, []))
