import pytest
from pyspark.sql.classic.dataframe import DataFrame

from pledgelake.llm.settings import TOKENIZER_FILE
from pledgelake.llm.tokens import tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, with_conflicting_columns
from tests.support import plan_of


@pytest.fixture
def odd_docs(spark):
    """Edge-case documents: nulls, empty and very long texts, ties, duplicate rows and conflicting column names."""
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return tokenizer_path(TOKENIZER_FILE)


@pytest.fixture
def written_plans(monkeypatch):
    """The query plans of all DataFrames written during the test, including intermediate tables."""
    plans, original_write = [], DataFrame.write.fget

    def capture_plan(df):
        plans.append(plan_of(df, "simple"))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(capture_plan))
    return plans
