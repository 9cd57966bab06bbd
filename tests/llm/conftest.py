import pytest

from panelcast.sources.scratch import materialize
from tests.llm.corpus import make_documents, make_edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(
        with_clashing_columns(make_documents(spark, make_edge_case_rows())).repartition(
            3
        )
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])
