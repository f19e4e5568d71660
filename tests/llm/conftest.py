import pytest

from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns
from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def few_tasks(spark):
    """Reduce parallelism, since task startup overhead would dominate the runtime on these tiny inputs."""
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    ):
        yield


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
