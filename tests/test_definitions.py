"""Every named query with an SQL definition must return exactly the same result as that definition."""

import pytest

from revlake.catalog import get_named_queries
from revlake.definitions import Definitions
from tests.support import sample_dir

DEFINITIONS = Definitions()
QUERIES = get_named_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in DEFINITIONS]

# Force large-table query plans on small tables by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def data_dirs(odd_dir, empty_dir):
    return {"sample": sample_dir("sf0.001"), "odd": odd_dir, "empty": empty_dir}


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
