"""Every query that has an SQL equivalent must return exactly the same rows as that SQL."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from halfstar.cli import get_available_queries
from halfstar.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.comparison import assert_matches_sql

QUERIES = get_available_queries()
EQUIVALENT_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_folder, awkward_folder, empty_folder):
    """Run the selected comparisons concurrently, since each spends most of its time waiting."""
    folders = {"small": small_folder, "awkward": awkward_folder, "empty": empty_folder}

    def compare(name, tables):
        session = spark.newSession()
        if tables == "awkward":
            session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
        result_df = QUERIES[name](session, folders[tables])
        assert_matches_sql(result_df, EQUIVALENT_SQL[name], folders[tables])

    selected = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(6) as pool:
        yield {
            item.name: pool.submit(compare, **item.callspec.params) for item in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", EQUIVALENT_SQL)
def test_query_matches_equivalent_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()
