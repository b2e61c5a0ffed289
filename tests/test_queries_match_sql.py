"""Compare each built-in query with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import settings, write_parquet
from tests.comparison import assert_matches_sql
from tests.odd_tables import SMALL_GROUP_CONF
from wattline.queries.catalogue import discover_queries
from wattline.queries.plain_sql import load_query_sql, list_sql_queries
from wattline.sources.dataset import TABLE_SCHEMAS

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(directory / f"{name}.parquet", schema, [])
    return str(directory)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request):
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def answers(request, spark, data_dir, odd_dir):
    """Run the selected queries and return their futures, keyed by query name.

    Queries run concurrently because small Spark jobs spend most of their time waiting. The
    edge-case tables use a low skew threshold so that the hot-key plans are exercised too.
    """
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "answers" in item.fixturenames
    }

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with settings(
        spark, SMALL_GROUP_CONF if data_dir == odd_dir else {}
    ), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(selected_names)}


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(answers, data_dir, name):
    assert_matches_sql(answers[name].result(), load_query_sql(name), data_dir)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(list_sql_queries())))
def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
