"""Test queries against their reference SQL, with fixtures for sample, edge-case and empty tables.

Query planning dominates runtime on tables this small, so each test's queries are run concurrently up front.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratecast.queries import get_all_queries, get_reference_sql
from ratecast.session import with_settings
from tests.comparison import assert_same_rows, run_sql
from tests.large import treated_as_large

QUERIES = get_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Queries without reference SQL that return rows even for empty input tables.
FIXED_ROW_COUNTS = {
    "age_effect_loess": 80,
    "approx_residual_quantiles": 7,
    "bootstrap_rmse_gain": 2,
}


def run_selected_queries(request, spark, data_dir):
    """Run the queries that selected tests need from the calling fixture and return completed futures by name."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def on_given(request, spark, given_dir):
    return run_selected_queries(request, spark, given_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with treated_as_large(spark), with_settings(
        spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}
    ):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(on_given, given_dir, name):
    assert_same_rows(
        on_given[name].result(), run_sql(get_reference_sql(QUERIES[name]), given_dir)
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_handles_edge_cases_with_shuffle_joins_in_non_utc_time_zone(
    on_awkward, awkward_dir, name
):
    assert_same_rows(
        on_awkward[name].result(),
        run_sql(get_reference_sql(QUERIES[name]), awkward_dir),
    )
