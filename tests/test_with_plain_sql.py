"""Check that every query with a reference SQL statement returns exactly the same result as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_same_result, run_statement
from tillhouse import registry

QUERIES = registry.get_all_queries()
STATEMENTS = {
    name: statement
    for name, statement in registry.load_reference_sql().items()
    if name in QUERIES
}

# Fixture names for each test case: (Spark session, data directory).
CASES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "awkward_as_if_large": ("large_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module", params=CASES)
def comparisons(request) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons for one case concurrently, since a small query uses only one core."""
    spark, data_dir = map(request.getfixturevalue, CASES[request.param])
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def assert_matches_reference(name: str) -> None:
        assert_same_result(
            QUERIES[name](spark, data_dir), run_statement(data_dir, STATEMENTS[name])
        )

    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(assert_matches_reference, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
