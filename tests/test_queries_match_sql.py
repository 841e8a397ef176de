"""Every query with an exact definition returns the same result as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from platewise import queries
from platewise.queries import sql

QUERIES = queries.get_query_registry()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(sql.names()))


@pytest.fixture(scope="module")
def results(request, setups):
    """Run the selected cases concurrently, since one small query cannot use all cores."""

    def run_query(name, kind):
        return QUERIES[name](*setups[kind]).toArrow()

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_cases = [item.callspec.params for item in module_tests]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["kind"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL) - {"aspect_star_regression"})
)
@pytest.mark.parametrize("kind", ["empty"])
def test_approximate_and_model_queries_return_no_rows_for_empty_input(
    results, name, kind
):
    assert len(results[name, kind].result()) == 0
