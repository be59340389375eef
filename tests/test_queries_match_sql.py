"""Every query with reference SQL matches that SQL's result on typical, edge-case and empty tables."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import earshot.queries
from tests import warehouses
from tests.support import assert_same_rows

MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(
        earshot.queries.__path__, "earshot.queries."
    )
]

QUERIES = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in MODULES
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
}

# Spark session and warehouse fixture names for each setting.
SETTINGS = {
    "ordinary": ("spark", "small_warehouse"),
    "odd_and_tight": ("tight_spark", "odd_warehouse"),
    "empty": ("spark", "empty_warehouse"),
}


@pytest.fixture(scope="module")
def outcomes(request):
    """Run the selected cases concurrently, since a single query on tables this small leaves most cores idle."""

    def run_case(name, session, warehouse_dir):
        query, sql = QUERIES[name]
        return query(session, warehouse_dir).toArrow(), warehouses.query(
            warehouse_dir, sql
        )

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["name"], params["setting"]) for params in selected_params]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, setting): pool.submit(
            run_case, name, *map(request.getfixturevalue, SETTINGS[setting])
        )
        for name, setting in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("setting", SETTINGS)
def test_query_matches_sql(outcomes, name, setting):
    actual, expected = outcomes[name, setting].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
