"""Every query with a reference SQL file must match the result of running that SQL in DuckDB.

The edge-case dataset runs with the large-data config so that slicing and salting are also covered.
"""

from __future__ import annotations

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    compute_expected_result,
    run_queries,
    settings,
)
from wavefold.catalog import all_queries
from wavefold.duckdb_sql import sql_names


@pytest.fixture(scope="module", params=["small_data", "awkward_data", "empty_data"])
def results(request, spark):
    data_dir = request.getfixturevalue(request.param)
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with settings(spark, LARGE_DATA_CONF if request.param == "awkward_data" else {}):
        return data_dir, run_queries(spark, data_dir, sorted(selected_queries))


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name in sql_names()]
)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_same_table(futures[name].result(), compute_expected_result(name, data_dir))
