"""Check that every query with a reference SQL implementation returns identical results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bankaudit.cli import discover_queries
from bankaudit.session import settings
from tests.support import (
    LARGE_DATA_CONF,
    REFERENCE_SQL,
    assert_matches_sql,
    run_duckdb_query,
)

QUERIES = discover_queries()
BANK_TABLE_QUERIES = [
    name for name in REFERENCE_SQL if name != "duplicate_composite_keys"
]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since a single small query leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare_with_reference(query_name):
        assert_matches_sql(QUERIES[query_name](spark, data_dir), query_name, data_dir)

    with settings(
        spark, LARGE_DATA_CONF if request.param == "awkward_dir" else {}
    ), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_with_reference, name) for name in query_names}


def test_duplicate_composite_keys_matches_sql_on_external_source_table(
    spark, sample_dir
):
    assert_matches_sql(
        QUERIES["duplicate_composite_keys"](spark, sample_dir),
        "duplicate_composite_keys",
        sample_dir,
    )


def test_every_bank_table_query_returns_rows_on_edge_case_data(awkward_dir):
    assert [
        name
        for name in BANK_TABLE_QUERIES
        if not run_duckdb_query(awkward_dir, REFERENCE_SQL[name])
    ] == []
