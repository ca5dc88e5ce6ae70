"""Test that jobs using slicing, row numbering or iteration stay correct after repeated loss of shuffle output."""

import pytest

from bankaudit.cli import discover_queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["rolling_limit_breaches", "raise_alerts", "customer_identity_clusters"]
)
def test_results_match_reference_sql_after_executor_loss(
    spark, spread_out, losing_executors, awkward_dir, name
):
    assert_matches_sql(discover_queries()[name](spark, awkward_dir), name, awkward_dir)
