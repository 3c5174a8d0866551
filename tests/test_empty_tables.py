"""Test that every query handles empty input tables."""

import pytest

from pedalake.catalog import named_queries
from tests.builders import write_tables
from tests.comparison import running, get_selected_names

# These reports return one row per expected item, even when there is no input data.
FIXED_ROW_COUNTS = {
    "archive_load_ledger": 39,
    "landing_month_inventory": 149,
    "silver_data_tests": 12,
    "gold_data_tests": 28,
    "bronze_column_profile": 34,
    "transform_and_test": 5,
    "gated_release_build": 5,
    "ci_month_build": 5,
    "daily_refresh": 8,
    "daily_refresh_restart": 16,
    "catalog_publish": 14,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    with running(
        spark,
        get_selected_names(request),
        write_tables(tmp_path_factory.mktemp("empty")),
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", list(named_queries()))
def test_query_on_empty_tables(name, results):
    assert results[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
