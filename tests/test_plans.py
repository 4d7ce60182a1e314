"""Compare every plan that can be expressed in SQL with its reference query run in DuckDB."""

import pytest

from inktrail.plans.catalog import all_plans
from inktrail.plans.expected import load_expected_sql
from tests.compare import assert_matches_sql
from tests.odd_tables import write_edge_case_tables

PLANS = all_plans()
STATEMENTS = load_expected_sql()

# These plans share their logic with `incremental_sync`, which the edge-case test already covers.
EQUIVALENT_PLANS = {
    "initial_sync",
    "sync_restart",
    "sync_replay",
    "sync_to_reports",
    "streaming_sync",
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(name, PLANS[name](spark, data_dir), data_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(STATEMENTS.keys() - EQUIVALENT_PLANS))
def test_plan_matches_sql_on_skewed_edge_case_tables(
    spark, odd_dir, small_groups, name
):
    assert_matches_sql(name, PLANS[name](spark, odd_dir), odd_dir, STATEMENTS[name])
