"""Check that every job with an equivalent SQL statement returns exactly the same rows as that statement.

On small datasets query planning dominates the runtime, so the selected jobs run concurrently.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward import write_edge_case_dataset
from tests.building import NO_BROADCAST, session_settings, write_input_tables
from tests.comparison import assert_matches_sql
from tidebook.jobs import all_jobs
from tidebook.plans.statements import build_statement, list_statement_names

JOBS_WITH_SQL = sorted(set(all_jobs()) & set(list_statement_names()))
# These jobs are covered by accuracy tests instead.
APPROXIMATE_JOBS = {
    "approx_active_clients",
    "approx_return_quartiles",
    "net_flow_forecast",
    "redemption_alerts",
    "redemption_risk_model",
    "scorecard_anomalies",
}


def run_for_selected_jobs(request, check: Callable[[str], None]) -> dict[str, Future]:
    """Run `check` for each selected test that uses the requesting fixture; return completed futures by job name."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in job_names}


def make_sql_check(spark, data_dir: str) -> Callable[[str], None]:
    return lambda name: assert_matches_sql(
        all_jobs()[name](spark, data_dir), build_statement(name), data_dir
    )


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, tiny_data, tmp_path_factory):
    data_dir = write_edge_case_dataset(
        tiny_data, tmp_path_factory.mktemp("awkward"), seed=1
    )
    return run_for_selected_jobs(request, make_sql_check(spark, data_dir))


@pytest.fixture(scope="module")
def without_broadcasts(request, spark, small_data):
    with session_settings(spark, NO_BROADCAST):
        return run_for_selected_jobs(request, make_sql_check(spark, small_data))


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = write_input_tables(tmp_path_factory.mktemp("empty"))
    return run_for_selected_jobs(
        request, lambda name: all_jobs()[name](spark, data_dir).collect()
    )


@pytest.mark.sweep
@pytest.mark.parametrize("name", sorted(all_jobs()))
def test_job_runs_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
