"""Tests that each job with a reference SQL query returns exactly that query's rows and columns."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.examples import EDGE_CASE_TABLES
from tests.support import to_multiset, rows, sql, write_export
from tunetally.plans.commands import COMMANDS, run_command_sequence


def _get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    sql_module = importlib.util.find_spec(module_name) and importlib.import_module(
        module_name
    )
    return getattr(sql_module, job.__name__.upper(), None)


JOBS = {**COMMANDS, "run_command_sequence": run_command_sequence}
JOBS_WITH_SQL = {
    name: (job, _get_reference_sql(job))
    for name, job in JOBS.items()
    if _get_reference_sql(job)
}


@pytest.fixture(scope="module")
def sources(data_dir, tmp_path_factory):
    return {
        "generated": str(data_dir / "sf0.001"),
        "odd": write_export(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES),
        "empty": write_export(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def runs(request, spark, sources):
    """Run the selected cases concurrently, since jobs on such small inputs are mostly idle."""

    def run_job(name, source):
        result_df = JOBS_WITH_SQL[name][0](spark, sources[source])
        return result_df.columns, rows(result_df)

    selected = (item for item in request.session.items if "runs" in item.fixturenames)
    cases = [
        (item.callspec.params["name"], item.callspec.params["source"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["generated", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(runs, sources, name, source):
    columns, result = runs[name, source].result()
    expected = sql(sources[source], JOBS_WITH_SQL[name][1])
    assert columns == [column[0] for column in expected.description]
    assert result == to_multiset(expected.fetchall())


def test_only_separately_tested_jobs_lack_reference_sql():
    assert COMMANDS.keys() - JOBS_WITH_SQL.keys() == {
        "approx_monthly_listeners",
        "approx_most_played",
        "approx_payment_quantiles",
        "attribute_subscription_fees",
        "check_stored_rows",
        "collaboration_influence",
        "detect_play_fraud",
        "duplicate_links",
        "forecast_song_plays",
        "pay_chosen_episodes",
        "predict_lapsed_subscribers",
        "recommend_songs",
        "rename_cascade",
        "replay_edit_feed",
        "run_month_end",
        "screen_partner_plays",
    }
