"""Check that each built-in job with an exact result matches its reference SQL in column names, types and rows."""

from importlib import import_module

import pytest

from tests.support import (
    assert_tables_equal,
    discover_jobs,
    run_sql,
    run_cases_concurrently,
)

PACKAGES = (
    "plans",
    "ingest",
    "sources",
    "staging",
    "models",
    "reports",
    "quality",
    "analytics",
    "learning",
)
DATA_DIR_FIXTURES = ("sample_dir", "rough_dir", "empty_dir")

JOBS = {
    name: (job, getattr(import_module(f"quotemill.{package}.sql"), name.upper(), None))
    for package in PACKAGES
    for name, job in discover_jobs(
        import_module(f"quotemill.{package}.queries")
    ).items()
}


@pytest.fixture(scope="module")
def results(request, spark):
    yield from run_cases_concurrently(
        request, spark, {name: job for name, (job, _) in JOBS.items()}
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize(
    "name", [name for name, (_, reference_sql) in JOBS.items() if reference_sql]
)
def test_job_matches_reference_sql(request, results, name, folder):
    expected = run_sql(request.getfixturevalue(folder), JOBS[name][1])
    assert_tables_equal(results[name, folder].result(), expected)


@pytest.mark.parametrize("folder", ["rough_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name, (_, reference_sql) in JOBS.items() if not reference_sql]
)
def test_job_without_reference_sql_handles_dirty_and_empty_inputs(
    results, name, folder
):
    assert (results[name, folder].result().num_rows == 0) == (folder == "empty_dir")
