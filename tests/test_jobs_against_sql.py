"""Compare every job expressible in SQL with its reference query on sample, edge-case and empty datasets."""

from __future__ import annotations
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import timedelta

import pyarrow as pa
import pytest

from eventweir.operators import ordered
from eventweir.plans import cross_check
from eventweir.plans.catalog import discover_jobs
from eventweir.settings import FlushPolicy
from eventweir.sources import replay
from tests.support import (
    assert_same_rows,
    expected_rows,
    read_input,
    collect_rows,
    run_sql,
)

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in cross_check.names()]

parametrize_non_empty_datasets = pytest.mark.parametrize(
    "folder", ["sample_dir", "odd_dir", "awkward_dir"]
)


@pytest.fixture(scope="module")
def running_jobs(spark, request):
    """Submit the jobs for all selected tests to a thread pool, since a single job leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "running_jobs" in item.fixturenames
    ]

    def run_job(name: str, data_dir: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        # Use small ranges so these small datasets exercise the code path that hot keys take at scale.
        patch.setattr(ordered, "RANGE_ROWS", 15)
        patch.setattr(ordered, "RANGES_PER_TASK", 100)
        patch.setattr(
            replay, "REPLAY_POLICY", FlushPolicy(timeout=timedelta(hours=200))
        )
        futures = {}
        for case in cases:
            with suppress(pytest.skip.Exception):
                job_args = case["name"], request.getfixturevalue(case["folder"])
                futures[job_args] = pool.submit(run_job, *job_args)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def data_dir(request, folder) -> str:
    return request.getfixturevalue(folder)


@pytest.fixture
def result(running_jobs, name, data_dir) -> pa.Table:
    return running_jobs[name, data_dir].result()


@pytest.mark.parametrize(
    "folder", ["sample_dir", "odd_dir", "awkward_dir", "empty_dir"]
)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(result, data_dir, name):
    expected = run_sql(data_dir, cross_check.load_statement(name))
    assert result.column_names == expected.column_names
    assert_same_rows(collect_rows(result), collect_rows(expected))


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_jobs_without_reference_sql_accept_empty_tables(result):
    assert result.num_rows == 0


def check_and_mask_new_ids(rows: list[tuple], stored_rows: list[tuple]) -> list[tuple]:
    """Assert that ids are unique and new ids exceed all stored ids, then replace the new ids with None."""
    ids = [row[0] for row in rows]
    stored_ids = {row[0] for row in stored_rows}
    assert len(set(ids)) == len(ids)
    assert min(set(ids) - stored_ids) > max(stored_ids)
    return [row if row[0] in stored_ids else (None, *row[1:]) for row in rows]


@parametrize_non_empty_datasets
@pytest.mark.parametrize("name", ["dead_letter_append"])
def test_appends_rejected_rows_to_dead_letter_table(result, data_dir):
    rows = check_and_mask_new_ids(
        collect_rows(result), read_input(data_dir, "stored_errors")
    )
    assert_same_rows(rows, expected_rows(data_dir, "extended_dead_letters"))


@parametrize_non_empty_datasets
@pytest.mark.parametrize("name", ["ids_and_audit_stamps"])
def test_nightly_ids_increase_with_insert_date(result, data_dir):
    rows = sorted(collect_rows(result), key=lambda row: row[1])
    assert rows[0][1] > 0 and len({row[1] for row in rows}) == len(rows)
    assert [row[3] for row in rows] == sorted(row[3] for row in rows)
    assert_same_rows(
        [(row[0], *row[2:]) for row in rows],
        expected_rows(data_dir, "nightly_logout_stamps"),
    )


@parametrize_non_empty_datasets
@pytest.mark.parametrize("name", ["batch_metrics"])
def test_records_metrics_for_each_weekly_batch(result, data_dir):
    rows = collect_rows(result)
    assert all(row[-1] >= 0 for row in rows)
    assert_same_rows(
        [row[:-1] for row in rows], expected_rows(data_dir, "weekly_batch_counts")
    )
