"""Compare every job that can be expressed in SQL with its reference query."""

from __future__ import annotations

import pytest

from rallylog.definitions import list_sql_jobs
from rallylog.jobs import JOBS
from rallylog.operators.segments import SEGMENT_ROWS_SETTING
from tests.support import (
    SHORT_SEGMENT_ROWS,
    assert_same_rows,
    setting,
    run_jobs_concurrently,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def realistic_results(request, spark, data_root):
    return run_jobs_concurrently(
        request, lambda job: JOBS[job](spark, str(data_root / "sf0.01")).toArrow()
    )


@pytest.fixture(scope="module")
def messy_results(request, spark, messy_data):
    with setting(spark, SEGMENT_ROWS_SETTING, SHORT_SEGMENT_ROWS):
        return run_jobs_concurrently(
            request, lambda job: JOBS[job](spark, messy_data).toArrow()
        )


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_reference_sql_on_realistic_data(realistic_results, data_root, job):
    assert_same_rows(
        realistic_results[job].result(), run_reference_sql(data_root / "sf0.01", job)
    )


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_reference_sql_on_messy_data_with_short_segments(
    messy_results, messy_data, job
):
    expected = run_reference_sql(messy_data, job)
    assert expected.num_rows > 0
    assert_same_rows(messy_results[job].result(), expected)
