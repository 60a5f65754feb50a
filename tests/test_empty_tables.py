"""Test every job against empty input tables."""

import pytest

from sheetmart import jobs
from sheetmart.sinks.packages import EmptyLoadError
from tests.support.ahead import run_jobs_in_background

ALL_JOBS = [getattr(jobs, name) for name in jobs.__all__]
JOBS_FAILING_ON_EMPTY_INPUT = {
    jobs.agri_site_load,
    jobs.total_site_load,
    jobs.total_draft_load,
    jobs.agri_mart,
    jobs.total_mart,
    jobs.overlapping_loads,
}


@pytest.fixture(scope="module")
def result_of(spark, make_data):
    yield from run_jobs_in_background(spark, make_data(), ALL_JOBS)


@pytest.mark.parametrize("job", ALL_JOBS, ids=jobs.__all__)
def test_empty_input_returns_no_rows_or_raises_empty_load_error(result_of, job):
    if job in JOBS_FAILING_ON_EMPTY_INPUT:
        with pytest.raises(EmptyLoadError):
            result_of(job)
    else:
        assert result_of(job).num_rows == 0
