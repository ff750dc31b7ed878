"""Tests that each job with a reference SQL query matches its results on sample, edge-case and empty input."""

from functools import partial

import pytest

from lakeferry.__main__ import available_jobs
from lakeferry.expected import load_expected_sql
from lakeferry.session import run_concurrently
from tests.support import assert_matches_sql

JOBS = available_jobs()
EXPECTED_QUERIES = load_expected_sql()


@pytest.mark.parametrize("name", sorted(EXPECTED_QUERIES.keys() - {"smoke_test"}))
def test_estate_job_matches_expected_sql(spark, sample_dir, odd_dir, empty_dir, name):
    def assert_job_output(folder):
        assert_matches_sql(JOBS[name](spark, folder), folder, EXPECTED_QUERIES[name])

    run_concurrently(
        spark,
        *(
            partial(assert_job_output, folder)
            for folder in (sample_dir, odd_dir, empty_dir)
        )
    )


def test_smoke_test_matches_expected_sql(spark, sample_dir):
    assert_matches_sql(
        JOBS["smoke_test"](spark, sample_dir),
        sample_dir,
        EXPECTED_QUERIES["smoke_test"],
    )
