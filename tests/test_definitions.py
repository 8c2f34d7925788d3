"""Tests that jobs with reference SQL match it on the sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerwatch.catalog import JOBS
from ledgerwatch.definitions import load_definitions
from tests.support import assert_matches_sql, sample_dir

STATEMENTS = load_definitions()
JOBS_WITH_SQL = [name for name in JOBS if name in STATEMENTS]


@pytest.fixture(scope="module")
def banks(spark, strained, awkward_dir, empty_dir):
    return {
        "sample": (spark, sample_dir("sf0.01")),
        "awkward": (strained, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, banks):
    """Yield futures for the selected cases, run concurrently since each leaves most cores idle."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_cases = [item.callspec.params for item in module_tests]

    def run_job(name, bank):
        return JOBS[name](*banks[bank]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["bank"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("bank", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, banks, name, bank):
    result = results[name, bank].result()
    assert_matches_sql(result, STATEMENTS[name], banks[bank][1])
    assert result.num_rows or bank == "empty"
