"""Check that each job with a SQL definition matches that query's result on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cabinreel.definitions import load_sql_definition, has_sql_definition
from cabinreel.jobs import find_jobs
from tests.support import assert_tables_equal, query_duckdb

JOBS = find_jobs()


@pytest.fixture(scope="module")
def inputs(spark, strained_spark, small_dir, awkward_dir, empty_dir):
    return {
        "sample": (spark, small_dir),
        "awkward": (strained_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Start the selected cases concurrently up front, since jobs on tiny inputs mostly wait."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, tables):
        return JOBS[name](*inputs[tables]).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_sql_definition(name)])
def test_job_matches_sql_definition(results, inputs, name, tables):
    _, data_dir = inputs[tables]
    assert_tables_equal(
        results[name, tables].result(),
        query_duckdb(data_dir, load_sql_definition(name)),
    )
