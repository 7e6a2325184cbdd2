"""Check each job with an exact result against its reference SQL, and that all jobs handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadspan.catalog import JOBS
from roadspan.sql_statements import has_statement, get_statement
from tests.comparison import assert_same_table, run_sql

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. Jobs run concurrently because one small job uses only a few cores."""

    def run_job(name, data_dir):
        return JOBS[name](spark.newSession(), data_dir).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(case["name"], case["tables"]) for case in selected]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_reference_sql(results, request, name, tables):
    expected = run_sql(get_statement(name), request.getfixturevalue(tables))
    assert expected.num_rows > 0 or tables == "empty_dir"
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_jobs_without_reference_sql_handle_empty_tables(results, name, tables):
    fixed_row_counts = {"traffic_forecast": 168, "distance_calibration": 1}
    assert results[name, tables].result().num_rows == fixed_row_counts.get(name, 0)
