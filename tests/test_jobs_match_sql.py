"""Compare each job's output with its reference SQL and check its physical plans.

Jobs run concurrently because, on small tables, each mostly waits on short sequential stages.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from rollbook.catalog import discover_jobs
from tests.support import (
    TRIAL_SETTINGS,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    get_reference_sql,
    write_tables,
)

JOBS_REQUIRING_DB_OR_SYNC = {"write_back_sync", "write_back_cleanup", "undo_last_sync"}
JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name not in JOBS_REQUIRING_DB_OR_SYNC
}
CASES = [
    (name, tables)
    for tables in ("messy", "sample", "empty")
    for name, job in JOBS.items()
    if get_reference_sql(job) or tables == "empty"
]
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|collect_list|collect_set"


@pytest.fixture(scope="module")
def folders(messy, sample, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"messy": messy, "sample": sample, "empty": empty_dir}


def assert_scalable_plan(df):
    assert not re.findall(UNSCALABLE_PLAN_PATTERN, get_physical_plan(df))


@pytest.fixture(scope="module")
def results(spark, folders, request, tmp_path_factory):
    """Submit a job per selected case, checking the plan of each DataFrame it writes or returns."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_scalable_plan(df)
        original_init(writer, df)

    def run_job(name, tables, target):
        result_df = JOBS[name](spark, folders[tables], target, TRIAL_SETTINGS)
        assert_scalable_plan(result_df)
        return result_df.toArrow()

    selected_cases = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_job, **case, target=tmp_path_factory.mktemp("target")
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_reference_sql(results, folders, name, tables):
    result = results[name, tables].result()
    sql = get_reference_sql(JOBS[name])
    if sql:
        assert (
            assert_same_rows(result, connect_duckdb(folders[tables]), sql) > 0
            or tables == "empty"
        )
    else:
        assert len(result) == 0
