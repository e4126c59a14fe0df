"""Every job with independent SQL gives the same rows and columns as that SQL,
on a regular sample and on the sample with nulls, repeats and repeated keys."""

import pytest
from compare import diff, duck, rows_of_spark, rows_of_sql
from samples import data

from tiffin.plans.catalog import jobs, oracle_sql

FOLDERS = ("sf0.01", "odd")
JOBS = jobs()
CASES = sorted(n for n in oracle_sql() if n in JOBS)


@pytest.fixture(scope="module", params=FOLDERS)
def folder_and_sql(request):
    folder = data(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, folder_and_sql, name):
    folder, con = folder_and_sql
    s_cols, s_rows = rows_of_spark(JOBS[name](spark, folder))
    q_cols, q_rows = rows_of_sql(con, oracle_sql()[name])
    assert s_cols == q_cols
    assert s_rows == q_rows, diff(s_rows, q_rows)
