"""Every job with reference SQL against that SQL, on the small scale and on
the copy of the tables with nulls, repeated rows and repeated keys."""

import pytest

import helpers
from aerowx.plans import duckdb_sql, jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return helpers.scale_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return helpers.duckdb_views(folder)


@pytest.mark.parametrize("name", sorted(duckdb_sql.BY_JOB))
def test_job_matches_reference_sql(spark, folder, con, name):
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = con.execute(duckdb_sql.BY_JOB[name]).fetchdf()
    problem = helpers.diff(got, want)
    assert problem is None, problem
