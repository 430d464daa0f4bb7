"""Every job that SQL can state equals its SQL, on the sample tables and the odd-rows tables."""

import os

import pytest

from ridelens.plans import activity_jobs, load_jobs, maintenance_jobs, session_jobs, sql_jobs
from ridelens.plans.load_sql import LOAD_SQL
from ridelens.plans.maintenance_sql import MAINTENANCE_SQL
from ridelens.plans.report_sql import REPORT_SQL
from tests.compare import diff, duck, duck_rows, same_rows, spark_rows

ALL_SQL = {**REPORT_SQL, **MAINTENANCE_SQL, **LOAD_SQL}
MODULES = (session_jobs, activity_jobs, load_jobs, maintenance_jobs, sql_jobs)
JOBS = {name: next(getattr(m, name) for m in MODULES if hasattr(m, name)) for name in ALL_SQL}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(ALL_SQL))
def test_job_matches_sql(spark, folder, name):
    got = spark_rows(JOBS[name](spark, folder))
    want = duck_rows(duck(folder), ALL_SQL[name])
    assert same_rows(got, want), diff(got, want)
