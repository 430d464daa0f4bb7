import os
import re

import pytest

from ridelens.operators.clustered_sessions import sessionize_clustered
from ridelens.plans import maintenance_jobs, session_jobs
from ridelens.sources.parquet import load_events
from tests.compare import same_rows, spark_rows
from tests.fixtures import frame, golden_rows


def test_rows_are_not_shuffled(spark, scratch_dir):
    # Made-up table: the golden rows; no entity is busy.
    table = maintenance_jobs.write_clustered_table(frame(spark, golden_rows()), os.path.join(scratch_dir, "t"), "placed", 4)
    found = sessionize_clustered(table, busy_share=1)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Window" in plan and not re.search(r"Exchange hashpartitioning\((?!_ek_user)", plan), plan
    assert "SelectedBucketsCount: 4 out of 4" in found._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.mark.parametrize("busy_share", [1, 50, 10**6])
def test_sessions_equal_those_of_the_plain_table(spark, data_root, scratch_dir, busy_share):
    events = load_events(spark, os.path.join(data_root, "odd"))
    table = maintenance_jobs.write_clustered_table(events, os.path.join(scratch_dir, "t"), f"odd_{busy_share}", 4)
    wanted = session_jobs.booking_sessions_of(events, ordered=False)
    assert same_rows(spark_rows(sessionize_clustered(table, busy_share=busy_share)), spark_rows(wanted))
