"""Physical plan properties the session jobs rely on at scale."""

import os
from datetime import datetime, timedelta

from ridelens.operators.sessions import sessionize
from ridelens.operators.summaries import session_summary
from ridelens.plans import activity_jobs, session_jobs
from ridelens.schema import EVENT_SCHEMA
from ridelens.sinks import session_slices
from ridelens.sources.parquet import load_events


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _final_only(plan: str) -> str:
    return plan.split("== Initial Plan ==")[0]


def test_rows_are_shuffled_once(spark, data_root):
    ev = load_events(spark, os.path.join(data_root, "sf0.001"))
    plan = _final_only(_final_plan(sessionize(ev, timeline=True)))
    # The chunk summary reuses the rows' exchange instead of shuffling the rows again.
    row_exchanges = [
        l for l in plan.split("\n")
        if "Exchange hashpartitioning(_ek_user" in l and "_chunk" in l and "ReusedExchange" not in l
    ]
    assert len(row_exchanges) == 1, plan
    assert "ReusedExchange" in plan, plan


def test_no_python_in_session_jobs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (session_jobs.booking_sessions, session_jobs.booking_timeline, session_jobs.session_summary):
        plan = _final_plan(job(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_scan_reads_only_needed_columns(spark, data_root):
    ev = load_events(spark, os.path.join(data_root, "sf0.001"))
    plan = ev.groupBy("business_zoned").count()._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<business_zoned:string>" in plan, plan


def test_event_rows_are_shuffled_without_keys_that_follow_from_them(spark, data_root):
    ev = load_events(spark, os.path.join(data_root, "sf0.001"))
    plan = sessionize(ev)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    dealt = [i for i, line in enumerate(plan) if "RepartitionByExpression" in line]
    assert len(dealt) == 1, plan
    # The rows come from just below the shuffle.
    assert "lower(anonymous_id" in plan[dealt[0]] and "_ek_user" not in plan[dealt[0]] + plan[dealt[0] + 1], plan


def _made_up_events(spark):
    """Three rows of one entity, made up for these tests: the first two at the same time, with the later receipt first."""
    at = datetime(2020, 5, 1, 8)
    rows = [("u", "Rome", "1", "d", system, name, at + timedelta(seconds=received), at + timedelta(seconds=created))
            for system, name, received, created in (("A", "x", 5, 0), ("B", "y", 4, 0), ("A", "z", 9, 8))]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_first_rows_of_sessions_are_found_without_sorting_all_events(spark):
    found = session_summary(_made_up_events(spark), ("context_os_name",))
    plan = found._jdf.queryExecution().executedPlan().toString().split("\n")
    over_rows = [line for line in plan if "partial_min(created_at" in line]
    assert over_rows and all("HashAggregate" in line for line in over_rows), plan
    assert [(row.context_os_name, row.event_count) for row in found.collect()] == [("B", 3)]


def test_distinct_events_are_dealt_before_they_are_compared(spark, scratch_dir):
    events = _made_up_events(spark)
    events.unionByName(events).write.parquet(f"{scratch_dir}/mobile_events.parquet")
    found = activity_jobs.dedupe_events(spark, scratch_dir)
    plan = found._jdf.queryExecution().executedPlan().toString().split("\n")
    steps = [line for line in plan if "Exchange" in line or "Aggregate" in line]
    assert "Exchange" in steps[-1] and sum("Exchange" in line for line in steps) == 1, plan
    assert found.count() == 3


def test_stored_slices_are_shuffled_once(spark, scratch_dir):
    session_slices.add_slices(_made_up_events(spark), scratch_dir, "stored")
    found = session_slices.sessions_from(session_slices.read_slices(spark, scratch_dir))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert [row.event_count for row in found.collect()] == [3]
