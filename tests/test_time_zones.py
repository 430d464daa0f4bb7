"""Results do not depend on the session time zone: all event times are wall-clock values."""

import os

import pytest

from ridelens.plans import activity_jobs, session_jobs
from tests.compare import spark_rows

JOBS = [
    session_jobs.booking_sessions,
    session_jobs.booking_timeline,
    session_jobs.session_summary,
    activity_jobs.hourly_event_counts,
    activity_jobs.weekly_retention,
    activity_jobs.late_arrivals,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_in_any_session_zone(spark, data_root, job):
    folder = os.path.join(data_root, "odd")
    base = spark_rows(job(spark, folder))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = spark_rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert other == base


def test_hour_column_is_wall_clock(spark, data_root):
    df = activity_jobs.hourly_event_counts(spark, os.path.join(data_root, "sf0.001"))
    assert df.schema["hour"].dataType.simpleString() == "timestamp_ntz"


def test_gaps_across_a_clock_change(spark):
    from ridelens.operators.sessions import sessionize
    from tests.fixtures import event, frame

    # Made-up events around the 2020-03-08 spring-forward gap of New York (02:00-03:00 does not exist there).
    rows = [
        event("A", "D", "2020-03-08 01:55:00", "Map Viewed"),
        event("A", "D", "2020-03-08 02:05:00", "Map Viewed"),
        event("A", "D", "2020-03-08 03:01:00", "Ride Started - Successful"),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = sorted((r["created_at"], r["minute_diff_between_events"], r["sess_count"])
                     for r in sessionize(frame(spark, rows), chunk_seconds=3600).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [(g[1], g[2]) for g in got] == [(0, 0), (10, 0), (56, 1)]
